"""Line-based invoice CSV readers that track the source file and line number of malformed lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from buyerlens.operators.csv_records import (
    bad_lines,
    describe_headers,
    is_good,
    mark_headers,
    parse_records,
    clear_unused_raw_text,
)
from buyerlens.operators.joins import lookup_join
from buyerlens.schemas import RAW_COLUMNS
from buyerlens.sources.files import write_parquet
from buyerlens.sources.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    create_local_dataframe,
    scratch_folder,
)

_SPLIT_KEY = ["source_file", "split_start"]
_LINE_NO_EXPR = "lines_before + position - first_position + 1"


class CsvContents(NamedTuple):
    """Parsed CSV files: typed ``records``, plus header, blank and malformed lines in ``set_aside``.

    Both include ``source_file``; ``set_aside`` also has ``line_no`` and ``line_class``.
    ``headers`` holds the ``header_kind`` and ``column_order`` of each file.
    """

    records: DataFrame
    set_aside: DataFrame
    headers: DataFrame

    def quarantine(self) -> DataFrame:
        """Return malformed lines with their file, line number, raw text and rejection reason."""
        return bad_lines(self.set_aside, ["source_file", "line_no"])


def read_invoice_csv(spark: SparkSession, path: str) -> CsvContents:
    """Read a file or directory, mapping columns by position and skipping line 1 of each file."""
    return parse_text_lines(
        read_text_lines(spark.read, path), scratch_folder(spark, "csv-lines")
    )


def read_by_header(spark: SparkSession, path: str) -> CsvContents:
    """Read files, mapping columns by header name. Line 1 is parsed as data if it is not a header.

    Records also include their ``line_no`` and their file's ``header_kind``.
    """
    lines = read_text_lines(spark.read, path).withColumn(
        "position", monotonically_increasing_id()
    )
    headers = checkpoint(describe_headers(_first_lines(lines)))
    lines_with_headers = lookup_join(
        lines, headers.drop("column_order"), ["source_file"]
    )
    parsed = parse_records(lines_with_headers, col("places")).drop("places")
    parsed = write_by_class(parsed, scratch_folder(spark, "csv-lines"))

    is_header = expr("line_no = 1 AND header_kind <> 'missing'")
    line_class = (
        when(is_header, "header").otherwise(col("line_class")).alias("line_class")
    )
    numbered = lookup_join(parsed, _describe_splits(parsed), _SPLIT_KEY, stored=True)
    numbered = numbered.withColumn("line_no", expr(_LINE_NO_EXPR))
    return CsvContents(
        numbered.filter(is_good()).select(
            "source_file", "line_no", "header_kind", *RAW_COLUMNS
        ),
        numbered.filter(~is_good()).select(
            "source_file", "line_no", line_class, "raw_text"
        ),
        headers.drop("places"),
    )


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all files under ``path`` as text lines, with their source file and split offset."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .select(
            col("_metadata.file_path").alias("source_file"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("raw_text"),
        )
    )


def write_by_class(parsed: DataFrame, path: str) -> DataFrame:
    """Write lines partitioned by ``line_class``, so queries for malformed lines skip valid ones."""
    return write_parquet(clear_unused_raw_text(parsed), path, folder_per=["line_class"])


def parse_text_lines(lines: DataFrame, scratch_dir: str) -> CsvContents:
    """Parse ``read_text_lines`` output once into ``scratch_dir``, shuffling only non-record lines."""
    parsed = parse_records(lines.withColumn("position", monotonically_increasing_id()))
    parsed = write_by_class(parsed, scratch_dir)

    # Treat a file's first line as its header, even in the rare case that it parses as a record.
    starts_with_record = expr("split_start = 0 AND first_record = first_position")
    splits, stats = checkpoint_with_aggregates(
        _describe_splits(parsed), any=bool_or(starts_with_record)
    )
    is_record = is_good()
    if stats["any"]:
        headers = splits.filter(starts_with_record).selectExpr(
            "first_position AS position", "true AS is_header"
        )
        parsed = lookup_join(parsed, headers, ["position"], "left", stored=True)
        is_record &= isnull("is_header")

    numbered = (
        parsed.filter(~is_record)
        .join(splits, _SPLIT_KEY)
        .withColumn("line_no", expr(_LINE_NO_EXPR))
    )
    first_lines = numbered.filter(col("line_no") == 1).select("source_file", "raw_text")
    return CsvContents(
        parsed.filter(is_record).select("source_file", *RAW_COLUMNS),
        mark_headers(numbered).select(
            "source_file", "line_no", "line_class", "raw_text"
        ),
        describe_headers(first_lines).drop("places"),
    )


def _first_lines(lines: DataFrame) -> DataFrame:
    """Return the ``raw_text`` of each file's first line, or null for an empty file."""
    first_lines = (
        lines.filter(col("split_start") == 0)
        .groupBy("source_file")
        .agg(min_by("raw_text", "position").alias("raw_text"))
    )
    input_files = create_local_dataframe(
        lines.sparkSession, zip(lines.inputFiles()), "source_file string"
    )
    # Normalise URIs: inputFiles() includes an empty authority that _metadata.file_path omits.
    normalised_path = regexp_replace("source_file", r"^(\w+):///", "$1:/")
    return (
        first_lines.unionByName(input_files, allowMissingColumns=True)
        .groupBy(normalised_path)
        .agg(F.max(struct("raw_text", "source_file")).alias("first"))
        .select("first.source_file", "first.raw_text")
    )


def _describe_splits(parsed: DataFrame) -> DataFrame:
    """Compute each input split's line offset. A large file has many splits, read by separate tasks."""
    cumulative_window = Window.partitionBy("source_file").orderBy("split_start")
    return (
        parsed.groupBy(*_SPLIT_KEY)
        .agg(
            count("*").alias("n_lines"),
            F.min("position").alias("first_position"),
            F.min(when(is_good(), col("position"))).alias("first_record"),
        )
        .withColumn(
            "lines_before", F.sum("n_lines").over(cumulative_window) - col("n_lines")
        )
    )
