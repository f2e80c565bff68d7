"""Read and write web pages as WARC records in seekable Zstandard bundles.

An archive is a folder containing ``bundles``, written by the tasks, and a Parquet ``index`` that
maps each record id to its bundle, frame, and offset within the decompressed frame. Fetching a
record reads one footer and one frame. Each task attempt writes uniquely named bundles, and only
those from committed attempts are indexed, so executor loss cannot corrupt an archive.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens.llm.batches import map_texts
from buyerlens.llm.columns import sanitise_text
from buyerlens.llm.seekable import read_frame_offsets, read_frame, build_seek_table
from buyerlens.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from buyerlens.operators.joins import lookup_join, sparse_join
from buyerlens.session import shuffle_partitions
from buyerlens.sources.files import qualify_path

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_FRAMES_PER_READ = 32

_Frame = tuple[bytes, list[dict]]


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_frames: int = 4096,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the stored index.

    A frame is filled with whole records until it reaches ``frame_bytes``, and a bundle holds up to
    ``bundle_frames`` frames. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the one with the largest page id (then record id) is the response, and the rest are revisits.

    Null HTML becomes an empty payload. A null URL or page id is omitted from the header, and null
    ids sort lowest. Spaces and control characters in URLs are percent-encoded. The record id is
    derived from the three input values, so a duplicate row writes the same record again. Empty
    input yields an empty index, and other columns are ignored. Fails if the archive already exists.
    """
    folder = qualify_path(pages.sparkSession, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        frames = _build_frames(rows, warc_date, frame_bytes)
        for first_frame in frames:
            for entries in _write_bundle(
                folder, chain([first_frame], islice(frames, bundle_frames - 1))
            ):
                yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    index = map_texts(
        _plan_records(pages, min_revisit_bytes),
        write_partition,
        INDEX_SCHEMA,
        "payload",
    )
    index.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations. Filter or join it to limit what ``fetch_records`` reads."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows. Revisit records have a null payload."""
    folder = qualify_path(index.sparkSession, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_bundle_folder(folder)
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with fs.open_input_file(f"{root}/{bundle}") as file:
                frame_offsets = read_frame_offsets(file)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    data = read_frame(file, frame_offsets, frame)
                    raw_records = (
                        data[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(parse_record, raw_records)), arrow_schema
                    )

    frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(shuffle_partitions(index.sparkSession), "bundle", frame_bucket)
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(fetch_partition, RECORD_SCHEMA)
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages in an archive, resolving each revisit to the HTML of its response record."""
    records = fetch_records(read_index(spark, folder), folder)
    response_id = coalesce("refers_to_record", "record_id").alias("holder")
    payloads = records.where(col("record_type") == "response").select(
        response_id, col("payload").cast("string").alias("html")
    )
    pages = records.select("page_id", "url", response_id)
    return lookup_join(pages, payloads.distinct(), ["holder"]).drop("holder")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each page's ``format_record`` arguments, grouping by digest rather than by payload."""
    records = (
        pages.select(
            col("page_id").cast("long"),
            make_valid_utf8(col("url").cast("string")).alias("url"),
            sanitise_text("html").cast("binary").alias("payload"),
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn(
            "record_id", _record_id(to_json(struct("page_id", "url", "content")))
        )
    )
    responses = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id")).alias("response"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    revisit_target = when(
        col("response.record_id") != col("record_id"), col("response")
    )
    return sparse_join(records, responses, ["content"]).select(
        "record_id",
        "page_id",
        "url",
        "payload",
        revisit_target.record_id.alias("refers_to_record"),
        revisit_target.page_id.alias("refers_to"),
    )


def _record_id(name: Column) -> Column:
    """Return a name-based version 8 UUID, formatted for a WARC header."""
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _build_frames(
    rows: Iterable[dict], warc_date: str, frame_bytes: int
) -> Iterator[_Frame]:
    """Group records into frames and yield each frame with its index entries."""
    data, entries = bytearray(), []
    for row in rows:
        record = format_record(warc_date, **row)
        ids = {"record_id": row["record_id"], "page_id": row["page_id"]}
        entries.append(ids | {"offset": len(data), "length": len(record)})
        data += record
        if len(data) >= frame_bytes:
            yield data, entries
            data, entries = bytearray(), []
    if entries:
        yield data, entries


def _write_bundle(folder: str, frames: Iterable[_Frame]) -> Iterator[list[dict]]:
    """Stream frames into a new bundle and yield the completed index entries for each frame."""
    fs, root = _resolve_bundle_folder(folder)
    fs.create_dir(root)
    bundle_name = f"{uuid.uuid4().hex}.warc.zst"
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frame_sizes = []
    with fs.open_output_stream(f"{root}/{bundle_name}", compression=None) as file:
        for data, entries in frames:
            yield [
                entry | {"bundle": bundle_name, "frame": len(frame_sizes)}
                for entry in entries
            ]
            frame_sizes.append((file.write(compressor.compress(data)), len(data)))
        file.write(build_seek_table(frame_sizes))


def _resolve_bundle_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{quote(folder, safe='/:@')}/bundles")
