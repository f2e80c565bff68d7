"""Parse and classify invoice CSV lines, given as rows with a ``raw_text`` column.

Spark's CSV reader silently repairs stray quotes and accepts numbers such as ``1e3`` or ``NaN``.
That is too lenient for monetary data, so lines are validated against a strict format instead: eight
fields, each either fully quoted with inner quotes doubled, or unquoted.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    trim,
    when,
)

from buyerlens.operators.columns import with_columns_once
from buyerlens.schemas import RAW_COLUMNS, RAW_LINES

# The first line of a well-formed invoice file.
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

_BYTE_ORDER_MARK = "\ufeff"
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"

# The pattern a value must match to be cast to each numeric type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
}
_DECLARED_TYPES = [field.dataType.simpleString() for field in RAW_LINES]


def parse_records(lines: DataFrame, positions: Column | None = None) -> DataFrame:
    """Add the eight typed fields and a ``line_class``: blank, malformed, mistyped or good.

    ``positions`` gives each column's field index, if the fields are not in the standard order.
    """
    string_cols = {
        name: _unquote_field(
            get("fields", index if positions is None else positions[index])
        )
        for index, name in enumerate(RAW_COLUMNS)
    }
    numeric_types = {
        name: dtype
        for name, dtype in zip(RAW_COLUMNS, _DECLARED_TYPES)
        if dtype != "string"
    }
    typed_cols = {
        f"typed_{name}": _try_cast(col(name), dtype)
        for name, dtype in numeric_types.items()
    }
    cast_failures = [
        isnotnull(name) & isnull(f"typed_{name}") for name in numeric_types
    ]
    line_class = (
        when(trim("raw_text") == "", "blank")
        .when(~_has_all_fields(), "malformed")
        .when(greatest(*cast_failures), "mistyped")
        .otherwise("good")
    )
    unquoted = with_columns_once(_with_fields(lines), **string_cols)
    return with_columns_once(unquoted, **typed_cols).select(
        *lines.columns,
        *[
            col(f"typed_{name}" if name in numeric_types else name).alias(name)
            for name in RAW_COLUMNS
        ],
        line_class.alias("line_class"),
    )


def describe_headers(first_lines: DataFrame) -> DataFrame:
    """Replace the ``raw_text`` of each file's first line with header metadata.

    A header has the eight names in any order and ASCII case. ``header_kind`` is standard, reordered
    or missing. ``column_order`` holds each field's column name, and ``places`` each column's field
    index. Files without a header default to the standard order.
    """
    standard = lit(HEADER.lower().split(","))
    names = transform(
        "fields",
        lambda field: translate(
            _unquote_field(field), ascii_uppercase, ascii_lowercase
        ),
    )
    is_header = sort_array("names").eqNullSafe(sort_array(standard))
    order = when(is_header, col("names")).otherwise(standard)
    kind = (
        when(~is_header, "missing")
        .when(order == standard, "standard")
        .otherwise("reordered")
    )
    header_to_column = map_from_arrays(standard, lit(list(RAW_COLUMNS)))
    positions = transform(
        standard, lambda name: (array_position(order, name) - 1).cast("int")
    )
    return with_columns_once(_with_fields(first_lines), names=names).select(
        *[name for name in first_lines.columns if name != "raw_text"],
        kind.alias("header_kind"),
        transform(order, lambda name: header_to_column[name]).alias("column_order"),
        positions.alias("places"),
    )


def mark_headers(parsed: DataFrame) -> DataFrame:
    """Classify the first line of every file as its header, regardless of content."""
    line_class = when(col("line_no") == 1, "header").otherwise(col("line_class"))
    return parsed.withColumn("line_class", line_class)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify lines that already have a ``line_no``."""
    return mark_headers(parse_records(lines))


def is_good() -> Column:
    """Return a predicate matching valid records."""
    return col("line_class") == "good"


def is_bad() -> Column:
    """Return a predicate matching malformed or mistyped records."""
    return col("line_class").isin("malformed", "mistyped")


def clear_unused_raw_text(parsed: DataFrame) -> DataFrame:
    """Keep ``raw_text`` only for quarantined lines, which halves the storage needed."""
    return parsed.withColumn("raw_text", when(is_bad(), col("raw_text")))


def good_records(classified: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Return the valid, typed records, preceded by the ``lineage_cols`` that give their source."""
    return classified.filter(is_good()).select(*lineage_cols, *RAW_COLUMNS)


def bad_lines(classified: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Return the lines to quarantine, with their source, raw text and rejection reason."""
    reason = col("line_class").alias("reason")
    return classified.filter(is_bad()).select(*lineage_cols, "raw_text", reason)


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate the header and count the lines in each class, per ``file_id``."""
    is_valid_header = (col("line_no") == 1) & col("raw_text").isin(
        HEADER, _BYTE_ORDER_MARK + HEADER
    )
    return (
        classify_lines(lines)
        .groupBy("file_id")
        .agg(
            bool_or(is_valid_header).alias("header_ok"),
            count("*").alias("n_lines"),
            *[
                count_if(col("line_class") == name).alias(f"n_{name}")
                for name in ("blank", "malformed", "mistyped", "good")
            ],
            F.min(when(is_bad(), col("line_no"))).alias("first_bad_line"),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per ``file_id`` and column."""
    field_values = (
        _with_fields(lines.filter(col("line_no") != 1))
        .filter(_has_all_fields())
        .select("file_id", posexplode("fields").alias("position", "field"))
        .withColumn("value", _unquote_field(col("field")))
    )
    # Each failed cast throws internally, which is slow, so long IDs are never cast to int.
    typed_values = with_columns_once(
        field_values, whole=_try_cast(col("value"), "bigint")
    )
    fits = {
        "int": col("whole").between(-(2**31), 2**31 - 1),
        "bigint": isnotnull("whole"),
        "double": col("value").rlike(_NUMBER_PATTERN),
        "string": isnotnull("value"),
    }
    narrowest = coalesce(
        *[when(fits[dtype], width) for width, dtype in enumerate(fits)]
    )
    inferred = coalesce(get(lit(list(fits)), "width"), lit("string"))
    return (
        typed_values.groupBy("file_id", "position")
        .agg(count("value").alias("n_values"), F.max(narrowest).alias("width"))
        .select(
            "file_id",
            get(lit(list(RAW_COLUMNS)), "position").alias("column_name"),
            "n_values",
            inferred.alias("inferred_type"),
            (inferred != get(lit(_DECLARED_TYPES), "position")).alias("differs"),
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array, still quoted. It has eight items iff the line is well-formed."""
    n_fields = len(RAW_COLUMNS)
    record_pattern = r"\A" + ",".join([_FIELD_PATTERN] * n_fields) + r"\z"
    # Lines never contain newlines, so a newline is safe to use as a temporary field delimiter.
    replacement = "\n".join(f"${group}" for group in range(1, n_fields + 1))
    fields = when(
        col("raw_text").contains('"'),
        split(regexp_replace("raw_text", record_pattern, replacement), "\n"),
    ).otherwise(split("raw_text", ","))
    return with_columns_once(lines, fields=fields)


def _has_all_fields() -> Column:
    return size("fields") == len(RAW_COLUMNS)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _try_cast(text: Column, dtype: str) -> Column:
    return when(text.rlike(_TYPE_PATTERNS[dtype]), text.try_cast(dtype))
