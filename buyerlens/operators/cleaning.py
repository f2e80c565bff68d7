"""Cleaning of raw invoice lines.

A line becomes a sale if it is complete, is not a duplicate, has a positive quantity and price, and
has a valid date and total. The rules are defined separately so that reports can apply them one at
a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trunc, xxhash64

from buyerlens.functions.dates import STANDARD_FORMAT, day_of, month_of, parse_timestamp
from buyerlens.functions.money import line_total
from buyerlens.functions.text import normalise_text, row_hash
from buyerlens.operators.columns import with_columns_once
from buyerlens.operators.copies import deduplicate_lines
from buyerlens.schemas import RAW_COLUMNS, RAW_LINES, STORED_SALES, require_schema


def is_complete(required: Sequence[str] = RAW_COLUMNS) -> Column:
    """Check that all required columns are non-null and the price is not NaN."""
    not_null_checks = [f"`{name}` IS NOT NULL" for name in required]
    return expr(" AND ".join([*not_null_checks, "NOT isnan(unit_price)"]))


def is_purchase() -> Column:
    """Check that a line is a paid purchase, not a cancellation, stock correction or free item."""
    return expr("quantity > 0 AND unit_price > 0")


def is_return() -> Column:
    """Check that a line is a return: a negative quantity with a positive price."""
    return expr("quantity < 0 AND unit_price > 0")


def with_parsed_values(
    lines: DataFrame, date_formats: Sequence[str] = (STANDARD_FORMAT,)
) -> DataFrame:
    """Add ``sold_at`` and ``total_amount``; each is null if it cannot be parsed or computed."""
    return with_columns_once(
        lines,
        sold_at=parse_timestamp("invoice_date", date_formats),
        total_amount=line_total(col("quantity"), col("unit_price")),
    )


def is_readable() -> Column:
    """Check that both columns added by ``with_parsed_values`` are non-null."""
    return expr("sold_at IS NOT NULL AND total_amount IS NOT NULL")


def conform(
    lines: DataFrame, date_formats: Sequence[str] = (STANDARD_FORMAT,)
) -> DataFrame:
    """Conform lines to the sales table schema, dropping those with an invalid date or total.

    Columns beyond the eight raw ones pass through. Spark computes ``line_id`` and the normalised
    description only for the jobs that use them.
    """
    extra_columns = [name for name in lines.columns if name not in RAW_COLUMNS]
    derived_columns = {
        "line_id": row_hash(RAW_COLUMNS),
        "description": normalise_text("description"),
        "invoice_date": col("sold_at"),
        "customer_id": col("customer_id").cast("string"),
        "month_year": month_of("sold_at"),
    }
    parsed = with_parsed_values(lines, date_formats).filter(is_readable())
    return parsed.withColumns(derived_columns).select(
        *STORED_SALES.names, *extra_columns
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Return sales including duplicates, for callers that deduplicate on ``line_id`` themselves."""
    require_schema(raw, RAW_LINES, "invoice lines")
    return conform(raw.filter(is_complete() & is_purchase()))


def clean_lines(
    raw: DataFrame,
    *,
    required: Sequence[str] = RAW_COLUMNS,
    keep: Column | None = None,
    date_formats: Sequence[str] = (STANDARD_FORMAT,),
    by_month: bool = False,
) -> DataFrame:
    """Filter, deduplicate and conform raw invoice lines into sales.

    Deduplication compares raw values, so lines that only become equal after cleaning are all kept.
    ``keep`` overrides the default ``is_purchase()`` filter; pass ``is_return()`` to get returns,
    whose quantity and total are negative.

    Cheap filters are pushed down to the scan, and the lines are shuffled once. With ``by_month``,
    that shuffle also clusters the lines by month, ready for writing to the sales table.
    """
    lines = _filter_lines(raw, required, keep)
    if not by_month:
        return conform(deduplicate_lines(lines), date_formats)
    month = trunc(day_of(parse_timestamp("invoice_date", date_formats)), "month")
    deduplicated = deduplicate_lines(lines.withColumn("month", month), "month")
    return conform(deduplicated.drop("month"), date_formats)


def clean_figures(raw: DataFrame, *, keep: Column | None = None) -> DataFrame:
    """Return ``clean_lines`` rows without ``description`` and ``line_id``, to reduce shuffle size.

    The description, the widest column, is replaced by a 64-bit hash for deduplication. The hash
    only needs to distinguish lines that match on the other seven columns.
    """
    hashed = _filter_lines(raw, RAW_COLUMNS, keep).withColumn(
        "description", xxhash64("description")
    )
    return conform(deduplicate_lines(hashed)).drop("description", "line_id")


def _filter_lines(
    raw: DataFrame, required: Sequence[str], keep: Column | None
) -> DataFrame:
    require_schema(raw, RAW_LINES, "invoice lines")
    predicate = is_complete(required) & (is_purchase() if keep is None else keep)
    return raw.select(*RAW_COLUMNS).filter(predicate)
