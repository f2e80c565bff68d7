"""Data quality reports on raw invoice lines and the effect of the cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    isnan,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from buyerlens.functions.dates import SUPPORTED_FORMATS, parse_timestamp
from buyerlens.functions.money import sum_where
from buyerlens.operators.cleaning import (
    is_complete,
    is_purchase,
    is_readable,
    with_parsed_values,
)
from buyerlens.operators.copies import deduplicate_with_counts
from buyerlens.schemas import RAW_COLUMNS, SALES_COLUMNS

STAGES = ("raw", "complete", "distinct", "positive", "typed")


def missing_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and null and NaN counts, in a single scan."""
    n_rows = count("*")
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(dtype).alias("data_type"),
            n_rows.alias("n_rows"),
            (n_rows - count(df[ordinal - 1])).alias("n_null"),
            (
                count_if(isnan(df[ordinal - 1]))
                if dtype in ("float", "double")
                else lit(0)
            )
            .cast("bigint")
            .alias("n_nan"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(array(*profiles).alias("profiles"))
        .select(inline_outer("profiles"))
        .withColumn("n_missing", col("n_null") + col("n_nan"))
    )


def preview(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` earliest sales, sorting on every column for a deterministic result."""
    return sales.select(*SALES_COLUMNS).orderBy("invoice_date", *SALES_COLUMNS).limit(n)


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the lines and customers remaining after each cleaning rule, in a single pass."""
    complete = is_complete()
    positive = complete & is_purchase()
    per_customer = (
        _distinct_lines(raw)
        .groupBy("customer_id")
        .agg(
            F.sum("n_copies").alias("raw"),
            sum_where(complete, "n_copies").alias("complete"),
            count_if(complete).alias("distinct"),
            count_if(positive).alias("positive"),
            count_if(positive & is_readable()).alias("typed"),
        )
    )
    row_counts = [zeroifnull(F.sum(stage)) for stage in STAGES]
    stage_structs = [
        struct(
            lit(index + 1).alias("stage_no"),
            lit(stage).alias("stage"),
            row_counts[index].alias("n_rows"),
            (row_counts[max(index - 1, 0)] - row_counts[index]).alias("n_dropped"),
            count(when(col(stage) > 0, col("customer_id"))).alias("n_customers"),
        )
        for index, stage in enumerate(STAGES)
    ]
    return per_customer.agg(array(*stage_structs).alias("stages")).select(
        inline_outer("stages")
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return each distinct raw line that has rejected rows, with the reason and rejected count."""
    reason = (
        when(col("customer_id").isNull(), "no_customer")
        .when(~is_complete(), "missing_value")
        .when(col("quantity") <= 0, "quantity")
        .when(col("unit_price") <= 0, "price")
        .when(col("sold_at").isNull(), "date")
        .when(col("total_amount").isNull(), "overflow")
        .when(col("n_copies") > 1, "duplicate")
    )
    n_retained = (col("reason") == "duplicate").cast("int")
    return (
        _distinct_lines(raw)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            *RAW_COLUMNS, "reason", (col("n_copies") - n_retained).alias("n_rejected")
        )
    )


def recover_dates(
    raw: DataFrame, formats: Sequence[str] = SUPPORTED_FORMATS
) -> DataFrame:
    """Trim and parse each distinct date string, reporting the first matching format, if any."""
    trimmed = trim("invoice_date")
    matched = [
        when(parse_timestamp(trimmed, [fmt]).isNotNull(), fmt) for fmt in formats
    ]
    return (
        raw.filter(col("invoice_date").isNotNull())
        .groupBy("invoice_date")
        .agg(count("*").alias("n_lines"))
        .withColumns(
            {
                "matched_format": coalesce(*matched),
                "parsed_at": parse_timestamp(trimmed, formats),
            }
        )
    )


def _distinct_lines(raw: DataFrame) -> DataFrame:
    return with_parsed_values(deduplicate_with_counts(raw.select(*RAW_COLUMNS)))
