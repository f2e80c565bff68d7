"""Select canonical product descriptions and rank products by popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, when, zeroifnull

from buyerlens.functions.text import weighted_mode
from buyerlens.operators.cleaning import clean_lines
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.ranking import with_rank
from buyerlens.schemas import RAW_COLUMNS, SALES_COLUMNS
from buyerlens.sources.workspace import checkpoint


def product_descriptions(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent valid description and how many lines match it."""
    counts = sales.groupBy("stock_code", "description").agg(count("*").alias("n_lines"))
    return choose_descriptions(counts)


def choose_descriptions(description_counts: DataFrame) -> DataFrame:
    """Select each product's most frequent valid description from pre-aggregated ``n_lines``.

    A description is valid if it contains a letter or digit.
    """
    valid = col("description").rlike("[a-z0-9]")
    return description_counts.groupBy("stock_code").agg(
        weighted_mode(when(valid, col("description")), col("n_lines")).alias(
            "description"
        ),
        count_if(valid).alias("n_wordings"),
        F.sum("n_lines").alias("n_lines"),
        zeroifnull(F.max(when(valid, col("n_lines")))).alias("n_agreeing"),
    )


def fill_missing_descriptions(raw: DataFrame) -> DataFrame:
    """Recover sales dropped only for a null description, filling in the product's canonical one."""
    required = [name for name in RAW_COLUMNS if name != "description"]
    recovered = clean_lines(raw.filter(isnull("description")), required=required)
    descriptions = product_descriptions(clean_lines(raw)).select(
        "stock_code", "description"
    )
    sales_to_fill = recovered.select(*SALES_COLUMNS).drop("description")
    return lookup_join(sales_to_fill, descriptions, ["stock_code"], "left").select(
        *SALES_COLUMNS
    )


def rank_products(df: DataFrame, count_col: str, at_least: int = 1) -> DataFrame:
    """Rank each segment's products by row count, stored in ``count_col``, and checkpoint them.

    ``place`` is the zero-based rank by descending count, with ties broken by ascending stock code.
    """
    counts = df.groupBy("segment", "stock_code").agg(count("*").alias(count_col))
    ranked = with_rank(
        counts.filter(col(count_col) >= at_least),
        [desc(count_col), "stock_code"],
        "rank",
        ["segment"],
    )
    return checkpoint(ranked.select(*counts.columns, (col("rank") - 1).alias("place")))
