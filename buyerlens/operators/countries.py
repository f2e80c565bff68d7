"""Customer country assignment, and grouping of infrequent countries into a single category."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    when,
    zeroifnull,
)

from buyerlens.functions.text import weighted_mode
from buyerlens.operators.copies import deduplicate_lines
from buyerlens.operators.ranking import with_rank
from buyerlens.schemas import RAW_COLUMNS
from buyerlens.sources.workspace import checkpoint_with_aggregates

# Fallback labels for countries outside the top N and for customers with no country, respectively.
OTHER = "Other"
UNKNOWN = "Unknown"

N_TOP_COUNTRIES = 10


def customer_countries(sales: DataFrame) -> DataFrame:
    """Return the distinct (customer, country) pairs."""
    return sales.select("customer_id", "country").distinct()


def country_counts(pairs: DataFrame) -> DataFrame:
    """Count customers per country, given one row per customer and country."""
    return pairs.groupBy("country").agg(count("*").alias("n_customers"))


def top_countries(counts: DataFrame, n: int = N_TOP_COUNTRIES) -> dict[str, int]:
    """Return the top ``n`` entries of ``country_counts``, breaking ties by ascending name."""
    return {row.country: row.n_customers for row in counts.orderBy(*_by_size()).take(n)}


def country_group(top_names: Iterable[str]) -> Column:
    """Return the row's ``country`` if it is in ``top_names``, otherwise ``Other``."""
    return when(col("country").isin(list(top_names)), col("country")).otherwise(OTHER)


def sort_groups_by_size(sizes: Mapping[str, int]) -> list[str]:
    """Return group names in category index order: descending size, then ascending name."""
    return sorted(sizes, key=lambda name: (-sizes[name], name))


def country_groups(sales: DataFrame, top_n: int = N_TOP_COUNTRIES) -> DataFrame:
    """Return each country with its rank, its group, and the group's size and category index."""
    counts, aggregates = checkpoint_with_aggregates(
        country_counts(customer_countries(sales)),
        n_pairs=zeroifnull(F.sum("n_customers")),
    )
    top_counts = top_countries(counts, top_n)
    sizes = Counter(top_counts)
    sizes[OTHER] += aggregates["n_pairs"] - sizes.total()
    groups = sort_groups_by_size(sizes)

    group = country_group(top_counts)
    index = (array_position(lit(groups), group) - 1).cast("int")
    return with_rank(counts, _by_size(), "country_rank").select(
        "country",
        "n_customers",
        col("country_rank").cast("int"),
        group.alias("country_group"),
        get(lit([sizes[name] for name in groups]), index)
        .cast("bigint")
        .alias("group_size"),
        index.alias("group_index"),
    )


def main_countries(raw: DataFrame) -> DataFrame:
    """Return each known customer's most frequent country across their deduplicated raw lines."""
    n_lines_with_country = when(col("country").isNotNull(), col("n_lines"))
    main_country = weighted_mode(col("country"), col("n_lines"))
    return (
        deduplicate_lines(
            raw.select(*RAW_COLUMNS).filter(col("customer_id").isNotNull())
        )
        .groupBy("customer_id", "country")
        .agg(count("*").alias("n_lines"))
        .groupBy("customer_id")
        .agg(
            coalesce(main_country, lit(UNKNOWN)).alias("main_country"),
            count("country").alias("n_countries"),
            (F.max(n_lines_with_country) / F.sum(n_lines_with_country)).alias(
                "main_share"
            ),
        )
    )


def _by_size() -> list[Column]:
    return [desc("n_customers"), asc("country")]
