"""Storage for ``purchase_facts``, partitioned and sorted so line lookups can prune by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit

from buyerlens.functions.dates import day_of, month_of
from buyerlens.operators.customers import FACT_KEY
from buyerlens.operators.joins import unseen
from buyerlens.sources.files import overwrite
from buyerlens.sources.workspace import checkpoint_with_aggregates

# Line facts are partitioned by month and sorted by ``day``, since Spark can skip Parquet pages on a
# date but not on a timestamp_ntz. Invoice and product facts are undated and get their own partition.
_STORED_FACTS_SCHEMA = (
    "customer_id string, kind int, item binary, invoice_date timestamp_ntz,"
    " total_amount decimal(18,2), quantity int, day date, period string"
)
_UNDATED = "undated"


def write_facts(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``facts`` and return a DataFrame that reads the written table."""
    period = coalesce(month_of("invoice_date"), lit(_UNDATED))
    output_df = facts.withColumns({"day": day_of("invoice_date"), "period": period})
    overwrite(output_df.sortWithinPartitions("period", "day")).partitionBy(
        "period"
    ).parquet(path)
    return read_facts(facts.sparkSession, path)


def read_facts(spark: SparkSession, path: str, *partition_columns: str) -> DataFrame:
    """Read the facts under ``path``, with any extra partition columns given as DDL strings."""
    return spark.read.schema(
        ", ".join([_STORED_FACTS_SCHEMA, *partition_columns])
    ).parquet(path)


def new_facts(facts: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Return facts not yet stored, pruning stored lines by date. ``facts`` must be deduplicated."""
    facts, stats = checkpoint_with_aggregates(
        facts,
        days=collect_set(day_of("invoice_date")),
        months=collect_set(month_of("invoice_date")),
    )
    same_month_facts = existing_facts.filter(
        col("period").isin(_UNDATED, *stats["months"])
    )
    same_day_facts = same_month_facts.filter(
        isnull("day") | col("day").isin(stats["days"])
    )
    return unseen(facts, same_day_facts, FACT_KEY)
