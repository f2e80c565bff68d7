"""Incrementally update the customer table from new batches without re-aggregating the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from buyerlens.operators.cleaning import valid_lines
from buyerlens.operators.customers import (
    RFM_COLUMNS,
    TOTALS_SCHEMA,
    purchase_facts,
    aggregate_facts,
    with_recency,
)
from buyerlens.schemas import RAW_LINES
from buyerlens.sources.fact_table import new_facts, read_facts, write_facts
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.tables import read_validated


class CustomerLedger:
    """Purchase totals per customer, stored alongside the facts they were aggregated from.

    Batch n writes its new facts to ``facts/delivery=n`` and then upserts the affected customers
    as version n. That upsert is the commit: facts from an uncommitted batch are ignored and
    overwritten, and replaying a committed batch adds no new facts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._facts = f"{path}/facts"
        schema = f"{TOTALS_SCHEMA}, first_delivery int, last_delivery int"
        self._customers = KeyedTable(
            spark, f"{path}/customers", schema, ["customer_id"]
        )

    def is_open(self) -> bool:
        """Return whether the initial load, normally the full history, has been committed."""
        return self._customers.exists()

    def book(self, lines: DataFrame) -> None:
        """Merge a batch of cleaned lines, ignoring duplicates and previously loaded lines."""
        batch_id = self._customers.last_version() + 1
        facts = purchase_facts(lines).distinct()
        if batch_id:
            existing_facts = read_facts(self._spark, self._facts, "delivery int")
            facts = new_facts(facts, existing_facts.filter(col("delivery") < batch_id))
        facts = write_facts(facts, f"{self._facts}/delivery={batch_id}")
        updates = aggregate_facts(facts).withColumns(
            {"first_delivery": lit(batch_id), "last_delivery": lit(batch_id)}
        )
        if batch_id:
            updates = _merge_customer_totals(*self._customers.lookup(updates))
        self._customers.upsert(updates, batch_id)

    def customers(self) -> DataFrame:
        """Return each customer's current measures and change type since the initial load.

        Recency is computed on read because any new purchase can change it for all customers.
        """
        change_kind = (
            when(col("first_delivery") > 0, "inserted")
            .when(col("last_delivery") > 0, "updated")
            .otherwise("unchanged")
        )
        rfm = with_recency(self._customers.read())
        return rfm.select(*RFM_COLUMNS, change_kind.alias("change_kind"))


def book_delivery(spark: SparkSession, delivery_path: str, ledger_path: str) -> None:
    """Update the customer table from a Parquet batch of raw lines. Load the history first."""
    lines = valid_lines(read_validated(spark, delivery_path, RAW_LINES))
    CustomerLedger(spark, ledger_path).book(lines)


def _merge_customer_totals(
    batch_totals: DataFrame, existing_totals: DataFrame
) -> DataFrame:
    sum_cols = ("frequency", "monetary", "product_diversity", "total_quantity")
    return (
        existing_totals.unionByName(batch_totals)
        .groupBy("customer_id")
        .agg(
            *[F.min(name).alias(name) for name in ("first_purchase", "first_delivery")],
            *[F.max(name).alias(name) for name in ("last_purchase", "last_delivery")],
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
