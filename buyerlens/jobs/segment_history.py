"""Tables that track customers' segments and personas across segmentation runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from buyerlens.operators.personas import (
    customer_personas,
    persona_intervals,
    interval_changes,
)
from buyerlens.operators.ranking import top_per_group
from buyerlens.operators.segments import run_dates
from buyerlens.schemas import RFM_MEASURES
from buyerlens.sources.keyed_table import KeyedTable


class CurrentSegments:
    """The latest record for each customer by run date, regardless of the order runs arrive in."""

    _FROM_RUN = ("run_date", "prediction", "country_group", *RFM_MEASURES)

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "customer_id bigint, run_date date, prediction int, country_group string, recency int,"
            " frequency bigint, monetary double, first_run_date date",
            ["customer_id"],
        )

    def merge(self, run_export: DataFrame) -> None:
        """Upsert one run's export. Replays are no-ops, and older runs never overwrite newer ones.

        A run contains nearly every customer, so the table is rewritten in full rather than
        incrementally.
        """
        updates = top_per_group(
            run_export, ["customer_id"], ["prediction", "country_group"], 1
        ).select(
            "customer_id", *self._FROM_RUN, col("run_date").alias("first_run_date")
        )
        merged = (
            self._table.read()
            .unionByName(updates)
            .groupBy("customer_id")
            .agg(
                F.max(struct(*self._FROM_RUN)).alias("newest"),
                F.min("first_run_date").alias("first_run_date"),
            )
        )
        self._table.replace(merged.select("customer_id", "newest.*", "first_run_date"))

    def read(self) -> DataFrame:
        """Return the table with a flag for the customers present in the latest run."""
        segments = self._table.read()
        latest_run_date = segments.select(F.max("run_date")).scalar()
        return segments.withColumn("in_latest_run", col("run_date") == latest_run_date)


class PersonaHistory:
    """Validity intervals of each customer's persona, as a type 2 slowly changing dimension."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "customer_id bigint, valid_from date, valid_to date, persona string, n_runs int,"
            " last_run date",
            ["customer_id", "valid_from"],
        )

    def rebuild(self, exports: DataFrame, rules: DataFrame) -> None:
        """Rebuild the history from all runs in ``exports`` in one pass."""
        personas = customer_personas(exports, rules)
        self._table.replace(persona_intervals(personas, run_dates(exports)))

    def merge(self, exports: DataFrame, rules: DataFrame, run_date: date) -> None:
        """Extend, close and open validity intervals for the ``run_date`` run in ``exports``.

        Replaying the latest run is a no-op. An older run is rejected because it would require
        splitting closed intervals; use ``rebuild`` for out-of-order runs.
        """
        intervals = self._table.read()
        latest_run_date = intervals.agg(F.max("last_run")).first()[0] or date.min
        if run_date < latest_run_date:
            raise ValueError(
                f"the history has reached {latest_run_date}; rebuild it to add {run_date}"
            )
        if run_date > latest_run_date:
            run_export = exports.filter(col("run_date") == run_date)
            if run_export.isEmpty():
                raise ValueError(f"the exports hold no run of {run_date}")
            self._table.upsert(
                interval_changes(
                    intervals, customer_personas(run_export, rules), run_date
                )
            )

    def read(self) -> DataFrame:
        """Return all intervals. ``valid_to`` is exclusive, and null for the current interval."""
        return (
            self._table.read()
            .drop("last_run")
            .withColumn("is_current", isnull("valid_to"))
        )
