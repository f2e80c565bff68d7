"""Keyed tables updated incrementally from the feed. Each micro-batch upserts only the changed rows.

The final table contents are independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    hour,
    isnull,
    lit,
    timestamp_add,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from buyerlens.functions.dates import day_of
from buyerlens.functions.money import sum_where
from buyerlens.models.mixture import Mixture
from buyerlens.models.presets import score_customers
from buyerlens.operators import cleaning, customers
from buyerlens.operators.columns import money_as_double
from buyerlens.operators.joins import find_matching_rows
from buyerlens.operators.segments import with_segment
from buyerlens.sources.fact_table import new_facts, read_facts, write_facts
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.workspace import checkpoint
from buyerlens.streaming.feed import deduplicate_stream, start


class LiveTable(ABC):
    """Base class for a keyed table in ``<output>/table`` maintained by a streaming query."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.table = KeyedTable(spark, f"{output}/table", self.schema, self.keys)

    def follow(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over the feed; see ``feed.start`` for ``interval``."""
        writer = (
            self.updates(feed).writeStream.outputMode("update").foreachBatch(self.apply)
        )
        return start(self.spark, writer, self.output, interval)

    @abstractmethod
    def updates(self, feed: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Its rows are cumulative totals, so the write is idempotent."""
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return money_as_double(self.table.read())


class LiveCustomers(LiveTable):
    """Recency, frequency and monetary value (RFM) per customer, computed from the feed."""

    schema = customers.TOTALS_SCHEMA
    keys = ("customer_id",)

    def updates(self, feed: DataFrame) -> DataFrame:
        facts = customers.purchase_facts(cleaning.valid_lines(feed))
        return customers.aggregate_facts(deduplicate_stream(facts, customers.FACT_KEY))

    def read(self) -> DataFrame:
        rfm = customers.with_recency(self.table.read())
        return money_as_double(rfm.select(*customers.RFM_COLUMNS))


class DailyRevenue(LiveTable):
    """Line counts and revenue per sale date and country, with late arrivals reported separately.

    A line is late if its earliest duplicate was received more than 48 hours after the sale, and
    that duplicate may be processed last. Each line therefore emits a sale event and, if on time, an
    on-time event. The two are deduplicated separately, and the late metrics are the difference
    between their totals.
    """

    schema = (
        "sale_day date, country string, n_lines bigint, revenue decimal(28,2), n_late bigint,"
        " late_revenue decimal(28,2)"
    )
    keys = ("sale_day", "country")

    def updates(self, feed: DataFrame) -> DataFrame:
        is_on_time = col("punctual")
        events = (
            cleaning.valid_lines(feed)
            .withColumn("punctual", explode(lit([False, True])))
            .filter(
                ~is_on_time | expr("received_at <= invoice_date + INTERVAL 48 HOURS")
            )
            .withColumn("sale_day", day_of("invoice_date"))
            .select("line_id", "punctual", *self.keys, "total_amount")
        )
        on_time_revenue = sum_where(is_on_time, "total_amount")
        return (
            deduplicate_stream(events, ["line_id", "punctual"])
            .groupBy(*self.keys)
            .agg(
                count_if(is_on_time).alias("n_lines"),
                on_time_revenue.alias("revenue"),
                (count_if(~is_on_time) - count_if(is_on_time)).alias("n_late"),
                (sum_where(~is_on_time, "total_amount") - on_time_revenue).alias(
                    "late_revenue"
                ),
            )
        )


class FeedQuality(LiveTable):
    """Counts of messages, redeliveries and validation failures per arrival hour."""

    schema = (
        "hour_start timestamp_ntz, n_messages bigint, n_redelivered bigint, n_missing bigint,"
        " n_not_positive bigint, n_unreadable bigint, n_valid bigint, valid_share double"
    )
    keys = ("hour_start",)

    def updates(self, feed: DataFrame) -> DataFrame:
        status_rules = {
            "missing": ~cleaning.is_complete(),
            "not_positive": ~cleaning.is_purchase(),
            "unreadable": ~cleaning.is_readable(),
            "valid": lit(True),
        }
        status = coalesce(
            *[when(condition, name) for name, condition in status_rules.items()]
        )
        # Avoid date_trunc, which would convert through the session time zone.
        midnight = day_of("received_at").cast("timestamp_ntz")
        hour_start = timestamp_add("HOUR", hour("received_at"), midnight)
        deliveries = feed.withColumn("hour_start", hour_start)
        classified = cleaning.with_parsed_values(deliveries).select(
            "message_id", "hour_start", status.alias("verdict")
        )
        # The union has one row with a verdict per message and one null-verdict row per delivery.
        n_messages = count("verdict")
        return (
            deduplicate_stream(classified, ["message_id"])
            .unionByName(deliveries.select("hour_start"), allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                n_messages.alias("n_messages"),
                (count_if(isnull("verdict")) - n_messages).alias("n_redelivered"),
                *[
                    count_if(col("verdict") == name).alias(f"n_{name}")
                    for name in status_rules
                ],
            )
            .withColumn("valid_share", try_divide("n_valid", "n_messages"))
        )


class SegmentRevenue(LiveTable):
    """Line counts, units and revenue per segment over sliding windows with a one-day slide."""

    schema = "window_start date, segment int, n_lines bigint, units bigint, revenue decimal(28,2)"
    keys = ("window_start", "segment")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        segments: DataFrame,
        window_days: int = 7,
    ):
        super().__init__(spark, output)
        self.segments = checkpoint(segments)
        self.window_days = window_days

    def updates(self, feed: DataFrame) -> DataFrame:
        columns = ("line_id", "customer_id", "invoice_date", "quantity", "total_amount")
        return deduplicate_stream(
            cleaning.valid_lines(feed).select(*columns), ["line_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's new lines to the stored window totals, once per ``batch_id``.

        Lines are pre-aggregated by customer and day before the segment join, and by segment and
        day before being exploded into windows.
        """
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_lines", "units", "revenue")
        ]
        daily_totals = batch_df.groupBy(
            "customer_id", day_of("invoice_date").alias("day")
        ).agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
        )
        deltas = (
            with_segment(
                *find_matching_rows(self.segments, daily_totals, ["customer_id"])
            )
            .groupBy("day", "segment")
            .agg(*sum_exprs)
            .withColumn("days_back", explode(lit(list(range(self.window_days)))))
            .groupBy(date_sub("day", "days_back").alias("window_start"), "segment")
            .agg(*sum_exprs)
        )
        deltas, existing = self.table.lookup(deltas)
        self.table.upsert(
            existing.unionByName(deltas).groupBy(*self.keys).agg(*sum_exprs), batch_id
        )


class LiveSegments(LiveTable):
    """Segments of customers with new purchases since the history, scored at purchase time.

    Streaming state holds only facts from the feed. Historical facts are stored in a table, and each
    micro-batch reads historical lines only for the dates it contains. Only customers with new lines
    are rescored.
    """

    schema = (
        "customer_id string, frequency bigint, monetary decimal(28,2), prediction int,"
        " confidence double, previous_prediction int, units_gained bigint"
    )
    keys = ("customer_id",)

    def __init__(
        self, spark: SparkSession, output: str, history: DataFrame, mixture: Mixture
    ):
        super().__init__(spark, output)
        self.history = customers.purchase_facts(history, products=False)
        self.history_path = f"{output}/history"
        self.mixture = mixture

    def follow(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Store and score the cleaned ``history`` on the first run, then start the stream."""
        if not self.table.exists():
            self._open()
        return super().follow(feed, interval)

    def updates(self, feed: DataFrame) -> DataFrame:
        facts = customers.purchase_facts(cleaning.valid_lines(feed), products=False)
        return deduplicate_stream(facts, customers.FACT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add new facts to customer totals and rescore those customers, once per ``batch_id``."""
        unseen_facts = new_facts(batch_df, read_facts(self.spark, self.history_path))
        deltas = customers.aggregate_facts(unseen_facts).select(
            *self.keys,
            "frequency",
            "monetary",
            col("total_quantity").alias("units_gained"),
        )
        deltas, existing = self.table.lookup(deltas)
        totals = (
            existing.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("frequency", "monetary", "units_gained")
                ],
                F.max("previous_prediction").alias("previous_prediction"),
                lit(0).alias("recency"),
            )
        )
        self.table.upsert(score_customers(totals, self.mixture), version=batch_id + 1)

    def read(self) -> DataFrame:
        return super().read().filter(col("units_gained") > 0).drop("units_gained")

    def _open(self) -> None:
        facts = write_facts(self.history.distinct(), self.history_path)
        rfm = customers.with_recency(customers.aggregate_facts(facts))
        initial_columns = {
            "previous_prediction": col("prediction"),
            "units_gained": lit(0),
        }
        self.table.replace(
            score_customers(rfm, self.mixture).withColumns(initial_columns)
        )
