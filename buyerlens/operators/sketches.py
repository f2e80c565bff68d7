"""Approximate aggregates from mergeable sketches, for histories too large to aggregate exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from buyerlens.functions.dates import day_of
from buyerlens.operators.segments import with_segment
from buyerlens.schemas import RFM_MEASURES

PERCENTILES = (5, 25, 50, 75, 95, 99)


def approx_customer_totals(sales: DataFrame, lg_config_k: int = 11) -> DataFrame:
    """Compute exact spend and units and approximate distinct counts per customer.

    HyperLogLog sketches avoid shuffling invoices or products. Each sketch starts sparse and grows
    to ``2**lg_config_k`` buckets (about 2% error by default) only for high-cardinality customers.
    """
    return sales.groupBy("customer_id").agg(
        F.sum("total_amount").cast("double").alias("monetary"),
        F.sum("quantity").alias("total_quantity"),
        hll_sketch_estimate(_sketch("invoice_no", lg_config_k)).alias(
            "approx_frequency"
        ),
        hll_sketch_estimate(_sketch("stock_code", lg_config_k)).alias(
            "approx_product_diversity"
        ),
    )


def cluster_quantiles(
    labelled: DataFrame,
    runs: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each cluster's RFM percentiles, with rank error at most ``n_rows / accuracy``."""
    cluster_keys = [*runs, "prediction"]
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = [
        percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(name)
        for name in RFM_MEASURES
    ]
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        labelled.groupBy(*cluster_keys)
        .agg(count("*").alias("n_rows"), *estimates)
        .unpivot([*cluster_keys, "n_rows"], list(RFM_MEASURES), "feature", "estimates")
        .select("*", explode(by_percentile).alias("pct", "estimate"))
        .select(*cluster_keys, "feature", "pct", "n_rows", "estimate")
    )


def active_customers(
    sales: DataFrame, segments: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate rolling 30- and 90-day active customers for each day and segment with sales.

    One sketch is built per day and segment. These are merged into 5-day, then 30-day, then 90-day
    windows, which takes 14 merges per day instead of 120.
    """
    customer_days = sales.groupBy(
        "customer_id", day_of("invoice_date").alias("sale_day")
    ).agg(count("*").alias("n_lines"))
    daily = (
        with_segment(customer_days, segments)
        .groupBy("sale_day", "segment")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            _sketch("customer_id", lg_config_k).alias("buyers"),
        )
    )
    monthly = _merge_window_sketches(
        _merge_window_sketches(daily, days=1, times=5), days=5, times=6
    )
    monthly = monthly.withColumn("active_30", hll_sketch_estimate("buyers"))
    return (
        _merge_window_sketches(monthly, days=30, times=3)
        .filter(isnotnull("n_lines"))
        .withColumn("active_90", hll_sketch_estimate("buyers"))
        .drop("buyers")
    )


def _merge_window_sketches(sketches: DataFrame, days: int, times: int) -> DataFrame:
    """Merge trailing ``days``-day ``buyers`` sketches into windows of ``days * times`` days.

    Each window ends on ``sale_day``. All other metrics keep their value for that day.
    """
    metrics = [
        name
        for name in sketches.columns
        if name not in ("sale_day", "segment", "buyers")
    ]
    return (
        sketches.withColumn("ahead", explode(lit(list(range(0, days * times, days)))))
        .groupBy(date_add("sale_day", "ahead").alias("sale_day"), "segment")
        .agg(
            *[
                F.max(when(col("ahead") == 0, col(name))).alias(name)
                for name in metrics
            ],
            hll_union_agg("buyers").alias("buyers"),
        )
    )


def _sketch(column: str, lg_config_k: int) -> Column:
    # Hash first: HLL sketches ignore empty strings, which must count as a distinct value here.
    return hll_sketch_agg(xxhash64(column), lg_config_k)
