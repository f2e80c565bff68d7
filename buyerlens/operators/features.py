"""Build the customer feature table that the models are fitted on."""

from __future__ import annotations

from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    dayofweek,
    desc,
    greatest,
    grouping,
    hour,
    isnotnull,
    lit,
    log1p,
    row_number,
    try_divide,
    when,
)

from buyerlens.functions.dates import day_of
from buyerlens.operators import countries
from buyerlens.operators.cleaning import clean_figures, valid_lines
from buyerlens.operators.customers import RFM_COLUMNS, sales_until, with_recency
from buyerlens.operators.joins import bloom_prefilter
from buyerlens.schemas import RAW_COLUMNS
from buyerlens.sources.workspace import checkpoint, checkpoint_with_aggregates

# Right-skewed measures, which are log-transformed for the models.
SKEWED_MEASURES = (
    "recency",
    "frequency",
    "monetary",
    "tenure",
    "product_diversity",
    "total_quantity",
)
LOG_FEATURES = tuple(f"log_{measure}" for measure in SKEWED_MEASURES)

# The numeric entries of the feature vector, in order.
NUMERIC_FEATURES = (
    *LOG_FEATURES,
    "avg_order_value",
    "avg_days_between_purchases",
    "is_returning",
    "last_purchase_day_of_week",
    "last_purchase_hour",
)

FEATURE_KEY = ("customer_id", "country")

CountryMode = Literal["each", "main"]


def customer_features(
    sales: DataFrame,
    *,
    as_of: date | None = None,
    country_mode: CountryMode = "each",
    n_leading: int = countries.N_TOP_COUNTRIES,
) -> DataFrame:
    """Build one row per customer and country, with the customer's measures across all countries.

    With ``country_mode="main"`` only the country with most of the customer's lines is kept, so no
    customer is clustered twice. The result is backed by a checkpoint and cheap to read repeatedly.
    """
    if country_mode not in get_args(CountryMode):
        raise ValueError(f"country_mode must be 'each' or 'main', not {country_mode!r}")
    subtotals = _aggregate_by_country(sales_until(sales, as_of))
    rfm = with_recency(_with_customer_totals(subtotals, country_mode), as_of)
    top_countries = countries.top_countries(countries.country_counts(rfm), n_leading)
    return with_behaviour(rfm).withColumn(
        "country_group", countries.country_group(top_countries)
    )


def with_behaviour(rfm: DataFrame) -> DataFrame:
    """Add tenure, last-purchase timing, log features and ratios to ``customer_rfm`` output."""
    tenure = greatest(datediff("last_purchase", "first_purchase"), lit(1))
    return rfm.withColumns(
        {"tenure": tenure, "monetary": col("monetary").cast("double")}
    ).select(
        *RFM_COLUMNS,
        "tenure",
        dayofweek("last_purchase").alias("last_purchase_day_of_week"),
        hour("last_purchase").alias("last_purchase_hour"),
        *[
            log1p(measure).alias(name)
            for measure, name in zip(SKEWED_MEASURES, LOG_FEATURES)
        ],
        try_divide("monetary", "frequency").alias("avg_order_value"),
        try_divide("tenure", "frequency").alias("avg_days_between_purchases"),
        (col("frequency") > 1).cast("int").alias("is_returning"),
        *[name for name in rfm.columns if name not in RFM_COLUMNS],
    )


def features_for_feed_customers(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute features from both tables of raw lines, for the customers and countries in ``feed``.

    ``is_new`` flags customers with no sale in the history. ``country_group`` is omitted because it
    must come from a saved encoding. Other customers' lines are never shuffled: they only affect
    the latest date, which is the reference date for recency.
    """
    last_day = F.max(day_of("invoice_date")).alias("last_day")
    feed_customers, feed_stats = checkpoint_with_aggregates(
        valid_lines(feed).groupBy(*FEATURE_KEY).agg(last_day), day=F.max("last_day")
    )
    [[history_end]] = valid_lines(history).agg(last_day).collect()
    reference_date = max(filter(None, [history_end, feed_stats["day"]]), default=None)

    prior_lines = bloom_prefilter(
        history.select(*RAW_COLUMNS), feed_customers, ["customer_id"]
    )
    subtotals = _aggregate_by_country(
        clean_figures(prior_lines.unionByName(feed.select(*RAW_COLUMNS)))
    )
    # Without this checkpoint, the join pushes a filter into only one of the two aggregation passes,
    # and each pass then shuffles the lines separately.
    totals = checkpoint(_with_customer_totals(subtotals, "each"))
    totals = totals.join(feed_customers.drop("last_day"), list(FEATURE_KEY))
    known = (
        valid_lines(prior_lines)
        .select("customer_id", lit(False).alias("is_new"))
        .distinct()
    )
    totals = totals.join(known, "customer_id", "left").fillna({"is_new": True})
    return with_behaviour(with_recency(totals, reference_date))


def _aggregate_by_country(sales: DataFrame) -> DataFrame:
    """Return subtotals per customer and country, plus a null-country row of distinct counts.

    The first shuffles are also keyed by country, invoice or product, which spreads the lines of a
    high-volume customer over all tasks. There are nearly as many customer-product pairs as lines,
    so they are counted in a separate pass that carries no sums.
    """

    def per_country(measure: str) -> Column:
        return when(grouping("country") == 0, col(measure))

    group_cols = ("country", "invoice_no")
    sum_cols = ("monetary", "total_quantity", "n_lines", "product_diversity")
    n_products = count_distinct("stock_code").alias("product_diversity")
    return (
        sales.fillna({"country": countries.UNKNOWN})
        .groupingSets(
            [("customer_id", name) for name in group_cols], "customer_id", *group_cols
        )
        .agg(
            F.min(per_country("invoice_date")).alias("first_purchase"),
            F.max(per_country("invoice_date")).alias("last_purchase"),
            F.sum(per_country("total_amount")).alias("monetary"),
            F.sum(per_country("quantity")).alias("total_quantity"),
            count(per_country("quantity")).alias("n_lines"),
        )
        .unionByName(
            sales.groupBy("customer_id").agg(n_products), allowMissingColumns=True
        )
        .groupBy(*FEATURE_KEY)
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            *[F.sum(name).alias(name) for name in sum_cols],
            count("invoice_no").alias("frequency"),
        )
    )


def _with_customer_totals(subtotals: DataFrame, country_mode: CountryMode) -> DataFrame:
    """Replace country subtotals with customer totals. Each window covers only a few rows."""
    window = Window.partitionBy("customer_id")
    sum_cols = ("frequency", "monetary", "product_diversity", "total_quantity")
    if country_mode == "each":
        is_selected = isnotnull("country")
    else:
        is_selected = row_number().over(window.orderBy(desc("n_lines"), "country")) == 1
    totals = subtotals.select(
        *FEATURE_KEY,
        F.min("first_purchase").over(window).alias("first_purchase"),
        F.max("last_purchase").over(window).alias("last_purchase"),
        *[F.sum(name).over(window).alias(name) for name in sum_cols],
        is_selected.alias("wanted"),
    )
    return totals.filter("wanted").drop("wanted")
