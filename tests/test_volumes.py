"""Test shuffle volume and partition sizes when cleaning, writing and merging sales."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from buyerlens.jobs import deliveries
from buyerlens.jobs.preprocess import clean_table
from buyerlens.operators import cleaning, features, quality
from buyerlens.operators.cleaning import clean_figures, clean_lines
from buyerlens.operators.copies import LINES_PER_TASK_CONF, deduplicate_with_counts
from buyerlens.operators.joins import BROADCAST_BYTES_CONF
from buyerlens.plans.catalog import ANALYSES
from buyerlens.schemas import RAW_COLUMNS
from buyerlens.sources import sales_table
from tests.shops import InvoiceLine, write_table
from tests.support import (
    NO_COALESCING,
    InjectedFailure,
    assert_same_rows,
    create_raw_lines_df,
    settings,
)

ROWS_PER_TASK = 100

# Synthetic data: 200 invoices of ten lines each, from 50 customers over three months.
LINES = [
    InvoiceLine(
        str(n), f"P{item}", invoice_date=f"{n % 3 + 1}/7/24 9:05", customer_id=n % 50
    )
    for n in range(200)
    for item in range(n, n + 10)
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    conf = {
        LINES_PER_TASK_CONF: ROWS_PER_TASK,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf | NO_COALESCING):
        yield


@pytest.fixture
def plan_as_run(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def count_shuffled_rows(plan):
    return sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)))


def count_range_shuffles(plan):
    executed_ids = re.findall(
        r"\bExchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    range_exchange_ids = re.findall(
        r"\((\d+)\) Exchange\n.*\nArguments: rangepartitioning", plan
    )
    return len(set(executed_ids) & set(range_exchange_ids))


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_sales_write_shuffles_once_and_limits_file_count(spark, tmp_path, plan_as_run):
    raw_path = write_table(
        tmp_path / "raw.parquet", "invoice_lines", LINES + LINES[:20]
    )
    with patch.object(
        sales_table, "overwrite", wraps=sales_table.overwrite
    ) as mock_overwrite:
        assert clean_table(spark, raw_path, f"{tmp_path}/sales").count() == len(LINES)
    assert (
        count_shuffled_rows(plan_as_run(mock_overwrite.call_args.args[0]))
        == len(LINES) + 20
    )
    files = list(tmp_path.glob("sales/*/*.parquet"))
    assert len(files) <= len(LINES) / ROWS_PER_TASK + 3
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_frequent_duplicates_are_aggregated_before_shuffle(spark, plan_as_run):
    raw = create_raw_lines_df(
        spark,
        LINES
        + [InvoiceLine(), InvoiceLine(description="Cup"), InvoiceLine(*[None] * 8)]
        * 1000,
    )
    deduplicated = deduplicate_with_counts(raw)
    assert count_shuffled_rows(plan_as_run(deduplicated)) < len(LINES) + 500
    assert_same_rows(
        deduplicated.collect(), raw.groupBy(*RAW_COLUMNS).count().collect()
    )


def test_distinct_products_are_aggregated_separately_from_sums(spark, plan_as_run):
    sales = clean_figures(create_raw_lines_df(spark, LINES))
    with patch.object(
        features, "with_recency", wraps=features.with_recency
    ) as mock_with_recency:
        rows = features.customer_features(sales).collect()
    assert {(row.frequency, row.product_diversity) for row in rows} == {(4, 40)}
    plan = plan_as_run(mock_with_recency.call_args.args[0])
    assert re.search(
        r"Keys \[2\]: \[customer_id#\d+, stock_code#\d+\]\nFunctions: \[\]", plan
    )


def test_feed_customer_features_use_one_range_shuffle(spark, tmp_path, plan_as_run):
    history, feed = (
        spark.read.parquet(
            write_table(tmp_path / f"{name}.parquet", "invoice_lines", lines)
        )
        for name, lines in [("history", LINES[:1500]), ("feed", LINES[1400:])]
    )
    df_class = type(history)
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as mock_checkpoint:
        rows = features.features_for_feed_customers(history, feed).collect()
    actual = [(row.frequency, row.product_diversity, row.is_new) for row in rows]
    assert actual == [(4, 40, False)] * 50
    assert (
        sum(
            count_range_shuffles(plan_as_run(call.args[0]))
            for call in mock_checkpoint.call_args_list
        )
        == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_large_merge_shuffles_only_redelivered_lines(
    spark, tmp_path, plan_as_run, broadcast_bytes
):
    path = f"{tmp_path}/sales"
    deliveries.merge_into_sales(create_raw_lines_df(spark, LINES[:50]), path)
    with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        with patch.object(deliveries, "append_sales") as mock_append:
            deliveries.merge_into_sales(create_raw_lines_df(spark, LINES), path)
        appended = mock_append.call_args.args[0]
        assert count_shuffled_rows(plan_as_run(appended)) < len(LINES) / 4
    expected = clean_lines(create_raw_lines_df(spark, LINES[50:]))
    assert_same_rows(appended.select(expected.columns).collect(), expected.collect())


def test_single_month_merge_limits_rows_per_file(spark, tmp_path):
    march_lines = [line._replace(invoice_date="3/7/24 9:05") for line in LINES]
    for batch in (march_lines[:50], march_lines, march_lines):
        deliveries.merge_into_sales(
            create_raw_lines_df(spark, batch), f"{tmp_path}/sales"
        )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("sales/*/*.parquet")
    ]
    assert sum(row_counts) == len(march_lines) and max(row_counts) < 2 * ROWS_PER_TASK


def test_customer_lines_are_colocated_for_downstream_aggregations(spark):
    sales = clean_figures(create_raw_lines_df(spark, LINES))
    n_customer_partitions = (
        sales.select("customer_id", spark_partition_id()).distinct().count()
    )
    assert n_customer_partitions <= 50 + len(LINES) / ROWS_PER_TASK


@pytest.mark.parametrize("clean", [clean_lines, clean_figures])
def test_single_large_invoice_is_cleaned_in_bounded_partitions(spark, clean):
    sales = clean(
        create_raw_lines_df(
            spark, [InvoiceLine(stock_code=str(n)) for n in range(3000)]
        )
    )
    assert sales.count() == 3000 and max_partition_rows(sales) < 2 * ROWS_PER_TASK


def test_null_customer_lines_are_rejected_in_bounded_partitions(spark):
    null_customer_lines = [InvoiceLine(str(n), customer_id=None) for n in range(3000)]
    rejected = quality.rejected_lines(create_raw_lines_df(spark, null_customer_lines))
    assert rejected.count() == 3000 and max_partition_rows(rejected) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    [
        "full_run_with_restart",
        "segmentation_job",
        "fit_save_and_score_feed",
        "scale_feed_customers",
        "clean_sales",
        "segment_top_products",
        "rfm_month_end_snapshots",
        "lookalike_customers",
        "segment_feature_contrast",
        "pca_projection",
        "projection_sample",
        "projection_grid",
        "segments_per_country_group",
        "k_sweep",
    ],
)
def test_analyses_deduplicate_in_bounded_partitions(spark, tmp_path, name):
    write_table(tmp_path / "invoice_lines.parquet", "invoice_lines", LINES + LINES[:20])
    with patch.object(
        cleaning, "conform", side_effect=InjectedFailure
    ) as mock_conform, pytest.raises(InjectedFailure):
        ANALYSES[name](spark, str(tmp_path))
    assert max_partition_rows(mock_conform.call_args.args[0]) < 2 * ROWS_PER_TASK
