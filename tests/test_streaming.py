"""Test that streaming output matches a full batch run despite restarts and replayed batches."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from buyerlens.jobs.deliveries import merge_into_sales
from buyerlens.jobs.preprocess import clean_table
from buyerlens.operators.csv_records import HEADER
from buyerlens.plans.sql_text import load_statement
from buyerlens.schemas import SALES_COLUMNS
from buyerlens.sources.sales_table import read_sales
from buyerlens.streaming import ingest, services
from buyerlens.streaming.feed import read_feed
from tests import shops
from tests.shops import InvoiceLine, write_table
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    assert_same_rows,
    create_raw_lines_df,
)

PUNCTUAL = datetime(2024, 3, 9, 9, 5)
LATE = datetime(2024, 3, 10, 2, 30)
OLD_LINE = InvoiceLine("0", invoice_date="3/1/24 9:00")
NEW_CUSTOMER_LINE = InvoiceLine(
    "2", customer_id=8, invoice_date="3/8/24 9:00", quantity=4
)

# The first line arrives late and is redelivered; only the last batch has an on-time duplicate.
MICRO_BATCHES = [
    [
        (1, LATE, *InvoiceLine()),
        (1, LATE, *InvoiceLine()),
        (2, LATE, *OLD_LINE),
        (3, LATE, *InvoiceLine(country=None)),
    ],
    [
        (1, LATE, *InvoiceLine()),
        (4, LATE, *InvoiceLine(stock_code="B")),
        (5, LATE, *InvoiceLine(quantity=-1)),
    ],
    [
        (6, PUNCTUAL, *InvoiceLine()),
        (7, PUNCTUAL, *NEW_CUSTOMER_LINE),
        (8, LATE, *InvoiceLine(invoice_date="soon")),
    ],
]


def follow_with_an_outage(spark, name, folder, shop):
    """Restart the stream for each batch, failing the second after its write to force a replay."""

    def run_stream(fail=False):
        live_table = services.open_live_table(spark, name, f"{folder}/out", shop)
        live_table.table = replace(live_table.table, snapshot_every=2)
        if fail:
            original_apply = live_table.apply
            live_table.apply = lambda batch, batch_id: InjectedFailure.strike(
                original_apply(batch, batch_id)
            )
        live_table.follow(read_feed(spark, f"{folder}/inbox")).awaitTermination()
        return live_table

    def write_batch(batch_id):
        write_table(
            folder / f"inbox/{batch_id}.parquet",
            "invoice_feed",
            MICRO_BATCHES[batch_id],
        )

    write_batch(0)
    assert not run_stream().table.read().isEmpty()
    write_batch(1)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_stream(fail=True)
    write_batch(2)
    return run_stream().read().collect()


@pytest.fixture(scope="module")
def drained(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    export_row = (7, 1, 1, 1.0, "Northland", 2, date(2023, 1, 1))
    data_dir = shops.write_dataset(
        folder / "shop", {"invoice_lines": [OLD_LINE], "segment_exports": [export_row]}
    )
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                follow_with_an_outage, spark, name, folder / name, data_dir
            )
            for name in services.LIVE_TABLES
        }
    return lambda name: futures[name].result()


def test_invoice_split_across_batches_is_counted_once(drained):
    assert_same_rows(
        drained("customers"),
        [
            ("7", datetime(2024, 3, 1, 9), datetime(2024, 3, 7, 9, 5), 1, 2, 7.5, 2, 3),
            ("8", datetime(2024, 3, 8, 9), datetime(2024, 3, 8, 9), 0, 1, 10.0, 1, 4),
        ],
    )


def test_on_time_duplicate_in_last_batch_reclassifies_late_line(drained):
    assert_same_rows(
        drained("daily-revenue"),
        [
            (date(2024, 3, 1), "Northland", 0, 0.0, 1, 2.5),
            (date(2024, 3, 7), "Northland", 1, 2.5, 1, 2.5),
            (date(2024, 3, 8), "Northland", 1, 10.0, 0, 0.0),
        ],
    )


def test_quality_metrics_classify_each_message_once(drained):
    assert_same_rows(
        drained("quality"),
        [
            (datetime(2024, 3, 9, 9), 2, 0, 0, 0, 0, 2, 1.0),
            (datetime(2024, 3, 10, 2), 6, 2, 1, 1, 1, 3, 0.5),
        ],
    )


def test_each_line_falls_in_seven_sliding_windows(drained):
    windows = {
        (row.window_start, row.segment): row[2:] for row in drained("segment-revenue")
    }
    assert len(windows) == 13 + 7
    assert windows[date(2024, 2, 24), 2] == (1, 1, 2.5)
    assert windows[date(2024, 3, 1), 2] == (3, 3, 7.5)
    assert windows[date(2024, 3, 7), 2] == (2, 2, 5.0)
    assert windows[date(2024, 3, 2), -1] == (1, 4, 10.0)


def test_customers_are_rescored_on_combined_history_and_feed(drained):
    existing, new = sorted(drained("segments"))
    assert (existing.frequency, existing.monetary) == (
        2,
        7.5,
    ) and existing.previous_prediction is not None
    assert (new.frequency, new.monetary, new.previous_prediction) == (1, 10.0, None)


def test_duplicate_of_historical_line_does_not_trigger_rescoring(spark, tmp_path):
    data_dir = shops.write_dataset(tmp_path / "shop", {"invoice_lines": [OLD_LINE]})
    write_table(tmp_path / "inbox/0.parquet", "invoice_feed", [(1, LATE, *OLD_LINE)])
    services.follow(spark, "segments", f"{tmp_path}/inbox", f"{tmp_path}/out", data_dir)
    assert (
        services.open_live_table(spark, "segments", f"{tmp_path}/out", data_dir)
        .read()
        .isEmpty()
    )
    assert spark.read.parquet(f"{tmp_path}/out/table/0000000001-changes").isEmpty()


def test_streamed_sales_match_cleaned_feed(spark, data_dirs, tmp_path):
    messages = shops.build_edge_case_dataset()["invoice_feed"]
    for batch_id in range(2):
        write_table(
            tmp_path / f"inbox/{batch_id}.parquet",
            "invoice_feed",
            messages[batch_id::2],
        )
        services.follow(spark, "sales", f"{tmp_path}/inbox", f"{tmp_path}/out")
    sales = read_sales(spark, f"{tmp_path}/out/sales").select(*SALES_COLUMNS)
    assert_matches_sql(sales, data_dirs["awkward"], load_statement("feed_sales"))


def test_batch_cleaning_streaming_and_merges_share_one_sales_table(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    sales_path = f"{tmp_path}/out/sales"
    messages = shops.build_edge_case_dataset()["invoice_feed"]

    def ingest_batch(batch_id):
        write_table(
            tmp_path / f"inbox/{batch_id}.parquet",
            "invoice_feed",
            messages[batch_id::3],
        )
        services.follow(spark, "sales", f"{tmp_path}/inbox", f"{tmp_path}/out")

    def merge_and_fail(*args):
        InjectedFailure.strike(merge_into_sales(*args))

    n_cleaned = clean_table(
        spark, f"{data_dir}/invoice_lines.parquet", sales_path
    ).count()
    expect_failure = pytest.raises(StreamingQueryException, match="made-up outage")
    with patch.object(ingest, "merge_into_sales", merge_and_fail), expect_failure:
        ingest_batch(0)
    assert read_sales(spark, sales_path).count() > n_cleaned
    for _ in range(2):
        merge_into_sales(
            create_raw_lines_df(spark, [message[2:] for message in messages[1::3]]),
            sales_path,
        )
    ingest_batch(2)
    sales = read_sales(spark, sales_path).select(*SALES_COLUMNS)
    assert_matches_sql(sales, data_dir, load_statement("combined_sales"))


def test_each_csv_file_is_loaded_once(spark, tmp_path):
    # Each file contains two copies of a synthetic record and one malformed line.
    lines = [HEADER, *["1,A,Mug,2,3/7/24 9:05,2.5,7,X"] * 2, "cut,short"]
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    assert ingest.read_landing(spark, output_dir).isEmpty()
    for name in ("a.csv", "b.csv"):
        (input_dir / name).write_text("\n".join(lines))
        services.follow(spark, "csv", str(input_dir), output_dir)
    totals = ingest.file_totals(ingest.read_landing(spark, output_dir)).collect()
    assert_same_rows(
        [(row.source_file[-5:], *row[1:]) for row in totals],
        [("a.csv", 2, 1, 4), ("b.csv", 2, 1, 4)],
    )
    assert [
        row.line_no for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    ] == [4, 4]


@pytest.mark.parametrize("name", ["segments", "weather"])
def test_invalid_stream_configuration_raises(spark, tmp_path, name):
    with pytest.raises(ValueError, match=name):
        services.open_live_table(spark, name, str(tmp_path))
