"""Test that batch jobs are idempotent, recover from failures and handle out-of-order input."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.sql.functions import col

from buyerlens.jobs import full_run
from buyerlens.jobs.deliveries import (
    merge_batches,
    merge_into_sales,
    split_monthly_batches,
)
from buyerlens.jobs.ledger import CustomerLedger
from buyerlens.jobs.preprocess import clean_table, preprocess_csv
from buyerlens.jobs.segment_history import CurrentSegments, PersonaHistory
from buyerlens.operators.cleaning import valid_lines
from buyerlens.operators.csv_records import HEADER
from buyerlens.operators.segments import run_dates
from buyerlens.plans import inputs
from buyerlens.plans.sql_text import load_statement
from buyerlens.schemas import SALES_COLUMNS
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.sales_table import read_sales
from tests.shops import InvoiceLine, write_table
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    assert_same_rows,
    parametrize_results,
    create_raw_lines_df,
)


def test_cleaning_job_writes_reports_and_is_idempotent(spark, tmp_path):
    # Synthetic files with a duplicate record, a record with no customer ID and two corrupt lines.
    record = "1,A,Mug,2,3/7/24 9:05,2.5,7,X"
    files = {
        "a.csv": [HEADER, record, "", "1,A,Mug,2,3/7/24 9:05,2.5,,X", "1,A,cut"],
        "b.csv": [
            HEADER.lower(),
            record.replace("Mug", '"Mug"'),
            record.replace(",2,", ",2 pcs,"),
        ],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "csv" / name).write_text("\n".join(lines))
    for _ in range(2):
        sales = preprocess_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    assert [row.total_amount for row in sales.collect()] == [5]

    def read_output(folder, *columns):
        return dict(
            pd.read_parquet(tmp_path / "out" / folder)[list(columns)].to_numpy()
        )

    assert read_output("quarantine", "reason", "line_no") == {
        "malformed": 5,
        "mistyped": 3,
    }
    assert read_output("report/columns", "column_name", "n_missing")["customer_id"] == 1
    assert read_output("report/preview", "stock_code", "description") == {"A": "mug"}
    assert read_output("report/row_counts", "stage", "n_rows") == {
        "header": 2,
        "blank": 1,
        "malformed": 1,
        "mistyped": 1,
        "before_cleaning": 3,
        "after_cleaning": 1,
    }


def test_incremental_merge_matches_full_load(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    path = str(tmp_path)
    n_before = clean_table(spark, f"{data_dir}/invoice_lines.parquet", path).count()
    report = merge_batches(
        spark, split_monthly_batches(inputs.feed(spark, data_dir)), path
    ).collect()
    sales = read_sales(spark, path).select(*SALES_COLUMNS)
    assert_matches_sql(sales, data_dir, load_statement("combined_sales"))
    assert sum(month.n_added for month in report) == sales.count() - n_before


def test_merge_inserts_only_new_rows_and_preserves_other_partitions(spark, tmp_path):
    march, path = InvoiceLine(), f"{tmp_path}/sales"
    april = [InvoiceLine(str(i), invoice_date="4/1/24 9:00") for i in range(3)]
    clean_table(
        spark, write_table(tmp_path / "raw.parquet", "invoice_lines", [march]), path
    )
    march_files = set(tmp_path.glob("sales/month_year=2024-03/*"))
    for batch in (april[:1], [march, *april], [march, *april]):
        merge_into_sales(create_raw_lines_df(spark, batch), path)
    assert read_sales(spark, path).count() == 4
    assert set(tmp_path.glob("sales/month_year=2024-03/*")) == march_files


def test_ledger_handles_failed_and_replayed_batches(spark, tmp_path):
    def collect_metrics():
        columns = ("customer_id", "recency", "frequency", "monetary", "change_kind")
        return ledger.customers().select(*columns).collect()

    ledger = CustomerLedger(spark, str(tmp_path))
    ledger.book(valid_lines(create_raw_lines_df(spark, [InvoiceLine()])))
    new_customer_line = InvoiceLine(customer_id=8, invoice_date="3/9/24 0:00")
    batch = valid_lines(
        create_raw_lines_df(
            spark,
            [
                InvoiceLine(),
                InvoiceLine(stock_code="B"),
                new_customer_line,
                new_customer_line,
            ],
        )
    )
    with patch.object(KeyedTable, "upsert", InjectedFailure.strike), pytest.raises(
        InjectedFailure
    ):
        ledger.book(batch)
    assert_same_rows(collect_metrics(), [("7", 0, 1, Decimal("2.50"), "unchanged")])

    ledger.book(batch)
    ledger.book(batch)
    assert_same_rows(
        collect_metrics(),
        [
            ("7", 2, 1, Decimal("5.00"), "updated"),
            ("8", 0, 1, Decimal("2.50"), "inserted"),
        ],
    )


def test_segment_upsert_handles_out_of_order_and_duplicate_runs(
    spark, data_dirs, tmp_path
):
    exports = inputs.exports(spark, data_dirs["awkward"])
    current = CurrentSegments(spark, str(tmp_path))
    runs = run_dates(exports)
    for index in (3, 5, 0, 4, 3, 2, 1):
        current.merge(exports.where(col("run_date") == runs[index]))
    assert_matches_sql(
        current.read(), data_dirs["awkward"], load_statement("upsert_current_segments")
    )


@parametrize_results("persona_history", "awkward")
def test_persona_history_ignores_replay_and_rejects_older_or_missing_runs(
    spark, result
):
    history = PersonaHistory(spark, str(result.output))
    exports = inputs.exports(spark, result.data_dir)
    rules = inputs.persona_rules(spark, result.data_dir)
    history.merge(exports, rules, date(2023, 11, 1))
    with pytest.raises(ValueError, match="rebuild"):
        history.merge(exports, rules, date(2023, 9, 1))
    with pytest.raises(ValueError, match="no run"):
        history.merge(exports, rules, date(2024, 1, 1))
    assert_same_rows(history.read().collect(), result.rows)


@parametrize_results("full_run_with_restart", "small", "awkward")
def test_all_stages_of_resumed_run_reconcile(result):
    sales = result.sql("FROM ${clean_sales}").total_amount
    features = result.sql("FROM ${customer_features}").monetary
    assert_same_rows(
        result.rows,
        [
            ("clean", len(sales), sales.sum(), 1),
            ("features", len(features), features.sum(), 1),
            ("segments", len(features), features.sum(), 2),
            ("summary", len(features), features.sum(), 2),
        ],
    )


def test_incomplete_stage_is_rerun_and_invalidates_downstream_stages(spark, tmp_path):
    raw_path = write_table(tmp_path / "raw.parquet", "invoice_lines", [InvoiceLine()])
    output = f"{tmp_path}/out"
    full_run.run_all(spark, raw_path, output, stop_after="features")
    assert full_run.get_completed_stages(spark, output) == {"clean": 1, "features": 1}

    (tmp_path / "out/sales/_SUCCESS").unlink()
    assert full_run.get_completed_stages(spark, output) == {}
    full_run.run_all(spark, raw_path, output, stop_after="clean")
    assert full_run.get_completed_stages(spark, output) == {"clean": 2}
    with pytest.raises(ValueError, match="finished only"):
        full_run.reconcile(spark, output)
    with pytest.raises(ValueError, match="another output"):
        full_run.run_all(spark, f"{tmp_path}/other.parquet", output)
