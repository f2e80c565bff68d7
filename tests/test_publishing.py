"""End-to-end tests for publishing segmentation runs and building their reports and dashboards."""

from datetime import date
from unittest.mock import patch

import pandas as pd
import pytest

from buyerlens.jobs import segmentation
from buyerlens.jobs.dashboard import build_dashboard, summarise_exports
from buyerlens.jobs.preprocess import clean_table
from buyerlens.jobs.publishing import publish_run
from buyerlens.plans import exports
from buyerlens.plans.sql_text import load_statement
from buyerlens.schemas import SEGMENTS
from buyerlens.sources.segment_files import (
    MissingExport,
    read_runs,
    run_folder,
    write_segments,
)
from buyerlens.sources.workspace import create_local_dataframe
from tests.shops import PERSONA_RULES, InvoiceLine, write_table
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    assert_same_rows,
    parametrize_results,
)

with_published_result = parametrize_results("publish_segmentation_runs", "awkward")


@with_published_result
def test_customers_in_each_run_match_source_sales(result):
    table = result.table()
    assert not table.duplicated(["run_date", "customer_id", "country_group"]).any()
    assert table.prediction.between(0, 7).all()
    runs = [run for _, run in table.groupby("run_date")]
    for run, source in zip(runs, ("clean_sales", "combined_sales"), strict=True):
        sales = result.sql(f"FROM ${{{source}}}").astype({"customer_id": "int64"})
        days = sales.invoice_date.dt.normalize()
        customers = sales.groupby("customer_id")
        assert set(run.run_date) == {days.max().date()}
        actual = run.groupby(
            ["customer_id", "recency", "frequency", "monetary"]
        ).n_rows.sum()
        assert_same_rows(
            actual.reset_index().itertuples(index=False),
            zip(
                customers.groups,
                (days.max() - days.groupby(sales.customer_id).max()).dt.days,
                customers.invoice_no.nunique(),
                customers.total_amount.sum(),
                customers.country.nunique(),
            ),
        )
    previous_segments = runs[0].groupby("customer_id").prediction.min()
    assert (runs[0].previous_prediction == -1).all()
    assert (
        runs[1].previous_prediction
        == runs[1].customer_id.map(previous_segments).fillna(-1)
    ).all()


@with_published_result
def test_reports_and_analyses_work_on_published_runs(spark, result, tmp_path):
    reports_dir = result.output / "reports"
    rows = spark.read.parquet(f"{reports_dir}/segment_exports.parquet").collect()
    write_table(tmp_path / "segment_exports.parquet", "segment_exports", rows)
    write_table(tmp_path / "persona_rules.parquet", "persona_rules", PERSONA_RULES)
    summary = summarise_exports(
        spark, f"{result.output}/exports", f"{tmp_path}/summary"
    )
    outputs = [
        ("dashboard_summary_job", spark.read.parquet(f"{reports_dir}/summary.parquet")),
        ("dashboard_summary_job", summary),
        ("personas", personas := spark.read.parquet(f"{reports_dir}/personas.parquet")),
        ("segment_migration", spark.read.parquet(f"{reports_dir}/migration.parquet")),
        ("segment_migration", exports.segment_migration(spark, str(reports_dir))),
    ]
    for name, df in outputs:
        assert_matches_sql(df, str(tmp_path), load_statement(name))
    assigned_personas = {
        (row.run_date, row.prediction, row.persona) for row in result.rows
    }
    assert_same_rows(
        assigned_personas,
        personas.select("run_date", "prediction", "persona").collect(),
    )


@with_published_result
def test_published_run_has_complete_dashboard(spark, result, tmp_path):
    run_date = max(row.run_date for row in result.rows)
    panels = build_dashboard(
        spark, run_folder(f"{result.output}/exports", run_date), str(tmp_path)
    )
    assert sorted(row.k for row in panels["curve"].collect()) == [3, 4, 5, 6, 7, 8]
    n_rows = sum(row.n_rows for row in result.rows if row.run_date == run_date)
    assert sum(cell.n_points for cell in panels["map"].collect()) == n_rows


def test_only_completed_run_replaces_export_for_same_date(spark, tmp_path):
    root = f"{tmp_path}/exports"
    sales_path = f"{tmp_path}/sales"
    first, second, third = (date(2024, month, 1) for month in (4, 5, 6))
    for run_date in (first, second):
        export = create_local_dataframe(
            spark, [("1", 0, 1, 1.0, "Northland", 0)], SEGMENTS
        )
        write_segments(export, f"{run_folder(root, run_date)}/edition-000001/segments")
    clean_table(
        spark,
        write_table(tmp_path / "raw.parquet", "invoice_lines", [InvoiceLine()]),
        sales_path,
    )

    def read_published_rows():
        return sorted(
            read_runs(spark, root).select("run_date", "customer_id").collect()
        )

    with patch.object(
        segmentation, "write_segments", InjectedFailure.strike
    ), pytest.raises(InjectedFailure):
        publish_run(spark, sales_path, root, second, ks=[3])
    (tmp_path / f"exports/run_date={third}/edition-000001/segments").mkdir(parents=True)
    assert read_published_rows() == [(first, "1"), (second, "1")]
    with pytest.raises(MissingExport):
        read_runs(spark, root, [third])
    publish_run(spark, sales_path, root, second, ks=[3])
    assert read_published_rows() == [(first, "1"), (second, "7")]


def test_dashboard_requires_export_but_not_chart_data(spark, tmp_path, caplog):
    run_dir = f"{tmp_path}/run"
    output = tmp_path / "panels"
    with pytest.raises(MissingExport):
        build_dashboard(spark, run_dir, str(output))
    assert not output.exists()

    rows = [(str(i), 0, 1, 1.0, "Northland", 0) for i in range(120, 0, -1)]
    write_segments(create_local_dataframe(spark, rows, SEGMENTS), f"{run_dir}/segments")
    panels = build_dashboard(spark, run_dir, str(output))
    assert "no customer map" in caplog.text and "no score curve" in caplog.text
    assert panels["map"].isEmpty() and panels["curve"].isEmpty()
    sample = pd.read_parquet(output / "sample").sort_values("sample_no")
    assert list(sample.customer_id) == [str(i) for i in range(1, 11)]
