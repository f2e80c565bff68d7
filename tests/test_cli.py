"""Test the CLI commands, from invoice ingestion to dashboard tables."""

import inspect

import pandas as pd
import pytest

from buyerlens.cli import build_parser, main
from buyerlens.jobs.ledger import CustomerLedger
from buyerlens.sources.sales_table import read_sales
from tests.shops import InvoiceLine, write_table

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_csv_to_dashboard_end_to_end(data_dirs, tmp_path):
    csv_dir, clean_dir, segments_dir, dashboard_dir = (
        tmp_path / name for name in ("csv", "clean", "fit", "shown")
    )
    csv_dir.mkdir()
    lines = pd.read_parquet(f"{data_dirs['small']}/csv_lines.parquet").sort_values(
        "line_no"
    )
    for file_id, file_lines in lines.groupby("file_id").raw_text:
        (csv_dir / f"{file_id}.csv").write_text("\n".join(file_lines), encoding="utf-8")

    rules_path = f"{data_dirs['small']}/persona_rules.parquet"
    assert run_cli("preprocess", csv_dir, clean_dir) == 0
    assert (
        run_cli(
            "segment",
            clean_dir / "sales",
            segments_dir,
            "--ks",
            3,
            4,
            "--country-mode",
            "main",
        )
        == 0
    )
    assert (
        run_cli("dashboard", segments_dir, dashboard_dir, "--rules-path", rules_path)
        == 0
    )

    panels = {
        panel_dir.name: pd.read_parquet(panel_dir)
        for panel_dir in dashboard_dir.iterdir()
    }
    n_customers = pd.read_parquet(clean_dir / "sales").customer_id.nunique()
    assert panels["summary"].number_of_customers.sum() == n_customers
    assert panels["summary"].share.sum() == pytest.approx(1)
    assert panels["map"].n_points.sum() == len(panels["scatter"]) == n_customers
    assert sorted(panels.pop("curve").k) == [3, 4]
    clusters = set(panels["summary"].prediction)
    assert (
        all(set(panel.prediction) == clusters for panel in panels.values())
        and len(panels) == 6
    )


def test_incremental_loads_update_sales_and_ledger(spark, data_dirs, tmp_path):
    history_path, feed_path = (
        f"{data_dirs['single']}/invoice_{name}.parquet" for name in ("lines", "feed")
    )
    sales_path = f"{tmp_path}/sales"
    ledger_path = f"{tmp_path}/ledger"
    assert (
        run_cli("clean", history_path, sales_path)
        == run_cli("merge", feed_path, sales_path)
        == 0
    )
    assert (
        run_cli("book", history_path, ledger_path)
        == run_cli("book", feed_path, ledger_path)
        == 0
    )
    assert read_sales(spark, sales_path).count() == 2
    assert CustomerLedger(spark, ledger_path).customers().count() == 2


def test_clean_uses_date_formats_option(spark, tmp_path):
    lines = [InvoiceLine(), InvoiceLine(invoice_date="12/1/2010 8:26")]
    raw_path = write_table(tmp_path / "raw.parquet", "invoice_lines", lines)
    sales_path = f"{tmp_path}/sales"
    assert (
        run_cli("clean", raw_path, sales_path, "--date-formats", "M/d/yyyy H:mm") == 0
    )
    assert [row.month_year for row in read_sales(spark, sales_path).collect()] == [
        "2010-12"
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        "run-all raw out --stop-after features",
        "preprocess csv out --by-header",
        "publish sales exports --run-date 2024-01-31 --ks 3 4",
        "compare exports rules out --run-dates 2024-01-31",
        "train history model --k 4",
        "score history feed model out",
        "follow segments inbox out --data-dir data --interval 1minute",
    ],
)
def test_parsed_arguments_match_job_signature(spark, arguments):
    options = vars(build_parser().parse_args(arguments.split()))
    inspect.signature(options.pop("job")).bind(spark, **options)


def test_analyse_writes_and_prints_result(data_dirs, tmp_path, capsys):
    assert (
        run_cli(
            "analyse", "cluster_member_lists", data_dirs["single"], "--output", tmp_path
        )
        == 0
    )
    assert "Northland" in capsys.readouterr().out
    assert list(pd.read_parquet(tmp_path / "result").spend_rank) == [1]
    assert (tmp_path / "files/prediction=0").is_dir()


def test_missing_export_fails_without_writing_output(tmp_path, caplog):
    assert (
        run_cli(
            "summarise", tmp_path, tmp_path / "summary", "--run-dates", "2023-01-01"
        )
        == 1
    )
    assert "run the segmentation job first" in caplog.text
    assert not (tmp_path / "summary").exists()
