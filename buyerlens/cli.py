"""Run a cleaning, segmentation or streaming job, or a named analysis, on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from buyerlens.functions.dates import SUPPORTED_FORMATS
from buyerlens.jobs import (
    dashboard,
    deliveries,
    full_run,
    ledger,
    preprocess,
    publishing,
    scoring,
    segmentation,
)
from buyerlens.operators.features import CountryMode
from buyerlens.plans.catalog import ANALYSES, writes_output
from buyerlens.schemas import SchemaMismatch
from buyerlens.session import build_session
from buyerlens.sources.files import write_parquet
from buyerlens.sources.segment_files import MissingExport
from buyerlens.streaming import services

log = logging.getLogger("buyerlens")


def analyse(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named analysis on a directory of input tables and show its first rows.

    If ``output`` is set, the full result is written to ``<output>/result``, and any additional
    files from the analysis to ``<output>/files``.
    """
    kwargs = {"output": f"{output}/files"} if output and writes_output(name) else {}
    result = ANALYSES[name](spark, data_dir, **kwargs)
    (write_parquet(result, f"{output}/result") if output else result).show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameters."""
    parser = argparse.ArgumentParser("buyerlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", "'"),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    _add_segmentation_commands(add_command)
    _add_update_commands(add_command)
    analyse_cmd = add_command("analyse", analyse)
    analyse_cmd.add_argument("name", choices=ANALYSES, metavar="name")
    analyse_cmd.add_argument("data_dir")
    analyse_cmd.add_argument("--output")
    analyse_cmd.epilog = "\n".join(
        f"{name}: {_docstring_summary(plan)}" for name, plan in ANALYSES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    A missing export or schema mismatch is logged as a one-line error.
    """
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = options.pop("job")
    try:
        job(build_session(), **options)
    except (MissingExport, SchemaMismatch) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _add_segmentation_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    preprocess_cmd = add_command(
        "preprocess", preprocess.preprocess_csv, "csv_path", "output"
    )
    clean_cmd = add_command("clean", preprocess.clean_table, "raw_path", "sales_path")
    for cmd in (preprocess_cmd, clean_cmd):
        cmd.add_argument("--date-formats", choices=SUPPORTED_FORMATS, nargs="+")
    preprocess_cmd.add_argument(
        "--by-header", action="store_true", help="find columns by their names"
    )

    segment_cmd = add_command(
        "segment", segmentation.segment_sales, "sales_path", "output"
    )
    publish_cmd = add_command(
        "publish", publishing.publish_run, "sales_path", "exports_root"
    )
    publish_cmd.add_argument("--run-date", type=date.fromisoformat)
    for fit_cmd in (segment_cmd, publish_cmd):
        fit_cmd.add_argument(
            "--ks", type=int, nargs="+", help="the numbers of segments to try"
        )
        fit_cmd.add_argument("--seed", type=int)
        fit_cmd.add_argument("--country-mode", choices=get_args(CountryMode))

    dashboard_cmd = add_command(
        "dashboard", dashboard.build_dashboard, "segmentation", "output"
    )
    dashboard_cmd.add_argument("--rules-path")
    summarise_cmd = add_command(
        "summarise", dashboard.summarise_exports, "exports_root", "output"
    )
    compare_cmd = add_command(
        "compare", publishing.report_runs, "exports_root", "rules_path", "output"
    )
    for report_cmd in (summarise_cmd, compare_cmd):
        report_cmd.add_argument("--run-dates", type=date.fromisoformat, nargs="+")

    run_all_cmd = add_command("run-all", full_run.run_all, "raw_path", "output")
    run_all_cmd.add_argument("--stop-after", choices=full_run.STAGES)


def _add_update_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    train_cmd = add_command("train", scoring.train, "history_path", "model_path")
    train_cmd.add_argument("--k", type=int, help="the number of segments")
    add_command(
        "score", scoring.score_feed, "history_path", "feed_path", "model_path", "output"
    )

    add_command("merge", deliveries.merge_delivery, "delivery_path", "sales_path")
    add_command("book", ledger.book_delivery, "delivery_path", "ledger_path")

    follow_cmd = add_command("follow", services.follow)
    follow_cmd.add_argument("stream", choices=services.STREAMS)
    follow_cmd.add_argument("folder")
    follow_cmd.add_argument("output")
    follow_cmd.add_argument("--data-dir")
    follow_cmd.add_argument("--interval", help='such as "1 minute"')


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "'")
