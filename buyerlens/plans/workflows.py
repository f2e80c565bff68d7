"""End-to-end batch workflows over a directory of input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from buyerlens.jobs import (
    dashboard,
    full_run,
    preprocess,
    publishing,
    scoring,
    segmentation,
)
from buyerlens.jobs.deliveries import merge_into_sales, split_monthly_batches
from buyerlens.jobs.ledger import CustomerLedger
from buyerlens.jobs.segment_history import CurrentSegments, PersonaHistory
from buyerlens.operators.cleaning import valid_lines
from buyerlens.operators.columns import money_as_double
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.runs import with_previous_cluster
from buyerlens.operators.segments import run_dates
from buyerlens.plans import inputs
from buyerlens.sources.files import overwrite
from buyerlens.sources.segment_files import run_folder, write_runs, write_segments
from buyerlens.sources.tables import read_table, table_path
from buyerlens.sources.workspace import scratch_folder

_RUNS_PER_BATCH = 6


def segmentation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned sales, run segmentation and return the exported segments."""
    output = output or scratch_folder(spark, "segmentation")
    preprocess.clean_table(
        spark, table_path(data_dir, "invoice_lines"), f"{output}/sales"
    )
    return segmentation.segment_sales(spark, f"{output}/sales", output)


def dashboard_summary_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each run to CSV and summarise its clusters from the exported files."""
    output = output or scratch_folder(spark, "dashboard")
    exports = inputs.exports(spark, data_dir)
    write_runs(exports, f"{output}/exports")
    return dashboard.summarise_exports(
        spark, f"{output}/exports", f"{output}/summary", run_dates(exports)
    )


def dashboard_panels_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's files, build its dashboard panels from them and return an overview."""
    output = output or scratch_folder(spark, "panels")
    exports = inputs.exports(spark, data_dir)
    rules_path = table_path(data_dir, "persona_rules")
    chart_tables = {
        "projection": read_table(spark, data_dir, "run_map_points"),
        "scores": read_table(spark, data_dir, "run_scores"),
    }

    def build_panels(run_date: date) -> dict[str, DataFrame]:
        run_dir, panels_dir = (
            run_folder(f"{output}/{subdir}", run_date) for subdir in ("runs", "panels")
        )
        run_filter = col("run_date") == run_date
        for name, table in chart_tables.items():
            if not (run_df := table.filter(run_filter).drop("run_date")).isEmpty():
                overwrite(run_df).parquet(f"{run_dir}/{name}")
        write_segments(exports.filter(run_filter), f"{run_dir}/segments")
        return dashboard.build_dashboard(spark, run_dir, panels_dir, rules_path)

    runs = run_dates(exports)
    with ThreadPoolExecutor(_RUNS_PER_BATCH) as pool:
        return dashboard.build_overview(
            spark, dict(zip(runs, pool.map(build_panels, runs)))
        )


def publish_segmentation_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish runs before and after merging the feed, and track customers' clusters across both."""
    output = output or scratch_folder(spark, "publishing")
    sales_path = f"{output}/sales"
    exports_root = f"{output}/exports"
    preprocess.clean_table(spark, table_path(data_dir, "invoice_lines"), sales_path)
    first_run = publishing.publish_run(spark, sales_path, exports_root)
    merge_into_sales(inputs.feed(spark, data_dir), sales_path)
    second_run = publishing.publish_run(spark, sales_path, exports_root)

    rules_path = table_path(data_dir, "persona_rules")
    runs = list(filter(None, [first_run, second_run]))
    reports = publishing.report_runs(
        spark, exports_root, rules_path, f"{output}/reports", runs
    )
    exports = reports["segment_exports"]
    join_keys = ["run_date", "prediction"]
    deduplicated = exports.groupBy(exports.columns).agg(count("*").alias("n_rows"))
    personas = reports["personas"].select(*join_keys, "persona")
    return lookup_join(with_previous_cluster(deduplicated), personas, join_keys).select(
        *(
            "run_date",
            "customer_id",
            "country_group",
            "n_rows",
            "recency",
            "frequency",
            "monetary",
        ),
        *("prediction", "persona", "previous_prediction"),
    )


def full_run_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline through the features stage, resume it and reconcile the stage outputs."""
    output = output or scratch_folder(spark, "full-run")
    raw_path = table_path(data_dir, "invoice_lines")
    full_run.run_all(spark, raw_path, output, stop_after="features")
    full_run.run_all(spark, raw_path, output)
    return full_run.reconcile(spark, output)


def fit_save_and_score_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model on historical data, then reload it and score feed customers."""
    output = output or scratch_folder(spark, "scoring")
    history_path = table_path(data_dir, "invoice_lines")
    feed_path = table_path(data_dir, "invoice_feed")
    scoring.train(spark, history_path, f"{output}/model", inputs.N_SEGMENTS)
    return scoring.score_feed(
        spark, history_path, feed_path, f"{output}/model", f"{output}/scored"
    )


def upsert_customer_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the customer table from history if needed, then upsert monthly feed batches."""
    ledger = CustomerLedger(spark, output or scratch_folder(spark, "customers"))
    if not ledger.is_open():
        ledger.book(valid_lines(inputs.raw_lines(spark, data_dir)))
    for batch in split_monthly_batches(inputs.feed(spark, data_dir)):
        ledger.book(valid_lines(batch))
    return money_as_double(ledger.customers())


def upsert_current_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the runs sequentially into a table of each customer's current segment."""
    segments_table = CurrentSegments(
        spark, output or scratch_folder(spark, "current-segments")
    )
    exports = inputs.exports(spark, data_dir)
    for run_date in run_dates(exports):
        segments_table.merge(exports.filter(col("run_date") == run_date))
    return segments_table.read()


def persona_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the persona history from earlier runs, then merge the latest run into it."""
    history = PersonaHistory(spark, output or scratch_folder(spark, "persona-history"))
    exports = inputs.exports(spark, data_dir)
    rules = inputs.persona_rules(spark, data_dir)
    runs = run_dates(exports)
    if runs:
        history.rebuild(exports.filter(col("run_date") < runs[-1]), rules)
        history.merge(exports, rules, runs[-1])
    return history.read()
