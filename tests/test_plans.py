"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from buyerlens.operators import profiles, quality
from buyerlens.operators.cleaning import valid_lines
from buyerlens.operators.csv_records import HEADER
from buyerlens.operators.customers import customer_totals, purchase_facts
from buyerlens.operators.joins import BROADCAST_BYTES_CONF, find_matching_rows, unseen
from buyerlens.operators.ranking import with_rank
from buyerlens.plans import inputs
from buyerlens.sources.fact_table import new_facts, write_facts
from buyerlens.sources.invoice_csv import read_invoice_csv
from buyerlens.sources.sales_table import read_sales
from tests.shops import InvoiceLine
from tests.support import parametrize_results, create_raw_lines_df, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, data_dirs, plan_of):
    plan = plan_of(inputs.sales(spark, data_dirs["small"]))
    assert re.search(r"PushedFilters:.*GreaterThan\(quantity,0\)", plan)
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "Python" not in plan


def test_customer_totals_scan_once_and_prune_unused_columns(spark, data_dirs, plan_of):
    plan = plan_of(customer_totals(inputs.sales(spark, data_dirs["small"])))
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert "lower(" not in plan and "unhex(" not in plan
    assert not re.search(r"hashpartitioning\(.*description#\d+,", plan)


@parametrize_results("clean_sales", "small")
def test_sales_scan_prunes_partitions_and_columns(spark, result, plan_of):
    march_sales = read_sales(spark, str(result.output)).filter("month_year = '2024-03'")
    plan = plan_of(customer_totals(march_sales))
    assert re.search(r"PartitionFilters:.*2024-03", plan)
    assert not re.search(r"ReadSchema:.*(description|line_id)", plan)


def test_late_arriving_data_does_not_scan_intermediate_partitions(
    spark, tmp_path, plan_of
):
    def create_facts(*months):
        lines = [InvoiceLine(invoice_date=f"{month}/7/24 9:05") for month in months]
        return purchase_facts(valid_lines(create_raw_lines_df(spark, lines))).distinct()

    plan = plan_of(
        new_facts(
            create_facts(3, 8), write_facts(create_facts(*range(1, 9)), str(tmp_path))
        )
    )
    partition_filters, pushed_filters = (
        re.search(f"{kind}Filters:.*", plan)[0] for kind in ("Partition", "Pushed")
    )
    assert set(re.findall(r"2024-\d+", partition_filters)) == {"2024-03", "2024-08"}
    assert set(re.findall(r"2024-[\d-]+", pushed_filters)) == {
        "2024-03-07",
        "2024-08-07",
    }


def matches(batch, stored, keys):
    return find_matching_rows(stored, batch, keys)[1]


@pytest.mark.parametrize("search", [unseen, matches])
def test_large_batch_does_not_shuffle_unmatched_stored_rows(spark, plan_of, search):
    def count_shuffled_rows(n_stored):
        result_df = search(spark.range(-500, 500), spark.range(n_stored), ["id"])
        assert len(result_df.collect()) == 500
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_of(result_df)
        )
        return sum(map(float, counts))

    with settings(
        spark, {BROADCAST_BYTES_CONF: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            1500
            <= count_shuffled_rows(200_000)
            <= count_shuffled_rows(20_000) + 10
            < 4000
        )


def test_reading_rejected_csv_lines_prunes_valid_partition(spark, tmp_path, plan_of):
    # Synthetic file with one valid record and one malformed line.
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n1,A,Mug,2,3/7/24 9:05,2.5,7,X\ncut,short"
    )
    contents = read_invoice_csv(spark, str(tmp_path))
    for df in (contents.quarantine(), contents.set_aside.groupBy("line_class").count()):
        assert re.search(
            r"PartitionFilters:.*NOT \(line_class#\d+ = good\)", plan_of(df)
        )


def test_missing_profile_uses_single_scan(spark, data_dirs, plan_of):
    plan = plan_of(quality.missing_profile(inputs.raw_lines(spark, data_dirs["small"])))
    assert count_plan_nodes(plan, "Scan parquet") == 1


def test_ranking_sorted_ranges_needs_no_shuffle_or_window(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(with_rank(spark.range(1000), ["id"], "place"))
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Window") == 0


def test_sample_limit_is_applied_before_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(
        profiles.cluster_sample(inputs.exports(spark, data_dirs["small"]), ["run_date"])
    )
    assert "row_number(), 10, Partial" in plan
