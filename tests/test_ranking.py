"""Test distributed ranks and running totals against equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from buyerlens.operators.ranking import running_totals, value_distribution, with_rank
from tests.support import NO_COALESCING, assert_same_rows, settings


@pytest.fixture
def rows(spark):
    team_expr = "CASE WHEN id < 700 THEN 'large' WHEN id < 990 THEN string(id % 7) END"
    with settings(spark, NO_COALESCING):
        yield spark.range(1000).selectExpr(
            "id", f"{team_expr} AS team", "id * 37 % 11 AS points"
        )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals(rows, by):
    order = [desc("points"), "id"]
    window = Window.partitionBy(*by)
    actual = running_totals(rows, order, {"so_far": col("points")}, by)
    expected = rows.select(
        "id", F.sum("points").over(window.orderBy(*order)), F.sum("points").over(window)
    )
    assert_same_rows(
        actual.select("id", "so_far", "so_far_total").collect(), expected.collect()
    )


def test_large_group_is_ranked_across_partitions(rows):
    order = [desc("points"), "id"]
    ranked = with_rank(rows, order, "place", ["team"]).withColumn(
        "task", spark_partition_id()
    )
    actual = ranked.collect()
    expected = rows.select(
        "id", row_number().over(Window.partitionBy("team").orderBy(*order))
    )
    assert_same_rows([(row.id, row.place) for row in actual], expected.collect())
    assert {row.place_total for row in actual if row.team == "large"} == {700}
    assert len({row.task for row in actual if row.team == "large"}) > 2


def test_value_distribution_groups_ties(rows):
    actual = value_distribution(rows.selectExpr("int(id >= 700) AS flag"), ["flag"])
    assert_same_rows(
        actual.select("value", "n_equal", "n_up_to", "n_up_to_total").collect(),
        [(0, 700, 700, 1000), (1, 300, 1000, 1000)],
    )
