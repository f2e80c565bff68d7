"""Test broadcast and shuffle join strategies against plain joins, including skew handling."""

import pytest
from pyspark.sql.functions import spark_partition_id

from buyerlens.operators import joins
from buyerlens.plans.catalog import ANALYSES
from buyerlens.plans.sql_text import load_statement
from tests.support import NO_COALESCING, assert_matches_sql, assert_same_rows, settings

NO_BROADCAST_CONF = {
    joins.BROADCAST_BYTES_CONF: 0,
    joins.SAMPLE_FRACTION_CONF: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    **NO_COALESCING,
}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def either_path(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 500 END"
    return spark.range(6000).selectExpr(f"int({key_expr}) AS key", "id % 3 AS payload")


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(skewed, names, how):
    actual = joins.lookup_join(skewed, names, ["key"], how)
    assert_same_rows(actual.collect(), skewed.join(names, "key", how).collect())


def test_hot_key_is_distributed_across_partitions(spark, skewed, names):
    with settings(spark, NO_BROADCAST_CONF):
        joined = joins.lookup_join(skewed, names, ["key"], "left")
        sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 4


@pytest.mark.usefixtures("either_path")
def test_finds_new_and_existing_keys_in_batch(spark):
    stored = spark.range(100)
    batch = spark.range(98, 103)
    assert_same_rows(
        joins.unseen(batch, stored, ["id"]).collect(), [(100,), (101,), (102,)]
    )
    assert_same_rows(
        joins.find_matching_rows(stored, batch, ["id"])[1].collect(), [(98,), (99,)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "match_cancellations",
        "order_tables_rfm",
        "rescue_undescribed_lines",
        "segment_product_offers",
        "segment_product_pairs",
    ],
)
def test_analyses_match_sql_with_broadcast_disabled(spark, data_dirs, name):
    data_dir = data_dirs["awkward"]
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            ANALYSES[name](spark, data_dir), data_dir, load_statement(name)
        )


@pytest.mark.usefixtures("either_path")
def test_sparse_join_matches_left_join(skewed, names, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_SLOTS", 16)
    actual = joins.sparse_join(skewed, names, ["key"])
    assert_same_rows(actual.collect(), skewed.join(names, "key", "left").collect())


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark, names):
    candidates = joins.bloom_prefilter(
        spark.range(100_000).toDF("key"), names, ["key"]
    ).collect()
    assert set(range(400)) <= {row.key for row in candidates} and len(candidates) < 410
