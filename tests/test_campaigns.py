"""Test that offer and product-pair optimisations preserve results and KPI cards round correctly."""

from datetime import date

import pytest

from buyerlens.operators.baskets import product_pairs
from buyerlens.operators.offers import product_offers
from buyerlens.operators.profiles import cluster_members, kpi_cards
from buyerlens.plans import inputs
from buyerlens.plans.sql_text import load_statement
from buyerlens.schemas import SEGMENT_EXPORTS
from buyerlens.sources.workspace import create_local_dataframe
from tests.support import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "customer_id string, invoice_no string, stock_code string"


def create_items_df(spark, baskets):
    rows = [
        ("1", str(invoice_no), code)
        for invoice_no, basket in enumerate(baskets)
        for code in basket
    ]
    return create_local_dataframe(spark, rows, ITEMS_SCHEMA)


@pytest.fixture
def nobody_listed(spark):
    return create_local_dataframe(spark, [], "customer_id string, segment int")


def test_pairs_do_not_depend_on_block_size(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    pairs_df = product_pairs(
        inputs.sales(spark, data_dir), inputs.segments(spark, data_dir), block_size=4
    )
    assert_matches_sql(pairs_df, data_dir, load_statement("segment_product_pairs"))


def test_top_pair_need_not_include_best_seller(spark, nobody_listed):
    baskets = [["A"]] * 9 + [["B"]] * 9 + [["A", "B"]] * 2 + [["Z", "Y"]] * 4
    pairs_df = product_pairs(
        create_items_df(spark, baskets), nobody_listed, n=1, block_size=2
    )
    assert_same_rows(pairs_df.collect(), [(-1, "Y", "Z", 1, 4, 6.0)])


def test_pair_ties_break_by_stock_code_regardless_of_product_frequency(
    spark, nobody_listed
):
    baskets = [["M"], ["N"]] * 3 + [["M", "N"], ["A", "Z"], ["X", "Y"]] * 2
    pairs_df = product_pairs(
        create_items_df(spark, baskets), nobody_listed, n=1, block_size=2
    )
    assert_same_rows(pairs_df.collect(), [(-1, "A", "Z", 1, 2, 6.0)])


def test_large_baskets_avoid_pair_explosion(spark, nobody_listed):
    items_df = spark.range(20_000).selectExpr(
        "'1' AS customer_id",
        "string(id % 2) AS invoice_no",
        "string(10000 + id DIV 2) AS stock_code",
    )
    assert_same_rows(
        product_pairs(items_df, nobody_listed).collect(),
        [(-1, "10000", str(10000 + rank), rank, 2, 1.0) for rank in range(1, 51)],
    )


def test_offers_consider_entire_catalogue(spark, nobody_listed):
    # Customer n has bought the first n products in the catalogue.
    purchase_counts = (1, 61, 62, 64, 128, 199, 200)
    rows = [
        (str(n), "1", f"P{product:03d}")
        for n in purchase_counts
        for product in range(n)
    ]
    offers_df = product_offers(
        create_local_dataframe(spark, rows, ITEMS_SCHEMA), nobody_listed
    )
    assert_same_rows(
        offers_df.select("customer_id", "offer_rank", "stock_code").collect(),
        [
            (str(n), rank, f"P{product:03d}")
            for n in purchase_counts
            for rank, product in zip((1, 2, 3), range(n, 200))
        ],
    )


def test_kpi_cards_round_half_to_even(spark):
    base_row = (1, 0, 1, 1234.50, "X", 3, date(2023, 1, 1))
    rows = [base_row] * 1999 + [
        (2, 500, 31, 1244.50, *base_row[4:]),
        (*base_row[:5], 4, None),
    ]
    cards_df = kpi_cards(
        cluster_members(create_local_dataframe(spark, rows, SEGMENT_EXPORTS), 3)
    )
    assert_same_rows(
        cards_df.collect(),
        [(3, "Cluster 3", "2,000", "0.2 days", "1.02 purchases", "$1,234.50")],
    )
