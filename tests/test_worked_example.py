"""Test analyses of ``shops.build_worked_example_dataset`` against hand-calculated results."""

from datetime import datetime
from math import log, pi, sqrt

import pytest

from buyerlens.operators.cleaning import valid_lines
from buyerlens.operators.countries import country_groups
from tests.shops import FIRST_RUN, JANUARY_END, JUNE_END, SECOND_RUN, InvoiceLine
from tests.support import assert_same_rows, parametrize_results, create_raw_lines_df

# Recency, frequency and monetary value of the four customers with sales.
RFM_BY_CUSTOMER = {
    "9": (143, 2, 60),
    "10": (153, 1, 60),
    "11": (0, 3, 30),
    "12": (1, 1, 50),
}
SQUARED_NORMS = {
    customer_id: sum(log(1 + value) ** 2 for value in rfm)
    for customer_id, rfm in RFM_BY_CUSTOMER.items()
}


def log_density(customer_id, k):
    """Return a customer's log density under a mixture of k equally weighted spherical Gaussians.

    Two components are centered at the origin; the rest are far enough away to be negligible.
    """
    return log(2 / k) - 1.5 * log(2 * pi) - SQUARED_NORMS[customer_id] / 2


def saved_mixture_row(k):
    log_likelihood = sum(log_density(customer_id, k) for customer_id in RFM_BY_CUSTOMER)
    return (
        k,
        1,
        log_likelihood,
        (10 * k - 1) * log(4) - 2 * log_likelihood,
        None,
        k == 3,
    )


def psi(counts, baseline_counts):
    shares = [
        (p / sum(counts), q / sum(baseline_counts))
        for p, q in zip(counts, baseline_counts)
    ]
    return sum((p - q) * log(p / q) for p, q in shares)


EXPECTED = {
    "csv_file_audit": [
        (1, True, 6, 1, 1, 1, 2, 4),
        (2, False, 1, 0, 0, 0, 0, None),
    ],
    "infer_csv_types": [
        (1, "invoice_no", 3, "bigint", True),
        (1, "stock_code", 3, "string", False),
        (1, "description", 0, "string", False),
        (1, "quantity", 3, "double", True),
        (1, "invoice_date", 3, "string", False),
        (1, "unit_price", 3, "double", False),
        (1, "customer_id", 2, "int", True),
        (1, "country", 3, "string", False),
    ],
    "cleaning_funnel": [
        (1, "raw", 15, 0, 7),
        (2, "complete", 13, 2, 6),
        (3, "distinct", 11, 2, 6),
        (4, "positive", 9, 2, 5),
        (5, "typed", 8, 1, 4),
    ],
    "product_descriptions": [
        ("A", "jug", 2, 3, 1),
        ("B", "cup", 2, 4, 3),
        ("C", None, 0, 1, 0),
    ],
    "monthly_sales": [
        ("2024-01", "North", 3, 2, 2, 8, 100.0, 50.0),
        ("2024-01", "South", 2, 2, 2, 3, 30.0, 15.0),
        ("2024-06", "South", 2, 2, 1, 2, 20.0, 10.0),
        ("2024-06", "north", 1, 1, 1, 5, 50.0, 50.0),
    ],
    "monetary_net_of_returns": [
        ("9", 60.0, 10.0, 50.0, 1, 1 / 6),
        ("10", 60.0, 0.0, 60.0, 0, 0.0),
        ("11", 30.0, 0.0, 30.0, 0, 0.0),
        ("12", 50.0, 0.0, 50.0, 0, 0.0),
        ("13", 0.0, 30.0, -30.0, 1, None),
    ],
    "customer_main_country": [
        (9, "North", 2, 0.5),
        (10, "North", 1, 1.0),
        (11, "South", 1, 1.0),
        (12, "north", 1, 1.0),
        (13, "North", 1, 1.0),
        (14, "Unknown", 0, None),
        (15, "North", 1, 1.0),
    ],
    "country_groups": [
        ("North", 2, 1, "North", 2, 0),
        ("South", 2, 2, "South", 2, 1),
        ("north", 1, 3, "north", 1, 2),
    ],
    "purchase_gaps": [
        ("9", 2, 10.0, 10.0, 10, 143, True),
        ("10", 1, None, None, None, 153, False),
        ("11", 3, 61.5, 61.5, 123, 0, False),
        ("12", 1, None, None, None, 1, False),
    ],
    "rfm_month_end_snapshots": [
        (JANUARY_END, "9", 20, 2, 60.0, 2),
        (JANUARY_END, "10", 30, 1, 60.0, 1),
        (JANUARY_END, "11", 0, 1, 10.0, 1),
        (JUNE_END, "9", 171, 2, 60.0, 2),
        (JUNE_END, "10", 181, 1, 60.0, 1),
        (JUNE_END, "11", 28, 3, 30.0, 2),
        (JUNE_END, "12", 29, 1, 50.0, 1),
    ],
    "cohort_retention": [
        ("2024-01", "2024-01", 0, 3, 3, 1.0, 130.0),
        ("2024-01", "2024-06", 5, 3, 1, 1 / 3, 20.0),
        ("2024-06", "2024-06", 0, 1, 1, 1.0, 50.0),
    ],
    "rfm_scores": [
        ("9", 2, 3, 3, "233"),
        ("10", 1, 1, 3, "113"),
        ("11", 4, 4, 1, "441"),
        ("12", 3, 1, 2, "312"),
    ],
    "revenue_concentration": [
        ("9", 60.0, 1, 0.3, "A"),
        ("10", 60.0, 2, 0.6, "A"),
        ("12", 50.0, 3, 0.85, "A"),
        ("11", 30.0, 4, 1.0, "B"),
    ],
    "segment_overlap": [
        (0, 0, 4, 0.5),
        (0, 1, 4, 0.5),
        *((0, distant_cluster, 4, 0.0) for distant_cluster in (2, 3, 4)),
    ],
    "choose_saved_mixture": list(map(saved_mixture_row, range(3, 9))),
    "unusual_customers": [
        ("9", 1, 0, log_density("9", 5), sqrt(SQUARED_NORMS["9"]), 143, 2, 60.0)
    ],
    "cluster_profile": [
        (0, 3, 2, 286 / 3, 7 / 3, 50.0, 143 / 3, 70 / 3),
        (1, 1, 1, 153.0, 1.0, 60.0, 1.0, 60.0),
        (-1, 1, 1, 1.0, 1.0, 50.0, 1.0, 50.0),
    ],
    "dashboard_summary_job": [
        (FIRST_RUN, 0, "Cluster 0", 2, 0.5, 7.0, 1.0, 20.0),
        (FIRST_RUN, 1, "Cluster 1", 2, 0.5, 2.0, 3.0, 20.0),
        (SECOND_RUN, 0, "Cluster 0", 3, 0.5, 2 / 3, 1.0, 5.0),
        (SECOND_RUN, 1, "Cluster 1", 3, 0.5, 10.0, 1.0, 5.0),
    ],
    "dashboard_panels_job": [
        (FIRST_RUN, 0, 2, 0.5, "2", "7.0 days", "1.00 purchases", "$20.00", "Dormant")
        + ("9,10", 3, 2, 2, 4),
        (FIRST_RUN, 1, 2, 0.5, "2", "2.0 days", "3.00 purchases", "$20.00", "Regulars")
        + ("11,20", 0, 0, 0, 4),
        (
            SECOND_RUN,
            0,
            3,
            0.5,
            "3",
            "0.7 days",
            "1.00 purchases",
            "$5.00",
            "Unassigned",
        )
        + ("9,11,21", 0, 0, 0, None),
        (SECOND_RUN, 1, 3, 0.5, "3", "10.0 days", "1.00 purchases", "$5.00", "Dormant")
        + ("9,10,10", 0, 0, 0, None),
    ],
    "personas": [
        (FIRST_RUN, 0, 2, 0.0, 0.0, 0.0, "Dormant"),
        (FIRST_RUN, 1, 2, 1.0, 1.0, 0.0, "Regulars"),
        (SECOND_RUN, 0, 3, 1.0, 0.0, 0.0, "Unassigned"),
        (SECOND_RUN, 1, 3, 0.0, 0.0, 0.0, "Dormant"),
    ],
    "segment_country_mix": [
        (FIRST_RUN, 0, "North", 2, 1.0, 2 / 3, 4 / 3),
        (FIRST_RUN, 1, "North", 1, 0.5, 1 / 3, 2 / 3),
        (FIRST_RUN, 1, "South", 1, 0.5, 1.0, 2.0),
        *((SECOND_RUN, cluster, "North", 2, 2 / 3, 0.5, 1.0) for cluster in (0, 1)),
        *((SECOND_RUN, cluster, "South", 1, 1 / 3, 0.5, 1.0) for cluster in (0, 1)),
    ],
    "misplaced_customers": [(9, "South", 1, 0, log(16) ** 2, 2 / 3 * log(2) ** 2)],
    "segment_migration": [
        (FIRST_RUN, SECOND_RUN, 0, 0, 1, 0.5),
        (FIRST_RUN, SECOND_RUN, 0, 1, 1, 0.5),
        (FIRST_RUN, SECOND_RUN, 1, 0, 1, 0.5),
        (FIRST_RUN, SECOND_RUN, 1, -1, 1, 0.5),
        (FIRST_RUN, SECOND_RUN, -1, 0, 1, 1.0),
    ],
    "run_agreement": [(FIRST_RUN, SECOND_RUN, 3, -0.5, 2 / 3)],
    "feature_drift": [
        (SECOND_RUN, "recency", 4, psi([5, 1, 1, 3], [2, 2, 3, 1]), 5 / 12),
        (SECOND_RUN, "frequency", 3, psi([7, 1, 1], [3, 3, 1]), 0.5),
        (SECOND_RUN, "monetary", 4, psi([7, 1, 1, 1], [2, 3, 2, 1]), 1.0),
    ],
    "segment_monthly_revenue": [
        ("2024-01", 0, 2, 3, 70.0, 7 / 13, 2 / 3),
        ("2024-01", 1, 1, 1, 60.0, 6 / 13, 1.0),
        ("2024-06", 0, 1, 2, 20.0, 2 / 7, 1 / 3),
        ("2024-06", -1, 1, 1, 50.0, 5 / 7, None),
    ],
    "revenue_bridge": [
        ("2024-01", 0, "new", 2, 70.0),
        ("2024-01", 1, "new", 1, 60.0),
        ("2024-02", 0, "lapsed", 2, -70.0),
        ("2024-02", 1, "lapsed", 1, -60.0),
        ("2024-06", 0, "reactivated", 1, 20.0),
        ("2024-06", -1, "new", 1, 50.0),
    ],
    "segment_top_products": [
        (0, "B", 1, "cup", 2, 50.0, 4 / 3),
        (0, "A", 2, "jug", 1, 30.0, 1.0),
        (0, "C", 3, None, 1, 10.0, 2.0),
        (1, "A", 1, "jug", 1, 60.0, 2.0),
        (-1, "B", 1, "cup", 1, 50.0, 4 / 3),
    ],
    "segment_shopping_hours": [
        (0, 1, 0, 1, 10.0, 0.2),
        (0, 1, 12, 1, 10.0, 0.2),
        (0, 2, 9, 1, 40.0, 0.2),
        (0, 4, 23, 1, 10.0, 0.2),
        (0, 5, 9, 1, 20.0, 0.2),
        (1, 2, 9, 1, 60.0, 1.0),
        (-1, 7, 8, 1, 50.0, 1.0),
    ],
    "winback_list": [("9", 143, 2, 60.0, "A", "Unassigned")],
}

# Spot checks for larger results: (total row count, number of key columns, sample rows).
EXPECTED_EXCERPTS = {
    "recover_invoice_dates": (
        12,
        1,
        [
            ("1/1/24 9:00", 2, "M/d/yy H:mm", datetime(2024, 1, 1, 9)),
            (" 1/5/2024 7:00", 1, "M/d/yyyy H:mm", datetime(2024, 1, 5, 7)),
            (
                "2024-03-10 02:30:00",
                1,
                "yyyy-MM-dd HH:mm:ss",
                datetime(2024, 3, 10, 2, 30),
            ),
            ("2/30/24 1:00", 1, None, None),
        ],
    ),
    "feature_correlations": (
        55,
        2,
        [
            (
                "is_returning",
                "last_purchase_hour",
                1.8 / sqrt(1.2 * 9.2),
                2 / sqrt(1.2 * 8),
            )
        ],
    ),
    "segment_feature_contrast": (
        33,
        2,
        [
            (0, "is_returning", 1.0, 0.6, 0.4 / sqrt(0.3)),
            (-1, "is_returning", 0.0, 0.6, -0.6 / sqrt(0.3)),
        ],
    ),
}


@parametrize_results(EXPECTED, "worked")
def test_all_rows_match_expected(result):
    assert_same_rows(result.rows, EXPECTED[result.name])


@parametrize_results(EXPECTED_EXCERPTS, "worked")
def test_row_count_and_sample_rows_match_expected(result):
    n_rows, n_key_columns, expected = EXPECTED_EXCERPTS[result.name]
    keys = {row[:n_key_columns] for row in expected}
    assert len(result.rows) == n_rows
    assert_same_rows(
        [row for row in result.rows if row[:n_key_columns] in keys], expected
    )


@pytest.mark.parametrize("tenth", ["J", "Other"])
def test_countries_outside_top_ten_are_grouped_as_other(spark, tenth):
    countries = [*"ABCDEFGHI", tenth, "X", "Y"]
    groups = country_groups(
        valid_lines(
            create_raw_lines_df(
                spark, [InvoiceLine(country=name) for name in countries]
            )
        )
    )
    n_named = 10 if tenth == "J" else 9
    assert_same_rows(
        groups.collect(),
        [
            (
                name,
                1,
                rank,
                *((name, 1, rank) if rank <= n_named else ("Other", 12 - n_named, 0)),
            )
            for rank, name in enumerate(countries, 1)
        ],
    )
