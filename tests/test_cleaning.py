"""Test the cleaning rules against hand-computed results. All corrupted values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from buyerlens.functions.dates import SUPPORTED_FORMATS, parse_timestamp
from buyerlens.operators import quality
from buyerlens.operators.cleaning import clean_lines
from buyerlens.plans import inputs
from buyerlens.schemas import SALES_COLUMNS, SchemaMismatch
from tests.shops import EDGE_CASE_DATES, InvoiceLine
from tests.support import create_raw_lines_df, settings


def collect_cleaned_column(spark, lines, column, **options):
    return sorted(
        row[column]
        for row in clean_lines(create_raw_lines_df(spark, lines), **options).collect()
    )


def test_casts_valid_line_and_adds_total_and_month(spark):
    line = InvoiceLine(
        "1", "a ", "  # Tea-Light! ", 6, "12/01/99 8:26", 2.55, 2**40, " Northland"
    )
    [sale] = (
        clean_lines(create_raw_lines_df(spark, [line])).select(*SALES_COLUMNS).collect()
    )
    assert sale.asDict() == line._asdict() | {
        "description": " tealight",
        "invoice_date": datetime(2099, 12, 1, 8, 26),
        "customer_id": "1099511627776",
        "total_amount": Decimal("15.30"),
        "month_year": "2099-12",
    }


def test_deduplicates_on_raw_values(spark):
    lines = [
        InvoiceLine(),
        InvoiceLine(),
        InvoiceLine(description="MUG!"),
        InvoiceLine(invoice_date="03/07/24 09:05"),
    ]
    assert collect_cleaned_column(spark, lines, "description") == ["mug"] * 3
    assert len(set(collect_cleaned_column(spark, lines, "line_id"))) == 3


def test_line_ids_respect_field_boundaries(spark):
    assert (
        len(
            set(
                collect_cleaned_column(
                    spark, [InvoiceLine("1", "2A"), InvoiceLine("12", "A")], "line_id"
                )
            )
        )
        == 2
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_computes_exact_totals_and_drops_overflowing_lines(spark, ansi):
    expected_totals = {
        (1, 0.004): "0.00",
        (1, 0.0049996): "0.01",
        (1, 1.005): "1.01",
        (3, 0.435): "1.31",
        (60_000, 0.0000015): "0.12",
        (2**31 - 1, 3999.999999): "8589934585852.52",
        (2**31 - 1, 4_000_000.01): "8589934609474836.47",
    }
    overflow_cases = [(1, 1e16), (2, 5e15), (1, 1e300), (1, float("inf"))]
    lines = [
        InvoiceLine(quantity=quantity, unit_price=price)
        for quantity, price in [*expected_totals, *overflow_cases]
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_cleaned_column(spark, lines, "total_amount") == sorted(
            map(Decimal, expected_totals.values())
        )


def test_keeps_only_valid_timestamps_in_default_format(spark):
    # The last timestamp falls in the daylight saving gap of the session time zone.
    assert collect_cleaned_column(
        spark,
        [InvoiceLine(invoice_date=text) for text in EDGE_CASE_DATES],
        "invoice_date",
    ) == [
        datetime(2024, 2, 29, 23, 59),
        datetime(2024, 3, 7, 9, 5),
        datetime(2024, 3, 10, 2, 30),
    ]


def test_date_formats_are_configurable(spark):
    lines = [
        InvoiceLine(invoice_date="12/1/2010 8:26"),
        InvoiceLine(invoice_date="2011-01-02 03:04:05"),
    ]
    assert collect_cleaned_column(
        spark, lines, "month_year", date_formats=SUPPORTED_FORMATS
    ) == ["2010-12", "2011-01"]
    with pytest.raises(ValueError, match="unknown date formats"):
        parse_timestamp("invoice_date", ["d.M.yyyy"])


def test_schema_mismatch_reports_all_errors(spark):
    raw_df = (
        create_raw_lines_df(spark, [])
        .drop("country")
        .withColumn("quantity", lit("six"))
    )
    with pytest.raises(
        SchemaMismatch, match="quantity should be int but is string.*country"
    ):
        clean_lines(raw_df)


def test_clean_and_rejected_counts_sum_to_raw_count(spark, data_dirs):
    raw_df = inputs.raw_lines(spark, data_dirs["awkward"])
    n_rejected = quality.rejected_lines(raw_df).agg(F.sum("n_rejected")).first()[0]
    assert n_rejected + clean_lines(raw_df).count() == raw_df.count()
