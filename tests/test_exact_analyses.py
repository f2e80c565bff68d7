"""Test exact analyses against their reference SQL, and all others on degenerate input."""

from buyerlens.plans.catalog import ANALYSES
from buyerlens.plans.sql_text import load_statement, statement_names
from tests.support import ALL_DATASETS, assert_matches_sql, parametrize_results

ANALYSES_WITH_SQL = sorted(ANALYSES.keys() & statement_names())
ANALYSES_WITHOUT_SQL = sorted(ANALYSES.keys() - statement_names())


@parametrize_results(ANALYSES_WITH_SQL, *ALL_DATASETS)
def test_analysis_matches_reference_sql(result):
    assert_matches_sql(result, result.data_dir, load_statement(result.name))


@parametrize_results(ANALYSES_WITHOUT_SQL, "empty")
def test_empty_input_returns_only_fixed_rows(result):
    fixed_row_counts = {"k_sweep": 6, "full_run_with_restart": 4}
    assert len(result.rows) == fixed_row_counts.get(result.name, 0)


@parametrize_results(ANALYSES_WITHOUT_SQL, "single")
def test_handles_single_sale(result):
    empty_result_prefixes = ("pca_", "projection_", "lookalike_", "churn_", "spend_")
    assert bool(result.rows) != result.name.startswith(empty_result_prefixes)
