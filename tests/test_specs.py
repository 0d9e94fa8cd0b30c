"""Check that every query expressible in SQL matches its SQL spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.tables import (
    assert_same_rows,
    collect_records,
    run_sql,
    run_spec_query,
    normalize_json_column,
)
from winledger.registry import get_all_queries
from winledger.specs import list_spec_names, get_spec_sql

QUERIES = get_all_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if name in list_spec_names()]
SALTED_QUERIES = [
    "dollars_per_war",
    "team_drilldown",
    "traded_player_war_split",
    "repeated_loads",
]
ORDERED_QUERIES = [
    "team_war_value",
    "league_overview",
    "player_leaderboard",
    "duplicate_key_report",
    "salary_outliers",
    "rows_per_source_file",
    "load_history",
    "season_market_rate",
    "salary_war_frontier",
    "player_career_value",
    "player_team_history",
    "payroll_concentration",
    "corrected_team_value",
]
# These queries return one row per table column, so they produce rows even for empty tables.
EXPECTED_COLUMN_COUNTS = {
    "mart_data_dictionary": 95,
    "stats_schema_evolution": 117 + 116,
}
MAX_CONCURRENT_QUERIES = 5


def assert_matches_sql_spec(result, name, location):
    expected = run_sql(get_spec_sql(name), location)
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a future per selected test case. Planning dominates small queries, so they run concurrently."""

    def run_query(name, location):
        return QUERIES[name](spark.newSession(), location).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_sql_spec(request, results, tables, name):
    assert_matches_sql_spec(
        results[name, tables].result(), name, request.getfixturevalue(tables)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SPECS]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_queries_without_specs_handle_empty_tables(results, tables, name):
    assert results[name, tables].result().num_rows == EXPECTED_COLUMN_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", [*SALTED_QUERIES, *ORDERED_QUERIES])
def test_large_input_code_paths_match_sql_spec(spark, awkward, as_if_huge, name):
    assert_matches_sql_spec(QUERIES[name](spark, awkward).toArrow(), name, awkward)


@pytest.mark.parametrize("name", ["display_formats", "player_leaderboard"])
def test_salted_and_sliced_queries_are_deterministic_after_shuffle_file_loss(
    spark, awkward, as_if_huge, name
):
    result_df = QUERIES[name](spark, awkward)
    result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql_spec(result_df.toArrow(), name, awkward)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("name", "statement", "json_column"),
    [
        ("extract_players", "listed_players", "future_salaries"),
        ("extract_other_payments", "listed_payments", "future_amounts"),
    ],
)
def test_extract_matches_sql_spec_ignoring_json_formatting(
    spark, request, tables, name, statement, json_column
):
    location = request.getfixturevalue(tables)
    result = normalize_json_column(
        collect_records(QUERIES[name](spark, location)), json_column
    )
    assert_same_rows(
        result, normalize_json_column(run_spec_query(statement, location), json_column)
    )
