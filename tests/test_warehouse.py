"""Tests for marts and reports, using a season small enough to verify by hand."""

import pytest

from tests.support.league import (
    make_load_log_row,
    bat,
    pay,
    make_pitching_row,
    summary,
    team,
)
from tests.support.tables import make_timestamp, make_dataframe, write_tables
from winledger.quality.load_audit import load_history
from winledger.reports import queries as reports
from winledger.reports.selection import season_selection
from winledger.warehouse import Warehouse, queries, staging


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    salaries = [
        ("1", 12e6),
        ("2", 3e6),
        ("3", 1e6, "Geese"),
        ("4", 2e6),
        ("4", 4e6, "Geese"),
        ("5", 9e6, "Geese"),
    ]
    salaries += [("6", 1.75e6, "Geese"), ("7", 5e6), ("8", None), ("SA9", 1e6)]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        payroll_players=[pay(*salary) for salary in salaries],
        batting=[
            bat(1, 6.0, 600),
            bat(3, 0.5, 5),
            bat(4, 2.0, 100),
            bat(5, -1.0, 300),
            bat(6, 0.5, 99),
        ],
        pitching=[make_pitching_row(2, 1.0, 30.0), make_pitching_row(3, 1.5, 10.0)],
        payroll_summary=[summary(20e6)],
        dim_teams=[team("Owls"), team("Geese", "NL")],
    )


def test_valuations(spark, season):
    valuations_df = queries.dollars_per_war(spark, season)
    assert valuations_df.select("league_avg_dollars_per_war").distinct().collect() == [
        (2e6,)
    ]
    columns = [
        "player_id",
        "team",
        "player_type",
        "war_tier",
        "dollars_per_war",
        "value_above_market",
    ]
    assert sorted(valuations_df.select(columns).collect()) == [
        ("1", "Owls", "batter", "mvp_level", 2e6, 0),
        ("2", "Owls", "pitcher", "role_player", 3e6, -1e6),
        ("3", "Geese", "two_way", "solid_starter", 5e5, 3e6),
        ("4", "Geese", "batter", "solid_starter", 2e6, 0),
        ("4", "Owls", "batter", "solid_starter", 1e6, 2e6),
        ("5", "Geese", "batter", "replacement_or_worse", None, None),
        ("6", "Geese", "batter", "scrub", 3.5e6, -7.5e5),
        ("7", "Owls", None, "scrub", None, None),
    ]


def test_team_mart(spark, season):
    columns = [
        "team",
        "league",
        "total_salary",
        "total_war",
        "roster_size",
        "luxury_tax_vs_salary_delta",
    ]
    teams_df = queries.team_war_value(spark, season).select(
        *columns, "dollars_per_war", "efficiency_rank"
    )
    assert sorted(teams_df.collect()) == [
        ("Geese", "NL", 14e6, 3, 3, None, 14e6 / 3, 2),
        ("Owls", "AL", 17e6, 9, 3, 3e6, 17e6 / 9, 1),
    ]


def test_teams_are_sorted_by_dollars_per_war_with_nulls_last(spark, awkward):
    rows = (
        reports.teams_by_cost(spark, awkward)
        .select("season", "dollars_per_war")
        .collect()
    )
    assert rows == sorted(
        rows,
        key=lambda row: (row.season, row.dollars_per_war is None, row.dollars_per_war),
    )
    assert (2024, None) in rows


def test_qualifying_thresholds_are_configurable(spark, season):
    qualified_df = queries.dollars_per_war_qualified(
        spark, season, min_pa=301, min_ip=31
    )
    assert sorted(row.player_id for row in qualified_df.collect()) == ["1", "3"]


def test_staging_converts_nan_to_null_and_preserves_extra_columns(spark):
    wide_df = make_dataframe(spark, "batting", [bat(1, float("nan"))]).selectExpr(
        "*", *(f"{n}d as `m.{n}`" for n in range(280))
    )
    staged_row = staging.stg_batting(wide_df).first()
    assert (
        len(staged_row),
        staged_row.player_id,
        staged_row.war,
        staged_row["m.279"],
    ) == (397, "1", None, 279)
    assert staging.stg_batting(wide_df, ["m.7", "player_name"]).collect() == [
        (7, "Player 1")
    ]


def test_staging_view_exposes_parsed_future_salaries(spark, awkward):
    queries.stg_payroll_players(spark, awkward)
    total_df = spark.sql(
        "SELECT sum(future_salaries['2025'].amount) FROM stg_payroll_players"
    )
    assert total_df.collect() == [(12e6,)]


def test_leaderboard_applies_filters_sort_and_limit(spark, season):
    options = {
        "teams": ["Owls"],
        "player_types": ["batter", "pitcher"],
        "sort": [("salary", True)],
        "limit": 2,
    }
    leaderboard_df = reports.player_leaderboard(spark, season, **options)
    assert sorted(leaderboard_df.select("place", "player_id").collect()) == [
        (1, "1"),
        (2, "2"),
    ]
    assert reports.player_leaderboard(spark, season, tiers=[]).count() == 0


def test_reports_filter_by_team_and_season(spark, season):
    roster_df = reports.team_drilldown(spark, season, "Owls", 2024)
    assert sorted(
        roster_df.select("player_id", "top_contributor", "best_bargain").collect()
    ) == [
        ("1", True, False),
        ("2", False, False),
        ("4", False, True),
    ]
    assert reports.league_overview(spark, season, [2023]).count() == 0


def test_season_selection_falls_back_to_all_seasons(spark, awkward):
    mart_df = Warehouse(spark, awkward)["dollars_per_war_qualified"]
    seasons = [
        {row.season for row in season_selection(mart_df, requested).collect()}
        for requested in ([2023, 1990], [1990], None)
    ]
    assert seasons == [{2023}, {2023, 2024, 2025}, {2023, 2024, 2025}]


def test_parameterized_sql_prevents_injection(spark, season):
    statement = "SELECT count(*) AS N FROM Dim_Players WHERE player_name = %s AND player_name NOT LIKE '%s'"
    for name, expected_count in (("Player 1", 1), ("x' OR 1 = 1 --", 0)):
        assert reports.parameterized_sql(
            spark, season, statement, [name]
        ).first().asDict() == {"n": expected_count}


def test_load_history_filters_by_table_and_time_window(spark):
    attempts = [
        make_load_log_row(minutes, "Loaded") for minutes in (59, 60, 120, 120, 121)
    ] + [make_load_log_row(90, "Loaded", table="x")]
    history_df = load_history(
        make_dataframe(spark, "load_log", attempts),
        "batting",
        make_timestamp(120),
        hours=1,
    )
    assert sorted(row.recency_rank for row in history_df.collect()) == [1, 1, 3]
