"""Data quality checks and profiling queries for the tables at a warehouse location."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from winledger import schemas
from winledger.domain import EXEMPT_TEAM_CODES, SALARY_CEILING, STATS_KINDS
from winledger.operators.frames import union_tagged
from winledger.quality import findings, load_audit, profiling, repairs, spot_checks
from winledger.quality.assertions import (
    ALL_ASSERTIONS,
    EXPECTED_TEAM_COUNT,
    MART_ASSERTIONS,
    STAGING_ASSERTIONS,
)
from winledger.quality.suite import run_assertions, tested_columns
from winledger.warehouse import Warehouse

_PLAYER_VIEWS = ("stg_payroll_players", "stg_batting", "stg_pitching")


def quality_suite_staging(spark: SparkSession, location: str) -> DataFrame:
    """Return the failure count of each assertion on the staging views.

    The assertions cover nulls, duplicate keys, unknown teams, and invalid seasons and contract statuses.
    """
    return run_assertions(Warehouse(spark, location), STAGING_ASSERTIONS)


def quality_suite_marts(spark: SparkSession, location: str) -> DataFrame:
    """Return the failure count of each assertion on the marts.

    A duplicate key here means that salary or WAR is double-counted in the team totals.
    """
    return run_assertions(
        Warehouse(spark, location).value_once(tested_columns(MART_ASSERTIONS)),
        MART_ASSERTIONS,
    )


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Return staged player rows with a null id, name, team or season, to be fixed at the source."""
    staging_tables = Warehouse(spark, location).tables(_PLAYER_VIEWS)
    return findings.find_missing_values(
        staging_tables, ["player_id", "player_name", "team", "season"]
    )


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate ids, names and abbreviations in the team and player dimensions."""
    return findings.find_duplicate_values(Warehouse(spark, location), ALL_ASSERTIONS)


def check_unique_combination(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate keys in the statistics and player marts, which would double-count WAR and salary."""
    models = [
        "stg_batting",
        "stg_pitching",
        "dollars_per_war",
        "dollars_per_war_qualified",
        "dim_players",
    ]
    warehouse = Warehouse(spark, location).value_once()
    duplicates_df = findings.find_duplicate_keys(
        warehouse, {name: ALL_ASSERTIONS[name] for name in models}
    )
    return duplicates_df.select("model", "player_id", "season", "team", "row_count")


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Return invalid seasons and contract statuses in the staging views."""
    return findings.find_invalid_values(Warehouse(spark, location), STAGING_ASSERTIONS)


def check_relationship(
    spark: SparkSession, location: str, exempt_codes: Sequence[str] = EXEMPT_TEAM_CODES
) -> DataFrame:
    """Return team names and codes in the staging views that are missing from the team dimension.

    Unmatched teams get no league or division. ``exempt_codes`` are leaderboard codes that need no match.
    """
    return findings.find_unknown_teams(
        Warehouse(spark, location), STAGING_ASSERTIONS, exempt_codes
    )


def check_row_count(spark: SparkSession, location: str) -> DataFrame:
    """Check that the team dimension has the expected row count."""
    counts_df = EXPECTED_TEAM_COUNT.sizes(Warehouse(spark, location)["dim_teams"])
    return counts_df.selectExpr(
        "'dim_teams' as model", "actual_count", "expected_count", "outcome"
    )


def check_group_counts(spark: SparkSession, location: str) -> DataFrame:
    """Check that the team dimension has the expected number of teams, overall and per league."""
    return findings.league_sizes(Warehouse(spark, location)["dim_teams"])


def wide_stats_profile(spark: SparkSession, location: str) -> DataFrame:
    """Compute counts, min, max and mean of every batting and pitching measure per season.

    A measure that is empty or anomalous in one season suggests that the source export changed.
    """
    stats = Warehouse(spark, location).tables(STATS_KINDS)
    return union_tagged(
        {kind: profiling.profile_measures(df) for kind, df in stats.items()},
        "table_name",
    )


def season_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count rows, teams and ids without statistics per raw table and season, to detect incomplete loads."""
    return profiling.season_coverage(
        Warehouse(spark, location).tables(schemas.RAW_TABLES)
    )


def key_coverage_diff(spark: SparkSession, location: str) -> DataFrame:
    """Return team-seasons that have player rows but no tax summary, or vice versa."""
    tables = Warehouse(spark, location).tables(["payroll_players", "payroll_summary"])
    return profiling.key_coverage_diff(tables)


def payroll_stats_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile payroll with statistics per season, showing players without stats and WAR without a payroll row."""
    staging_tables = Warehouse(spark, location).tables(_PLAYER_VIEWS)
    return profiling.payroll_stats_coverage(*staging_tables.values())


def duplicate_key_report(spark: SparkSession, location: str) -> DataFrame:
    """Rank duplicate natural keys in the raw payroll tables, most frequent first, to detect bad loads."""
    return profiling.duplicate_key_report(Warehouse(spark, location))


def salary_outliers(
    spark: SparkSession, location: str, salary_ceiling: float = SALARY_CEILING
) -> DataFrame:
    """Return raw payroll rows with a negative or implausibly high salary."""
    return profiling.salary_outliers(
        Warehouse(spark, location)["payroll_players"], salary_ceiling
    )


def rows_per_source_file(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows loaded from each workbook into each raw payroll table, ranked largest first."""
    return profiling.rows_per_source_file(
        Warehouse(spark, location).tables(schemas.PAYROLL_SCHEMAS)
    )


def load_history(
    spark: SparkSession,
    location: str,
    table: str | None = None,
    as_of: datetime.datetime | None = None,
    hours: float = 24,
) -> DataFrame:
    """Return the recent file loads of each raw table, ranked newest first.

    The report covers the ``hours`` up to ``as_of``, which defaults to the latest log timestamp.
    """
    return load_audit.load_history(
        Warehouse(spark, location)["load_log"], table, as_of, hours
    )


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each raw table."""
    return spot_checks.table_row_counts(
        Warehouse(spark, location).tables(schemas.RAW_TABLES)
    )


def rows_per_season(spark: SparkSession, location: str) -> DataFrame:
    """Count the batting and pitching rows in each season."""
    return spot_checks.rows_per_season(Warehouse(spark, location).tables(STATS_KINDS))


def teams_per_season(spark: SparkSession, location: str) -> DataFrame:
    """Count the teams with a tax summary per season. A count below the league size indicates missing workbooks."""
    return spot_checks.teams_per_season(Warehouse(spark, location)["payroll_summary"])


def prefixed_id_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count raw payroll rows per season whose id prefix marks a player without statistics. Staging drops these."""
    return spot_checks.prefixed_id_counts(Warehouse(spark, location)["payroll_players"])


def null_blank_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count the null and blank values in every column of the three payroll tables."""
    payroll = Warehouse(spark, location).tables(schemas.PAYROLL_SCHEMAS)
    return union_tagged(
        {name: spot_checks.null_blank_profile(df) for name, df in payroll.items()},
        "table_name",
    )


def negative_value_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the negative salaries and average annual values (AAV) in the raw payroll."""
    return spot_checks.negative_value_count(
        Warehouse(spark, location)["payroll_players"], ["salary", "aav"]
    )


def high_value_outliers(
    spark: SparkSession, location: str, limit: float = SALARY_CEILING
) -> DataFrame:
    """Return the players whose raw salary exceeds ``limit``, highest first."""
    salaries_df = Warehouse(spark, location)["payroll_players"].select(
        "player", "team", "season", "salary"
    )
    return spot_checks.high_value_outliers(salaries_df, "salary", limit)


def repeated_loads(spark: SparkSession, location: str) -> DataFrame:
    """Return workbooks loaded more than once or under another name, with the resulting excess salary."""
    return repairs.repeated_loads(Warehouse(spark, location)["payroll_players"])


def team_name_repairs(spark: SparkSession, location: str) -> DataFrame:
    """Suggest the most likely ``dim_teams`` match for each unknown team name in the payroll tables."""
    warehouse = Warehouse(spark, location)
    return repairs.team_name_repairs(
        warehouse.tables(schemas.PAYROLL_SCHEMAS), warehouse["dim_teams"]
    )
