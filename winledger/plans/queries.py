"""Job entry points. Each runs on the tables at a location and returns a DataFrame summarizing its output.

The source location is read-only. Output is written to ``target``, or to a new scratch directory for a dry run.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from winledger import schemas
from winledger.domain import FIRST_SEASON, LAST_SEASON, STATS_KINDS, VOLUME_COLUMN
from winledger.functions.numbers import null_to_zero
from winledger.operators.frames import (
    literal_dataframe,
    empty_dataframe,
    union_all,
    union_tagged,
)
from winledger.operators.joins import lookup_join
from winledger.plans import merges, raw_load
from winledger.plans.end_to_end import Refresh
from winledger.plans.payroll_extract import SNAPSHOT_NAMES, extract_payroll
from winledger.plans.restatement import restate_stats, restatement_report
from winledger.plans.stats_extract import extract_stats
from winledger.plans.stats_typing import evolve_stats_schema
from winledger.plans.validation import (
    VALIDATION_REPORT_TABLE,
    check_models,
    validate_raw_tables,
)
from winledger.plans.warehouse_build import build_warehouse, refresh_seasons
from winledger.quality.assertions import MART_ASSERTIONS
from winledger.quality.dictionary import build_data_dictionary
from winledger.quality.suite import summarize_by_model
from winledger.session import run_concurrently
from winledger.sources.leaderboards import validate_season_range, read_leaderboard_files
from winledger.sources.scratch import create_scratch_dir
from winledger.sources.snapshots import align_by_name
from winledger.sources.store import Store
from winledger.sources.tables import Tables, read_table, set_base_location
from winledger.sources.workbooks import read_sheet_rows
from winledger.warehouse import MARTS, STAGING_VIEWS
from winledger.warehouse.valuations import join_market_rate, extract_market_rates

# Column summed for each table's control total. Tables not listed here use salary.
_CONTROL_COLUMN_BY_TABLE = {
    "payroll_other_payments": "amount",
    "payroll_summary": "luxury_tax_payroll_estimate",
    "batting": "war",
    "pitching": "war",
    "team_war_value": "total_salary",
    "dim_players": "current_age",
}
_FUTURE_COLUMN_BY_TABLE = {
    "payroll_players": "future_salaries",
    "payroll_other_payments": "future_amounts",
}


def _get_control_column(table: str) -> str:
    return _CONTROL_COLUMN_BY_TABLE.get(table.removeprefix("stg_"), "salary")


def _control_totals(tables: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Return the row count, column count and control total of each table."""
    measure_dfs = {
        name: df.selectExpr("1 as row", f"{_get_control_column(name)} as measure")
        for name, df in tables.items()
    }
    measures_df = union_tagged(measure_dfs, tag_column)
    column_counts = [(name, len(df.columns)) for name, df in tables.items()]
    return (
        union_all(
            [
                measures_df,
                literal_dataframe(
                    measures_df.sparkSession,
                    column_counts,
                    f"{tag_column} string, width int",
                ),
            ]
        )
        .groupBy(tag_column)
        .agg(
            count("row").alias("row_count"),
            F.max("width").alias("column_count"),
            F.sum("measure").alias("measure_total"),
        )
    )


def _create_working_copy(
    spark: SparkSession, location: str, table_names: Iterable[str], target: str | None
) -> Store:
    """Return a writable store with copies of the given tables. All other tables are read from ``location``."""
    source = Tables(spark, location)
    store = Store(spark, target or create_scratch_dir(spark, "raw"))
    set_base_location(store, source)
    with store.update() as txn:

        def copy_table(name: str) -> None:
            txn.replace(name, source.read(name), "season")

        run_concurrently(
            spark, copy_table, [name for name in table_names if not txn.has(name)]
        )
    return store


def _get_or_build_marts(raw_store: Store, location: str) -> Store:
    """Return the mart store at ``location``, first building the marts from the raw tables if any is missing."""
    mart_store = Store(raw_store.spark, location)
    if set(MARTS) - set(mart_store.current().names()):
        build_warehouse(
            raw_store.spark, str(raw_store.location), location, layers=["marts"]
        )
    return mart_store


def payroll_extract_job(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Extract all workbooks and return row counts and total amounts per snapshot and source file.

    Every valid workbook is included, even duplicate downloads. Invalid ones are listed in ``rejected_files``.
    """
    extracted = extract_payroll(
        spark, location, target or create_scratch_dir(spark, "snapshots")
    )

    def select_amounts(table: str, snapshot: str) -> DataFrame:
        df = (
            extracted.read(snapshot)
            if extracted.has(snapshot)
            else empty_dataframe(spark, schemas.PAYROLL_SCHEMAS[table])
        )
        has_future = (
            f"{_FUTURE_COLUMN_BY_TABLE.get(table, 'null')} is not null as has_future"
        )
        return df.selectExpr(
            "source_file",
            "team",
            "season",
            f"{_get_control_column(table)} as amount",
            has_future,
        )

    return (
        union_tagged(
            {
                name: select_amounts(table, name)
                for table, name in SNAPSHOT_NAMES.items()
            },
            "dataset",
        )
        .groupBy("dataset", "source_file", "team", "season")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("total_amount"),
            count_if("has_future").alias("future_rows"),
        )
    )


def stats_extract_job(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Extract all leaderboard files and return the main metrics of every valid row.

    Headers and column order vary between files. A row is valid if it has a player ID, a season in the requested
    range and some playing time.
    """
    target = target or create_scratch_dir(spark, "snapshots")
    extract_stats(spark, location, target, first_season, last_season)
    extracted = Store(spark, target).current()
    stats_by_kind = {
        kind: extracted.read(kind)
        .drop("kind")
        .withColumns(
            {
                "file_path": col("_file_path"),
                "volume": col(VOLUME_COLUMN[kind]).cast("double"),
            }
        )
        for kind in STATS_KINDS
    }
    output_schema = StructType.fromDDL(
        "file_path string, idfg long, season int, name string, team string, volume double, war double,"
        " wrc_plus double, def_runs double, era_minus double, fb_pct_pitch double"
    )
    return union_tagged(
        {
            kind: align_by_name(df, output_schema).rows
            for kind, df in stats_by_kind.items()
        },
        "kind",
    )


def raw_load_job(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the five snapshots, incrementally load any files that arrived meanwhile, and return totals per table.

    Each file is loaded only once, so ``logged_rows`` equals ``row_count`` however often the incremental load runs.
    """
    target = target or create_scratch_dir(spark, "raw")
    snapshots = raw_load.find_snapshots(spark, [location])
    raw_load.load_raw_tables(spark, snapshots, target, replace=True)
    raw_version = raw_load.load_raw_tables(spark, snapshots, target)
    totals_df = _control_totals(
        {name: raw_version.read(name) for name in snapshots}, "table_name"
    )
    return (
        union_all([totals_df, raw_version.read(raw_load.LOAD_LOG_TABLE, snapshots)])
        .groupBy("table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("column_count").alias("column_count"),
            null_to_zero(F.sum("rows_loaded")).alias("logged_rows"),
            F.max("measure_total").alias("measure_total"),
        )
    )


def raw_validation_job(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Profile the raw tables, write all reports, and return the validation report (one value per table and metric).

    The report is intended for manual review after a load. It has no pass/fail checks, and no raw table is modified.
    """
    return validate_raw_tables(
        spark, location, target or create_scratch_dir(spark, "audit")
    ).read(VALIDATION_REPORT_TABLE)


def warehouse_build_job(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the staging views, rebuild the marts, and return each model's row count and control total.

    Use the totals to reconcile two builds, or a build against its raw tables.
    """
    warehouse = build_warehouse(
        spark, location, target or create_scratch_dir(spark, "marts")
    )
    materialization = when(col("model").isin(*MARTS), "table").otherwise("view")
    return _control_totals(warehouse.tables([*STAGING_VIEWS, *MARTS]), "model").select(
        "model", materialization.alias("materialization"), "row_count", "measure_total"
    )


def quality_suite(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Run all assertions, write the results, and return a pass/fail summary per model.

    See ``quality_suite_staging`` and ``quality_suite_marts`` for individual assertions, and the ``check_`` queries
    for the underlying rows.
    """
    return summarize_by_model(
        check_models(spark, location, target or create_scratch_dir(spark, "audit"))
    )


def end_to_end_refresh(
    spark: SparkSession, location: str, target: str | None = None, restart: bool = False
) -> DataFrame:
    """Run the full pipeline from workbooks to tested marts and return the team mart.

    Payroll data comes only from the workbooks. With a ``target``, an interrupted run resumes at its first incomplete
    stage, unless the input has changed or ``restart`` is set.
    """
    return Refresh(spark, location, target or create_scratch_dir(spark, "refresh")).run(
        anew=restart
    )["team_war_value"]


def payroll_workbook_merge(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge revised workbooks into a working copy of the payroll and return every row with its origin.

    The latest download overwrites its entire team-season, so that players it no longer lists are deleted.
    """
    store = _create_working_copy(spark, location, ["payroll_players"], target)
    merges.merge_workbooks(store, read_sheet_rows(spark, location, spread=True))
    merged_version = store.current()
    downloads_df = merged_version.read(merges.DOWNLOADS_TABLE).select(
        "team", "season", lit("download").alias("origin")
    )
    output_columns = [
        "contract_status",
        "player",
        "player_id",
        "age",
        "salary",
        "aav",
        "source_file",
        "origin",
    ]
    payroll_df = lookup_join(
        merged_version.read("payroll_players"), downloads_df, ["team", "season"]
    )
    return payroll_df.select("team", "season", *output_columns).fillna(
        {"origin": "kept"}
    )


def payroll_revision_diff(spark: SparkSession, location: str) -> DataFrame:
    """Return the diff between the latest downloads and the loaded payroll, without merging them."""
    sheet_rows_df = read_sheet_rows(spark, location, spread=True)
    return merges.diff_payroll_revisions(
        read_table(spark, location, "payroll_players"), sheet_rows_df
    )


def stats_upsert(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Upsert leaderboard files into working copies of the stats tables and return every row with its origin.

    Rows are deduplicated by player and season, keeping the last row of the latest file. That row fully replaces
    the existing rows for its key.
    """
    store = _create_working_copy(spark, location, STATS_KINDS, target)
    changes_df = merges.upsert_stats(
        store, read_leaderboard_files(spark, location), first_season, last_season
    )
    merged_version = store.current()
    stats_by_kind = {
        kind: merged_version.read(kind).selectExpr(
            "idfg",
            "season",
            "name",
            "team",
            f"double({VOLUME_COLUMN[kind]}) as volume",
            "war",
            "fb_pct_pitch",
        )
        for kind in STATS_KINDS
    }
    stats_df = lookup_join(
        union_tagged(stats_by_kind, "kind"), changes_df, ["kind", "idfg", "season"]
    )
    return stats_df.fillna({"origin": "kept"})


def incremental_mart_refresh(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Merge one season's new downloads, refresh only that season in the marts, and return the team mart.

    A single salary change affects the season's market rate and ranks, so a season is the smallest unit of refresh.
    The marts are built first if any is missing from the target.
    """
    target = target or create_scratch_dir(spark, "refresh")
    raw_store = _create_working_copy(
        spark, location, ["payroll_players"], f"{target}/raw"
    )
    marts_path = f"{target}/marts"
    _get_or_build_marts(raw_store, marts_path)
    merges.merge_workbooks(
        raw_store, read_sheet_rows(spark, location, spread=True), [season]
    )
    warehouse = refresh_seasons(spark, marts_path, [season])
    teams_df = warehouse["team_war_value"].select(
        "team",
        "season",
        "total_salary",
        "total_war",
        "roster_size",
        "war_per_million",
        "luxury_tax_vs_salary_delta",
        "total_war_rank",
        "efficiency_rank",
    )
    return join_market_rate(
        teams_df, extract_market_rates(warehouse["dollars_per_war"])
    )


def stats_restatement_job(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    first_season: int = FIRST_SEASON - 1,
    last_season: int = LAST_SEASON + 1,
) -> DataFrame:
    """Propagate late-arriving stats to the marts and return each team's salary, WAR and rank before and after.

    The default range extends one season beyond each end of the analysis range, as payrolls may exist for those too.
    The marts are built first if any is missing from the target.
    """
    validate_season_range(first_season, last_season)
    target = target or create_scratch_dir(spark, "restatement")
    raw_store = _create_working_copy(spark, location, STATS_KINDS, f"{target}/raw")
    mart_store = _get_or_build_marts(raw_store, f"{target}/marts")
    old_version = mart_store.current()
    changes_df = restate_stats(
        raw_store,
        str(mart_store.location),
        read_leaderboard_files(spark, location),
        first_season,
        last_season,
    )
    return restatement_report(old_version, mart_store.current(), changes_df)


def stats_schema_evolution(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Add new leaderboard columns to working copies of the stats tables; return each column's type and value count.

    Each new column gets the narrowest type that fits all its values, so numeric metrics can be queried as numbers.
    """
    target = target or create_scratch_dir(spark, "typing")
    raw_store = _create_working_copy(spark, location, STATS_KINDS, f"{target}/raw")
    return evolve_stats_schema(
        raw_store,
        read_leaderboard_files(spark, location),
        Store(spark, f"{target}/snapshots"),
    )


def mart_data_dictionary(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Publish the marts with descriptions; return each column's description, type, assertion count and null count."""
    target = target or create_scratch_dir(spark, "marts")
    build_warehouse(spark, location, target, layers=["marts"])
    return build_data_dictionary(Store(spark, target).current(), MART_ASSERTIONS)
