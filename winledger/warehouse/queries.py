"""Entry points that build staging views and marts from the tables at a location.

A staging query also registers its temp view in the session. A mart query overwrites that mart in the store at
``target``, or writes to a new scratch store as a dry run if no target is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, map_keys, try_element_at

from winledger.domain import QUALIFYING_IP, QUALIFYING_PA
from winledger.sources.scratch import create_scratch_dir
from winledger.sources.store import Store
from winledger.warehouse import staging
from winledger.warehouse.catalog import Warehouse


def _read_published_view(warehouse: Warehouse, name: str) -> DataFrame:
    warehouse.publish_views([name])
    return warehouse[name]


def _rebuild_mart(
    spark: SparkSession, location: str, name: str, target: str | None, **options
) -> DataFrame:
    store = Store(spark, target or create_scratch_dir(spark, "marts"))
    return Warehouse(spark, location).materialize(name, store, **options)


def _get_next_year_value(map_column: str) -> Column:
    return try_element_at(map_column, (col("season") + 1).cast("string"))


def stg_payroll_players(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged payroll with each row's salary amount or label for the next season.

    Staging normalizes player IDs to match the statistics, drops players who cannot have statistics, and parses
    service time and future salaries. Unparseable values are listed in the ``unreadable_payroll_values`` view.
    """
    warehouse = Warehouse(spark, location).spread("payroll_players")
    unparseable_df = staging.unreadable_payroll_values(warehouse["payroll_players"])
    unparseable_df.createOrReplaceTempView("unreadable_payroll_values")
    staged_df = _read_published_view(warehouse, "stg_payroll_players")
    next_year_value = _get_next_year_value("future_salaries")
    return staged_df.select(
        *(
            name
            for name in staged_df.columns
            if name not in ("future_salaries", "source_file")
        ),
        array_size(map_keys("future_salaries")).alias("future_years"),
        next_year_value["amount"].alias("next_salary"),
        next_year_value["label"].alias("next_label"),
        "source_file",
    )


def unreadable_payroll_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the service time and future salary values that staging cannot parse, with their source workbook."""
    return staging.unreadable_payroll_values(
        Warehouse(spark, location).spread("payroll_players")["payroll_players"]
    )


def stg_payroll_other_payments(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged buyouts, trade subsidies and tax adjustments, each with next season's amount."""
    staged_df = _read_published_view(
        Warehouse(spark, location), "stg_payroll_other_payments"
    )
    return staged_df.select(
        *(
            name
            for name in staged_df.columns
            if name not in ("future_amounts", "source_file")
        ),
        array_size(map_keys("future_amounts")).alias("future_years"),
        _get_next_year_value("future_amounts")["amount"].alias("next_amount"),
        "source_file",
    )


def stg_payroll_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged luxury-tax estimates, one per workbook."""
    return _read_published_view(Warehouse(spark, location), "stg_payroll_summary")


def stg_batting(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged batting seasons with all measures and the same join keys as the payroll."""
    return _read_published_view(Warehouse(spark, location), "stg_batting")


def stg_pitching(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged pitching seasons with all measures and the same join keys as the payroll."""
    return _read_published_view(Warehouse(spark, location), "stg_pitching")


def dollars_per_war(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the player valuation mart: cost per WAR, market rate, surplus value and tier for each salary.

    The grain is one row per payroll row with a salary, though duplicate statistics fan out the join. All other
    marts are built from this one.
    """
    return _rebuild_mart(spark, location, "dollars_per_war", target)


def dollars_per_war_qualified(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    min_pa: float = QUALIFYING_PA,
    min_ip: float = QUALIFYING_IP,
) -> DataFrame:
    """Build the valuation mart filtered to players who meet the playing-time thresholds.

    Small samples are unreliable and produce extreme cost-per-WAR values. Batters need ``min_pa`` plate
    appearances and pitchers ``min_ip`` innings; two-way players always qualify.
    """
    return _rebuild_mart(
        spark,
        location,
        "dollars_per_war_qualified",
        target,
        min_pa=min_pa,
        min_ip=min_ip,
    )


def team_war_value(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the team mart: cost per WAR and rankings for each team-season.

    It aggregates the qualified valuations, counts the roster by type, status and tier, and compares total salary
    with the luxury-tax estimate.
    """
    return _rebuild_mart(spark, location, "team_war_value", target)


def dim_players(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Build the player dimension: each paid player's first and last season, age, and latest name and player type."""
    return _rebuild_mart(spark, location, "dim_players", target)


def player_seasons(spark: SparkSession, location: str) -> DataFrame:
    """Return salary and WAR per player-season across all teams, without double counting.

    Trades and duplicate rows inflate sums over the marts, so career analyses and models start from this table.
    """
    return Warehouse(spark, location)["player_seasons"]
