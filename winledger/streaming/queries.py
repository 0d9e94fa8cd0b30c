"""Entry points that run a streaming job on an input location and return its result when the stream ends.

Reusing a ``target`` resumes from the last checkpoint. Setting ``every`` to a trigger interval such as
'5 minutes' runs the stream until it is stopped. ``files_per_batch`` splits a large backlog into
micro-batches, each committed separately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from winledger import schemas
from winledger.domain import STATS_KINDS
from winledger.operators.frames import union_all
from winledger.plans.merges import DOWNLOADS_TABLE
from winledger.sources.scratch import create_scratch_dir
from winledger.sources.store import Store
from winledger.sources.tables import Tables, read_table
from winledger.streaming import load_log, validation, valuations, workbooks
from winledger.streaming.feeds import create_table_feed


def stream_workbook_ingest(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the latest workbook per team-season into the payroll tables and return a summary of each.

    Rejected files and late-arriving older downloads never overwrite existing data.
    """
    target = target or create_scratch_dir(spark, "stream")
    workbook_feed = workbooks.create_workbook_feed(spark, location, files_per_batch)
    workbooks.ingest_workbooks(workbook_feed, target, every).awaitTermination()
    snapshot = Store(spark, target).current()
    return (
        union_all(
            snapshot.read(name) for name in (DOWNLOADS_TABLE, *schemas.PAYROLL_SCHEMAS)
        )
        .groupBy("team", "season")
        .agg(
            F.max("file_path").alias("file_path"),
            count("contract_status").alias("player_rows"),
            count("payment_type").alias("payment_rows"),
            F.sum("salary").alias("total_salary"),
            F.max("luxury_tax_payroll_estimate").alias("luxury_tax_payroll_estimate"),
        )
    )


def stream_team_efficiency(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each team's qualified salary, WAR and cost per WAR as payroll rows arrive.

    The statistics must be complete before the stream starts. The final totals then match the team mart exactly.
    """
    target = target or create_scratch_dir(spark, "stream")
    payroll_feed = create_table_feed(
        spark, location, "payroll_players", schemas.PAYROLL_PLAYERS, files_per_batch
    )
    stats_dfs = map(Tables(spark, location).read, STATS_KINDS)
    valuations.track_team_efficiency(
        payroll_feed, *stats_dfs, target, every
    ).awaitTermination()
    return valuations.get_current_team_totals(Store(spark, target).current()).select(
        "team",
        "season",
        "total_salary",
        "total_war",
        "roster_size",
        "dollars_per_war",
        "war_per_million",
    )


def stream_player_valuation(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update player valuations as payroll and statistics arrive in any order.

    A valuation is computed when its salary arrives and recomputed whenever that player-season gets new statistics.
    """
    target = target or create_scratch_dir(spark, "stream")
    table_names = ("payroll_players", *STATS_KINDS)
    feeds = (
        create_table_feed(
            spark, location, name, schemas.RAW_TABLES[name], files_per_batch
        )
        for name in table_names
    )
    valuations.track_valuations(*feeds, target, every).awaitTermination()
    return valuations.get_current_valuations(Store(spark, target).current()).select(
        "player_id",
        "team",
        "season",
        "contract_status",
        "salary",
        "batting_war",
        "pitching_war",
        "total_war",
        "player_type",
        "war_tier",
        "dollars_per_war",
    )


def stream_payroll_validation(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Accept or quarantine incoming payroll rows and return the row count and total salary per season and outcome.

    This keeps duplicates from repeated loads, unknown teams and out-of-range salaries out of the marts.
    """
    target = target or create_scratch_dir(spark, "stream")
    payroll_feed = create_table_feed(
        spark, location, "payroll_players", schemas.PAYROLL_PLAYERS, files_per_batch
    )
    dim_teams = read_table(spark, location, "dim_teams")
    validation.validate_payroll(
        payroll_feed, dim_teams, target, every
    ).awaitTermination()
    snapshot = Store(spark, target).current()
    accepted_df = snapshot.read(validation.ACCEPTED_TABLE).withColumn(
        "outcome", lit("accepted")
    )
    return (
        union_all([accepted_df, snapshot.read(validation.QUARANTINE_TABLE)])
        .groupBy("season", "outcome")
        .agg(count("*").alias("row_count"), F.sum("salary").alias("total_salary"))
    )


def stream_load_monitor(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count load attempts per table and UTC hour, flagging hours with a failure rate above 20%."""
    target = target or create_scratch_dir(spark, "stream")
    load_log_feed = load_log.create_load_log_feed(spark, location, files_per_batch)
    load_log.monitor_loads(load_log_feed, target, every).awaitTermination()
    return read_table(spark, target, load_log.HOURLY_LOADS)


def stream_load_retries(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each file's load attempts and return the episodes with a failure, with their resolution status.

    Attempts at most 30 minutes apart belong to the same episode. Unresolved episodes need manual intervention.
    """
    target = target or create_scratch_dir(spark, "stream")
    load_log_feed = load_log.create_load_log_feed(spark, location, files_per_batch)
    load_log.track_retries(load_log_feed, target, every).awaitTermination()
    return load_log.get_incidents(read_table(spark, target, load_log.EPISODES))
