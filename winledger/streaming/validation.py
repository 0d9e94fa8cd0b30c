"""Streaming payroll validation: accept valid rows and quarantine invalid or duplicate rows with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from winledger import schemas
from winledger.domain import CONTRACT_STATUSES, SALARY_CEILING, SEASONS
from winledger.functions.text import clean_player_id
from winledger.operators.frames import row_digest
from winledger.operators.joins import lookup_join
from winledger.session import run_concurrently
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Transaction
from winledger.streaming.deltas import append_delta, build_pushdown_filter
from winledger.streaming.feeds import Feed
from winledger.streaming.runner import OutputTable, start_streaming_job
from winledger.warehouse.staging import is_excluded_id

ACCEPTED_TABLE = "payroll_accepted"
QUARANTINE_TABLE = "payroll_quarantine"


def with_validation_error(
    payroll_players: DataFrame, dim_teams: DataFrame
) -> DataFrame:
    """Add a ``problem`` column with each raw payroll row's first validation error, or null if the row is valid."""

    def is_null_or_not_in(column: str, allowed_values: tuple) -> Column:
        return isnull(column) | ~col(column).isin(*allowed_values)

    validation_error = (
        when(is_excluded_id("player_id"), "excluded_id")
        .when(clean_player_id("player_id").isNull(), "missing_id")
        .when(isnull("is_listed"), "unknown_team")
        .when(is_null_or_not_in("season", SEASONS), "bad_season")
        .when(is_null_or_not_in("contract_status", CONTRACT_STATUSES), "bad_status")
        .when(~col("salary").between(0, SALARY_CEILING), "bad_salary")
    )
    known_teams_df = dim_teams.selectExpr(
        "team_name as team", "true as is_listed"
    ).distinct()
    joined_df = lookup_join(payroll_players, known_teams_df, ["team"])
    return joined_df.select(*payroll_players.columns, validation_error.alias("problem"))


def _with_validation_outcome(
    df: DataFrame, previously_accepted_df: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column, accepting only the first copy of each valid row across all batches."""
    fingerprint_counts_df = (
        df.filter(isnull("problem"))
        .groupBy("fingerprint")
        .agg(F.min("row_id").alias("first_id"), count("*").alias("copies"))
    )
    seen_df = previously_accepted_df.join(
        fingerprint_counts_df, "fingerprint", "left_semi"
    ).selectExpr("fingerprint", "true as seen")
    # Duplicates are rare, so joining only their fingerprints lets Spark avoid shuffling the wide rows.
    duplicates_df = fingerprint_counts_df.join(seen_df, "fingerprint", "left").filter(
        col("seen") | (col("copies") > 1)
    )
    is_duplicate = col("seen") | (col("row_id") != col("first_id"))
    outcome = coalesce("problem", when(is_duplicate, "duplicate").otherwise("accepted"))
    return lookup_join(
        df, materialize_scratch_table(duplicates_df, "repeats"), ["fingerprint"]
    ).withColumn("outcome", outcome)


def validate_payroll(
    payroll_players: Feed,
    dim_teams: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming row to ``payroll_accepted``, or to ``payroll_quarantine`` with its rejection reason."""

    def validate_and_route_batch(batch: DataFrame, update: Transaction) -> None:
        # The fingerprint lets deduplication read one stored column instead of thirteen.
        id_columns = {
            "fingerprint": row_digest(schemas.PAYROLL_PLAYERS),
            "row_id": monotonically_increasing_id(),
        }
        # Generated row IDs are nondeterministic, so materialize them to keep them stable across reads.
        validated_df = materialize_scratch_table(
            with_validation_error(batch, dim_teams).withColumns(id_columns), "arrivals"
        )
        previously_accepted_df = update.read(ACCEPTED_TABLE).filter(
            build_pushdown_filter("fingerprint", validated_df.select("fingerprint"))
        )
        outcomes_df = _with_validation_outcome(validated_df, previously_accepted_df)
        is_accepted = col("outcome") == "accepted"
        routes = [
            (ACCEPTED_TABLE, outcomes_df.filter(is_accepted), ["fingerprint"]),
            (QUARANTINE_TABLE, outcomes_df.filter(~is_accepted), ["source_file"]),
        ]
        run_concurrently(
            update.spark, lambda route: append_delta(update, *route), routes
        )

    outputs = {
        ACCEPTED_TABLE: OutputTable(
            StructType(
                [*schemas.PAYROLL_PLAYERS, StructField("fingerprint", BinaryType())]
            )
        ),
        QUARANTINE_TABLE: OutputTable(
            StructType([*schemas.PAYROLL_PLAYERS, StructField("outcome", StringType())])
        ),
    }
    return start_streaming_job(
        payroll_players,
        target,
        "payroll_validation",
        outputs,
        validate_and_route_batch,
        trigger_interval,
    )
