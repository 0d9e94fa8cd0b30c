"""Incremental player valuations and team totals from streaming payroll and statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType, LongType, StructType

from winledger.functions.numbers import exact
from winledger.operators.frames import empty_dataframe, filter_not_null
from winledger.operators.joins import lookup_join
from winledger.operators.sizing import is_small
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Transaction, StoreVersion
from winledger.streaming.deltas import (
    VERSION_COLUMN,
    append_delta,
    get_latest_versions,
    build_pushdown_filter,
    get_next_version,
)
from winledger.streaming.feeds import Feed, union_tagged_feeds
from winledger.streaming.runner import OutputTable, start_streaming_job
from winledger.warehouse.players import PLAYER_SEASON_KEYS
from winledger.warehouse.staging import stg_batting, stg_payroll_players, stg_pitching
from winledger.warehouse.teams import TEAM_SEASON_KEYS, with_team_cost_per_war
from winledger.warehouse.valuations import (
    BATTING_MEASURES,
    PAYROLL_COLUMNS,
    PITCHING_MEASURES,
    dollars_per_war_qualified,
    join_payroll_with_stats,
    plain_valuations,
)

TEAM_TOTAL_DELTAS = "team_total_deltas"
VALUATION_DELTAS = "player_valuation_deltas"
_VALUATION_INPUTS = "valuation_inputs"

# Sums are stored as decimals so that totals accumulated across batches match the team mart exactly.
_TEAM_TOTALS_SCHEMA = "team string, season int, roster_size long, total_salary decimal(38, 6), total_war decimal(38, 6)"


def _select_salaries(payroll_players: DataFrame) -> DataFrame:
    """Stage the payroll, drop rows with a null salary and select the columns needed for valuation."""
    return filter_not_null(stg_payroll_players(payroll_players), "salary").select(
        *PAYROLL_COLUMNS
    )


def _sum_by_team_season(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TEAM_SEASON_KEYS).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*TEAM_SEASON_KEYS).columns)
    )


def _get_stats_for_salaries(
    salaries_df: DataFrame, batting: DataFrame, pitching: DataFrame
) -> list[DataFrame]:
    """Return the staged statistics. If ``salaries_df`` is small, filter to its players to reduce the scan and shuffle."""
    if not is_small(salaries_df):
        return [stg_batting(batting), stg_pitching(pitching)]
    player_filter = build_pushdown_filter(
        "idfg", salaries_df.select(col("player_id").try_cast("long"))
    )
    batting, pitching = (
        (
            stats_df.filter(player_filter)
            if isinstance(stats_df.schema["idfg"].dataType, IntegralType)
            else stats_df
        )
        for stats_df in (batting, pitching)
    )
    keys_df = broadcast(salaries_df.select(*PLAYER_SEASON_KEYS))
    return [
        stats_df.join(keys_df, PLAYER_SEASON_KEYS, "left_semi")
        for stats_df in (stg_batting(batting), stg_pitching(pitching))
    ]


def track_team_efficiency(
    payroll_players: Feed,
    batting: DataFrame,
    pitching: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the totals read by ``get_current_team_totals`` from a payroll feed and complete, static statistics."""

    def append_team_totals(batch: DataFrame, update: Transaction) -> None:
        salaries_df = materialize_scratch_table(batch, "salaries")
        joined_df = join_payroll_with_stats(
            salaries_df, *_get_stats_for_salaries(salaries_df, batting, pitching)
        )
        measures_df = dollars_per_war_qualified(joined_df).select(
            *TEAM_SEASON_KEYS,
            lit(1).alias("roster_size"),
            exact("salary").alias("total_salary"),
            exact("total_war").alias("total_war"),
        )
        append_delta(
            update,
            TEAM_TOTAL_DELTAS,
            _sum_by_team_season(measures_df),
            TEAM_SEASON_KEYS,
            _sum_by_team_season,
        )

    outputs = {TEAM_TOTAL_DELTAS: OutputTable(StructType.fromDDL(_TEAM_TOTALS_SCHEMA))}
    return start_streaming_job(
        payroll_players.transform(_select_salaries),
        target,
        "team_efficiency",
        outputs,
        append_team_totals,
        trigger_interval,
    )


def get_current_team_totals(snapshot: StoreVersion) -> DataFrame:
    """Return each team's qualified salary, WAR and cost per WAR as of the last ``track_team_efficiency`` batch."""
    double_casts = {
        name: col(name).cast("double") for name in ("total_salary", "total_war")
    }
    return with_team_cost_per_war(
        _sum_by_team_season(snapshot.read(TEAM_TOTAL_DELTAS)).withColumns(double_casts)
    )


def _compute_valuations(inputs_df: DataFrame) -> DataFrame:
    return plain_valuations(
        *(
            inputs_df.filter(col("source") == source)
            for source in ("payroll", "batting", "pitching")
        )
    )


def _get_latest_valuations(deltas: DataFrame) -> DataFrame:
    return get_latest_versions(deltas, PLAYER_SEASON_KEYS)


def _recompute_valuations(batch: DataFrame, update: Transaction) -> None:
    """Compute valuations for the batch's payroll rows and recompute existing ones for the affected player-seasons."""
    history_df = update.read(_VALUATION_INPUTS)
    new_inputs_df = append_delta(update, _VALUATION_INPUTS, batch, PLAYER_SEASON_KEYS)
    affected_keys_df = (
        filter_not_null(new_inputs_df, "player_id")
        .select(*PLAYER_SEASON_KEYS)
        .distinct()
    )
    history_df = history_df.filter(
        build_pushdown_filter("player_id", affected_keys_df.select("player_id"))
    )
    affected_history_df = materialize_scratch_table(
        lookup_join(history_df, affected_keys_df, PLAYER_SEASON_KEYS, "left_semi"),
        "earlier-inputs",
    )
    valuations_df = _compute_valuations(
        affected_history_df.unionByName(new_inputs_df)
    ).withColumn(VERSION_COLUMN, lit(get_next_version(update, VALUATION_DELTAS)))
    append_delta(
        update,
        VALUATION_DELTAS,
        valuations_df,
        PLAYER_SEASON_KEYS,
        _get_latest_valuations,
    )


def track_valuations(
    payroll_players: Feed,
    batting: Feed,
    pitching: Feed,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the valuations read by ``get_current_valuations`` from three feeds whose rows arrive in any order.

    A valuation is emitted as soon as its salary arrives, possibly without statistics. A stream-stream join
    could not retract that row when statistics arrive later, so inputs are stored and the player-season is recomputed.
    """
    feeds = {
        "payroll": payroll_players.transform(_select_salaries),
        "batting": batting.transform(
            lambda rows: stg_batting(
                rows, [*PLAYER_SEASON_KEYS, "war", *BATTING_MEASURES]
            )
        ),
        "pitching": pitching.transform(
            lambda rows: stg_pitching(
                rows, [*PLAYER_SEASON_KEYS, "war", *PITCHING_MEASURES]
            )
        ),
    }
    input_feed = union_tagged_feeds(feeds, "source")
    empty_valuations_df = _compute_valuations(
        empty_dataframe(input_feed.stream.sparkSession, input_feed.stream.schema)
    )
    outputs = {
        _VALUATION_INPUTS: OutputTable(input_feed.stream.schema),
        VALUATION_DELTAS: OutputTable(
            empty_valuations_df.schema.add(VERSION_COLUMN, LongType())
        ),
    }
    return start_streaming_job(
        input_feed,
        target,
        "player_valuation",
        outputs,
        _recompute_valuations,
        trigger_interval,
    )


def get_current_valuations(snapshot: StoreVersion) -> DataFrame:
    """Return the latest valuation of each salary as of the last ``track_valuations`` batch."""
    return _get_latest_valuations(snapshot.read(VALUATION_DELTAS)).drop(VERSION_COLUMN)
