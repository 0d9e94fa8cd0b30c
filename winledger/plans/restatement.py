"""Propagate late-arriving stats to the materialized marts and report the impact on each team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from winledger.domain import FIRST_SEASON, LAST_SEASON
from winledger.operators.frames import union_all
from winledger.operators.joins import lookup_join
from winledger.plans.merges import upsert_stats
from winledger.plans.warehouse_build import refresh_seasons
from winledger.sources.store import Store, StoreVersion
from winledger.warehouse.players import PLAYER_SEASON_KEYS
from winledger.warehouse.teams import TEAM_SEASON_KEYS
from winledger.warehouse.valuations import join_market_rate, extract_market_rates

_COMPARED_COLUMNS = ("total_salary", "total_war", "efficiency_rank")


def restate_stats(
    raw_store: Store,
    marts: str,
    exports_df: DataFrame,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Upsert leaderboard rows, refresh the affected seasons in the marts, and return the changes.

    The same files always affect the same seasons, so rerunning completes an interrupted run.
    """
    changes_df = upsert_stats(raw_store, exports_df, first_season, last_season)
    if affected_seasons := changes_df.agg(collect_set("season")).first()[0]:
        refresh_seasons(raw_store.spark, marts, affected_seasons)
    return changes_df


def restatement_report(
    old_version: StoreVersion, new_version: StoreVersion, changes_df: DataFrame
) -> DataFrame:
    """Compare each team's salary, WAR and rank between two versions of the marts, and count its restated players."""
    valuations_df = new_version.read("dollars_per_war")
    changed_keys_df = changes_df.selectExpr(
        "string(idfg) as player_id", "season"
    ).distinct()
    restated_df = lookup_join(
        valuations_df.select(*TEAM_SEASON_KEYS, "player_id").distinct(),
        changed_keys_df,
        PLAYER_SEASON_KEYS,
        "left_semi",
    )
    team_dfs = [
        version.read("team_war_value").selectExpr(
            *TEAM_SEASON_KEYS,
            *(f"{name} as {prefix}_{name}" for name in _COMPARED_COLUMNS),
        )
        for prefix, version in (("old", old_version), ("new", new_version))
    ]
    agg_exprs = (
        F.max(f"{prefix}_{name}").alias(f"{prefix}_{name}")
        for name in _COMPARED_COLUMNS
        for prefix in ("old", "new")
    )
    comparison_df = (
        union_all([*team_dfs, restated_df])
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(count("player_id").alias("restated_players"), *agg_exprs)
        .filter("old_efficiency_rank is not null or new_efficiency_rank is not null")
    )
    return join_market_rate(comparison_df, extract_market_rates(valuations_df))
