"""Build the marts, either in full or incrementally for changed seasons."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from winledger.domain import STATS_KINDS
from winledger.operators.frames import filter_not_null, union_all
from winledger.operators.joins import lookup_join
from winledger.session import run_concurrently
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Store
from winledger.sources.tables import set_base_location
from winledger.sources.upserts import upsert_by_key
from winledger.warehouse import STAGING_VIEWS, Warehouse
from winledger.warehouse.players import dim_players

log = logging.getLogger(__name__)

LAYERS = ("staging", "marts")

_VALUATION_MART = "dollars_per_war"
_TEAM_MARTS = ("dollars_per_war_qualified", "team_war_value")
_PLAYER_DIM_TABLE = "dim_players"


def build_warehouse(
    spark: SparkSession,
    raw_location: str,
    target: str,
    layers: Collection[str] = LAYERS,
) -> Warehouse:
    """Publish the staging views over the raw tables and rebuild the marts at ``target``.

    Each mart is computed from its materialized upstream marts and replaces the previous version only once it is
    fully written. The target records the raw location, so ``Warehouse(spark, target)`` can also resolve the views.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"Unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
        )
    warehouse = Warehouse(spark, raw_location)
    store = Store(spark, target)
    set_base_location(store, warehouse.source)

    def rebuild_marts(marts: Sequence[str]) -> None:
        for name in marts:
            warehouse.materialize(name, store)
            log.info("Replaced %s in %s", name, target)

    if "staging" in layers:
        warehouse.publish_views(STAGING_VIEWS)
    if "marts" in layers:
        rebuild_marts([_VALUATION_MART])
        run_concurrently(spark, rebuild_marts, [_TEAM_MARTS, [_PLAYER_DIM_TABLE]])
    return warehouse


def refresh_seasons(
    spark: SparkSession, target: str, seasons: Collection[int]
) -> Warehouse:
    """Incrementally refresh existing marts for the seasons whose raw data changed.

    Market rates and ranks are computed per season, so three marts only need those partitions overwritten. The
    player dimension is recomputed for every player on a payroll in those seasons, before or after the change.
    All four marts are committed atomically.
    """
    warehouse = Warehouse(spark, target)
    for name, df in warehouse.tables(
        ["payroll_players", "payroll_summary", *STATS_KINDS]
    ).items():
        warehouse[name] = df.filter(col("season").isin(*seasons))

    with Store(spark, target).update() as txn:
        old_valuations_df = txn.read(_VALUATION_MART, seasons)

        def refresh_partitions(*marts: str) -> None:
            for name in marts:
                txn.replace_partitions(name, warehouse.compute(name), seasons)
                warehouse[name] = txn.read(name, seasons)

        def refresh_player_dim() -> None:
            valuations_df = filter_not_null(
                union_all([old_valuations_df, warehouse[_VALUATION_MART]]), "player_id"
            )
            affected_players_df = materialize_scratch_table(
                valuations_df.select("player_id").distinct(), "changed-players"
            )
            player_history_df = lookup_join(
                txn.read(_VALUATION_MART),
                affected_players_df,
                ["player_id"],
                "left_semi",
            )
            upsert_by_key(
                txn,
                _PLAYER_DIM_TABLE,
                affected_players_df,
                dim_players(player_history_df),
            )

        refresh_partitions(_VALUATION_MART)
        run_concurrently(
            spark,
            lambda task: task(),
            [lambda: refresh_partitions(*_TEAM_MARTS), refresh_player_dim],
        )
    log.info("Refreshed the seasons %s in %s", sorted(seasons), target)
    return Warehouse(spark, target)
