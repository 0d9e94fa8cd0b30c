"""Player reports built from the qualified valuations."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from winledger.functions.formats import (
    TIER_LABELS,
    TYPE_LABELS,
    format_label,
    format_number,
)
from winledger.functions.numbers import round_to_precision
from winledger.operators.frames import filter_by_values
from winledger.operators.ordering import (
    SortKey,
    ascending,
    descending,
    sort_orders,
    top_k,
    with_ranks,
)

WAR_DESC_SALARY_ASC = (descending("total_war"), ascending("salary"))

_LEADERBOARD_COLUMNS = (
    "player_id",
    "player_name",
    "team",
    "season",
    "player_type",
    "war_tier",
    "contract_status",
    "salary",
    "total_war",
    "dollars_per_war",
    "value_above_market",
)


def player_leaderboard(
    qualified: DataFrame,
    *,
    seasons: Collection[int] | None = None,
    player_types: Collection[str] | None = None,
    tiers: Collection[str] | None = None,
    teams: Collection[str] | None = None,
    statuses: Collection[str] | None = None,
    sort: Sequence[SortKey] = WAR_DESC_SALARY_ASC,
    limit: int | None = None,
) -> DataFrame:
    """Return the players matching all filters, ranked in ``place`` by any of the mart's columns.

    Ties share a rank. WAR is compared at six decimals so floating-point error (0.1 + 0.2 vs. 0.3) does not break ties.
    """
    filters = {
        "season": seasons,
        "player_type": player_types,
        "war_tier": tiers,
        "team": teams,
        "contract_status": statuses,
    }
    sort = [SortKey(*key) for key in sort]
    order = [SortKey(f"sort_{index}", key.descending) for index, key in enumerate(sort)]
    sort_columns = [
        (
            round_to_precision(key.column)
            if key.column == "total_war"
            else col(key.column)
        ).alias(alias_key.column)
        for key, alias_key in zip(sort, order)
    ]
    players_df = filter_by_values(qualified, filters).select(
        *_LEADERBOARD_COLUMNS, *sort_columns
    )
    if limit is not None:
        players_df = players_df.orderBy(
            *sort_orders(order), *_LEADERBOARD_COLUMNS
        ).limit(limit)
    return with_ranks(players_df, [], {"place": order}).select(
        "place", *_LEADERBOARD_COLUMNS
    )


def value_analysis(qualified: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` bargains and overpays per season, ranked by value above market in whole dollars."""
    surplus = col("value_above_market")
    output_cols = [
        "player_id",
        "player_name",
        "team",
        "contract_status",
        "salary",
        "total_war",
        "value_above_market",
    ]
    contracts_df = qualified.filter(F.abs(surplus) >= 0.5).select(
        "season",
        when(surplus > 0, "bargain").otherwise("overpay").alias("side"),
        F.abs(F.round(surplus)).alias("dollars"),
        *output_cols,
    )
    tiebreakers = map(
        ascending, ["player_id", "team", "contract_status", "player_name", "salary"]
    )
    top_k_df = top_k(
        contracts_df,
        ["season", "side"],
        [descending("dollars"), *tiebreakers],
        k,
        "position",
    )
    return top_k_df.select("season", "side", "position", *output_cols)


def display_formats(qualified: DataFrame) -> DataFrame:
    """Format each valuation's labels and numbers as display strings."""
    return qualified.select(
        "player_id",
        "team",
        "season",
        format_label("player_type", TYPE_LABELS).alias("type_label"),
        format_label("war_tier", TIER_LABELS).alias("tier_label"),
        format_number("salary", "salary").alias("salary_text"),
        format_number("value_above_market", "surplus").alias("surplus_text"),
        format_number("dollars_per_war", "cost").alias("cost_text"),
        format_number("total_war", "war").alias("war_text"),
        *(
            format_number(measure, measure).alias(f"{measure}_text")
            for measure in ("wrc_plus", "era", "fip")
        ),
    )
