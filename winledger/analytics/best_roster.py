"""Roster optimization under a budget, modeled as a cardinality-constrained knapsack problem.

Spark first reduces each season to a shortlist whose size is independent of the player count, then dynamic
programming selects the roster. Both steps are approximate, losing at most 1.5% of the optimal WAR in total.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, ln

from winledger.analytics.market import filter_paid_qualified
from winledger.operators.ordering import ascending, descending, top_k

ROSTER_SIZE = 26
BUDGET = 50_000_000

# Maximum relative WAR loss from shortlist banding and from rounding in the knapsack solver, respectively.
_BAND_WIDTH = 0.005
_ROUNDING_LOSS = 0.01


def _prune_dominated_players(salaries: np.ndarray, size: int) -> list[int]:
    """Return indices of players dominated by fewer than ``size`` others. Input must be sorted by descending WAR."""
    kept_indices: list[int] = []
    for index, salary in enumerate(salaries):
        if np.count_nonzero(salaries[kept_indices] <= salary) < size:
            kept_indices.append(index)
    return kept_indices


def _solve_knapsack(
    salaries: np.ndarray, war: np.ndarray, size: int, budget: float
) -> list[int]:
    """Return indices of a near-optimal roster. Players must be sorted by descending WAR and each fit the budget."""
    # Splitting the budget equally between players is feasible, which gives a lower bound on the optimal WAR.
    war_lower_bound = max(
        war[salaries <= budget / count][:count].sum() for count in range(1, size + 1)
    )
    scaled_war = (war / (war_lower_bound * _ROUNDING_LOSS / size)).astype(int)
    table_width = int(scaled_war[:size].sum()) + 1

    # DP table of minimum cost by player count and scaled WAR. Record the cells each player improves for backtracking.
    min_cost = np.full((size + 1, table_width), np.inf)
    min_cost[0, 0] = 0
    improvement_masks = []
    for salary, gain in zip(salaries, scaled_war):
        cost_with = min_cost[:-1, : table_width - gain] + salary
        cost_without = min_cost[1:, gain:]
        improvement_masks.append(np.packbits(cost_with < cost_without, axis=1))
        np.minimum(cost_with, cost_without, out=cost_without)

    total = np.flatnonzero(min_cost.min(axis=0) <= budget)[-1]
    count, selected = min_cost[:, total].argmin(), []
    for index in reversed(range(len(scaled_war))):
        if (
            count
            and total >= scaled_war[index]
            and np.unpackbits(improvement_masks[index][count - 1])[
                total - scaled_war[index]
            ]
        ):
            selected.append(index)
            count, total = count - 1, total - scaled_war[index]
    return selected


def best_roster_under_budget(
    player_seasons: DataFrame, size: int = ROSTER_SIZE, budget: float = BUDGET
) -> DataFrame:
    """Select up to ``size`` qualified players per season within budget, reaching at least 98.5% of the optimal WAR."""

    def select_roster(shortlist: pd.DataFrame) -> pd.DataFrame:
        players = shortlist.sort_values(
            ["total_war", "salary", "player_id"], ascending=[False, True, True]
        )
        players = players.iloc[
            _prune_dominated_players(players["salary"].to_numpy(), size)
        ]
        return players.iloc[
            _solve_knapsack(
                players["salary"].to_numpy(),
                players["total_war"].to_numpy(),
                size,
                budget,
            )
        ]

    candidates = (
        filter_paid_qualified(player_seasons)
        .where((col("total_war") > 0) & (col("salary") <= budget))
        .select("season", "player_id", "salary", "total_war")
    )
    # Players in the same WAR band are nearly interchangeable, so only the cheapest `size` per band are needed.
    banded = candidates.withColumn(
        "band", floor(ln("total_war") / math.log1p(_BAND_WIDTH))
    )
    cheapest_first = [
        ascending("salary"),
        descending("total_war"),
        ascending("player_id"),
    ]
    shortlists = top_k(
        banded, ["season", "band"], cheapest_first, size, "place"
    ).select(*candidates.columns)
    return shortlists.groupBy("season").applyInPandas(select_roster, candidates.schema)
