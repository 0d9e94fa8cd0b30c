"""Estimate the surplus value of the remaining years of guaranteed contracts."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    stddev_pop,
    struct,
)

from winledger.analytics.careers import aging_curve
from winledger.analytics.contracts import explode_future_years
from winledger.domain import GUARANTEED
from winledger.functions.numbers import deterministic_sum, null_to_zero, ratio
from winledger.learning.projections import (
    fit_projection,
    project_war,
    build_projection_examples,
)
from winledger.operators.frames import filter_not_null
from winledger.operators.statistics import RegressionLine
from winledger.session import run_concurrently
from winledger.sources.scratch import materialize_scratch_table

_OUTLIER_DEVIATIONS = 3


def _fit_weighted_trend(summary_df: DataFrame) -> RegressionLine | None:
    """Fit a weighted least-squares line to a few (x, y, weight) rows, such as one per age or season."""
    rows = sorted(summary_df.toDF("x", "y", "weight").dropna().collect())
    if not rows:
        return None
    x, y, weight = np.array(rows, float).T
    mean_x = np.average(x, weights=weight)
    mean_y = np.average(y, weights=weight)
    slope = np.polyfit(x - mean_x, y, 1, w=np.sqrt(weight))[0] if np.ptp(x) else 0.0
    return RegressionLine(float(mean_y - slope * mean_x), float(slope))


def fit_market_trend(player_seasons: DataFrame) -> RegressionLine | None:
    """Fit a linear trend to the log cost per WAR by season, using guaranteed contracts.

    Salary and WAR are summed per season, since a mean of ratios would be dominated by a few near-zero WAR
    values. No contracts are dropped, but high outliers such as data entry errors are capped at three standard
    deviations above the season's mean log salary.
    """
    guaranteed_df = player_seasons.filter(
        (col("contract_status") == GUARANTEED) & (col("salary") > 0)
    )
    guaranteed_df = materialize_scratch_table(
        guaranteed_df.select("season", "salary", "total_war"), "bought"
    )
    upper_bound = exp(
        avg(ln("salary")) + _OUTLIER_DEVIATIONS * stddev_pop(ln("salary"))
    )
    # The bounds have one row per year, so they are safe to broadcast.
    with_bounds_df = guaranteed_df.join(
        broadcast(
            guaranteed_df.groupBy("season").agg(ceil(upper_bound).alias("reach"))
        ),
        "season",
    )
    cost_per_war = ratio(
        deterministic_sum(least("salary", "reach")), deterministic_sum("total_war")
    )
    return _fit_weighted_trend(
        with_bounds_df.groupBy("season").agg(ln(cost_per_war), count("*"))
    )


def fit_aging_trend(batting: DataFrame, pitching: DataFrame) -> RegressionLine:
    """Fit a linear trend to the yearly change in WAR per full season by age, smoothing over ages with little data."""
    curve = aging_curve({"batting": batting, "pitching": pitching})
    return _fit_weighted_trend(
        curve.select("age", "mean_change", "pairs")
    ) or RegressionLine(0.0, 0.0)


def get_remaining_contract_years(payroll: DataFrame, as_of: int) -> DataFrame:
    """Return one row per player and year after ``as_of`` with a guaranteed salary in their latest payroll season.

    If the player has multiple records in that season, the largest amount for each year is used.
    """
    history_df = filter_not_null(payroll, "player_id").filter(col("season") <= as_of)
    latest_seasons = history_df.groupBy("player_id").agg(
        F.max("season").alias("season")
    )
    guaranteed_df = history_df.filter(col("contract_status") == GUARANTEED)
    return (
        explode_future_years(
            guaranteed_df,
            "future_salaries",
            "player_id",
            "season",
            "team",
            "player_name",
        )
        .filter((col("due_year") > as_of) & (col("amount") > 0))
        .groupBy("player_id", "season", "due_year")
        .agg(F.max(struct("amount", "team", "player_name")).alias("due"))
        .join(latest_seasons.hint("merge"), ["player_id", "season"], "left_semi")
    )


def _get_latest_projections(
    batting: DataFrame, pitching: DataFrame, as_of: int
) -> DataFrame:
    """Return each player's projection from their latest season, with that season's age and workload."""
    examples = materialize_scratch_table(
        build_projection_examples(batting, pitching), "examples"
    )
    projections = project_war(fit_projection(examples, as_of), examples)
    return projections.groupBy(col("idfg").cast("string").alias("player_id")).agg(
        F.max(struct("season", "projected_war", "age", "workload")).alias("last")
    )


def remaining_contract_surplus(
    payroll: DataFrame,
    player_seasons: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    as_of: int,
) -> DataFrame:
    """Estimate the surplus of each guaranteed contract that extends past ``as_of``, using no data after that season.

    Each year's WAR is the player's projection, adjusted for aging at the player's workload and floored at
    replacement level, since a team can bench a player. WAR is valued at that year's market rate, and
    ``surplus`` is the total value minus the remaining salary. Players without stats are projected at zero WAR.
    """
    player_seasons, batting, pitching = (
        df.filter(col("season") <= as_of) for df in (player_seasons, batting, pitching)
    )
    tasks = (
        lambda: fit_market_trend(player_seasons),
        lambda: fit_aging_trend(batting, pitching),
        lambda: _get_latest_projections(batting, pitching, as_of),
    )
    market_trend, aging_trend, projections = run_concurrently(
        payroll.sparkSession, lambda task: task(), tasks
    )

    # The projection already includes the first year of aging. Later yearly changes are linear in age, so their
    # sum is the number of years times the change at the midpoint age.
    aging_years = col("due_year") - col("last.season") - 1
    mean_change = aging_trend.intercept + aging_trend.slope * (
        col("last.age") + (aging_years + 1) / 2
    )
    age_adjusted_war = col("last.projected_war") + null_to_zero(
        aging_years * mean_change * col("last.workload")
    )
    war = greatest(age_adjusted_war, lit(0.0))
    market_rate = (
        exp(market_trend.intercept + market_trend.slope * col("due_year"))
        if market_trend
        else lit(None)
    )
    market_value = F.round(F.sum(war * market_rate))
    remaining_salary = F.sum("due.amount")
    largest_payment = F.max("due")
    return (
        get_remaining_contract_years(payroll, as_of)
        .join(projections, "player_id", "left")
        .groupBy("player_id", "season")
        .agg(
            largest_payment["player_name"].alias("player_name"),
            largest_payment["team"].alias("team"),
            count("*").alias("years_left"),
            F.max("due_year").alias("last_year"),
            remaining_salary.alias("remaining_salary"),
            deterministic_sum(war).alias("projected_war"),
            market_value.alias("market_value"),
            (market_value - remaining_salary).alias("surplus"),
        )
    )
