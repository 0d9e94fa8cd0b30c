"""Player value metrics: WAR, tiers, cost per WAR and surplus value."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from winledger.domain import QUALIFYING_IP, QUALIFYING_PA, WAR_TIERS
from winledger.functions.numbers import as_column, null_to_zero, ratio

MILLION = 1_000_000


def total_war(batting_war: Column | str, pitching_war: Column | str) -> Column:
    """Add batting and pitching WAR, treating null as zero."""
    return null_to_zero(batting_war) + null_to_zero(pitching_war)


def player_type(has_batting: Column, has_pitching: Column) -> Column:
    """Classify a player as ``two_way``, ``batter`` or ``pitcher`` by leaderboard presence; null if on neither."""
    return (
        when(has_batting & has_pitching, "two_way")
        .when(has_batting, "batter")
        .when(has_pitching, "pitcher")
    )


def is_qualified(
    min_pa: float = QUALIFYING_PA, min_ip: float = QUALIFYING_IP
) -> Column:
    """Check whether a row meets the playing time threshold, based on ``player_type``, ``pa`` and ``ip``.

    Two-way players always qualify. A null result means not qualified.
    """
    role = col("player_type")
    return (
        (role == "two_way")
        | ((role == "batter") & (col("pa") >= min_pa))
        | ((role == "pitcher") & (col("ip") >= min_ip))
    )


def war_tier(war: Column | str) -> Column:
    """Return the highest tier whose lower bound the WAR meets."""
    war = as_column(war)
    return coalesce(
        *(
            when(war >= lower_bound, tier)
            for tier, lower_bound in reversed(WAR_TIERS.items())
        )
    )


def cost_per_war(cost: Column | str, war: Column | str) -> Column:
    """Return dollars per WAR, or null unless WAR is positive."""
    return ratio(cost, war)


def value_above_market(
    market_rate: Column | str, war: Column | str, salary: Column | str
) -> Column:
    """Return WAR valued at the market rate minus salary, or null unless WAR is positive."""
    war = as_column(war)
    return when(war > 0, as_column(market_rate) * war - as_column(salary))


def war_per_workload(
    war: Column | str, volume: Column | str, full_season_volume: float
) -> Column:
    """Scale WAR to a full season of playing time; null unless playing time is positive."""
    return ratio(war, volume) * full_season_volume


def war_per_million(war: Column | str, salary: Column | str) -> Column:
    """Return WAR per million dollars, which may be negative; null unless salary is positive."""
    return ratio(war, as_column(salary) / MILLION)


def tax_salary_delta(tax_estimate: Column | str, salary: Column | str) -> Column:
    """Return the luxury tax estimate minus the counted salary, or null if there is no estimate."""
    return as_column(tax_estimate) - as_column(salary)
