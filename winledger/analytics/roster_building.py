"""Team efficiency, payroll concentration and roster turnover, based on salary and WAR without double counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from winledger.functions import metrics
from winledger.functions.numbers import deterministic_sum, null_to_zero, ratio
from winledger.operators.ordering import (
    ascending,
    descending,
    with_preceding_aggregate,
    with_ranks,
)
from winledger.warehouse.teams import TEAM_SEASON_KEYS


def corrected_team_value(
    team_shares_df: DataFrame, team_seasons_df: DataFrame
) -> DataFrame:
    """Compute each team's efficiency and rank without double counting, alongside the team mart's values.

    The mart includes duplicate payroll rows and credits a traded player's full season to every team. Here a
    player's salary counts once per team and WAR is split across teams. ``places_gained`` is the change in rank.
    """
    corrected_df = (
        team_shares_df.filter("qualified")
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            count("*").alias("players"),
            deterministic_sum("pay").alias("total_salary"),
            deterministic_sum("allocated_war").alias("total_war"),
        )
        .withColumn(
            "war_per_million", metrics.war_per_million("total_war", "total_salary")
        )
    )
    mart_df = team_seasons_df.select(
        *TEAM_SEASON_KEYS, col("war_per_million").alias("mart_war_per_million")
    )
    rank_specs = {
        "efficiency_rank": [descending("war_per_million")],
        "mart_rank": [descending("mart_war_per_million")],
    }
    ranked_df = with_ranks(
        corrected_df.join(mart_df, list(TEAM_SEASON_KEYS)), ["season"], rank_specs
    )
    return ranked_df.withColumn(
        "places_gained", col("mart_rank") - col("efficiency_rank")
    )


def payroll_concentration(team_pay_df: DataFrame) -> DataFrame:
    """Compute the top earner's payroll share and the Gini coefficient for each team-season.

    The coefficient is 0 if all players earn the same and approaches 1 if one player earns everything. It is
    derived from the area under the Lorenz curve (cumulative salary in ascending order).
    """
    pay_counts_df = (
        team_pay_df.filter(col("pay") > 0).groupBy(*TEAM_SEASON_KEYS, "pay").count()
    )
    spend = col("pay") * col("count")
    cumulative_df = with_preceding_aggregate(
        pay_counts_df, TEAM_SEASON_KEYS, [ascending("pay")], "spent_below", spend
    )
    player_count = F.sum("count")
    total_salary = F.sum(spend)
    twice_lorenz_area = F.sum(col("count") * (2 * null_to_zero("spent_below") + spend))
    return cumulative_df.groupBy(*TEAM_SEASON_KEYS).agg(
        player_count.alias("players"),
        total_salary.alias("total_salary"),
        ratio(F.max("pay"), total_salary).alias("top_earner_share"),
        (1 - ratio(twice_lorenz_area, player_count * total_salary)).alias("gini"),
    )


def roster_turnover(team_shares_df: DataFrame) -> DataFrame:
    """Count the players each team retained, gained and lost since the previous season, with salary and WAR totals.

    Departed players contribute the salary and WAR of their last season with the team. A team-season is only
    included if the team has a payroll in both that season and the previous one.
    """
    # Emit each row twice: once for its own season, and once as the prior-season values of the next.
    stacked_df = team_shares_df.selectExpr(
        "player_id",
        "team",
        "stack(2, season, pay, allocated_war, null, null, season + 1, null, null, pay, allocated_war)"
        " as (season, pay, war, last_pay, last_war)",
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("pay", "war", "last_pay", "last_war")
    )
    players_df = stacked_df.groupBy("player_id", *TEAM_SEASON_KEYS).agg(*agg_exprs)
    is_arrival = isnull("last_pay")
    is_departure = isnull("pay")

    def sum_where(condition: Column, col_name: str) -> Column:
        return null_to_zero(F.sum(when(condition, col(col_name))))

    return (
        players_df.groupBy(*TEAM_SEASON_KEYS)
        .agg(
            count_if(~is_arrival & ~is_departure).alias("kept"),
            count_if(is_arrival).alias("arrived"),
            count_if(is_departure).alias("departed"),
            sum_where(is_arrival, "pay").alias("arrived_salary"),
            sum_where(is_departure, "last_pay").alias("departed_salary"),
            sum_where(is_arrival, "war").alias("arrived_war"),
            sum_where(is_departure, "last_war").alias("departed_war"),
        )
        .filter("kept + arrived > 0 and kept + departed > 0")
        .withColumn("retention", col("kept") / (col("kept") + col("departed")))
    )
