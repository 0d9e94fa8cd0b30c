"""Team metrics derived from player movement: talent flow PageRank and pay premiums."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    nullif,
    posexplode,
    when,
)

from winledger.analytics.careers import next_season_value
from winledger.domain import ARBITRATION, GUARANTEED
from winledger.functions.numbers import null_to_zero
from winledger.operators.graphs import DAMPING, solve_fixed_point, pagerank
from winledger.operators.joins import lookup_join
from winledger.sources.scratch import materialize_scratch_table


def talent_flow_rank(player_seasons: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Count each team's inbound and outbound moves between seasons and compute its PageRank in the move graph."""
    next_team = nullif(next_season_value("main_team"), col("main_team"))
    # Keep players who do not move, with a null target, so that every team appears as a source.
    edges = materialize_scratch_table(
        player_seasons.select(
            col("main_team").alias("source"), next_team.alias("target")
        )
        .groupBy("source", "target")
        .agg(count("target").alias("weight")),
        "flows",
    )
    teams = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) as (node, arrived, departed)"
        )
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("arrived").alias("moves_in"), F.sum("departed").alias("moves_out"))
    )
    scores = pagerank(
        teams.select("node"), edges.filter(col("target").isNotNull()), damping
    )
    return teams.join(scores, "node").withColumnRenamed("node", "team")


def team_pay_premium(
    player_seasons: DataFrame, player_penalty: float = 1, team_penalty: float = 5
) -> DataFrame:
    """Estimate each team's salary multiplier relative to what other teams pay for the same players.

    Fits a ridge regression with player and team effects to negotiated log salaries, centered by season and
    contract status. Given the team effects, each player effect is a shrunken mean. Substituting it in leaves a
    linear system over teams only, so the iterative solver never scans player rows.
    """
    salaries = materialize_scratch_table(
        player_seasons.filter("salary > 0 and teams = 1")
        .filter(col("contract_status").isin(GUARANTEED, ARBITRATION))
        .selectExpr(
            "player_id",
            "season",
            "contract_status",
            "main_team as team",
            "ln(salary) as log_salary",
        ),
        "negotiated-salaries",
    )
    market_keys = ["season", "contract_status"]
    market_means = salaries.groupBy(*market_keys).agg(avg("log_salary").alias("usual"))
    # The broadcast table has at most two rows per season, and each window partition at most one.
    career_window = Window.partitionBy("player_id")
    shrinkage_weight = 1 / (count("*").over(career_window) + player_penalty)
    centered_log_salary = col("log_salary") - col("usual")
    observations = salaries.join(broadcast(market_means), market_keys).select(
        "team",
        shrinkage_weight.alias("pull"),
        (
            centered_log_salary
            - F.sum(centered_log_salary).over(career_window) * shrinkage_weight
        ).alias("residual"),
        collect_list("team").over(career_window).alias("career_teams"),
    )
    is_first = col("pos") == 0
    coefficients = materialize_scratch_table(
        observations.select(
            "team",
            "pull",
            "residual",
            posexplode("career_teams").alias("pos", "source"),
        )
        .groupBy("team", "source")
        .agg(
            F.sum("pull").alias("pull"),
            count_if(is_first).alias("observations"),
            F.sum(when(is_first, col("residual"))).alias("residual"),
        ),
        "couplings",
    )
    is_diagonal = col("source") == col("team")
    diagonal = (
        F.sum("observations") + team_penalty - F.sum(when(is_diagonal, col("pull")))
    )
    teams = coefficients.groupBy("team").agg(
        F.sum("observations").alias("observations"),
        diagonal.alias("stiffness"),
        (null_to_zero(F.sum("residual")) / diagonal).alias("constant"),
    )
    weights = lookup_join(
        coefficients.filter(~is_diagonal), teams.select("team", "stiffness"), ["team"]
    ).selectExpr("source", "team as target", "pull / stiffness as weight")
    team_effects = solve_fixed_point(
        teams.selectExpr("team as node", "constant"), weights
    )
    premiums = team_effects.select(
        col("node").alias("team"), exp("value").alias("premium")
    )
    return teams.select("team", "observations").join(premiums, "team")
