"""Team payroll breakdowns and comparisons across divisions and seasons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnull, lit, struct, when

from winledger.domain import TAX_PAYMENTS
from winledger.functions import metrics
from winledger.functions.numbers import exact, deterministic_sum, null_to_zero, ratio
from winledger.operators.frames import union_all
from winledger.warehouse.teams import TAX_ESTIMATE_COLUMN, TEAM_SEASON_KEYS

RECENT_SEASONS = 3


def _sum_where(condition: Column, col_name: str) -> Column:
    return null_to_zero(F.sum(when(condition, col(col_name))))


def payroll_reconciliation(
    players_df: DataFrame, other_payments_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Compute each team's full payroll from the three raw tables and reconcile it with the luxury-tax estimate."""
    line_items_df = union_all(
        [
            players_df.select(*TEAM_SEASON_KEYS, "salary"),
            other_payments_df.select(*TEAM_SEASON_KEYS, "amount", "payment_type"),
            summary_df.select(*TEAM_SEASON_KEYS, TAX_ESTIMATE_COLUMN),
        ]
    )
    is_tax = col("payment_type").eqNullSafe(TAX_PAYMENTS)
    subtotals = {
        "player_salary": null_to_zero(F.sum("salary")),
        "other_payments": _sum_where(~is_tax, "amount"),
        "tax_payments": _sum_where(is_tax, "amount"),
    }
    full_payroll = sum(subtotals.values())
    return line_items_df.groupBy(*TEAM_SEASON_KEYS).agg(
        *(subtotal.alias(name) for name, subtotal in subtotals.items()),
        full_payroll.alias("full_payroll"),
        F.max(TAX_ESTIMATE_COLUMN).alias(TAX_ESTIMATE_COLUMN),
        metrics.tax_salary_delta(F.max(TAX_ESTIMATE_COLUMN), full_payroll).alias(
            "unexplained"
        ),
    )


def unproductive_salary(valuations_df: DataFrame) -> DataFrame:
    """Break down each team's salary by player outcome: no stats, unqualified, no positive WAR, or positive WAR."""
    outcome_expr = (
        when(isnull("player_type"), "no_stats")
        .when(
            metrics.is_qualified(),
            when(col("total_war") > 0, "productive").otherwise("winless"),
        )
        .otherwise("unqualified")
    )
    outcomes = ("no_stats", "unqualified", "winless", "productive")
    subtotals = [_sum_where(col("bought") == outcome, "salary") for outcome in outcomes]
    return (
        valuations_df.withColumn("bought", outcome_expr)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            *(
                subtotal.alias(f"{outcome}_salary")
                for outcome, subtotal in zip(outcomes, subtotals)
            ),
            sum(subtotals).alias("paid_salary"),
            ratio(sum(subtotals[:-1]), sum(subtotals)).alias("unproductive_share"),
        )
    )


def league_division_rollup(team_seasons_df: DataFrame) -> DataFrame:
    """Roll up salary, WAR and the most efficient team by division, league and season."""
    level = lit(["division", "league", "season"])[
        grouping("league") + grouping("division")
    ]
    efficiency = col("war_per_million")
    most_efficient = F.min(when(efficiency.isNotNull(), struct(-efficiency, "team")))
    group_cols = ["season", "league", "division"]
    return (
        team_seasons_df.fillna("unknown", ["league", "division"])
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            count("*").alias("teams"),
            deterministic_sum("total_salary").alias("total_salary"),
            deterministic_sum("total_war").alias("total_war"),
            most_efficient["team"].alias("best_team"),
        )
        .fillna("all", ["league", "division"])
        .withColumn(
            "dollars_per_war", metrics.cost_per_war("total_salary", "total_war")
        )
        .select(
            "level",
            *group_cols,
            "teams",
            "total_salary",
            "total_war",
            "dollars_per_war",
            "best_team",
        )
    )


def team_year_over_year(
    team_seasons_df: DataFrame, span: int = RECENT_SEASONS
) -> DataFrame:
    """Compute each team's change from the immediately preceding season and its rolling ``span``-season efficiency."""
    team_window = Window.partitionBy("team").orderBy("season")
    prev_season_window = team_window.rangeBetween(-1, -1)
    rolling_window = team_window.rangeBetween(1 - span, 0)

    def yoy_change(col_name: str) -> Column:
        return (exact(col_name) - F.max(exact(col_name)).over(prev_season_window)).cast(
            "double"
        )

    def rolling_sum(col_name: str) -> Column:
        return F.sum(exact(col_name)).over(rolling_window).cast("double")

    rolling_efficiency = metrics.war_per_million(
        rolling_sum("total_war"), rolling_sum("total_salary")
    )
    return team_seasons_df.select(
        *TEAM_SEASON_KEYS,
        "total_salary",
        "total_war",
        yoy_change("total_salary").alias("salary_change"),
        yoy_change("total_war").alias("war_change"),
        count("*").over(rolling_window).alias("seasons_in_span"),
        rolling_efficiency.alias("span_war_per_million"),
    )
