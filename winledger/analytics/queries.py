"""Market, team, career, contract and identity analytics queries over the tables at a given location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from winledger.analytics import (
    best_roster,
    careers,
    contracts,
    deals,
    identity,
    market,
    movement,
    roster_building,
    sketches,
    teams,
)
from winledger.domain import LAST_SEASON, STATS_KINDS
from winledger.operators.frames import union_tagged
from winledger.operators.graphs import DAMPING
from winledger.warehouse import Warehouse


def _tables(spark: SparkSession, location: str, *table_names: str) -> list[DataFrame]:
    return list(Warehouse(spark, location).tables(table_names).values())


def season_market_rate(spark: SparkSession, location: str) -> DataFrame:
    """Compute dollars per WAR for each season as a mean of ratios, a pooled rate and an exact median.

    The marts use the mean of ratios, which is inflated by players with near-zero WAR. The other two
    measures show the size of that bias.
    """
    return market.season_market_rate(Warehouse(spark, location)["valuations"])


def market_rate_interval(
    spark: SparkSession, location: str, resamples: int = market.BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of each season's market rate."""
    return market.market_rate_interval(
        Warehouse(spark, location)["valuations"], resamples
    )


def robust_market_line(
    spark: SparkSession, location: str, threshold: float = market.HUBER_THRESHOLD
) -> DataFrame:
    """Fit each season's base salary and marginal cost per WAR on guaranteed contracts with Huber regression.

    Salaries with a residual above ``threshold`` dollars are down-weighted, so data entry errors and
    star contracts do not skew the fit.
    """
    return market.robust_market_line(
        Warehouse(spark, location)["player_seasons"], threshold
    )


def salary_war_frontier(spark: SparkSession, location: str) -> DataFrame:
    """Return the qualified players on each season's Pareto frontier of salary and WAR."""
    return market.salary_war_frontier(Warehouse(spark, location)["player_seasons"])


def contract_status_efficiency(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate salary and WAR by season and contract status to show young players' lower cost per WAR."""
    return market.contract_status_efficiency(
        Warehouse(spark, location)["dollars_per_war_qualified"]
    )


def stat_war_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Compute the correlation of each batting and pitching metric with WAR among regular players."""
    stats = Warehouse(spark, location).tables(STATS_KINDS)
    return union_tagged(
        {kind: market.compute_war_correlations(stats[kind], kind) for kind in stats},
        "table_name",
    )


def best_roster_under_budget(
    spark: SparkSession,
    location: str,
    size: int = best_roster.ROSTER_SIZE,
    budget: float = best_roster.BUDGET,
) -> DataFrame:
    """Select the roster that approximately maximizes WAR within a budget for each season.

    The selection uses hindsight and ignores positions, so it serves as a best-case benchmark for real teams.
    """
    return best_roster.best_roster_under_budget(
        Warehouse(spark, location)["player_seasons"], size, budget
    )


def approx_cost_quantiles(
    spark: SparkSession,
    location: str,
    percentiles: Sequence[int] = sketches.PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of salary and dollars per WAR by season and contract status."""
    return sketches.compute_cost_quantiles(
        Warehouse(spark, location)["valuations"], percentiles
    )


def approx_distinct_players(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct player counts per team, league and season, and overall."""
    return sketches.estimate_distinct_players(
        *_tables(spark, location, "stg_payroll_players", "dim_teams")
    )


def payroll_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each team's full payroll, including buyouts and subsidies, with its luxury-tax estimate.

    Reads the raw tables so that no rows are filtered out. A large ``unexplained`` value suggests a bad load.
    """
    raw_dfs = _tables(
        spark, location, "payroll_players", "payroll_other_payments", "payroll_summary"
    )
    return teams.payroll_reconciliation(*raw_dfs)


def unproductive_salary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize salary that is excluded from the team mart or produced no positive WAR.

    The team mart only counts qualified players, which overstates the efficiency of teams with injured stars.
    """
    return teams.unproductive_salary(Warehouse(spark, location)["valuations"])


def league_division_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up salary, WAR and the most efficient team by division, league and season."""
    return teams.league_division_rollup(Warehouse(spark, location)["team_seasons"])


def team_year_over_year(
    spark: SparkSession, location: str, span: int = teams.RECENT_SEASONS
) -> DataFrame:
    """Compute each team's year-over-year change in salary and WAR, and its rolling efficiency."""
    return teams.team_year_over_year(Warehouse(spark, location)["team_seasons"], span)


def corrected_team_value(spark: SparkSession, location: str) -> DataFrame:
    """Compare the mart's team efficiency and rank with those after deduplicating and splitting traded players' WAR."""
    return roster_building.corrected_team_value(
        *_tables(spark, location, "team_shares", "team_seasons")
    )


def payroll_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Measure each team's payroll concentration by top earner's share and Gini coefficient."""
    return roster_building.payroll_concentration(Warehouse(spark, location)["team_pay"])


def roster_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the players, salary and WAR each team gained and lost since the previous season."""
    return roster_building.roster_turnover(Warehouse(spark, location)["team_shares"])


def talent_flow_rank(
    spark: SparkSession, location: str, damping: float = DAMPING
) -> DataFrame:
    """Score each team by its inflow of players between seasons.

    The score is a PageRank, so a player arriving from a high-scoring team carries more weight.
    """
    return movement.talent_flow_rank(
        Warehouse(spark, location)["player_seasons"], damping
    )


def team_pay_premium(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the premium or discount each team pays relative to other teams for the same players.

    Players who change teams make it possible to separate a team that overpays from one with expensive players.
    """
    return movement.team_pay_premium(Warehouse(spark, location)["player_seasons"])


def player_career_value(spark: SparkSession, location: str) -> DataFrame:
    """Compute each player's career salary, WAR and best season, ranked across all players."""
    return careers.player_career_value(Warehouse(spark, location)["player_seasons"])


def player_team_history(spark: SparkSession, location: str) -> DataFrame:
    """List each player's continuous stints with each team, in order and with the salary paid."""
    return careers.player_team_history(
        Warehouse(spark, location)["stg_payroll_players"]
    )


def traded_player_war_split(spark: SparkSession, location: str) -> DataFrame:
    """Allocate a traded player's WAR across the paying teams instead of crediting it to each in full."""
    staging_dfs = _tables(
        spark, location, "stg_payroll_players", "stg_batting", "stg_pitching"
    )
    return careers.traded_player_war_split(*staging_dfs)


def war_tier_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Summarize season-to-season transitions between WAR tiers, including players who leave all payrolls."""
    return careers.war_tier_transitions(Warehouse(spark, location)["player_seasons"])


def aging_curve(spark: SparkSession, location: str) -> DataFrame:
    """Compute the change in batters' and pitchers' WAR rates from one age to the next.

    Each player is compared with their own previous season to limit survivorship bias, since only good
    players remain active at older ages.
    """
    return careers.aging_curve(Warehouse(spark, location).tables(STATS_KINDS))


def future_obligations(spark: SparkSession, location: str) -> DataFrame:
    """Compute each team's committed payroll for every future year, as of each season.

    Includes salaries and other payments. Excludes years that only have a status label such as 'ARB 2'.
    """
    warehouse = Warehouse(spark, location).spread("payroll_players")
    return contracts.future_obligations(
        warehouse["stg_payroll_players"], warehouse["stg_payroll_other_payments"]
    )


def free_agent_classes(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the players, salary and WAR reaching free agency in each future year, as of each season."""
    payroll_df = Warehouse(spark, location).spread("payroll_players")[
        "stg_payroll_players"
    ]
    return contracts.free_agent_classes(
        payroll_df, Warehouse(spark, location)["player_seasons"]
    )


def contract_terms(spark: SparkSession, location: str) -> DataFrame:
    """Parse length and value from contract strings such as '3yr/$20.25M' and check them against the listed AAV."""
    return contracts.contract_terms(Warehouse(spark, location)["payroll_players"])


def contract_clause_extraction(spark: SparkSession, location: str) -> DataFrame:
    """Extract options, buyouts, opt-outs, deferrals, bonuses and no-trade terms from free-text notes.

    Returns one row per clause, with its year, amount and condition when present.
    """
    return contracts.contract_clauses(Warehouse(spark, location)["payroll_players"])


def arbitration_raises(spark: SparkSession, location: str) -> DataFrame:
    """Compute the expected arbitration raise by the previous season's status and WAR tier."""
    return deals.arbitration_raises(Warehouse(spark, location)["player_seasons"])


def commitment_outcomes(
    spark: SparkSession, location: str, last_season: int = LAST_SEASON
) -> DataFrame:
    """Count how many salaries listed for the next season were later paid, raised, cut or not paid."""
    payroll_df = Warehouse(spark, location).spread("payroll_players")[
        "stg_payroll_players"
    ]
    return deals.commitment_outcomes(payroll_df, last_season)


def contract_length_returns(spark: SparkSession, location: str) -> DataFrame:
    """Compute the cost per WAR of guaranteed contracts by contract length."""
    return deals.contract_length_returns(
        *_tables(spark, location, "stg_payroll_players", "player_seasons")
    )


def missing_id_matches(spark: SparkSession, location: str) -> DataFrame:
    """Suggest stats IDs for payroll rows that lack one by fuzzy matching names within the season.

    A salary without an ID cannot be joined to its WAR. An ID is only suggested if it is the unique best match.
    """
    return identity.missing_id_matches(
        *_tables(spark, location, "stg_payroll_players", *STATS_KINDS)
    )


def player_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster payroll records by player across changed IDs, missing IDs and name spelling variants.

    A player's provisional ID is replaced on reaching the major leagues, which would otherwise split a career.
    """
    return identity.player_identity_clusters(
        Warehouse(spark, location)["payroll_players"]
    )
