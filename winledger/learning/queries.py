"""Entry points for training and scoring models on the warehouse tables at ``location``.

Models and their holdout metrics are saved to the store at ``target``, or to a new scratch directory. With
``retrain=False``, the model already saved there is used for scoring instead.
"""

from pyspark.sql import DataFrame, SparkSession

from winledger.domain import LAST_SEASON, STATS_KINDS
from winledger.learning import projections, risk, salaries, similarity, surplus
from winledger.sources.scratch import create_scratch_dir
from winledger.sources.store import Store
from winledger.warehouse import Warehouse


def _get_model_store(spark: SparkSession, target: str | None) -> Store:
    return Store(spark, target or create_scratch_dir(spark, "models"))


def salary_model(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    season: int = LAST_SEASON,
    retrain: bool = True,
) -> DataFrame:
    """Return each player's actual salary for a season and the salary predicted from earlier seasons.

    The model uses contract status, service time, age and history, but not that season's salary or
    performance. The prediction serves as a budget estimate, and a large residual flags an unusual contract.
    """
    player_seasons = Warehouse(spark, location)["player_seasons"]
    return salaries.salary_model(
        player_seasons, season, _get_model_store(spark, target), retrain=retrain
    )


def war_projection(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    season: int = LAST_SEASON,
    retrain: bool = True,
) -> DataFrame:
    """Project each player's WAR for a season from earlier stats and age.

    Every player who appeared in the previous season gets a projection, along with actual WAR if available.
    """
    stats = Warehouse(spark, location).tables(STATS_KINDS)
    return projections.war_projection(
        *stats.values(), season, _get_model_store(spark, target), retrain=retrain
    )


def qualification_risk(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    season: int = LAST_SEASON,
    retrain: bool = True,
) -> DataFrame:
    """Estimate each paid player's risk of missing qualifying playing time in a season, and the salary at risk."""
    player_seasons = Warehouse(spark, location)["player_seasons"]
    return risk.qualification_risk(
        player_seasons, season, _get_model_store(spark, target), retrain=retrain
    )


def remaining_contract_surplus(
    spark: SparkSession, location: str, as_of: int = LAST_SEASON
) -> DataFrame:
    """Estimate each guaranteed contract's surplus over the years remaining after the ``as_of`` season.

    This is the contract's trade value: projected WAR at future market rates, minus the salary owed.
    """
    tables = Warehouse(spark, location).tables(
        ["stg_payroll_players", "player_seasons", *STATS_KINDS]
    )
    return surplus.remaining_contract_surplus(*tables.values(), as_of)


def comparable_batters(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """Find statistically similar batters in the same season, for use as comparables in salary negotiations.

    The nearest-neighbour search is approximate for seasons with over 2,000 batters, with about 95% recall.
    """
    return similarity.comparable_batters(Warehouse(spark, location)["batting"], k)


def pitcher_archetypes(
    spark: SparkSession, location: str, target: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster qualified pitchers by pitch mix, and save each cluster's centroid and size."""
    return similarity.pitcher_archetypes(
        Warehouse(spark, location)["pitching"], _get_model_store(spark, target), k
    )
