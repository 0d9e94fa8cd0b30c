"""Market analytics: cost per WAR estimates, their uncertainty, and players priced below the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    isnull,
    percentile,
    stddev,
    stddev_pop,
    try_divide,
    when,
)

from winledger.domain import GUARANTEED, QUALIFYING_VOLUME, VOLUME_COLUMN
from winledger.functions import metrics
from winledger.functions.numbers import exact, deterministic_sum, ratio
from winledger.operators.ordering import MINIMUM, descending, with_preceding_aggregate
from winledger.operators.statistics import (
    bootstrap_means,
    exact_median,
    fit_huber_regression,
)
from winledger.operators.wide import (
    explode_column_names,
    unpivot_non_null,
    numeric_columns,
)
from winledger.sources.scratch import checkpoint, materialize_scratch_table
from winledger.warehouse.valuations import MARKET_RATE_COLUMN

# Minimum sample size for a confidence interval, regression or correlation.
MIN_OBSERVATIONS = 30
BOOTSTRAP_RESAMPLES = 500
# Residual, in dollars, beyond which the Huber regression treats a salary as an outlier.
HUBER_THRESHOLD = 3_000_000


def season_market_rate(valuations: DataFrame) -> DataFrame:
    """Compute each season's cost per WAR as a mean of ratios (as in the marts), a pooled ratio and an exact median.

    Players with near-zero WAR inflate the mean; the other two estimates show by how much.
    """
    is_priced = col("total_war") > 0
    prices = materialize_scratch_table(
        valuations.select("season", "salary", "total_war", "dollars_per_war"), "prices"
    )
    rates = prices.groupBy("season").agg(
        count_if(is_priced).alias("priced_rows"),
        avg("dollars_per_war").alias("mean_rate"),
        ratio(
            *(F.sum(when(is_priced, col(name))) for name in ("salary", "total_war"))
        ).alias("pooled_rate"),
    )
    medians = exact_median(prices, "season", "dollars_per_war").withColumnRenamed(
        "median", "median_rate"
    )
    return rates.join(medians, "season", "left")


def market_rate_interval(
    valuations: DataFrame, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute the standard error and 95% bootstrap confidence interval of each season's market rate."""
    prices = checkpoint(
        valuations.filter(col("total_war") > 0).select("season", "dollars_per_war")
    )
    rates = (
        prices.groupBy("season")
        .agg(
            count("*").alias("priced_rows"), avg("dollars_per_war").alias("market_rate")
        )
        .filter(col("priced_rows") >= MIN_OBSERVATIONS)
    )
    intervals = (
        bootstrap_means(prices, "season", "dollars_per_war", resamples)
        .groupBy("season")
        .agg(
            stddev("mean").alias("std_error"),
            percentile("mean", 0.025).alias("lower_rate"),
            percentile("mean", 0.975).alias("upper_rate"),
        )
    )
    return rates.join(intervals, "season")


def filter_paid_qualified(player_seasons: DataFrame) -> DataFrame:
    """Filter to qualified player-seasons with a positive salary."""
    return player_seasons.filter(col("qualified") & (col("salary") > 0))


def robust_market_line(
    player_seasons: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Estimate each season's base salary and marginal price per WAR by Huber regression on guaranteed contracts.

    The influence of each residual is capped at ``threshold`` dollars.
    """
    contracts = checkpoint(
        filter_paid_qualified(player_seasons)
        .filter(col("contract_status") == GUARANTEED)
        .select("season", "total_war", "salary")
    )
    eligible_seasons = (
        contracts.groupBy("season")
        .agg(
            count("*").alias("players"),
            (F.min("total_war") < F.max("total_war")).alias("has_slope"),
        )
        .filter(col("has_slope") & (col("players") >= MIN_OBSERVATIONS))
    )
    eligible_contracts = contracts.join(
        broadcast(eligible_seasons), "season", "left_semi"
    )
    return eligible_seasons.join(
        fit_huber_regression(
            eligible_contracts, "season", "total_war", "salary", threshold
        ),
        "season",
    ).selectExpr(
        "season", "players", "intercept as base_salary", "slope as price_per_war"
    )


def salary_war_frontier(player_seasons: DataFrame) -> DataFrame:
    """Return the players on each season's Pareto frontier of low salary and high WAR.

    A player is on the frontier if they have the minimum salary for their WAR and all higher-WAR players cost more.
    """
    join_keys = ["season", "total_war", "salary"]
    candidates = filter_paid_qualified(player_seasons).select(
        "season", "player_id", "main_team", "salary", "total_war"
    )
    players = materialize_scratch_table(candidates, "offers")
    min_salaries = players.groupBy("season", "total_war").agg(
        F.min("salary").alias("salary")
    )
    with_running_min = with_preceding_aggregate(
        min_salaries,
        ["season"],
        [descending("total_war")],
        "rival",
        col("salary"),
        MINIMUM,
    )
    frontier = with_running_min.filter(isnull("rival") | (col("salary") < col("rival")))
    return players.join(frontier, join_keys, "left_semi").select(*players.columns)


def contract_status_efficiency(qualified: DataFrame) -> DataFrame:
    """Compute salary share, WAR share and cost per WAR for each season and contract status."""

    def share_of_season(column_name: str) -> Column:
        # Window partitions are small: each season has one aggregated row per contract status.
        return ratio(
            column_name,
            F.sum(exact(column_name)).over(Window.partitionBy("season")).cast("double"),
        )

    totals = qualified.groupBy("season", "contract_status").agg(
        count("*").alias("players"),
        deterministic_sum("salary").alias("total_salary"),
        deterministic_sum("total_war").alias("total_war"),
        count_if(col("dollars_per_war") < col(MARKET_RATE_COLUMN)).alias("bargains"),
    )
    return totals.select(
        "season",
        "contract_status",
        "players",
        "total_salary",
        "total_war",
        metrics.cost_per_war("total_salary", "total_war").alias("dollars_per_war"),
        share_of_season("total_salary").alias("salary_share"),
        share_of_season("total_war").alias("war_share"),
        "bargains",
    )


def compute_war_correlations(stats: DataFrame, kind: str) -> DataFrame:
    """Compute the Pearson correlation of each numeric statistic with WAR among qualified players."""
    qualified = stats.filter(col(VOLUME_COLUMN[kind]) >= QUALIFYING_VOLUME[kind])
    measure_columns = numeric_columns(stats, except_for=("idfg", "season", "war"))
    has_variance = (F.min("value") < F.max("value")) & (F.min("war") < F.max("war"))
    # Spark's built-in corr raises an error on a constant column, even when guarded by a condition.
    pearson = try_divide(
        covar_pop("value", "war"), stddev_pop("value") * stddev_pop("war")
    )
    correlations = (
        unpivot_non_null(qualified.filter("war is not null"), measure_columns, ["war"])
        .groupBy("column_no")
        .agg(
            count("*").alias("pairs"),
            when(has_variance & (count("*") >= MIN_OBSERVATIONS), pearson).alias(
                "correlation"
            ),
        )
    )
    measure_names = stats.sparkSession.range(0, 1, numPartitions=1).select(
        explode_column_names(measure_columns)
    )
    return (
        measure_names.join(correlations, "column_no", "left")
        .drop("column_no")
        .fillna({"pairs": 0})
    )
