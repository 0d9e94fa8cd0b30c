"""Project next season's WAR from a player's age and last three seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from winledger.analytics.careers import next_season_value
from winledger.domain import FULL_SEASON_VOLUME, STATS_KINDS, VOLUME_COLUMN
from winledger.functions import metrics
from winledger.functions.numbers import null_to_zero, round_to_precision
from winledger.learning.history import with_lagged_seasons
from winledger.learning.linear import LinearModel
from winledger.operators.frames import union_all
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Store

MODEL = "war_projection_model"

# Interaction terms give the latest season more weight for players with no earlier seasons.
_FEATURES = [
    "war",
    "pitching_war",
    "batting_load",
    "pitching_load",
    "pitching_load is not null",
    "war / (workload + 0.25)",
    "least(greatest(coalesce(age, 28), 18), 45) - 28",
    "one_back is not null",
    "if(one_back is not null, war, null)",
    "one_back.war",
    "one_back.workload",
    "two_back is not null",
    "if(two_back is not null, war, null)",
    "two_back.war",
    "two_back.workload",
]


def build_projection_examples(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Build one row per ``idfg`` and season from the raw stats, with lag features and the ``next_war`` label.

    ``workload`` is playing time as a fraction of a full season. Duplicate rows are merged by taking the
    maximum of each column.
    """
    stat_lines = union_all(
        stats.select(
            "idfg",
            "season",
            "age",
            col("war").alias(f"{kind}_war"),
            (greatest(VOLUME_COLUMN[kind], lit(0)) / FULL_SEASON_VOLUME[kind]).alias(
                f"{kind}_load"
            ),
        )
        for kind, stats in zip(STATS_KINDS, (batting, pitching))
    )
    seasons = stat_lines.groupBy("idfg", "season").agg(
        *(F.max(name).alias(name) for name in stat_lines.columns[2:])
    )
    seasons = seasons.withColumns(
        {
            "war": round_to_precision(metrics.total_war("batting_war", "pitching_war")),
            "workload": null_to_zero("batting_load") + null_to_zero("pitching_load"),
        }
    )
    lagged_df = with_lagged_seasons(seasons, "idfg", ["war", "workload"])
    return lagged_df.withColumn("next_war", next_season_value("war", ["idfg"]))


def fit_projection(examples: DataFrame, cutoff_season: int) -> LinearModel:
    """Train on pairs of consecutive seasons that end no later than ``cutoff_season``."""
    train_df = examples.filter(
        (col("season") < cutoff_season) & col("next_war").isNotNull()
    )
    return LinearModel.fit(train_df, _FEATURES, "next_war")


def project_war(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add ``projected_war``, the projection for the season following each row's season."""
    return examples.withColumn("projected_war", round_to_precision(model.score()))


def _evaluate_holdout(projections: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of two baselines: last season's WAR and last season's league mean."""
    return projections.selectExpr(
        "count(actual_war) as held_out_rows",
        "sqrt(avg(pow(projected_war - actual_war, 2))) as model_error",
        "sqrt(avg(pow(last_war - actual_war, 2))) as last_season_error",
        "sqrt(var_pop(actual_war) + pow(avg(last_war) - avg(actual_war), 2)) as league_mean_error",
    )


def war_projection(
    batting: DataFrame,
    pitching: DataFrame,
    holdout_season: int,
    model_store: Store,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Project WAR for a season. Train and save a model on earlier seasons if ``retrain``, else load the saved one."""
    examples = materialize_scratch_table(
        build_projection_examples(batting, pitching), "examples"
    )
    model = (
        fit_projection(examples, holdout_season - 1)
        if retrain
        else LinearModel.load(model_store, MODEL)
    )
    projections = project_war(
        model, examples.filter(col("season") == holdout_season - 1)
    ).selectExpr("idfg", "war as last_war", "next_war as actual_war", "projected_war")
    if retrain:
        model.save(model_store, MODEL, _evaluate_holdout(projections))
    return projections
