"""Model the risk that a paid player does not reach qualifying playing time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp

from winledger.domain import FIRST_SEASON, FULL_SEASON_IP, FULL_SEASON_PA
from winledger.learning.history import with_lagged_seasons
from winledger.learning.linear import LinearModel
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Store

MODEL = "qualification_risk_model"

# For the target season, only age, service time and salary are known in advance.
_FEATURES = [
    "least(greatest(coalesce(age, 28), 18), 45) - 28",
    "least(greatest(service_time, 0), 12)",
    "service_time < 1",
    "ln(greatest(salary, 1e5) / 1e6)",
    "ln(least(greatest(salary, 1e5), 1e6) / 1e6)",
    # A missing prior season indicates a new player, except in the first season of the dataset.
    f"one_back is null and season <= {FIRST_SEASON}",
    "one_back is not null",
    "one_back.qualified",
    "one_back.pa is not null",
    "one_back.ip is not null",
    "one_back.pa is not null and one_back.ip is not null",
    f"tanh(one_back.pa / {FULL_SEASON_PA})",
    f"tanh(one_back.ip / {FULL_SEASON_IP})",
    "asinh(one_back.total_war)",
    "two_back is not null",
    "two_back.qualified",
    "asinh(two_back.total_war)",
]
_RISK_DECIMALS_FOR_ROC = 4


def build_risk_examples(player_seasons: DataFrame) -> DataFrame:
    """Build one row per player-season with preseason features and a ``missed`` label for failing to qualify."""
    lagged_df = with_lagged_seasons(
        player_seasons, "player_id", ["qualified", "pa", "ip", "total_war"]
    )
    return lagged_df.selectExpr(
        "player_id",
        "season",
        "age",
        "service_time",
        "salary",
        "one_back",
        "two_back",
        "not qualified as missed",
    )


def predict_risks(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add the ``risk`` and ``salary_at_risk`` columns."""
    scored_df = examples.withColumn("risk", F.round(1 / (1 + exp(-model.score())), 6))
    return scored_df.withColumn("salary_at_risk", col("risk") * col("salary"))


def _evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, the mean predicted risk and the observed miss rate."""
    # Rounding the risk limits the window to at most 10,001 bins.
    bins_df = predictions.groupBy(
        "season", F.round("risk", _RISK_DECIMALS_FOR_ROC).alias("step")
    ).agg(
        count_if("missed").alias("missed"),
        count_if(~col("missed")).alias("made"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = (
        F.sum("made").over(Window.partitionBy("season").orderBy("step"))
        - col("made") / 2
    )
    return bins_df.withColumn("safer", negatives_below).selectExpr(
        "coalesce(sum(missed + made), 0) as held_out_rows",
        "try_divide(sum(missed * safer), double(sum(missed)) * sum(made)) as area_under_roc",
        "sum(risk) / sum(missed + made) as mean_risk",
        "sum(missed) / sum(missed + made) as missed_share",
    )


def qualification_risk(
    player_seasons: DataFrame,
    holdout_season: int,
    model_store: Store,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Predict a season's risks. Train and save a model on earlier seasons if ``retrain``, else load the saved one."""
    examples = materialize_scratch_table(
        build_risk_examples(player_seasons), "examples"
    )
    holdout_df = examples.filter(col("season") == holdout_season)
    if retrain:
        model = LinearModel.fit(
            examples.filter(col("season") < holdout_season),
            _FEATURES,
            "missed",
            logistic=True,
        )
        model.save(
            model_store, MODEL, _evaluate_holdout(predict_risks(model, holdout_df))
        )
    else:
        model = LinearModel.load(model_store, MODEL)
    return predict_risks(model, holdout_df).select(
        "player_id", "salary", "missed", "risk", "salary_at_risk"
    )
