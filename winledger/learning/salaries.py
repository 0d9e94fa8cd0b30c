"""Predict a player's salary from contract status, service time and history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, greatest, lit, percentile_approx

from winledger.domain import ARBITRATION, GUARANTEED, PRE_ARBITRATION
from winledger.learning.history import with_lagged_seasons
from winledger.learning.linear import LinearModel
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Store
from winledger.warehouse.players import OTHER_STATUS

MODEL = "salary_model"

# To avoid leakage, no feature uses the target season's salary or performance. Log transforms and clipping
# limit the impact of data entry errors.
_BASE_FEATURES = {
    "service": "least(greatest(service_time, 0), 12)",
    "no_service": "service_time is null",
    "years_old": "least(greatest(coalesce(age, 28), 18), 45) - 28",
    "was_paid": "one_back.salary > 0",
    "last_pay": "if(was_paid, ln(one_back.salary / 1e6), 0)",
    "was_guaranteed": f"was_paid and one_back.contract_status = '{GUARANTEED}'",
    "guaranteed_pay": "if(was_guaranteed, last_pay, 0)",
    "was_arbitrated": f"was_paid and one_back.contract_status = '{ARBITRATION}'",
    "arbitrated_pay": "if(was_arbitrated, last_pay, 0)",
    "was_regular": "one_back.qualified",
    "last_wins": "asinh(one_back.total_war)",
    "earlier_wins": "asinh(two_back.total_war)",
}

# Each contract status is a separate market, so it gets its own intercept and its own weight for every feature.
_FEATURES = [
    f"if(contract_status = '{status}', {feature}, null)"
    for status in (GUARANTEED, ARBITRATION, PRE_ARBITRATION, OTHER_STATUS)
    for feature in ("1", *_BASE_FEATURES)
]


def build_salary_examples(player_seasons: DataFrame) -> DataFrame:
    """Build the model's base features for player-seasons with a positive salary."""
    lag_cols = ["salary", "contract_status", "qualified", "total_war"]
    lagged_df = with_lagged_seasons(player_seasons, "player_id", lag_cols).filter(
        col("salary") > 0
    )
    feature_exprs = (
        f"{expression} as {name}" for name, expression in _BASE_FEATURES.items()
    )
    return lagged_df.selectExpr(
        "player_id", "season", "contract_status", "salary", *feature_exprs
    )


def predict_salaries(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_salary``, rounded to whole dollars with a minimum of one dollar."""
    return examples.withColumn(
        "predicted_salary", greatest(F.round(exp(model.score())), lit(1))
    )


def _evaluate_holdout(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a median-per-contract-status baseline."""
    medians = train_df.groupBy("contract_status").agg(
        percentile_approx("salary", 0.5).alias("median")
    )
    return predictions.join(broadcast(medians), "contract_status", "left").selectExpr(
        "count(*) as held_out_rows",
        "avg(abs(ln(predicted_salary / salary))) as model_error",
        "avg(abs(ln(median / salary))) as status_median_error",
    )


def salary_model(
    player_seasons: DataFrame,
    holdout_season: int,
    model_store: Store,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Predict a season's salaries. Train and save a model on earlier seasons if ``retrain``, else load the saved one."""
    examples = materialize_scratch_table(
        build_salary_examples(player_seasons), "examples"
    )
    holdout_df = examples.filter(col("season") == holdout_season)
    if retrain:
        train_df = examples.filter(col("season") < holdout_season)
        model = LinearModel.fit(train_df, _FEATURES, "ln(salary)")
        model.save(
            model_store,
            MODEL,
            _evaluate_holdout(predict_salaries(model, holdout_df), train_df),
        )
    else:
        model = LinearModel.load(model_store, MODEL)
    return predict_salaries(model, holdout_df).select(
        "player_id", "salary", "predicted_salary"
    )
