"""Linear models trained with MLlib and scored with a plain SQL expression."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from winledger.operators.frames import literal_dataframe
from winledger.sources.store import Store

log = logging.getLogger(__name__)

_INTERCEPT = "1"
# Light L2 regularization keeps the weights of collinear features stable.
_RIDGE_PENALTY = 1e-3
# Log-odds magnitude to use when the training labels are all true or all false.
_MAX_LOG_ODDS = 20.0


def _to_double_expr(feature: str) -> str:
    return f"coalesce(double({feature}), 0d)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by feature. Each feature is a SQL expression, with null treated as zero.

    The expressions are saved with the weights, so a stored model is human-readable and can be scored in
    Spark's generated code without MLlib.
    """

    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        *,
        logistic: bool = False,
    ) -> "LinearModel":
        """Fit a linear regression, or a logistic regression for a boolean label. Empty input gives all-zero scores.

        ``df`` is scanned several times, so it should come from a materialized table.
        """
        input_cols = [f"feature_{index}" for index in range(len(features))]
        numeric_df = df.selectExpr(*map(_to_double_expr, [*features, label])).toDF(
            *input_cols, "label"
        )
        min_label, max_label = numeric_df.agg(F.min("label"), F.max("label")).first()
        if min_label is None:
            return cls({_INTERCEPT: 0.0})
        if min_label == max_label:
            return cls(
                {
                    _INTERCEPT: (
                        (2 * min_label - 1) * _MAX_LOG_ODDS if logistic else min_label
                    )
                }
            )
        train_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(numeric_df)
        # Iteratively reweighted least squares needs a few passes over the data; gradient methods need dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial" if logistic else "gaussian", regParam=_RIDGE_PENALTY
        )
        model = estimator.fit(train_df)
        return cls(
            {
                _INTERCEPT: model.intercept,
                **dict(zip(features, model.coefficients.toArray().tolist())),
            }
        )

    def score(self) -> Column:
        """Return the weighted sum of the features: the prediction, or the log-odds for a logistic model."""
        terms = (
            f"({weight!r}d * {_to_double_expr(name)})"
            for name, weight in sorted(self.weights.items())
        )
        return expr(" + ".join(terms))

    def save(self, store: Store, name: str, report: DataFrame) -> None:
        """Save the weights as table ``name`` and the evaluation metrics as ``<name>_report`` in a single update."""
        with store.update() as update:
            weights_df = literal_dataframe(
                store.spark, list(self.weights.items()), "feature string, weight double"
            )
            update.replace(name, weights_df.coalesce(1))
            update.replace(f"{name}_report", report)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Saved %s; on held-out rows: %s",
                name,
                update.read(f"{name}_report").first().asDict(),
            )

    @classmethod
    def load(cls, store: Store, name: str) -> "LinearModel":
        """Load the model saved as ``name``."""
        return cls(dict(store.read(name).collect()))
