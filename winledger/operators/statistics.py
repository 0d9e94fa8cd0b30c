"""Per-group statistics for a small number of arbitrarily large groups, such as seasons.

No group has to fit in a single task. Only a few values per group are broadcast or collected to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    xxhash64,
)

from winledger.functions.numbers import deterministic_sum, null_to_zero
from winledger.operators.frames import literal_dataframe
from winledger.operators.graphs import ConvergenceError
from winledger.operators.ordering import ascending, with_preceding_aggregate
from winledger.session import get_shuffle_partitions
from winledger.sources.scratch import checkpoint

# These percentiles bracket the median with a margin of ten times the sketch's worst-case rank error.
_AROUND_MEDIAN = [0.499, 0.501]
_SKETCH_ACCURACY = 10_000
_VALUES_PER_BOOTSTRAP_BLOCK = 4_000
_MAX_HUBER_PASSES = 200


def exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's ``median``, averaging the two middle values for an even count. Reads ``df`` twice.

    A quantile sketch finds a narrow range around the median. Clamping all values to that range preserves
    the median and leaves only about 0.2% of the values to sort.
    """
    values_df = df.select(group_col, col(value_col).alias("value")).where(
        col("value").isNotNull()
    )
    bounds_df = values_df.groupBy(group_col).agg(
        count("*").alias("size"),
        percentile_approx("value", _AROUND_MEDIAN, _SKETCH_ACCURACY).alias("ends"),
    )
    clamped = least(greatest("value", col("ends")[0]), col("ends")[1])
    counts_df = (
        values_df.join(broadcast(bounds_df), group_col)
        .groupBy(group_col, "size", clamped.alias("value"))
        .count()
    )
    cumulative_df = with_preceding_aggregate(
        counts_df, [group_col], [ascending("value")], "below", col("count")
    )
    contains_midpoint = (col("size") / 2).between(
        null_to_zero("below"), null_to_zero("below") + col("count")
    )
    return (
        cumulative_df.where(contains_midpoint)
        .groupBy(group_col)
        .agg(avg("value").alias("median"))
    )


def bootstrap_means(
    df: DataFrame, group_col: str, value_col: str, num_resamples: int
) -> DataFrame:
    """Compute the ``mean`` of each Poisson bootstrap resample per group.

    Each value gets a Poisson-distributed weight instead of rows being sampled from the whole group, so blocks
    of values can be resampled independently. Blocks and seeds depend only on the data, which makes the result
    deterministic regardless of partitioning or task retries.
    """

    def resample_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("value")
        rng = np.random.default_rng(abs(int(block_pdf["seed"].iloc[0])))
        weights = rng.poisson(
            block_pdf["count"].to_numpy(), (num_resamples, len(block_pdf))
        )
        partial_sums = {
            "total": weights @ block_pdf["value"].to_numpy(),
            "size": weights.sum(axis=1),
        }
        return pd.DataFrame(
            {
                group_col: block_pdf[group_col].iloc[0],
                "resample": np.arange(num_resamples),
                **partial_sums,
            }
        )

    counts_df = checkpoint(
        df.where(col(value_col).isNotNull())
        .groupBy(group_col, col(value_col).alias("value"))
        .count()
    )
    num_blocks_df = counts_df.groupBy(group_col).agg(
        ceil(count("*") / _VALUES_PER_BOOTSTRAP_BLOCK).alias("blocks")
    )
    seed = xxhash64(group_col, pmod(xxhash64("value"), "blocks"))
    output_schema = counts_df.selectExpr(
        group_col, "0L as resample", "0d as total", "0L as size"
    ).schema
    return (
        counts_df.join(broadcast(num_blocks_df), group_col)
        .withColumn("seed", seed)
        .repartition(get_shuffle_partitions(df.sparkSession), "seed")
        .groupBy(group_col, "seed")
        .applyInPandas(resample_block, output_schema)
        .groupBy(group_col, "resample")
        .agg(try_divide(deterministic_sum("total"), F.sum("size")).alias("mean"))
    )


class RegressionLine(NamedTuple):
    intercept: float
    slope: float


def _quadratic_step(fit: Row, weighting: str) -> np.ndarray:
    """Return the step that minimizes a quadratic approximation of the loss; zero along any flat direction."""
    sum_w, sum_wx, sum_wxx = (fit[f"{weighting}_{power}"] for power in range(3))
    return np.linalg.lstsq(
        [[sum_w, sum_wx], [sum_wx, sum_wxx]], [fit.pull_0, fit.pull_1], rcond=1e-13
    )[0]


def _next_candidate_lines(fit: Row, tolerance: float) -> list[RegressionLine]:
    """Return the next candidate lines in order of preference, or an empty list if the fit has converged.

    A Newton step is exact once the outliers are correctly identified. Until then, an iteratively reweighted
    least squares (IRLS) step is a safe fallback because it always reduces the loss.
    """
    newton_step = _quadratic_step(fit, "inlier")
    irls_step = _quadratic_step(fit, "weight")
    if max(*abs(newton_step), *abs(irls_step)) <= tolerance:
        return []
    steps = [
        newton_step,
        newton_step / 2,
        newton_step / 8,
        irls_step,
        3 * irls_step,
        20 * irls_step,
    ]
    return [
        RegressionLine(fit.intercept + float(d_intercept), fit.slope + float(d_slope))
        for d_intercept, d_slope in steps
    ]


def fit_huber_regression(
    df: DataFrame, group_col: str, x_col: str, y_col: str, threshold: float
) -> DataFrame:
    """Fit the ``intercept`` and ``slope`` that minimize each group's Huber loss for a fixed threshold.

    Each iteration evaluates a few candidate lines for all groups in a single aggregation.
    """
    spark = df.sparkSession
    group_type = df.schema[group_col].dataType.simpleString()
    points_df = checkpoint(
        df.groupBy(group_col, col(x_col).alias("x"), col(y_col).alias("y")).count()
    )
    residual = col("y") - col("intercept") - col("slope") * col("x")
    clipped_residual = least(greatest(residual, lit(-threshold)), lit(threshold))
    terms = {
        "pull": clipped_residual,
        "inlier": (F.abs(residual) <= threshold).cast("double"),
        "weight": threshold / greatest(F.abs(residual), lit(threshold)),
    }
    moments = (
        col("count"),
        col("count") * col("x"),
        col("count") * col("x") * col("x"),
    )
    moment_sums = [
        F.sum(term * moment).alias(f"{name}_{power}")
        for name, term in terms.items()
        for power, moment in enumerate(moments)
    ]
    loss = F.sum(
        col("count") * clipped_residual * (residual - clipped_residual / 2)
    ).alias("loss")

    schema = f"{group_col} {group_type}, intercept double, slope double"
    candidates = {
        key: [RegressionLine(0.0, 0.0)]
        for (key,) in points_df.select(group_col).distinct().collect()
    }
    converged = []
    for _ in range(_MAX_HUBER_PASSES):
        if not candidates:
            return literal_dataframe(spark, converged, schema)
        lines = [
            (key, *line, preference)
            for key in candidates
            for preference, line in enumerate(candidates[key])
        ]
        lines_df = literal_dataframe(spark, lines, f"{schema}, preference int")
        fits = (
            points_df.join(broadcast(lines_df), group_col)
            .groupBy(*lines_df.columns)
            .agg(loss, *moment_sums)
            .collect()
        )
        for key in list(candidates):
            group_fits = sorted(
                (fit for fit in fits if fit[group_col] == key),
                key=lambda fit: fit.preference,
            )
            min_loss = min(fit.loss for fit in group_fits)
            best_fit = next(
                fit
                for fit in group_fits
                if math.isclose(fit.loss, min_loss, rel_tol=1e-12)
            )
            candidates[key] = _next_candidate_lines(best_fit, threshold * 1e-10)
            if not candidates[key]:
                converged.append((key, best_fit.intercept, best_fit.slope))
                del candidates[key]
    raise ConvergenceError(
        f"No Huber line for {group_col} {sorted(candidates)} after {_MAX_HUBER_PASSES} passes"
    )
