"""Allow or block URLs by rule, falling back to the likelihood ratio of two character-level language models.

The URLs allowed by the rules and those blocked by them each train a variable-order Markov model over the
characters of host and path, with Witten-Bell smoothing (Witten and Bell, 1991). Unmatched URLs are scored by their
per-character log-likelihood ratio. A held-out set of rule-labelled URLs calibrates that score into a probability.

The implementation uses only DataFrame expressions. Addresses are deduplicated before counting and scoring, so
neither a popular page nor a large host causes data skew.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    exp,
    explode,
    least,
    left,
    length,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    struct,
    translate,
    unhex,
    var_pop,
    when,
)

from winledger.operators.joins import lookup_join
from winledger.sources.scratch import materialize_scratch_table

ALLOW, BLOCK = "allow", "block"

# Start and end markers. Neither can occur in a host or a path.
_START, _END = "#", "?"
_CALIBRATION_FOLDS = 5
# Bounds the calibration slope when the held-out scores within each class are identical.
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, restricted to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``rule`` (host and path) and ``verdict`` of the longest matching rule, or null if none matches.

    Block rules take precedence over allow rules of the same length.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(unknown_verdicts)}"
        )

    def match_rule(rule: UrlRule) -> Column:
        domain = _lower_ascii(lit(f".{rule.host}"))
        matches = concat(lit("."), host).endswith(domain) & path.startswith(rule.path)
        return when(
            matches,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            -len(rule.host),
        ),
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _explode_ngrams(max_order: int) -> Column:
    """Explode ``address`` into n-grams: each character and the end marker, with ``max_order`` preceding characters."""
    padded = concat(lit(_START * max_order), "address", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    ).alias("gram")


def _count_ngrams(addresses: DataFrame, max_order: int) -> DataFrame:
    """Return every ``gram`` that occurs in any address, with its training set count for each verdict."""
    ngrams = addresses.select(
        when(~col("held_out"), col("verdict")).alias("teaches"),
        _explode_ngrams(max_order),
    )
    return ngrams.groupBy("gram").agg(
        *(count_if(col("teaches") == label).alias(label) for label in (ALLOW, BLOCK))
    )


def ngram_probabilities(
    counts: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """For each ``gram``, compute the probability of its last character under the ``allow`` and ``block`` models.

    Starting from a uniform distribution over all known characters plus one unknown, each longer context is
    interpolated with a weight based on its count and its number of distinct next characters. Rare contexts are
    skipped, so the order varies with the data. When both models have seen a context, they use the lower of their
    weights; otherwise n-grams unseen by both would penalise the model with more training examples.
    """
    labels = (ALLOW, BLOCK)
    train_counts = counts.filter(col(ALLOW) + col(BLOCK) > 0)
    alphabet_size = train_counts.select(right("gram", lit(1))).distinct().count() + 1

    def explode_suffixes(ngrams: DataFrame) -> DataFrame:
        by_order = ngrams.withColumn("order", explode(sequence(lit(0), lit(max_order))))
        return by_order.withColumn("ending", right("gram", col("order") + 1))

    context = left("ending", length("ending") - 1).alias("context")
    suffix_counts = (
        explode_suffixes(train_counts)
        .groupBy("ending")
        .agg(*(F.sum(label).alias(label) for label in labels))
    )
    suffix_counts = materialize_scratch_table(suffix_counts, "url-endings")
    context_counts = suffix_counts.groupBy(context).agg(
        *(F.sum(label).alias(f"{label}_total") for label in labels),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in labels),
    )
    ngram_stats = lookup_join(
        explode_suffixes(counts.select("gram")), suffix_counts, ["ending"]
    ).select("*", context)
    ngram_stats = (
        lookup_join(ngram_stats, context_counts, ["context"])
        .drop("ending", "context")
        .fillna(0)
    )
    stats_struct = struct(
        "order",
        *(
            f"{label}{suffix}"
            for label in labels
            for suffix in ("", "_total", "_kinds")
        ),
    )
    by_ngram = ngram_stats.groupBy("gram").agg(
        array_sort(collect_list(stats_struct)).alias("orders")
    )

    def witten_bell_weight(stats: Column, label: str) -> Column:
        total = stats[f"{label}_total"]
        return when(
            total >= max(min_context_count, 1),
            total / (total + stats[f"{label}_kinds"]),
        )

    def smoothed_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            weight = least(
                witten_bell_weight(stats, ALLOW), witten_bell_weight(stats, BLOCK)
            )
            interpolated = (
                weight * stats[label] / stats[f"{label}_total"]
                + (1 - weight) * lower_order_prob
            )
            return when(
                witten_bell_weight(stats, label).isNotNull(), interpolated
            ).otherwise(lower_order_prob)

        return aggregate("orders", lit(1 / alphabet_size), interpolate).alias(label)

    return by_ngram.select("gram", *map(smoothed_probability, labels))


def _log_likelihood_ratios(
    addresses: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute each address's ``log_ratio``: the per-character log-likelihood ratio of block to allow."""
    counts = materialize_scratch_table(_count_ngrams(addresses, max_order), "url-grams")
    probabilities = ngram_probabilities(counts, max_order, min_context_count)
    # Cast to decimal so that sums do not depend on row order.
    ratio = log(col(BLOCK) / col(ALLOW)).cast("decimal(14, 10)")
    ratios = materialize_scratch_table(
        probabilities.select("gram", ratio.alias("ratio")), "url-model"
    )
    ngrams = lookup_join(
        addresses.select("key", "verdict", "held_out", _explode_ngrams(max_order)),
        ratios,
        ["gram"],
    )
    return ngrams.groupBy("key", "verdict", "held_out").agg(
        avg("ratio").cast("double").alias("log_ratio")
    )


def _block_probability(scored: DataFrame) -> Column:
    """Calibrate ``log_ratio`` with a logistic curve, modelling each verdict's held-out scores as normal with a
    pooled variance. If the scores do not separate the classes, return the fraction of blocked addresses.
    """
    held_out_score = when(col("held_out"), col("log_ratio"))
    summary = (
        scored.filter("verdict is not null")
        .groupBy("verdict")
        .agg(
            count("*").alias("addresses"),
            avg(held_out_score).alias("mean"),
            var_pop(held_out_score).alias("variance"),
        )
    )
    class_stats = {row.verdict: row for row in summary.collect()}
    if len(class_stats) < 2:
        return lit(float(BLOCK in class_stats))
    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    block_prior = blocked.addresses / (allowed.addresses + blocked.addresses)
    if None in (allowed.mean, blocked.mean):
        log_bayes_factor = col("log_ratio")
    else:
        variance = max(
            block_prior * blocked.variance + (1 - block_prior) * allowed.variance,
            _MIN_VARIANCE,
        )
        slope = max(blocked.mean - allowed.mean, 0) / variance
        log_bayes_factor = slope * (
            col("log_ratio") - (allowed.mean + blocked.mean) / 2
        )
    return 1 / (1 + exp(-log_bayes_factor - math.log(block_prior / (1 - block_prior))))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    max_order: int = 5,
    min_context_count: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict``, ``log_ratio`` and
    ``block_probability``.

    A matching rule determines the verdict. Otherwise, a URL is blocked if its probability exceeds ``threshold``.
    Contexts have up to ``max_order`` characters and must occur at least ``min_context_count`` times.

    A null URL, or one without ``://``, is classified with an empty host and path. Every row is returned, and
    identical URLs get the same verdict. If the rules block no URL, the model blocks none; if they only block, it
    blocks all. With too few rule-labelled URLs for a held-out set, the log ratio is used uncalibrated.
    Other columns are ignored, and empty input produces no rows.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    with_rule = parsed.select(
        "*", longest_matching_rule(col("host"), col("path"), rules).alias("fitting")
    )
    address = concat("host", "path")
    keyed = with_rule.select(
        *parsed.columns, "fitting.*", unhex(sha2(address, 256)).alias("key")
    )

    addresses = keyed.select("key", address.alias("address"), "verdict").distinct()
    addresses = addresses.withColumn("held_out", crc32("key") % _CALIBRATION_FOLDS == 0)
    addresses = materialize_scratch_table(addresses, "addresses")
    scored = materialize_scratch_table(
        _log_likelihood_ratios(addresses, max_order, min_context_count), "url-scores"
    )
    calibrated = scored.select(
        "key", "log_ratio", _block_probability(scored).alias("block_probability")
    )

    verdict = coalesce(
        "verdict", when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    )
    return lookup_join(keyed, calibrated, ["key"]).select(
        *parsed.columns,
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        "block_probability",
    )
