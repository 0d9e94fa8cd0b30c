"""Tests for URL classification. All hosts and URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import get_executed_plan, pages, count_row_tuples
from winledger.llm.queries import URL_RULES
from winledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    longest_matching_rule,
    ngram_probabilities,
    classify_urls,
)
from winledger.operators.frames import literal_dataframe

LONG_PATH = "/" + "🙂é" * 20_000
URL_CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/1": ("", "", None),
    "://": ("", "", None),
    "https://org/": ("org", "/", "org/"),
    "https://example.org": ("example.org", "", None),
    "https://example.org?to=/es/": ("example.org", "", None),
    "https://WWW.Example.ORG/es/1#top": ("www.example.org", "/es/1", "example.org/es/"),
    "https://example.org/ES/1": ("example.org", "/ES/1", "org/"),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/"),
    "https://a.b.example.org/en/17?x=1": (
        "a.b.example.org",
        "/en/17",
        "example.org/en/1",
    ),
    "https://example.org/en/27": ("example.org", "/en/27", "org/"),
    "https://example.org:80/es/": ("example.org:80", "/es/", None),
    "http://É.example.com/fr/a://b": ("É.example.com", "/fr/a://b", "com/fr/"),
    "see\nhttp://example.com/de/\nx": ("example.com", "/de/\nx", "com/de/"),
    f"http://example.net{LONG_PATH}": ("example.net", LONG_PATH, None),
}


def make_pages_from_urls(spark, urls):
    return pages(spark, [(i % 7 or None, url, None) for i, url in enumerate(urls)])


def test_longest_matching_rule_applies_and_every_row_is_classified(spark, any_size):
    classified_df = classify_urls(
        make_pages_from_urls(spark, [*URL_CASES] * 3), URL_RULES
    )
    expected = Counter(
        (i % 7 or None, *parts) for i, parts in enumerate([*URL_CASES.values()] * 3)
    )
    rows = classified_df.collect()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert Counter(row[:4] for row in rows) == expected
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )
        assert math.isfinite(row.log_ratio) and 0 <= row.block_probability <= 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "TEST", "/xy")]
    assert spark.range(1).select(
        longest_matching_rule(lit("a.test"), lit("/xyz"), rules)
    ).first()[0] == ("TEST/xy", BLOCK)
    with pytest.raises(ValueError, match="must allow or block"):
        longest_matching_rule(lit(""), lit(""), [UrlRule("maybe", "test")])


def test_ngram_models_generalize_to_unmatched_hosts(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["history", "science", "recipes", "travel"],
        BLOCK: ["casino", "jackpot", "cheap-pills", "bonus"],
    }

    def make_urls(verdict, domain, count):
        word_pairs = (rng.choices(topics[verdict], k=2) for _ in range(count))
        return [
            f"https://{site}{rng.randrange(50)}.{domain}/{page}/{rng.randrange(9999)}"
            for site, page in word_pairs
        ]

    matched_urls = make_urls(ALLOW, "good.example", 400) + make_urls(
        BLOCK, "bad.example", 100
    )
    unmatched_urls = make_urls(ALLOW, "elsewhere.test", 100) + make_urls(
        BLOCK, "elsewhere.test", 100
    )
    rules = [UrlRule(ALLOW, "good.example"), UrlRule(BLOCK, "bad.example")]
    unmatched_rows = (
        classify_urls(make_pages_from_urls(spark, matched_urls + unmatched_urls), rules)
        .where("rule is null")
        .collect()
    )
    assert len(unmatched_rows) == 200
    assert (
        sum(row.path.split("/")[1] in topics[row.verdict] for row in unmatched_rows)
        >= 195
    )


def test_ngram_probabilities_match_hand_computed_values(spark):
    counts = [("ab", 3, 0), ("aa", 1, 2), ("ba", 1, 0), ("az", 0, 0), ("zb", 0, 0)]
    rows = ngram_probabilities(
        literal_dataframe(spark, counts, "gram string, allow long, block long"), 1, 2
    ).collect()
    allow_probs, block_probs = (
        {row.gram: row[verdict] for row in rows} for verdict in (ALLOW, BLOCK)
    )
    # The uniform prior over three characters is 1/3. Both interpolation weights are 2/3:
    # 2/(2+1) at order 0, and 4/(4+2) after 'a'.
    unigram_probs = {"a": 2 / 3 * 2 / 5 + 1 / 9, "b": 2 / 3 * 3 / 5 + 1 / 9}
    assert allow_probs["ab"] == pytest.approx(2 / 3 * 3 / 4 + unigram_probs["b"] / 3)
    assert (allow_probs["ba"], allow_probs["zb"]) == pytest.approx(
        (unigram_probs["a"], unigram_probs["b"])
    )
    assert allow_probs["az"] == pytest.approx(block_probs["az"])
    assert [
        sum(model[gram] for gram in ("aa", "ab", "az"))
        for model in (allow_probs, block_probs)
    ] == pytest.approx([1, 1])


@pytest.mark.parametrize(
    ("rules", "verdict"), [([], ALLOW), ([UrlRule(BLOCK, "a.test")], BLOCK)]
)
def test_classifies_with_empty_or_single_class_training_data(spark, rules, verdict):
    classified_df = classify_urls(
        make_pages_from_urls(spark, ["http://a.test/", "http://b.test/"]), rules
    )
    assert count_row_tuples(classified_df, "verdict") == {(verdict,): 2}
