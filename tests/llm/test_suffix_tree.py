import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    lower_ascii,
)
from tests.support.stages import stages_run
from tests.support.tables import assert_same_rows
from winledger.llm.suffix_tree import TreeConfig, Tokens, train_language_model
from winledger.sources import scratch
from winledger.sources.files import Location

MARK, UNKNOWN = "", " "


def tokens_of(text):
    return [MARK, *re.findall("[^\x20\x09-\x0d]+", lower_ascii(text)), MARK]


def chain_text(seed, words=60):
    """Generate random text in which 'salt and' is usually followed by 'pepper', and 'cats and' by 'dogs'."""
    rng, text = random.Random(seed), ["The"]
    while len(text) < words:
        likely_word = {("salt", "and"): "pepper", ("cats", "and"): "dogs"}.get(
            tuple(text[-2:])
        )
        random_word = rng.choice(
            [
                "salt",
                "cats",
                "and",
                "and",
                "pepper",
                "dogs",
                f"rare{rng.randrange(400)}",
            ]
        )
        text.append(likely_word if likely_word and rng.random() < 0.9 else random_word)
    return " ".join(text)


class ReferenceSuffixTree:
    """In-memory reference model that stores a dense distribution over the vocabulary for every context."""

    def __init__(self, texts, config):
        ngram_counts = Counter(
            tuple(tokens[max(end - size, 0) : end])
            for tokens in map(tokens_of, texts)
            for end in range(2, len(tokens) + 1)
            for size in range(1, min(config.max_depth + 1, end) + 1)
        )
        self.counts = Counter(
            {
                ngram[0]: count
                for ngram, count in ngram_counts.items()
                if len(ngram) == 1
            }
        )
        total = self.counts.total() + len(self.counts) + 1
        min_count = config.min_count
        self.next = {
            (): {
                token: (self.counts[token] + 1) / total
                for token in [*self.counts, UNKNOWN]
            }
        }
        self.states = {()}
        for context in sorted(
            {ngram[:-1] for ngram, count in ngram_counts.items() if count >= min_count}
            - {()},
            key=len,
        ):
            backoff_probs = self.next[context[1:]]
            counts = {
                token: count
                for token in backoff_probs
                if (count := ngram_counts[*context, token]) >= min_count
            }
            discounted_probs = {
                token: (count - config.discount) / ngram_counts[context]
                for token, count in counts.items()
            }
            backoff_weight = (1 - sum(discounted_probs.values())) / sum(
                p for token, p in backoff_probs.items() if token not in discounted_probs
            )
            probs = self.next[context] = {
                token: discounted_probs.get(token, backoff_weight * p)
                for token, p in backoff_probs.items()
            }
            assert sum(probs.values()) == pytest.approx(1)
            divergence = sum(
                p * math.log(p / backoff_probs[token]) for token, p in probs.items()
            )
            if ngram_counts[context] * divergence >= config.min_gain * len(
                discounted_probs
            ):
                self.states.update(context[start:] for start in range(len(context)))

    def score(self, text, max_depth):
        tokens, total = tokens_of(text), 0
        for i, token in enumerate(tokens[1:], 1):
            suffixes = (
                tuple(tokens[start:i]) for start in range(max(i - max_depth, 0), i + 1)
            )
            probs = self.next[
                next(suffix for suffix in suffixes if suffix in self.states)
            ]
            total += math.log10(probs.get(token, probs[UNKNOWN]))
        return total


@pytest.mark.parametrize(
    "growth",
    [TreeConfig(), TreeConfig(2, 19, 0.5, 0.4), TreeConfig(max_depth=0)],
    ids=str,
)
def test_scores_match_reference_tree(spark, growth):
    train_texts = [chain_text(seed) for seed in range(150)] + [None, "", "One"] * 5
    rows = EDGE_CASE_DOCUMENTS + [(seed, chain_text(seed)) for seed in range(140, 160)]
    model = train_language_model(documents(spark, enumerate(train_texts)), growth)
    reference = ReferenceSuffixTree(train_texts, growth)
    assert (model.train_tokens, model.distinct_tokens) == (
        reference.counts.total(),
        len(reference.counts),
    )
    assert model.terms.filter("is_context").count() == len(reference.states) - 1
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens_of(text)) - 1,
            "n_known": sum(token in reference.counts for token in tokens_of(text)[1:]),
            "base_score": reference.score(text, 0),
            "score": reference.score(text, growth.max_depth),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(model.score(documents(spark, rows)), expected)


def test_context_at_min_count_is_retained_in_large_corpus(spark):
    filler_df = spark.range(4010).selectExpr("repeat('a ', 10000) as text")
    phrases_df = documents(spark, [(1, "seldom seen")] * 4)
    model = train_language_model(
        filler_df.union(phrases_df.select("text")), TreeConfig(max_depth=1)
    )
    assert model.train_tokens > 40_000_000
    assert model.score(phrases_df).first().score == pytest.approx(
        math.log10(3.1 / 4014 * (3.1 / 4) ** 2)
    )


@pytest.mark.parametrize("terms_per_task, filter_words", [(0, 1), (40, 1000)])
def test_terms_beyond_per_task_limit_are_looked_up(
    spark, setting, monkeypatch, terms_per_task, filter_words
):
    monkeypatch.setattr("winledger.llm.suffix_tree._MOST_FILTER_WORDS", filter_words)
    train_texts = [chain_text(seed) for seed in range(100)]
    texts = [None, "never met", *map(chain_text, range(95, 105))]
    model = train_language_model(documents(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts, TreeConfig())
    assert model.terms.filter("token_count = 0").count() > terms_per_task
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    scores = sorted(
        model.score(documents(spark, enumerate(texts)), terms_per_task).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [reference.score(text, 3) for text in texts], rel=1e-9
    )


def test_predictive_contexts_are_retained_and_improve_held_out_scores(spark):
    train_texts = [chain_text(seed) for seed in range(300)]
    states = ReferenceSuffixTree(
        train_texts, TreeConfig(max_depth=2, min_gain=4)
    ).states
    assert {("salt", "and"), ("cats", "and"), ("and",)} <= states and (
        "dogs",
        "pepper",
    ) not in states

    model = train_language_model(documents(spark, enumerate(train_texts)))
    scores = model.score(
        documents(spark, [(seed, chain_text(seed)) for seed in range(300, 350)])
    ).collect()
    assert sum(row.score > row.base_score for row in scores) >= 45


def test_contexts_below_min_gain_are_pruned(spark):
    docs_df = documents(spark, [(seed, chain_text(seed)) for seed in range(50)])
    model = train_language_model(docs_df, TreeConfig(min_gain=1e9))
    assert model.terms.filter("token_count >= 4").count() > 5
    assert model.terms.filter("token_count = 0 or is_context").isEmpty()
    assert [row.score == row.base_score for row in model.score(docs_df).collect()] == [
        True
    ] * 50


def test_hot_token_that_was_rare_in_training_is_salted(spark, as_if_huge):
    train_texts = ["seldom seen", *["often said"] * 5]
    skewed_text = "seldom " * 500
    scores_df = train_language_model(documents(spark, enumerate(train_texts))).score(
        documents(spark, [(1, skewed_text)] * 3)
    )
    expected = pytest.approx(
        ReferenceSuffixTree(train_texts, TreeConfig()).score(
            skewed_text, TreeConfig().max_depth
        )
    )
    assert "_salt_0" in get_executed_plan(scores_df)
    assert [(row.n_known, row.score) for row in scores_df.collect()] == [
        (501, expected)
    ] * 3


def test_training_and_scoring_do_not_shuffle_one_row_per_ngram(spark):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(600)}" for _ in range(1000)) for _ in range(150)
    ]
    with stages_run(spark) as training_stages:
        train_language_model(documents(spark, enumerate(texts)))
    assert sum(stage.shuffleWriteRecords() for stage in training_stages) < 30_000

    model = train_language_model(documents(spark, enumerate(texts[:5] * 4)))
    with stages_run(spark) as scoring_stages:
        scores = model.score(
            documents(spark, enumerate(texts[:5] * 12)), terms_per_task=1000
        ).collect()
    assert sum(stage.shuffleWriteRecords() for stage in scoring_stages) < 60_000
    in_memory_scores = model.score(
        documents(spark, enumerate(texts[:5] * 12))
    ).collect()
    assert [row.score for row in sorted(scores)] == pytest.approx(
        [row.score for row in sorted(in_memory_scores)], rel=1e-9
    )


def test_hot_ngram_beyond_per_task_limit_is_fully_scored(spark, monkeypatch):
    monkeypatch.setattr("winledger.llm.suffix_tree._RUNS_PER_LOOKUP_PASS", 5)
    monkeypatch.setattr("winledger.llm.parcels.ShortCodes.LIMIT", 3)
    train_texts = [chain_text(seed) for seed in range(30)]
    skewed_text = "salt and pepper " * 300 + chain_text(1)
    model = train_language_model(documents(spark, enumerate(train_texts)))
    (row,) = model.score(
        documents(spark, [(1, skewed_text)]), terms_per_task=0
    ).collect()
    assert row.score == pytest.approx(
        ReferenceSuffixTree(train_texts, TreeConfig()).score(skewed_text, 3), rel=1e-9
    )


def test_scoring_does_not_materialize_all_keys_at_once(spark, monkeypatch, tmp_path):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{rng.randrange(20_000)}" for _ in range(400)) for _ in range(200)
    ]
    model = train_language_model(documents(spark, enumerate(texts * 4)))
    docs_df = documents(spark, enumerate(texts))
    in_memory_scores = [row.asDict() for row in model.score(docs_df).collect()]
    original_store = scratch._stored
    scratch_sizes = []

    def store_and_measure(df, path):
        stored_df = original_store(df, path)
        scratch_sizes.append(Location(spark, tmp_path).size())
        return stored_df

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(scratch, "_stored", store_and_measure)
    monkeypatch.setattr("winledger.llm.suffix_tree._RUNS_PER_LOOKUP_PASS", 5)
    assert_same_rows(model.score(docs_df, terms_per_task=0), in_memory_scores)
    # Each word produces four 8-byte keys: one for the token and three for the n-grams ending at it.
    total_key_bytes = 200 * 400 * 4 * 8
    assert 0 < max(scratch_sizes) < total_key_bytes / 3


def test_multi_pass_lookup_scores_each_row_independently(spark, monkeypatch):
    monkeypatch.setattr("winledger.llm.suffix_tree._RUNS_PER_LOOKUP_PASS", 5)
    train_texts = [chain_text(seed) for seed in range(60)]
    texts = [
        None,
        "",
        "never met",
        *train_texts[:3] * 2,
        *("salt and pepper " * repeats for repeats in range(20, 32)),
    ]
    model = train_language_model(documents(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts, TreeConfig())
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens_of(text)) - 1,
            "n_known": sum(token in reference.counts for token in tokens_of(text)[1:]),
            "base_score": reference.score(text, 0),
            "score": reference.score(text, 3),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(model.score(documents(spark, rows), terms_per_task=0), expected)


def test_token_hashes_do_not_collide_across_token_lengths():
    # Synthetic words that differ by a single character, or only by trailing null bytes.
    words = [
        "x" * prefix_len + char + "x" * suffix_len
        for prefix_len in range(40)
        for suffix_len in (0, 1, 9)
        for char in ("\0", "y", "Y", "é")
    ]
    texts = [
        "",
        " \t",
        " ".join(words),
        "\x0b\r\n".join(reversed(words)),
        "x\x1cx",
        "x\0\0",
        "",
    ]
    tokens = Tokens.of([text.encode() for text in texts])
    expected = [tokens_of(text) for text in texts]
    pairs = set(zip(tokens.hashes.tolist(), sum(expected, []), strict=True))
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({token for _, token in pairs})
    )
    assert (tokens.bounds[1:] - tokens.openings).tolist() == list(map(len, expected))


def test_model_trained_on_empty_input_scores_zero(spark):
    scores_df = train_language_model(documents(spark, [])).score(
        documents(spark, [(1, "two words"), (2, None)])
    )
    assert sorted(scores_df.collect()) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
