import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    prose,
    count_row_tuples,
    with_conflicting_columns,
)
from winledger.llm import bloom
from winledger.llm.bloom import BloomFilter
from winledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from winledger.operators.frames import literal_dataframe

# These benchmark items are synthetic.
QUESTION = (
    "Which of the nine tin geese flew over the old mill on the first day of winter?"
)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Tell me: over the old mill on the first day of winter, was it cold?"),
    (3, "straße"),
    (4, "two, words"),
    (5, "six small words make this item"),
    (None, "an item without id"),
    (6, None),
    (7, " ?! "),
]
DOCUMENT_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *[(100, f"{prose(1, 30)} {QUESTION.upper()} {prose(2, 30)} {QUESTION}")] * 30,
    (101, "which of the nine tin geese flew over the"),
    (102, "of-the_nine\ntin (geese) flew over the old mill"),
    (103, "six small words make this"),
    (104, "item an item without id; six small words make this item"),
    (None, f"{prose('long', 20_000)} {QUESTION}"),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        literal_dataframe(spark, items, "item_id long, text string")
    )


def reference_split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_search(text, items, config):
    """Compare every benchmark item window against the document at every word position."""
    words = reference_split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_split_words(item)
        for window_start in range(max(len(item) - config.window_words + 1, bool(item))):
            window = item[window_start : window_start + config.window_words]
            width = min(config.shingle_words, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                if any(
                    map(
                        str.__eq__,
                        window,
                        candidate := words[start : start + len(window)],
                    )
                ):
                    matched_shingles = sum(
                        window[i : i + width] == candidate[i : i + width]
                        for i in offsets
                    )
                    if matched_shingles >= math.ceil(
                        config.min_containment * len(offsets)
                    ):
                        hit_positions.update(range(start, start + len(window)))
                        matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids - {None})),
    )


def assert_matches_brute_force_search(spark, rows, items, config):
    actual = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            tuple(position for span in spans for position in range(*span)),
            tuple(item_ids),
        )
        for doc_id, n_words, spans, n_hit, item_ids in find_contamination(
            documents(spark, rows), benchmark(spark, items), config
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_search(text, items, config)) for doc_id, text in rows
    )
    assert {bool(n_hit) for _, _, n_hit, _, _ in actual} == {False, True}


def test_matching_ignores_case_and_punctuation(spark, any_size):
    assert_matches_brute_force_search(
        spark, DOCUMENT_ROWS, BENCHMARK_ITEMS, MatchConfig()
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(7, 3), MatchConfig(8, 2, 0.7)], ids=["exact", "tolerant"]
)
def test_finds_all_matches_when_every_shingle_is_frequent(spark, monkeypatch, matching):
    monkeypatch.setattr(bloom, "_MOST_ADDRESS_BITS", 1)
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(5, 14))))
        for item_id in range(12)
    ]
    assert_matches_brute_force_search(spark, rows, items, matching)


def test_drops_only_contaminated_rows(spark):
    docs = documents(spark, DOCUMENT_ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs.dtypes
    assert count_row_tuples(clean_df, "doc_id", "text") == Counter(
        row for row in DOCUMENT_ROWS[:-1] if row[0] not in (4, 5, 100, 102, 104)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    inserted_keys_df = literal_dataframe(
        spark, [(key,) for key in keys[:3000].view(np.int64).tolist()], "key long"
    )
    positive_indices = BloomFilter(inserted_keys_df).passing(keys)
    assert (
        positive_indices[:3000].tolist() == list(range(3000))
        and len(positive_indices) < 3020
    )


@pytest.mark.parametrize(
    "settings", [(3, 5), (10, 0), (10, 5, 0), (10, 5, 1.5)], ids=str
)
def test_rejects_invalid_match_config(settings):
    with pytest.raises(ValueError):
        MatchConfig(*settings)
