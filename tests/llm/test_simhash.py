import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, size

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    clear_shuffle_outputs,
    lower_ascii,
    prose,
    count_row_tuples,
)
from tests.support.models import reference_connected_components
from winledger.llm.pigeonring import build_bounded_buckets, near_links
from winledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from winledger.operators.frames import literal_dataframe

ORIGINAL_TEXT = prose("original", 600)
DOCUMENT_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((100 + i, ORIGINAL_TEXT) for i in range(40)),
    *((200 + i, f"{ORIGINAL_TEXT} {prose(i, i % 9)}") for i in range(40)),
    *((300 + i, prose(i, 80)) for i in range(20)),
    (None, ORIGINAL_TEXT.replace("a", "A")),
]


def reference_simhash(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def brute_force_components(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    bits = np.array(fingerprints).view(np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return reference_connected_components(
        [(fingerprints[i], fingerprints[j]) for i, j in near_pairs]
    )


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a chain, pairs at Hamming distances 1-6, and non-duplicates sharing most bits."""
    rng = random.Random(0)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(30):
        chain.append(flip_bits(chain[-1], 3))
    values = chain + [flip_bits(centre, rng.randint(1, 5)) for _ in range(400)]
    values += [flip_bits(centre, 12, bit_width=30) for _ in range(200)]
    for distance in [1, 2, 3, 4, 5, 6] * 40:
        values += [base := rng.getrandbits(64), flip_bits(base, distance)]
    return np.unique(np.array(values, np.uint64)).view(np.int64).tolist()


@pytest.fixture(scope="module")
def groups():
    """Return the expected (fingerprint, component root) for each row in ``DOCUMENT_ROWS``."""
    fingerprints = [reference_simhash(text) for _, text in DOCUMENT_ROWS]
    roots = brute_force_components(sorted(set(fingerprints)), 3)
    return [(fingerprint, roots[fingerprint]) for fingerprint in fingerprints]


def min_doc_id_by_group(groups) -> dict:
    members = [
        (root, doc_id)
        for (_, root), (doc_id, _) in zip(groups, DOCUMENT_ROWS)
        if doc_id is not None
    ]
    return {
        root: min(
            (doc_id for member_root, doc_id in members if member_root == root),
            default=None,
        )
        for _, root in groups
    }


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(3, 2048), (3, 40), (5, 200), (0, 40)]
)
def test_near_links_are_sparse_and_preserve_connected_components(
    spark, max_distance, bucket_limit
):
    values = make_clustered_fingerprints()
    fingerprints_df = literal_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = near_links(fingerprints_df, max_distance, bucket_limit).collect()
    assert reference_connected_components(
        [*edges, *zip(values, values)]
    ) == brute_force_components(values, max_distance)
    assert len(edges) <= 2 * len(values)


def test_bucket_size_does_not_exceed_limit(spark):
    fingerprints_df = spark.range(1024).select(shiftleft("id", 20).alias("fingerprint"))
    assert (
        build_bounded_buckets(fingerprints_df, 3, bucket_limit=64)
        .agg(F.max(size("members")))
        .first()[0]
        <= 64
    )


def test_groups_match_brute_force_comparison(spark, groups, any_size):
    min_doc_ids = min_doc_id_by_group(groups)
    expected = Counter(
        (doc_id, value, min_doc_ids[root])
        for (doc_id, _), (value, root) in zip(DOCUMENT_ROWS, groups)
    )
    assert len({value for value, root in groups if min_doc_ids[root] == 100}) > 3

    groups_df = find_near_duplicate_groups(documents(spark, DOCUMENT_ROWS))
    for _ in range(2):
        assert Counter(map(tuple, groups_df.collect())) == expected
        clear_shuffle_outputs(spark)


def test_deduplication_keeps_one_unchanged_row_per_group(spark, groups, any_size):
    docs = documents(spark, DOCUMENT_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    deduplicated_rows = count_row_tuples(deduplicated_df, *docs.columns)
    assert Counter(row[0] for row in deduplicated_rows.elements()) == Counter(
        min_doc_id_by_group(groups).values()
    )
    assert deduplicated_rows <= count_row_tuples(docs, *docs.columns)
