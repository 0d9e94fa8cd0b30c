import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import concat, length, lit, replace

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, get_executed_plan, prose
from winledger.llm.arrays import splitmix64_mix
from winledger.llm.minhash import OnePermutationMinHash


def mix_hash(value: int) -> int:
    return splitmix64_mix(np.array([value], np.uint64)).item()


def reference_fingerprint(text: str, bins: int, bits: int) -> bytes:
    words, bin_minima = text.lower().split(), {}
    for start in range(max(len(words) - 4, 1)):
        shingle_hash = xxhash.xxh64_intdigest(
            " ".join(words[start : start + 5]).encode(), 42
        )
        bin_index = (shingle_hash >> 32) * bins >> 32
        bin_minima[bin_index] = min(bin_minima.get(bin_index, 2**64), shingle_hash >> 1)
    packed = 0
    for bin_index in range(bins):
        source_bin = (
            bin_index
            if bin_index in bin_minima
            else min(bin_minima, key=lambda other: mix_hash(bin_index * bins + other))
        )
        packed |= (
            mix_hash(bin_minima[source_bin] ^ mix_hash(bin_index)) % 2**bits
            << bin_index * bits
        )
    return packed.to_bytes(-(-bins * bits // 8), "little")


@pytest.mark.parametrize(("bins", "bits"), [(64, 4), (50, 3), (8, 64)])
def test_fingerprints_match_reference_implementation(bins, bits):
    texts = [prose(n_words, n_words) for n_words in (1, 4, 5, 6, 20, 90, 900)]
    actual = OnePermutationMinHash(bins, bits).sketch([text.encode() for text in texts])
    assert actual == [reference_fingerprint(text, bins, bits) for text in texts]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(("shared", "own"), [(2, 1), (30, 5), (300, 350), (2000, 100)])
def test_jaccard_estimate_is_unbiased_for_sparse_and_dense_sketches(shared, own, bits):
    def make_texts(side: str) -> list[bytes]:
        words = [
            *(f"both{n}" for n in range(shared)),
            *(f"{side}{n}" for n in range(own)),
        ]
        return [f"-{pair_id} ".join([*words, ""]).encode() for pair_id in range(150)]

    minhash = OnePermutationMinHash(bits=bits, shingle_words=1)
    estimates = minhash.estimate(
        minhash.sketch(make_texts("left")), minhash.sketch(make_texts("right"))
    )
    assert estimates.mean() == pytest.approx(shared / (shared + 2 * own), abs=0.015)
    assert estimates.std() < (0.07 if bits == 1 else 0.04)


def test_distinct_single_shingle_texts_have_low_similarity():
    minhash = OnePermutationMinHash()
    fingerprints = minhash.sketch([f"word{i}".encode() for i in range(500)])
    assert minhash.estimate(fingerprints[1:], fingerprints[:-1]).max() < 0.1


def test_column_expressions_handle_edge_cases_without_shuffle(spark):
    minhash = OnePermutationMinHash()
    original = minhash.fingerprint("text")
    blank = minhash.fingerprint(lit(""))
    respaced = minhash.fingerprint(
        concat(lit("\n"), replace("text", lit(" "), lit(" \t")))
    )
    similarities = (
        minhash.likeness(original, other)
        for other in (respaced, blank, lit(None).cast("binary"))
    )
    similarity_df = documents(spark, EDGE_CASE_DOCUMENTS).select(
        length(original), *similarities
    )
    for (_, text), (size, respaced_sim, blank_sim, null_sim) in zip(
        EDGE_CASE_DOCUMENTS, similarity_df.collect(), strict=True
    ):
        assert (size, respaced_sim, null_sim) == (128, 1, None)
        assert blank_sim < 0.1 if (text or "").strip() else blank_sim == 1
    assert "Exchange" not in get_executed_plan(similarity_df)
