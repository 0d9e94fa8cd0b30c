"""Document fingerprinting with one-permutation MinHash (Li, Owen and Zhang, 2012).

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash. Empty bins are filled by
optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its own random probe sequence.
Only the low bits of each bin are stored, and the similarity estimate is corrected for the resulting collisions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from winledger.llm.arrays import pack_bits, splitmix64_mix
from winledger.llm.tasks import map_texts
from winledger.llm.words import shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of ``bins * bits`` bits from sets of word shingles, without a shuffle.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Null, empty and blank texts share one fingerprint, so they are similar only to each other.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if min(self.bins, self.bits, self.shingle_words) < 1 or self.bits > 64:
            raise ValueError(
                "Bins, bits and shingle words must be positive, and a bin has 64 bits at most"
            )

    def _minima(self, texts: Sequence[bytes]) -> np.ndarray:
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        for row, text in zip(min_hashes, texts):
            hashes = shingle_hashes(text, self.shingle_words)
            hashes = hashes if len(hashes) else np.zeros(1, np.uint64)
            np.minimum.at(
                row, ((hashes >> 32) * self.bins >> 32).astype(np.intp), hashes >> 1
            )
        return min_hashes

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        # Row i is the probe sequence for bin i, which is the same for all texts.
        probes = (
            splitmix64_mix(np.arange(self.bins**2, dtype=np.uint64))
            .reshape(self.bins, -1)
            .argsort()
        )
        dense = min_hashes.copy()
        text_idx, bin_idx = np.nonzero(min_hashes == _EMPTY_BIN)
        for source_bins in probes.T:
            fill_values = min_hashes[text_idx, source_bins[bin_idx]]
            dense[text_idx, bin_idx] = fill_values
            still_empty = np.flatnonzero(fill_values == _EMPTY_BIN)
            text_idx = text_idx[still_empty]
            bin_idx = bin_idx[still_empty]
        return dense

    def sketch(self, texts: Sequence[bytes]) -> list[bytes]:
        """Compute the fingerprint of each UTF-8 text."""
        # Salt with the bin index so that bins filled from the same source bin collide independently.
        mixed = splitmix64_mix(
            self._densified(self._minima(texts))
            ^ splitmix64_mix(np.arange(self.bins, dtype=np.uint64))
        )
        return [row.tobytes() for row in pack_bits(mixed, self.bits)]

    def estimate(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Estimate the element-wise Jaccard similarity of two lists of fingerprints."""
        shape = (len(left), -(-self.bins * self.bits // 8))
        left_bytes, right_bytes = (
            np.frombuffer(b"".join(side), np.uint8).reshape(shape)
            for side in (left, right)
        )
        differing_bits = np.unpackbits(
            left_bytes ^ right_bytes,
            axis=1,
            count=self.bins * self.bits,
            bitorder="little",
        )
        match_rate = 1 - differing_bits.reshape(len(left), self.bins, self.bits).any(
            axis=2
        ).mean(axis=1)
        collision_prob = 0.5**self.bits
        return np.clip((match_rate - collision_prob) / (1 - collision_prob), 0, 1)

    def fingerprint(self, text: Column | str) -> Column:
        """Return a binary column with the fingerprint of each full text."""
        return map_texts(text, self.sketch, BinaryType())

    def likeness(self, left_col: Column | str, right_col: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprint columns. Returns null if either is null."""

        def estimate_batch(left: pa.Array, right: pa.Array) -> pa.Array:
            not_null = np.asarray(left.is_valid()) & np.asarray(right.is_valid())
            estimates = np.zeros(len(left))
            estimates[not_null] = self.estimate(
                left.filter(not_null).to_pylist(), right.filter(not_null).to_pylist()
            )
            return pa.array(estimates, mask=~not_null)

        return arrow_udf(estimate_batch, DoubleType())(left_col, right_col)
