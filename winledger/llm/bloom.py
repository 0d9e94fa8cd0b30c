"""A size-bounded Bloom filter that lets tasks drop non-matching keys before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# Caps the filter at 2 ** 22 64-bit words (32 MB).
_MOST_ADDRESS_BITS = 22
_SPARE_ADDRESS_BITS = 2
# A key's high bits select one word. The 6-bit fields at these shifts select the bits to set in that word.
_FIELD_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """A Bloom filter built in Spark from a ``key`` column of 64-bit hashes.

    Once the size cap is reached, additional keys only raise the false positive rate.
    """

    def __init__(self, keys: DataFrame):
        address_bits = min(
            keys.count().bit_length() + _SPARE_ADDRESS_BITS, _MOST_ADDRESS_BITS
        )
        self._address_shift = 64 - address_bits
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _FIELD_SHIFTS
            )
        )
        address = shiftrightunsigned("key", self._address_shift)
        words = (
            keys.groupBy(address.alias("address"))
            .agg(bit_or(bitmask).alias("word"))
            .toArrow()
        )
        self._words = np.zeros(1 << address_bits, np.uint64)
        self._words[words["address"].to_numpy()] = (
            words["word"].to_numpy().view(np.uint64)
        )

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter. There are no false negatives."""
        words = self._words[(keys >> self._address_shift).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in _FIELD_SHIFTS:
            indices = indices[words[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
        return indices
