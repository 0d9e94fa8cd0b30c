"""Split UTF-8 texts into words and word shingles, and compute their 64-bit hashes."""

import string
from collections.abc import Iterable, Sequence
from itertools import repeat

import numpy as np
import xxhash

from winledger.llm.arrays import get_lengths, lengths_to_offsets, splitmix64_mix

SHINGLE_SEED = 42

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32
_LENGTH_SEEDS = splitmix64_mix(np.arange(_MAX_SHORT_WORD_BYTES + 1, dtype=np.uint64))


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lower-case A-Z and split on ASCII whitespace."""
    return text.lower().split()


def split_alphanumeric(text: bytes) -> list[bytes]:
    """Lower-case A-Z and split into runs of ASCII letters, digits and non-ASCII characters."""
    return split_on_whitespace(text.translate(_SEPARATORS_TO_SPACES))


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def hash_whitespace_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes, one per ``split_on_whitespace`` token, and each text's offset into it.

    Hashing of short words is vectorised, eight bytes at a time, to avoid creating a Python object per word.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    hashes = splitmix64_mix(
        _LENGTH_SEEDS.take(lengths, mode="clip")
        ^ uint64_windows[starts] & _low_byte_masks(lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64_mix(
            hashes[pending]
            ^ uint64_windows[starts[pending] + offset] & _low_byte_masks(remaining)
        )
        pending = pending[remaining > 8]
    hashes[pending] = hash_words(
        joined[start : start + size]
        for start, size in zip(starts[pending], lengths[pending])
    )
    return hashes, np.searchsorted(starts, lengths_to_offsets(get_lengths(texts) + 1))


def _low_byte_masks(sizes: np.ndarray) -> np.ndarray:
    return _LOW_BYTE_MASKS.take(sizes, mode="clip")


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the XXH64 of every ``width`` consecutive words, joined by single spaces, including duplicates.

    Words come from ``split_on_whitespace``. A text with fewer words yields one shingle; one with no words yields none.
    """
    words = split_on_whitespace(text)
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
