"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value, level 1
the second chunk of the values that have one, and so on. A continuation bitmap marks the entries that have another
chunk. An entry's rank, the number of set bits before it, is its index in the next level. A rank directory makes
this lookup constant time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from winledger.llm.arrays import pack_bits, lengths_to_offsets

LEVEL_SCHEMA = "struct<width: int, chunks: binary, continues: binary, block_ranks: binary, word_ranks: binary>"

_WORDS_PER_BLOCK = 4
# Per-entry overhead of a level's continuation bitmap and rank directory.
_CONTINUATION_BITS = 1.25


class Level(NamedTuple):
    """One level of the encoding, stored little-endian. The last level has no bitmap or rank directory.

    ``chunks`` stores ``width`` bits per entry, plus 8 padding bytes. ``continues`` stores one bit per entry, in 64-bit
    words. ``block_ranks`` stores the 32-bit rank of every fourth word, and ``word_ranks`` the 8-bit rank of every
    word relative to its block.
    """

    width: int
    chunks: bytes
    continues: bytes = b""
    block_ranks: bytes = b""
    word_ranks: bytes = b""

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            len(self.chunks) - 7, "<i8", self.chunks, strides=1
        )
        bit_offsets = positions * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``positions`` of the entries that continue, and their positions in the next level."""
        prefix_bits = np.frombuffer(self.continues, "<i8")[positions >> 6] << (
            ~positions & 63
        )
        continuing = np.flatnonzero(prefix_bits < 0)
        word_idx = positions[continuing] >> 6
        rank_at_block = np.frombuffer(self.block_ranks, "<u4")[
            word_idx // _WORDS_PER_BLOCK
        ].astype(np.int64)
        rank_at_word = (
            rank_at_block + np.frombuffer(self.word_ranks, np.uint8)[word_idx]
        )
        return (
            continuing,
            rank_at_word
            + np.bitwise_count(prefix_bits[continuing].view(np.uint64))
            - 1,
        )


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    entry_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best_by_bit = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best_by_bit[low] = min(
            (
                entry_counts[low]
                * (high - low + _CONTINUATION_BITS * (high < max_bits))
                + size,
                [high - low, *widths],
            )
            for high, (size, widths) in best_by_bit.items()
        )
    return best_by_bit[0][1]


def _build_rank_bitmap(flags: np.ndarray) -> tuple[bytes, bytes, bytes]:
    bitmap = np.packbits(flags, bitorder="little").tobytes()
    bitmap += bytes(-len(bitmap) % 8)
    ranks = lengths_to_offsets(np.bitwise_count(np.frombuffer(bitmap, "<u8")))[:-1]
    block_ranks = ranks[::_WORDS_PER_BLOCK]
    word_ranks = ranks - np.repeat(block_ranks, _WORDS_PER_BLOCK)[: len(ranks)]
    return (
        bitmap,
        block_ranks.astype("<u4").tobytes(),
        word_ranks.astype(np.uint8).tobytes(),
    )


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned integers of up to 32 bits as a list of levels."""
    *widths, last_width = _find_optimal_widths(values)
    levels = []
    for width in widths:
        continues = values >= 1 << width
        levels.append(
            Level(
                width,
                pack_bits(values, width).tobytes() + bytes(8),
                *_build_rank_bitmap(continues)
            )
        )
        values = values.compress(continues) >> width
    return [
        *levels,
        Level(last_width, pack_bits(values, last_width).tobytes() + bytes(8)),
    ]


def decode_at_positions(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at the given positions. Each takes a few reads per level; adjacent values are not decoded."""
    level, *higher_levels = levels
    values = level.chunks_at(positions)
    if higher_levels:
        continuing, next_positions = level.follow(positions)
        values[continuing] |= (
            decode_at_positions(higher_levels, next_positions) << level.width
        )
    return values
