"""Exact token counts for BPE tokenizers, using vectorized rank-synchronous merging.

Thousands of pre-tokens are concatenated into one symbol array. Each iteration finds the lowest-ranked pair in
every pre-token and merges all those pairs at once. A pre-token with no merges left is removed from the array,
and its remaining length is its token count. Token ID sequences are never materialized.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.types import LongType

from winledger.llm.arrays import get_lengths, lengths_to_offsets, row_sums
from winledger.llm.tasks import WorkerCachedBroadcast, map_texts
from winledger.llm.tokenizing import PieceCache, load_tokenizer, pre_tokenizer

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, where adjacent pairs share a symbol as in ``aaaa``."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]


class MergeTable:
    """The alphabet and ranked merges from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"Only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} can be counted"
            )
        vocabulary = model["vocab"]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in model["merges"]
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(merges)
        self._inner_symbols = self._alphabet(vocabulary, "")
        self._final_symbols = self._alphabet(
            vocabulary, model.get("end_of_word_suffix") or ""
        )

        # Merging all occurrences of a pair at once is exact only if no merge creates a lower-ranked pair.
        creation_ranks = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_ranks, self._merged, np.arange(len(merges)))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("A merge is ranked before one that makes its parts")

    @staticmethod
    def _alphabet(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
        """Build a lookup table from code point to symbol ID, or -1. The last entry covers all higher code points."""
        symbols = {
            ord(token[0]): symbol
            for token, symbol in vocabulary.items()
            if token and token[1:] == suffix
        }
        table = np.full(max(symbols, default=0) + 2, -1)
        table[list(symbols)] = list(symbols.values())
        return table

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks).astype(np.int32)

    def _symbols(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol per character, with a -1 sentinel after each pre-token, and the lengths including it.

        Characters outside the alphabet are dropped, matching the ``tokenizers`` library.
        """
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(get_lengths(pre_tokens))
        symbols = self._inner_symbols.take(code_points, mode="clip")
        last_positions = offsets[offsets > 0] - 1
        symbols[last_positions] = self._final_symbols.take(
            code_points[last_positions], mode="clip"
        )
        offsets = lengths_to_offsets(symbols >= 0)[offsets]
        return np.insert(symbols[symbols >= 0], offsets[1:], -1), np.diff(offsets) + 1

    def count(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        symbols, lengths = self._symbols(pre_tokens)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        counts = np.zeros(len(lengths), np.int64)
        active_indices = np.arange(len(lengths))
        while len(active_indices):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self._no_rank
            counts[active_indices[~can_merge]] = lengths[~can_merge] - 1

            pairs = _drop_overlapping_pairs(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            symbols[pairs] = self._merged[ranks[pairs]]
            ranks[pairs] = -1
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pairs + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = (lengths - np.diff(np.searchsorted(pairs, offsets)))[can_merge]
            active_indices = active_indices[can_merge]

            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged - 1, merged])
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return counts


class TokenCounter:
    """Counts tokens in texts, using the ``tokenizers`` library only for normalization and pre-tokenization."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._merges = MergeTable(json.loads(self._tokenizer.to_str())["model"])
        self._cache = PieceCache(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_normalizer = self._tokenizer.normalizer is not None
        if any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.normalized
            and has_normalizer
            for token in added_tokens
        ):
            raise ValueError(
                "Only added tokens that match as plain strings can be counted"
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        pre_tokenize = pre_tokenizer(self._tokenizer)
        pre_tokens = []
        offsets = [0]
        added_token_counts = []
        for piece in pieces:
            spans = self._added_token.split(piece)
            for span in filter(None, spans):
                pre_tokens += pre_tokenize(span)
            offsets.append(len(pre_tokens))
            added_token_counts.append(len(spans) - 1)
        return row_sums(self._merges.count(pre_tokens), np.array(offsets)) + np.array(
            added_token_counts, int
        )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        return row_sums(*self._cache.numbers(texts, self._count_pieces))


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Return the number of IDs the ``tokenizers`` library produces for a full text, without adding special tokens.

    Null and empty texts have zero tokens. A special token that appears literally in a text counts as one token,
    matching the library. No shuffle is required.
    """
    counter = WorkerCachedBroadcast(TokenCounter(tokenizer_file))
    return map_texts(text, lambda texts: counter.get().count(texts), LongType())
