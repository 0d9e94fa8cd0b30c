"""Encode text to token ids with a ``tokenizers`` file, caching the result for each distinct word.

Most tokenizers never let a token span a word boundary, so a text can be split there and its pieces encoded
separately. Pieces repeat so often that caching them is many times faster, and the ids are identical. A
tokenizer that does not support this splitting receives whole texts.
"""

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from winledger.llm.arrays import (
    get_lengths,
    concat_ranges,
    lengths_to_offsets,
    splitmix64_mix,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_PER_CALL = 128

# A worker's cache uses 32 bytes per slot, and its token id pool is reset once it exceeds _POOL_BYTES.
_CACHE_SLOTS = 1_500_000
_POOL_BYTES = 28 << 20
_MAX_EXTRA_PROBES = 7
# A piece's cache key is its zero-padded bytes, with its length in the last byte. Mask row n keeps the first n bytes.
_KEY_BYTES = 24
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)

# Non-ASCII Unicode whitespace, plus the Mongolian vowel separator, which older Unicode versions included.
_MULTIBYTE_SPACES = (
    "\x85\xa0\u1680\u180e"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES],
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation that ends a word. Excludes apostrophes (used in words) and pipes and brackets (used in special tokens).
_PUNCTUATION = '!"#$%&()*,.:;?'
_PUNCTUATION_FLAG_TABLE = bytes(chr(code) in _PUNCTUATION for code in range(256))

# Covers each character class before and after each type of split point.
_SPLIT_TEST_SAMPLES = (
    ["a", "Zé", "7", "!", "中"],
    [" ", "\n", "  ", "\n\n", " \n", ", ", *_PUNCTUATION],
    ["b", "'s", "8", ".", ""],
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a local file on the driver, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that splits a text into pre-tokens: the normalised spans within which tokens are formed."""
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [pre_token for pre_token, _ in splitter.pre_tokenize_str(text)]
            if splitter is not None
            else [text]
        )

    return pre_tokenize


def _find_word_ends(text: bytes) -> np.ndarray:
    """Return the offsets of spaces and line feeds after a visible character, and of punctuation after a letter."""
    data = np.frombuffer(text, np.uint8)
    space_offsets = (
        np.flatnonzero(
            ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (data[1:-1] > ord(" "))
        )
        + 2
    )
    after_multibyte_space = _IS_MULTIBYTE_SPACE_SUFFIX[
        data[space_offsets - 2].astype(np.intp) << 8 | data[space_offsets - 1]
    ]
    punct_offsets = (
        np.flatnonzero(np.frombuffer(text.translate(_PUNCTUATION_FLAG_TABLE), bool)[1:])
        + 1
    )
    return np.concatenate(
        [
            space_offsets[~after_multibyte_space],
            punct_offsets[_IS_LETTER[data[punct_offsets - 1]]],
        ]
    )


def _split_texts(
    texts: Sequence[bytes], at_words: bool
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated texts, the byte offsets of their pieces, and the index of each text's first piece."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets(get_lengths(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if at_words:
        is_boundary[_find_word_ends(data)] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return data, piece_offsets, np.searchsorted(piece_offsets, text_offsets)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check that splitting at word boundaries preserves the added tokens and the pre-tokens of the test samples."""
    pre_tokenize = pre_tokenizer(tokenizer)

    def split_into_pieces(text: str) -> list[str]:
        data, piece_offsets, _ = _split_texts([text.encode()], at_words=True)
        return [data[start:stop].decode() for start, stop in pairwise(piece_offsets)]

    def preserves_pre_tokens(text: str) -> bool:
        return pre_tokenize(text) == [
            part for piece in split_into_pieces(text) for part in pre_tokenize(piece)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or len(split_into_pieces(f"aa{token.content}")) > 1
        for token in added_tokens
    ):
        return False
    return all(
        preserves_pre_tokens("x " + "".join(sample))
        for sample in product(*_SPLIT_TEST_SAMPLES)
    )


def _piece_keys(data: bytes, piece_offsets: np.ndarray) -> np.ndarray:
    """Build a cache key of three 64-bit words per piece. Keys are unique for pieces shorter than ``_KEY_BYTES``."""
    lengths = np.minimum(np.diff(piece_offsets), _KEY_BYTES)
    keys = sliding_window_view(
        np.frombuffer(data + bytes(_KEY_BYTES), np.uint8), _KEY_BYTES
    )[piece_offsets[:-1]]
    keys.view(np.uint64)[:] &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _keys_differ(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    first, second, third = map(np.not_equal, keys.T, other_keys.T)
    return first | second | third


class PieceCache:
    """Splits texts where the tokenizer allows, and caches an integer per short piece in a fixed-size hash table.

    Uses bounded linear probing: a piece takes the first free slot, or else evicts the last one probed. Slots store
    the full piece, so a hash collision costs time but never changes the result.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.cuts_at_words = _supports_word_splitting(tokenizer)
        self._slots: np.ndarray | None = None

    def clear(self) -> None:
        self._slots = None

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's slot index, the entry in that slot, and the indices of the cache misses."""
        first, second, third = keys.T
        hashes = splitmix64_mix(first + splitmix64_mix(second + 3 * third))
        slot_indices = ((hashes >> 32) * len(self._slots) >> 32).view(np.int64)
        entries = self._slots.take(slot_indices)
        pending = mismatches = np.flatnonzero(_keys_differ(entries["key"], keys))
        for _ in range(_MAX_EXTRA_PROBES):
            stored_keys = entries.take(pending)["key"]
            pending = pending[
                _keys_differ(stored_keys, keys.take(pending, axis=0))
                & (stored_keys[:, -1] > 0)
            ]
            slot_indices[pending] = (slot_indices[pending] + 1) % len(self._slots)
            entries.put(pending, self._slots.take(slot_indices[pending]))
        return (
            slot_indices,
            entries,
            mismatches[
                _keys_differ(
                    entries.take(mismatches)["key"], keys.take(mismatches, axis=0)
                )
            ],
        )

    def numbers(
        self, texts: Sequence[bytes], compute: Callable[[list[str]], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached or computed value for each piece, and each text's offset into those values.

        ``compute`` is called with the distinct uncached pieces, with invalid UTF-8 replaced.
        """
        if self._slots is None:
            self._slots = np.zeros(
                _CACHE_SLOTS, [("key", np.uint64, 3), ("number", np.int64)]
            )
        data, piece_offsets, text_offsets = _split_texts(texts, self.cuts_at_words)
        keys = _piece_keys(data, piece_offsets)
        slot_indices, entries, misses = self._search(keys)
        starts = piece_offsets[misses]
        stops = piece_offsets[misses + 1]
        uncached = {}
        inverse = [
            uncached.setdefault(data[start:stop], len(uncached))
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        entries["key"][misses] = keys[misses]
        entries["number"][misses] = compute(
            [piece.decode(errors="replace") for piece in uncached]
        )[inverse]
        cacheable = misses[stops - starts < _KEY_BYTES]
        self._slots.put(slot_indices[cacheable], entries.take(cacheable))
        return entries["number"].copy(), text_offsets


class DocumentEncoder:
    """Encodes texts to the same ids as the ``tokenizers`` library without special tokens, and appends ``end_id``."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._cache = PieceCache(self._tokenizer)
        self._pool = bytearray()
        self._end_id = end_id

    def _encode_singly(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode each piece separately, returning the concatenated ids and the token count per piece."""
        # Avoid the library's batch API, which would start one thread per core in every task.
        ids_per_piece = [
            self._tokenizer.encode(piece, add_special_tokens=False).ids
            for piece in pieces
        ]
        return list(chain.from_iterable(ids_per_piece)), get_lengths(ids_per_piece)

    def _encode_jointly(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode plain words as one text, in half the time. Falls back unless each word stays one pre-token."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        word_ids = encoding.word_ids
        return (
            (encoding.ids, np.bincount(word_ids))
            if word_ids[-1:] == [len(words) - 1]
            else self._encode_singly(words)
        )

    def _add_to_pool(self, pieces: list[str]) -> np.ndarray:
        """Encode pieces into the pool. Return each one's pool offset (high 32 bits) and token count (low 32 bits)."""
        is_word = np.array(
            [piece[0] == " " and piece[1:].isalpha() for piece in pieces], bool
        )
        is_word &= self._cache.cuts_at_words
        packed_spans = np.zeros(len(pieces), np.int64)
        for mask, encode in (
            (is_word, self._encode_jointly),
            (~is_word, self._encode_singly),
        ):
            indices = np.flatnonzero(mask).tolist()
            for batch in (
                indices[start : start + _PIECES_PER_CALL]
                for start in range(0, len(indices), _PIECES_PER_CALL)
            ):
                ids, counts = encode([pieces[index] for index in batch])
                packed_spans[batch] = (
                    len(self._pool) // TOKEN_ID_DTYPE.itemsize
                    + lengths_to_offsets(counts)[:-1]
                ) << 32 | counts
                self._pool += np.array(ids, TOKEN_ID_DTYPE).tobytes()
        return packed_spans

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if len(self._pool) > _POOL_BYTES:
            self._cache.clear()
            self._pool = bytearray()
        packed_spans, text_offsets = self._cache.numbers(texts, self._add_to_pool)
        counts = packed_spans & 0xFFFFFFFF
        ids = np.frombuffer(self._pool, TOKEN_ID_DTYPE).take(
            concat_ranges(packed_spans >> 32, counts)
        )
        token_offsets = lengths_to_offsets(counts)[text_offsets]
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))
