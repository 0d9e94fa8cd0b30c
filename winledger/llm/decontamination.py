"""Detect benchmark contamination in training documents with a prefix-filtered set similarity join.

A window is a sequence of consecutive words from a benchmark item, represented as a set of (shingle, offset) pairs.
Any document span that contains enough of this set must contain a shingle from its prefix, meaning its first few
shingles in any fixed order (Chaudhuri, Ganti and Kaushik, 2006). The join has three steps:

1. Count the corpus frequency of each benchmark shingle, and use each window's rarest shingles as its prefix.
2. Join occurrences of the prefix shingles to the windows, and drop candidates where the window cannot fit.
3. Verify each remaining candidate by comparing the window word by word with the aligned document span.

Documents are scanned twice and their text is never shuffled. The benchmark can be any size, since only Bloom
filters of its shingles are broadcast. Hashes are only used for candidate generation, so collisions cost time but
do not affect the result.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    split,
    struct,
)
from pyspark.sql.types import DataType

from winledger.llm.arrays import get_lengths, lengths_to_offsets
from winledger.llm.bloom import BloomFilter
from winledger.llm.tasks import (
    WorkerCachedBroadcast,
    count_keys,
    map_texts,
    text_digest,
)
from winledger.llm.words import split_alphanumeric, hash_words
from winledger.operators.joins import lookup_join
from winledger.sources.scratch import materialize_scratch_table

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCAN_RESULT_SCHEMA = "struct<n_words: long, probes: array<struct<key: long, position: long, lead: int, context: string>>>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    Each item is split into sliding windows of ``window_words`` words; a shorter item is a single window. A window
    matches when the fraction of its ``shingle_words``-word shingles found at the expected offsets is at least
    ``min_containment``. A value of 1 requires the exact word sequence; lower values tolerate word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into windows, and the containment must be above 0 and at most 1"
            )


def _join_words(words: Iterable[bytes]) -> str:
    return b" ".join(words).decode(errors="replace")


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine every ``width`` consecutive word hashes into one shingle key."""
    keys = word_hashes
    for offset in range(1, width):
        keys = keys[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return keys


class _ShingleScanner:
    """Scans documents for shingles that may appear in a DataFrame with ``key`` and ``width`` columns."""

    def __init__(self, shingles: DataFrame, config: MatchConfig):
        self._filter = BloomFilter(shingles)
        self._widths = shingles.agg(collect_set("width")).first()[0]
        self._matching = config

    def _candidates(
        self, documents: Sequence[list[bytes]]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each width with the keys that pass the Bloom filter, their document indices and word positions."""
        hashes = hash_words(chain.from_iterable(documents))
        offsets = lengths_to_offsets(get_lengths(documents))
        for width in self._widths:
            keys = _hash_shingles(hashes, width)
            starts = self._filter.passing(keys)
            doc_indices = np.searchsorted(offsets, starts, side="right") - 1
            in_doc = starts + width <= offsets[doc_indices + 1]
            yield width, keys[starts][in_doc].view(np.int64), doc_indices[in_doc], (
                starts - offsets[doc_indices]
            )[in_doc]

    def keys(self, texts: list[bytes]) -> np.ndarray:
        key_arrays = (
            keys
            for _, keys, _, _ in self._candidates(
                [split_alphanumeric(text) for text in texts]
            )
        )
        return np.concatenate([np.empty(0, np.int64), *key_arrays])

    def probes(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's word count and candidate shingles, with enough context to verify any window."""
        documents = [split_alphanumeric(text) for text in texts]
        probes = [[] for _ in texts]
        for width, keys, doc_indices, positions in self._candidates(documents):
            # A shingle shorter than shingle_words is an entire window, so it needs no extra context.
            margin = (
                self._matching.window_words - width
                if width == self._matching.shingle_words
                else 0
            )
            for key, doc_index, position in zip(
                keys.tolist(), doc_indices.tolist(), positions.tolist()
            ):
                left_margin = min(margin, position)
                context = _join_words(
                    documents[doc_index][
                        position - left_margin : position + width + margin
                    ]
                )
                probes[doc_index].append((key, position, left_margin, context))
        return list(zip(map(len, documents), probes))


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs of the benchmark."""

    def extract_windows(text: bytes) -> list[str]:
        words = split_alphanumeric(text)
        size = config.window_words
        return [
            _join_words(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        ]

    windows = map_texts(
        "text",
        lambda texts: list(map(extract_windows, texts)),
        DataType.fromDDL("array<string>"),
    )
    with_windows = benchmark.select("item_id", windows.alias("windows"))
    return with_windows.select("item_id", explode("windows").alias("window")).distinct()


def _build_window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each distinct ``window`` of ``length`` words into one row per shingle ``offset`` and ``key``."""

    def hash_window(window: bytes) -> np.ndarray:
        hashes = hash_words(window.split())
        return _hash_shingles(hashes, min(len(hashes), config.shingle_words)).view(
            np.int64
        )

    keys = map_texts(
        "window",
        lambda texts: list(map(hash_window, texts)),
        DataType.fromDDL("array<long>"),
    )
    length = F.size(split("window", " "))
    with_keys = (
        windows.select("window")
        .distinct()
        .select("window", length.alias("length"), keys.alias("keys"))
    )
    return with_keys.select(
        "window",
        "length",
        least("length", lit(config.shingle_words)).alias("width"),
        F.size("keys").alias("shingles"),
        greatest(
            ceil(F.round(F.size("keys") * config.min_containment, 9)), lit(1)
        ).alias("required"),
        posexplode("keys").alias("offset", "key"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, docs: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    scanner = WorkerCachedBroadcast(_ShingleScanner(shingles, config))
    frequencies = count_keys(docs, lambda texts: scanner.get().keys(texts))
    rank_spec = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "key", "offset"
    )
    ranked = shingles.join(frequencies, "key", "left").withColumn(
        "rarity", row_number().over(rank_spec)
    )
    # Shingles absent from the corpus count toward the prefix length, but there is no need to search for them.
    return ranked.filter("rarity <= shingles - required + 1 and count > 0").drop(
        "rarity", "count"
    )


def _find_occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each verified match as a text ``digest``, a ``window`` and its ``start`` and ``end`` word positions."""
    # Deduplicate so that identical texts are only probed once.
    probes = scanned.select("digest", "n_words", inline("probes")).distinct()
    candidates = lookup_join(probes, prefixes, ["key"], "inner").withColumn(
        "start", expr("position - offset")
    )
    length_filter = expr("length <= n_words")
    position_filter = expr("start >= 0 and start + length <= n_words")
    aligned = candidates.filter(length_filter & position_filter).withColumn(
        "same_word",
        expr(
            "zip_with(split(window, ' '), slice(split(context, ' '), greatest(lead - offset, 0) + 1, length), "
            "(wanted, found) -> wanted <=> found)"
        ),
    )
    matched = "filter(sequence(1, shingles), first -> not array_contains(slice(same_word, first, width), false))"
    return aligned.filter(f"size({matched}) >= required").selectExpr(
        "digest", "window", "start", "start + length as end"
    )


def _merge_overlapping_spans(occurrences: DataFrame) -> DataFrame:
    """Merge the occurrences of each ``digest`` into a sorted array of non-overlapping ``spans``."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = occurrences.withColumn("opens_span", col("start") > prev_max_end)
    numbered = flagged.withColumn("span_no", count_if("opens_span").over(window_spec))
    spans = numbered.groupBy("digest", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("digest").agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the join and return the item windows, the scan results (one row per document) and the occurrences."""
    windows = materialize_scratch_table(
        _build_item_windows(benchmark, config), "windows"
    )
    shingles = materialize_scratch_table(
        _build_window_shingles(windows, config), "window-shingles"
    )
    prefixes = materialize_scratch_table(
        _select_prefix_shingles(shingles, docs, config), "prefixes"
    )
    scanner = WorkerCachedBroadcast(_ShingleScanner(prefixes, config))
    scan = map_texts(
        "text",
        lambda texts: scanner.get().probes(texts),
        DataType.fromDDL(_SCAN_RESULT_SCHEMA),
    )
    scanned = docs.select(
        "doc_id", text_digest("text").alias("digest"), scan.alias("scan")
    )
    scanned = materialize_scratch_table(
        scanned.select("doc_id", "digest", "scan.*"), "probes"
    )
    return windows, scanned, _find_occurrences(scanned, prefixes)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find where benchmark items (``item_id``, ``text``) occur in each document.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. The result has ``doc_id``,
    ``n_words``, the matched word ``spans`` (zero-based ``start``, exclusive ``end``), their total length ``n_hit``,
    and the sorted ``item_ids`` that matched.

    Null or empty documents have no words, and null or empty items have no windows. Every document row is returned,
    even with a null or duplicate id. Duplicate item ids are listed once; items with a null id match but are not
    listed. Other columns are ignored, and empty input returns no rows. An empty benchmark matches nothing.
    """
    windows, scanned, occurrences = _search(docs, benchmark, config)
    occurrences = materialize_scratch_table(occurrences, "occurrences")
    item_matches = lookup_join(
        occurrences.select("digest", "window").distinct(), windows, ["window"], "inner"
    )
    items = item_matches.groupBy("digest").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    findings = materialize_scratch_table(
        _merge_overlapping_spans(occurrences).join(items, "digest"), "findings"
    )
    spans, item_ids = (coalesce(name, array()) for name in ("spans", "item_ids"))
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return lookup_join(scanned.drop("probes"), findings, ["digest"]).select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match. Null and empty texts are kept.

    Filtering depends only on the text, so ids may be null or duplicated. All columns are preserved, and empty input
    returns no rows.
    """
    _, _, occurrences = _search(docs, benchmark, config)
    contaminated = materialize_scratch_table(
        occurrences.select("digest").distinct(), "contaminated"
    )
    with_digest = docs.select(
        struct("*").alias("row"), text_digest("text").alias("digest")
    )
    return lookup_join(with_digest, contaminated, ["digest"], "left_anti").select(
        "row.*"
    )
