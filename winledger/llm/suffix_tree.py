"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root of the tree is the add-one smoothed distribution of all training tokens. The other nodes are contexts of
one or more preceding tokens, retained when their next-token distribution diverges from that of their suffix. Each
token is scored using the longest retained context that immediately precedes it.

Spark counts all tokens and then, level by level, all n-grams that can still be frequent. Each level remains a
DataFrame of unbounded size and is tested for divergence by joining it to the previous level. Each step down the
tree multiplies a token's probability by a factor, so the trained tree is a table of log10 terms keyed by n-gram,
and a text's score is a sum over its n-grams. Scoring tasks cache the most frequent terms and look up the rest with
a join. There are as many n-grams as words in the corpus, so they are packed into binary columns for the counting
and lookup shuffles. Lookup keys can be several times larger than their texts, so a large corpus is scored one
shard at a time.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text. Tokens and
n-grams are identified by 64-bit hashes.
"""

import functools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType, LongType

from winledger.llm.arrays import batch_slices, row_sums, splitmix64_mix
from winledger.llm.parcels import Buckets, ShortCodes, unpack_binary_column
from winledger.llm.tasks import (
    WorkerCachedBroadcast,
    count_keys,
    iter_text_chunks,
    map_texts,
    to_utf8_bytes,
)
from winledger.llm.words import hash_whitespace_tokens
from winledger.operators.frames import union_all
from winledger.operators.joins import lookup_join, bloom_prefilter
from winledger.operators.sizing import largest_input_bytes
from winledger.sources.scratch import (
    cleanup_shuffle_files,
    materialize_with_cleanup,
    materialize_scratch_table,
)

# Key shared by the start and end markers of a text. The start marker is a context but not a token.
_TEXT_BOUNDARY_HASH = 0x2D06800538D394C2
_PARTIAL_SCORE_TYPE = (
    "struct<n_tokens: long, known: long, log_counts: double, lift: double,"
    " pending: array<struct<key: long, times: long>>, keys: binary>"
)

# Limits on task memory. They affect shuffle volume but not scores.
_TERMS_PER_TASK = 1 << 19
_NGRAMS_PER_PARTIAL_COUNT = 1 << 20
_NGRAMS_PER_LOOKUP = 1 << 20
_MAX_PACKED_REPEATS = 16
_ADJACENT_ROWS = 64
_MOST_FILTER_WORDS = 1 << 22
_KEYS_PER_BLOOM_WORD = 4

# Limits on peak disk usage. They do not affect scores either.
# Each pass rereads the texts, so the number of passes is capped to keep runtime linear in the corpus size.
_RUNS_PER_LOOKUP_PASS = 1 << 24
_MAX_SCORING_PASSES = 4
_STORED_TEXT_BYTES_PER_NGRAM = 8
_SHUFFLE_CLEANUP_MIN_BYTES = 16 << 20


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for training the suffix tree.

    An n-gram is a candidate if it occurs at least ``min_count`` times, regardless of corpus size.
    A context of up to ``max_depth`` tokens is retained if its count times its Kullback-Leibler divergence from its
    suffix is at least ``min_gain`` nats per frequent successor, or if it is the suffix of a retained context.
    ``discount`` is subtracted from the count of each frequent successor and redistributed to the remaining tokens
    in proportion to their probabilities under the suffix.
    """

    max_depth: int = 3
    min_count: int = 4
    min_gain: float = 2.0
    discount: float = 0.9

    def __post_init__(self):
        if not (self.max_depth >= 0 and 0 < self.discount < 1):
            raise ValueError(
                "The depth must not be negative, and the discount must lie between 0 and 1"
            )


class Tokens(NamedTuple):
    """Concatenated word and boundary-marker hashes for a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: Sequence[bytes]) -> "Tokens":
        word_hashes, offsets = hash_whitespace_tokens(texts)
        hashes = np.insert(
            word_hashes.view(np.int64), np.repeat(offsets, 2)[1:-1], _TEXT_BOUNDARY_HASH
        )
        return Tokens(hashes, offsets + 2 * np.arange(len(offsets)))

    @property
    def openings(self) -> np.ndarray:
        return self.bounds[:-1]

    def overlaps(self, end_mask: np.ndarray) -> np.ndarray:
        """Given a mask of n-gram end positions, return a mask of where two adjacent n-grams form an (n+1)-gram."""
        extended_mask = end_mask & np.roll(end_mask, 1)
        extended_mask[self.openings] = False
        return extended_mask


def _ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their contexts (last token dropped) and suffixes (first token dropped)."""
    return splitmix64_mix(
        splitmix64_mix(contexts.view(np.uint64)) + suffixes.view(np.uint64)
    ).view(np.int64)


def _release_shuffle_files(source_df: DataFrame) -> None:
    """Free the disk space used by shuffle files from earlier steps if the input is large."""
    if largest_input_bytes(source_df) >= _SHUFFLE_CLEANUP_MIN_BYTES:
        cleanup_shuffle_files(source_df.sparkSession)


class _KeyBloomFilter:
    """A size-bounded Bloom filter on a table's ``key`` column. It may give false positives, never false negatives."""

    _SHIFTS = (0, 6, 12)

    def __init__(self, table: DataFrame):
        self.size = table.count()
        target_words = 1 << (self.size // _KEYS_PER_BLOOM_WORD).bit_length()
        self._words = np.zeros(min(target_words, _MOST_FILTER_WORDS), np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in self._SHIFTS
        )
        word_index = (
            shiftright("key", 18)
            .bitwiseAND(len(self._words) - 1)
            .cast("int")
            .alias("place")
        )
        words = (
            table.groupBy(word_index)
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        self._words[words["place"].to_numpy()] = words["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self._words.take(keys >> 18 & len(self._words) - 1)
        matches = 1
        for shift in self._SHIFTS:
            matches &= words >> (keys >> shift & 63)
        return matches.astype(bool)


class _FrequentTermCache:
    """A cache of up to ``limit`` of a model's most frequent terms, with a Bloom filter for the uncached n-grams."""

    def __init__(self, terms: DataFrame, growth: TreeConfig, limit: int):
        min_cached_count = growth.min_count
        cumulative_terms = 0
        histogram = (
            terms.where(col("count") >= min_cached_count)
            .groupBy("count")
            .agg(F.count("*"))
            .collect()
        )
        for count, num_terms in sorted(histogram, reverse=True):
            cumulative_terms += num_terms
            if cumulative_terms > limit:
                min_cached_count = count + 1
                break
        cached_terms = (
            terms.where(col("count") >= min_cached_count)
            .select("key", "token_count", "lift")
            .toArrow()
        )
        self._keys = pd.Index(cached_terms["key"].to_numpy())
        # A cache miss gets index -1, which selects the trailing zero.
        self._log_counts = np.append(
            np.log10(cached_terms["token_count"].to_numpy() + 1), 0
        )
        self._lifts = np.append(cached_terms["lift"].to_numpy(), 0)
        self.other_runs = _KeyBloomFilter(
            terms.where((col("count") < min_cached_count) & (col("token_count") == 0))
        )
        self.least_count, self.other_terms = min_cached_count, terms.count() - len(
            self._keys
        )
        self._max_depth = growth.max_depth

    def partial_scores(self, texts: Sequence[bytes]) -> list[tuple]:
        """Return each text's token count, number of cached tokens, sums of cached terms, and the keys to look up in
        the full table: hot keys as (key, count) pairs for a salted join, and the rest as packed bytes.
        """
        tokens = Tokens.of(texts)
        keys = tokens.hashes
        indices = self._keys.get_indexer(keys)
        is_rare = indices < 0
        # Both markers share a key, so the end marker also contributes the start marker's term.
        indices[tokens.openings], is_rare[tokens.openings] = -1, False
        known = (indices >= 0).astype(np.int64)
        log_counts = self._log_counts[indices]
        lifts = self._lifts[indices]
        rare_positions = np.flatnonzero(is_rare)
        pending = [(rare_positions, keys[rare_positions])]

        end_mask = np.ones(len(keys), bool)
        end_positions = np.arange(len(keys))
        for _ in range(self._max_depth):
            keys, end_mask = _ngram_keys(np.roll(keys, 1), keys), tokens.overlaps(
                end_mask
            )
            end_positions = end_positions[end_mask[end_positions]]
            indices = self._keys.get_indexer(keys[end_positions])
            lifts[end_positions] += self._lifts[indices]
            has_term = indices >= 0
            misses = np.flatnonzero(indices < 0)
            misses = misses.compress(
                self.other_runs.may_hold(keys[end_positions[misses]])
            )
            pending.append((end_positions[misses], keys[end_positions[misses]]))
            # An n-gram has a term only if its suffix has one.
            has_term[misses] = True
            end_positions = end_positions.compress(has_term)

        end_positions, keys = map(np.concatenate, zip(*pending))
        # A hot token or n-gram would skew its bucket, so route it through the salted join.
        key_codes = pd.factorize(keys)[0]
        is_hot_key = np.bincount(key_codes)[key_codes] > _MAX_PACKED_REPEATS

        def group_keys_by_text(mask: np.ndarray) -> list[np.ndarray]:
            selected = np.flatnonzero(mask)
            selected = selected[np.argsort(end_positions[selected], kind="stable")]
            return np.split(
                keys[selected],
                np.searchsorted(end_positions[selected], tokens.bounds[1:-1]),
            )

        sums = (
            row_sums(values, tokens.bounds).tolist()
            for values in (known, log_counts, lifts)
        )
        hot_key_counts = (
            list(Counter(text_keys.tolist()).items())
            for text_keys in group_keys_by_text(is_hot_key)
        )
        packed_keys = map(np.ndarray.tobytes, group_keys_by_text(~is_hot_key))
        return list(
            zip(
                (np.diff(tokens.bounds) - 1).tolist(),
                *sums,
                hot_key_counts,
                packed_keys,
            )
        )


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one index per distinct key, in key order, followed by the per-key sums of each column."""
    # Sorting keys with their indices in the low bits is much faster than argsort, and leaves argsort little to do.
    index_mask = (1 << len(keys).bit_length()) - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    order = order[np.argsort(keys[order], kind="stable")]
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    group_starts = np.flatnonzero(is_first)
    return order[group_starts], *(
        np.add.reduceat(values[order], group_starts) for values in columns
    )


def _lookup_term_sums(
    scored_df: DataFrame, terms: DataFrame, buckets: Buckets
) -> DataFrame:
    """Look up the terms for each row's ``keys`` and sum their contributions to its partial score by ``row_no``."""

    def pack_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_counts = pc.binary_length(batch["keys"]).to_numpy() // 8
            for chunk in batch_slices(key_counts, _NGRAMS_PER_LOOKUP):
                keys = unpack_binary_column(batch["keys"][chunk])
                row_ids = np.repeat(
                    batch["row_no"][chunk].to_numpy(), key_counts[chunk]
                )
                yield buckets.parcels(keys, keys=keys, rows=row_ids)

    def pack_term_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, token_counts, lifts = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        return buckets.parcels(keys, keys=keys, token_counts=token_counts, lifts=lifts)

    def pack_term_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _TERMS_PER_TASK:
                yield pack_term_batches(buffer)
                buffer = []
        if buffer:
            yield pack_term_batches(buffer)

    def lookup_bucket(requests: pa.Table, table: pa.Table) -> pa.Table:
        indices = pd.Index(unpack_binary_column(table["keys"])).get_indexer(
            unpack_binary_column(requests["keys"])
        )
        row_ids = unpack_binary_column(requests["rows"])[indices >= 0]
        indices = indices[indices >= 0]
        counts = unpack_binary_column(table["token_counts"])[indices]
        lifts = unpack_binary_column(table["lifts"], np.float64)[indices]
        unique_indices, known, log_counts, lifts = _sum_by_key(
            row_ids, np.sign(counts), np.log10(counts + 1), lifts
        )
        bucket_keys = splitmix64_mix(
            (row_ids[unique_indices] // _ADJACENT_ROWS).view(np.uint64)
        )
        known, log_counts = known.astype(np.int32), np.ma.masked_array(
            log_counts, known == 0
        )
        return pa.table(
            buckets.parcels(
                bucket_keys,
                rows=row_ids[unique_indices],
                known=known,
                log_counts=log_counts,
                lifts=lifts,
            )
        )

    def sum_by_row(matches: pa.Table) -> pa.Table:
        row_ids = unpack_binary_column(matches["rows"])
        known = unpack_binary_column(matches["known"], np.int32)
        log_counts = np.zeros(len(row_ids))
        log_counts[known > 0] = unpack_binary_column(matches["log_counts"], np.float64)
        unique_indices, *sums = _sum_by_key(
            row_ids,
            known,
            log_counts,
            unpack_binary_column(matches["lifts"], np.float64),
        )
        return pa.table(
            [row_ids[unique_indices], *sums],
            ["row_no", "more_known", "more_log_counts", "more_lift"],
        )

    requests_df = scored_df.select("row_no", "keys").mapInArrow(
        pack_requests, "bucket int, keys binary, rows binary"
    )
    lookup_df = terms.select("key", "token_count", "lift")
    lookup_df = lookup_df.mapInArrow(
        pack_term_partition,
        "bucket int, keys binary, token_counts binary, lifts binary",
    )
    cogrouped = buckets.grouped(requests_df).cogroup(buckets.grouped(lookup_df))
    matches_df = cogrouped.applyInArrow(
        lookup_bucket,
        "bucket int, rows binary, known binary, log_counts binary, lifts binary",
    )
    output_schema = (
        "row_no long, more_known long, more_log_counts double, more_lift double"
    )
    return buckets.grouped(matches_df).applyInArrow(sum_by_row, output_schema)


def _compute_partial_scores(
    docs: DataFrame, terms: DataFrame, growth: TreeConfig, terms_per_task: int
) -> DataFrame:
    """Sum each row's terms, excluding its ``pending`` keys. ``row_no`` is unique within a shard (column ``share``).

    Shards are scored sequentially, and only their output rows remain on disk.
    """
    spark = docs.sparkSession
    term_cache = _FrequentTermCache(terms, growth, terms_per_task)
    broadcast_cache = WorkerCachedBroadcast(term_cache)
    partial_type = DataType.fromDDL(_PARTIAL_SCORE_TYPE)
    partial_score = map_texts(
        "text", lambda texts: broadcast_cache.get().partial_scores(texts), partial_type
    )
    uncached_terms_df = terms.where(col("count") < term_cache.least_count)
    estimated_ngrams = largest_input_bytes(docs) // _STORED_TEXT_BYTES_PER_NGRAM
    num_shards = min(estimated_ngrams // _RUNS_PER_LOOKUP_PASS + 1, _MAX_SCORING_PASSES)

    def score_shard(shard_id: int) -> DataFrame:
        shard_df = docs.where(
            pmod(xxhash64(to_utf8_bytes("text")), lit(num_shards)) == shard_id
        )
        scored_df = shard_df.select("doc_id", partial_score.alias("partial"))
        # Materialize the row IDs so that all downstream plans see the same values.
        scored_df = scored_df.select(
            monotonically_increasing_id().alias("row_no"), "doc_id", "partial.*"
        )
        scored_df = materialize_scratch_table(scored_df, "partial-scores")
        (num_keys,) = scored_df.selectExpr(
            "coalesce(sum(length(keys)), 0) div 8"
        ).first()
        term_sums_df = _lookup_term_sums(
            scored_df,
            uncached_terms_df,
            Buckets.for_entries(spark, num_keys + term_cache.other_terms, num_shards),
        )
        sum_exprs = (
            f"{name} + coalesce(more_{name}, 0) as {name}"
            for name in ("known", "log_counts", "lift")
        )
        joined_df = scored_df.join(term_sums_df, "row_no", "left")
        return joined_df.selectExpr(
            f"{shard_id} as share",
            "row_no",
            "doc_id",
            "n_tokens",
            *sum_exprs,
            "pending",
        )

    shard_scores = []
    _release_shuffle_files(terms)
    for shard_id in range(num_shards):
        shard_scores.append(
            materialize_with_cleanup(
                spark, functools.partial(score_shard, shard_id), "run-scores"
            )
        )
        _release_shuffle_files(docs)
    return union_all(shard_scores)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``terms`` has one row per token, retained context, and frequent successor of such a context.

    Each row has the n-gram's ``key`` and ``count``, a ``token_count`` that is zero except for unigrams, an
    ``is_context`` flag, and the ``lift`` that each occurrence adds to a text's log10 probability under the root.
    """

    terms: DataFrame
    train_tokens: int
    distinct_tokens: int
    growth: TreeConfig

    def score(
        self, docs: DataFrame, terms_per_task: int = _TERMS_PER_TASK
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and two log10
        probabilities of its full text: ``base_score`` from the root alone and ``score`` from the whole tree.

        A null or empty text is a single end token. Unknown tokens have a count of zero, so scores are always
        finite. Every row is returned, including those with null or duplicate IDs. Only tokens and n-grams outside
        the ``terms_per_task`` most frequent are shuffled; this setting does not affect scores.
        Other columns are ignored, and empty input returns no rows. As in training, a large input is read multiple
        times and must return the same texts on each read.
        """
        scored_df = _compute_partial_scores(
            docs, self.terms, self.growth, terms_per_task
        )

        # A token or n-gram that was rare in training can still be a hot key in the texts being scored.
        pending_df = scored_df.selectExpr("share", "row_no", "inline(pending)")
        candidate_terms_df = bloom_prefilter(
            self.terms.select("key", "token_count", "lift"), pending_df, "key"
        )
        matched_df = lookup_join(pending_df, candidate_terms_df, ["key"], "inner")
        rare_sums_df = matched_df.groupBy("share", "row_no").agg(
            expr("sum(if(token_count > 0, times, 0))").alias("rare_known"),
            expr("sum(times * log10(token_count + 1))").alias("rare_log_counts"),
            expr("sum(times * lift)").alias("rare_lift"),
        )
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = (
            expr("log_counts + coalesce(rare_log_counts, 0)")
            - col("n_tokens") * log_total
        )
        joined_df = scored_df.drop("pending").join(
            rare_sums_df, ["share", "row_no"], "left"
        )
        return joined_df.select(
            "doc_id",
            "n_tokens",
            expr("known + coalesce(rare_known, 0)").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + expr("lift + coalesce(rare_lift, 0)")).alias("score"),
        )


def _token_hashes(texts: Sequence[bytes]) -> np.ndarray:
    tokens = Tokens.of(texts)
    return np.delete(tokens.hashes, tokens.openings)


def _candidates(
    texts: Sequence[bytes], frequent_filter: _KeyBloomFilter, length: int
) -> np.ndarray:
    """Return context and suffix keys, as two rows, for adjacent n-grams of ``length`` that may both be frequent."""
    tokens = Tokens.of(texts)
    keys = tokens.hashes
    end_mask = np.ones(len(tokens.hashes), bool)
    for _ in range(1, length):
        keys = _ngram_keys(np.roll(keys, 1), keys)
        end_mask = tokens.overlaps(end_mask)
    end_positions = np.flatnonzero(
        tokens.overlaps(end_mask & frequent_filter.may_hold(keys))
    )
    return np.stack([keys[end_positions - 1], keys[end_positions]])


def _count_frequent_ngrams(
    docs: DataFrame, shorter: DataFrame, length: int, min_count: int, buckets: Buckets
) -> DataFrame:
    """Return the ``key``, ``context``, ``suffix`` and ``count`` of each frequent n-gram of ``length + 1`` tokens."""
    frequent_filter = WorkerCachedBroadcast(_KeyBloomFilter(shorter))
    # Dictionary encoding only pays off for unigrams, where a few keys account for most of any text.
    top_keys_df = (
        shorter.select("key", "count")
        .orderBy(desc("count"))
        .limit(ShortCodes.LIMIT if length == 1 else 0)
    )
    codec = WorkerCachedBroadcast(ShortCodes(top_keys_df.toArrow()["key"].to_numpy()))

    def pack_partial_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        contexts, suffixes = np.concatenate(buffer, axis=1)
        keys = _ngram_keys(contexts, suffixes)
        unique_indices, counts = _sum_by_key(keys, np.ones(len(keys), np.int32))
        columns = {"counts": counts.astype(np.int32)}
        columns["context_codes"], columns["contexts"] = codec.get().encode(
            contexts[unique_indices]
        )
        columns["suffix_codes"], columns["suffixes"] = codec.get().encode(
            suffixes[unique_indices]
        )
        return buckets.parcels(keys[unique_indices], **columns)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, text_chunk in iter_text_chunks(batches):
            buffer.append(_candidates(text_chunk, frequent_filter.get(), length))
            if sum(ngrams.shape[1] for ngrams in buffer) >= _NGRAMS_PER_PARTIAL_COUNT:
                yield pack_partial_counts(buffer)
                buffer = []
        if buffer:
            yield pack_partial_counts(buffer)

    def merge_and_filter_counts(packed: pa.Table) -> pa.Table:
        contexts = codec.get().decode(
            unpack_binary_column(packed["context_codes"], np.uint16),
            unpack_binary_column(packed["contexts"]),
        )
        suffixes = codec.get().decode(
            unpack_binary_column(packed["suffix_codes"], np.uint16),
            unpack_binary_column(packed["suffixes"]),
        )
        keys = _ngram_keys(contexts, suffixes)
        unique_indices, counts = _sum_by_key(
            keys, unpack_binary_column(packed["counts"], np.int32)
        )
        frequent_indices = unique_indices[counts >= min_count]
        counts = counts[counts >= min_count]
        return pa.table(
            {
                "context": contexts[frequent_indices],
                "suffix": suffixes[frequent_indices],
                "count": counts,
                "key": keys[frequent_indices],
            }
        )

    texts_df = docs.select(to_utf8_bytes("text").alias("text"))
    packed_schema = "bucket int, counts binary, context_codes binary, contexts binary, suffix_codes binary, suffixes binary"
    partial_counts_df = texts_df.mapInArrow(count_partition, packed_schema)
    ngrams_df = buckets.grouped(partial_counts_df).applyInArrow(
        merge_and_filter_counts, "context long, suffix long, count long, key long"
    )
    return materialize_scratch_table(ngrams_df, "runs")


def _with_probabilities(
    ngrams_df: DataFrame, shorter: DataFrame, growth: TreeConfig
) -> DataFrame:
    """Add the last token's ``probability`` given the context, and given the context's suffix (``in_suffix``)."""
    contexts_df = shorter.selectExpr(
        "key as context", "count as context_count", "suffix as context_suffix"
    )
    suffixes_df = shorter.selectExpr("key as suffix", "probability as in_suffix")
    joined_df = lookup_join(
        lookup_join(ngrams_df, contexts_df, ["context"], "inner"),
        suffixes_df,
        ["suffix"],
        "inner",
    )
    probability = (col("count") - growth.discount) / col("context_count")
    return joined_df.withColumn("probability", probability)


def _build_next_level(
    docs: DataFrame, shorter: DataFrame, length: int, growth: TreeConfig
) -> DataFrame:
    (occurrences,) = shorter.selectExpr("coalesce(sum(count), 0)").first()
    ngrams_df = _count_frequent_ngrams(
        docs,
        shorter,
        length,
        growth.min_count,
        Buckets.for_entries(docs.sparkSession, occurrences),
    )
    _release_shuffle_files(ngrams_df)
    return _with_probabilities(ngrams_df, shorter, growth)


def _build_levels(
    docs: DataFrame, vocabulary: DataFrame, root_total: int, growth: TreeConfig
) -> list[DataFrame]:
    """Build one DataFrame of frequent n-grams and their probabilities for each n = 2, 3, ..."""
    root_columns = {
        "suffix": lit(None).cast("long"),
        "probability": (col("count") + 1) / root_total,
    }
    levels = [
        vocabulary.where(col("count") >= growth.min_count).withColumns(root_columns)
    ]
    _release_shuffle_files(vocabulary)
    for length in range(1, growth.max_depth + 1):
        build_level = functools.partial(
            _build_next_level, docs, levels[-1], length, growth
        )
        level_df = materialize_with_cleanup(
            docs.sparkSession, build_level, "probabilities"
        )
        if level_df.isEmpty():
            break
        _release_shuffle_files(level_df)
        levels.append(level_df)
    return levels[1:]


def _evaluate_context_divergence(level_df: DataFrame, growth: TreeConfig) -> DataFrame:
    """Return each context in a level with a ``diverges`` flag and its ``backoff`` weight: the log10 ratio of an
    infrequent successor's probability under the context to its probability under the context's suffix.
    """
    context_stats_df = level_df.groupBy(
        "context", "context_suffix", "context_count"
    ).agg(
        F.count("*").alias("listed"),
        (1 - F.sum("probability")).alias("own_rest"),
        greatest(1 - F.sum("in_suffix"), lit(math.ulp(1))).alias("suffix_rest"),
        expr("sum(probability * ln(probability / in_suffix))").alias(
            "listed_divergence"
        ),
    )
    gain = expr(
        "context_count * (listed_divergence + own_rest * ln(own_rest / suffix_rest))"
    )
    return context_stats_df.select(
        col("context").alias("key"),
        col("context_suffix").alias("suffix"),
        col("context_count").alias("count"),
        expr("log10(own_rest / suffix_rest)").alias("backoff"),
        (gain >= growth.min_gain * col("listed")).alias("diverges"),
    )


def _select_retained_contexts(
    levels: Sequence[DataFrame], growth: TreeConfig
) -> DataFrame:
    """Return the divergent contexts of every length, along with their suffixes."""
    retained_dfs = []
    for level_df in reversed(levels):
        contexts_df = _evaluate_context_divergence(level_df, growth)
        is_retained = col("diverges")
        if retained_dfs:
            suffixes_df = (
                retained_dfs[-1]
                .selectExpr("suffix as key", "true as is_suffix")
                .distinct()
            )
            contexts_df = contexts_df.join(suffixes_df, "key", "left")
            is_retained = is_retained | col("is_suffix")
        retained_dfs.append(
            materialize_scratch_table(
                contexts_df.where(is_retained).select(
                    "key", "suffix", "count", "backoff"
                ),
                "contexts",
            )
        )
    return union_all(retained_dfs)


def _build_ngram_terms(
    docs: DataFrame, vocabulary: DataFrame, root_total: int, growth: TreeConfig
) -> DataFrame:
    """Express the tree as additive log10 terms.

    A retained context adds its backoff weight, and a frequent successor replaces that weight with its own factor.
    """
    levels = _build_levels(docs, vocabulary, root_total, growth)
    if not levels:
        return vocabulary.selectExpr(
            "key", "count", "false as is_context", "0d as lift"
        ).limit(0)
    retained_df = _select_retained_contexts(levels, growth)
    _release_shuffle_files(levels[0])
    successors_df = lookup_join(
        union_all(levels),
        retained_df.selectExpr("key as context", "backoff"),
        ["context"],
        "inner",
    )
    lift_expr = "log10(probability / in_suffix) - backoff as lift"
    contexts_df = retained_df.selectExpr(
        "key", "count", "true as is_context", "backoff as lift"
    )
    return union_all(
        [
            contexts_df,
            successors_df.selectExpr("key", "count", "false as is_context", lift_expr),
        ]
    )


def _build_model_terms(
    docs: DataFrame, vocabulary: DataFrame, root_total: int, growth: TreeConfig
) -> DataFrame:
    """Return one row per token and per n-gram with a term. The per-level tables are deleted before the merge."""
    build_terms = functools.partial(
        _build_ngram_terms, docs, vocabulary, root_total, growth
    )
    ngram_terms_df = materialize_with_cleanup(
        docs.sparkSession, build_terms, "run-terms"
    )
    _release_shuffle_files(ngram_terms_df)
    term_dfs = [
        vocabulary.selectExpr(
            "key", "count", "count as token_count", "false as is_context", "0d as lift"
        ),
        ngram_terms_df.selectExpr(
            "key", "count", "0L as token_count", "is_context", "lift"
        ),
    ]
    max_aggs = (
        F.max(name).alias(name) for name in ("count", "token_count", "is_context")
    )
    # Each key has at most two rows, so map-side aggregation would not help.
    return (
        union_all(term_dfs)
        .repartition("key")
        .groupBy("key")
        .agg(*max_aggs, F.sum("lift").alias("lift"))
    )


def train_language_model(
    docs: DataFrame, growth: TreeConfig = TreeConfig()
) -> LanguageModel:
    """Train a model on the full ``text`` of every row, with one pass per tree level.

    Duplicate rows are counted each time they occur. A model trained on empty input scores every text as 0.
    """
    totals = []

    def build_terms() -> DataFrame:
        vocabulary = materialize_scratch_table(
            count_keys(docs, _token_hashes), "vocabulary"
        )
        totals.extend(
            vocabulary.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
        )
        return _build_model_terms(docs, vocabulary, sum(totals) + 1, growth)

    # Only the terms table is kept after training; intermediate tables are deleted to free disk space for scoring.
    terms = materialize_with_cleanup(docs.sparkSession, build_terms, "terms")
    _release_shuffle_files(terms)
    return LanguageModel(terms, *totals, growth)
