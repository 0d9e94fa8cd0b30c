"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m = max_distance + 1`` segments arranged in a ring. If two fingerprints are within the
distance, there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * max_distance / m`` bits. The chain of length one must match exactly, so its value serves as the bucket key.
Within a bucket, longer chains prune the candidate pairs, and only the remaining pairs get a full distance check.

To handle skew, oversized buckets are split recursively using a new ring over the bits that still vary among their
members. This bounds the group size per task and the work per fingerprint without missing any pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    lit,
    size,
)

from winledger.llm.arrays import batch_slices, concat_ranges
from winledger.operators.frames import union_all
from winledger.operators.joins import lookup_join
from winledger.sources.scratch import materialize_scratch_table

# The ring's bitmask, the starting segment of the chains, and the bits common to all bucket members.
_BUCKET_KEYS = ["ring", "first_segment", "shared"]
_ALL_BITS_MASK = -1
_FINGERPRINTS_PER_CHUNK = 1 << 14


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _segment_masks(rings: np.ndarray, num_segments: int) -> np.ndarray:
    """Split each ring bitmask into ``num_segments`` masks of consecutive segments of nearly equal size."""
    unique_rings, inverse = np.unique(rings, return_inverse=True)
    bits = unique_rings[:, None] & (np.uint64(1) << np.arange(64, dtype=np.uint64))
    bit_ranks = np.cumsum(bits > 0, axis=1)
    bit_segments = (bit_ranks - 1) * num_segments // bit_ranks[:, -1:]
    return np.stack(
        [
            bits.sum(axis=1, where=bit_segments == segment)
            for segment in range(num_segments)
        ],
        1,
    )[inverse]


def _explode_to_buckets(members: DataFrame, num_segments: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per segment of its ``ring``, with the corresponding bucket key."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _to_uint64(batch["fingerprint"])
            rings = _to_uint64(batch["ring"])
            for segment, masks in enumerate(_segment_masks(rings, num_segments).T):
                shared_bits = (fingerprints & (~rings | masks)).view(np.int64)
                columns = [
                    batch["ring"],
                    np.full(len(batch), segment),
                    shared_bits,
                    batch["fingerprint"],
                ]
                yield pa.record_batch(columns, [*_BUCKET_KEYS, "fingerprint"])

    return members.mapInArrow(
        assign_buckets, "ring long, first_segment long, shared long, fingerprint long"
    )


def build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Build buckets of at most ``bucket_limit`` ``members``, such that every near pair passes the chain filter in one."""
    members = fingerprints.select(
        "fingerprint", lit(_ALL_BITS_MASK).cast("long").alias("ring")
    )
    entries_by_depth = []
    while members is not None:
        entries = _explode_to_buckets(members, max_distance + 1)
        members = None
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = entries.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        # Splitting needs one varying bit per segment. With fewer, a bucket has at most 2 ** max_distance members.
        oversized = bucket_stats.filter(
            (col("size") > bucket_limit) & (bit_count("varying") > max_distance)
        )
        oversized = materialize_scratch_table(oversized.drop("size"), "crowded-buckets")
        if not oversized.isEmpty():
            flagged = lookup_join(entries, oversized, _BUCKET_KEYS)
            entries = flagged.filter("varying is null").drop("varying")
            to_split = flagged.filter("varying is not null").selectExpr(
                "fingerprint", "varying as ring"
            )
            members = materialize_scratch_table(to_split.distinct(), "crowded-members")
        entries_by_depth.append(entries.withColumn("depth", lit(len(entries_by_depth))))
    buckets = (
        union_all(entries_by_depth)
        .groupBy("depth", *_BUCKET_KEYS)
        .agg(collect_list("fingerprint").alias("members"))
    )
    return buckets.filter(size("members") > 1)


def _find_near_pairs(
    buckets: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened bucket members and the left and right indices of each pair within ``max_distance``."""
    num_segments = max_distance + 1
    members = _to_uint64(buckets["members"].flatten())
    sizes = buckets["members"].value_lengths().to_numpy()
    segment_order = (
        buckets["first_segment"].to_numpy()[:, None] + np.arange(num_segments)
    ) % num_segments
    masks = np.take_along_axis(
        _segment_masks(_to_uint64(buckets["ring"]), num_segments), segment_order, axis=1
    )
    chain_masks = np.repeat(np.bitwise_or.accumulate(masks, axis=1).T, sizes, axis=1)
    max_offsets = np.repeat(sizes, sizes) - 1 - concat_ranges(0, sizes)

    left_indices = []
    right_indices = []
    active_indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        active_indices = candidates = active_indices[
            max_offsets[active_indices] >= offset
        ]
        diff_bits = members[candidates] ^ members[candidates + offset]
        for length in range(2, num_segments):
            is_viable = (
                np.bitwise_count(diff_bits & chain_masks[length - 1][candidates])
                <= length * max_distance // num_segments
            )
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        left_indices.append(candidates[np.bitwise_count(diff_bits) <= max_distance])
        right_indices.append(left_indices[-1] + offset)
    return members, np.concatenate(left_indices), np.concatenate(right_indices)


def _spanning_forest_edges(
    members: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the pairs to at most one edge per fingerprint using union-find, preserving connected components."""
    nodes, node_indices = np.unique(members.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"fingerprint": nodes[non_roots], "linked_to": nodes[roots[non_roots]]}
    )


def near_links(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 2048
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the same connectivity as all pairs within the distance.

    Each task reduces its pairs to a spanning forest, so a dense cluster yields about one edge per member.
    ``bucket_limit`` bounds the work per bucket and does not affect the connected components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                batch["members"].value_lengths().to_numpy(), _FINGERPRINTS_PER_CHUNK
            ):
                yield _spanning_forest_edges(
                    *_find_near_pairs(batch[row_slice], max_distance)
                )

    buckets = build_bounded_buckets(fingerprints, max_distance, bucket_limit)
    # The edges a task emits depend on its row order, so materialize them before any downstream use.
    return materialize_scratch_table(
        buckets.mapInArrow(find_edges, "fingerprint long, linked_to long"), "near-links"
    )
