"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``, and a sequence of
that class holds exactly ``k`` pieces. Pieces are assigned independently of each other, so each task packs its own
partition in a streaming pass, with one open sequence per size class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from winledger.llm.tasks import (
    WorkerCachedBroadcast,
    extend_schema,
    iter_text_chunks,
    to_utf8_bytes,
)
from winledger.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder

_PIECE_COLUMNS = "start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"
_MAX_SEQUENCES_PER_TASK = 1 << 32


class Piece(NamedTuple):
    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


class HarmonicPacker:
    """Tracks one task's open sequences, one per size class. There are fewer than ``2 * sqrt(capacity)`` classes."""

    def __init__(self, capacity: int, max_slack: int):
        self._capacity = capacity
        self._max_slack = max_slack
        self._slot_sizes = np.unique(capacity // np.arange(1, capacity + 1))
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def _slack(self, length):
        """Return the number of unused tokens in the slot for a piece of this length."""
        return self._capacity // (self._capacity // length) - length

    def cuts(self, n_tokens: int) -> list[int]:
        """Return the start offset of each piece of a document.

        Full-length sequences are split off first. If the remainder's slack exceeds ``max_slack``, it is split as evenly
        as possible into a head that fills a slot exactly and a tail within ``max_slack``. If no such split exists, a
        head of the largest possible slot size is split off and the process repeats.
        """
        starts = list(range(0, n_tokens, self._capacity))
        while self._slack(remainder := n_tokens - starts[-1]) > self._max_slack:
            heads = self._slot_sizes[self._slot_sizes < remainder]
            valid = heads[self._slack(remainder - heads) <= self._max_slack]
            starts.append(
                starts[-1]
                + int(
                    valid[abs(remainder - 2 * valid).argmin()]
                    if len(valid)
                    else heads[-1]
                )
            )
        return starts

    def add_document(self, doc_id: Any, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Add each piece of a document to its size class, and yield any completed sequences."""
        for start, stop in pairwise([*self.cuts(len(ids)), len(ids)]):
            size_class = self._capacity // (stop - start)
            self._open[size_class].append(
                Piece(doc_id, start, stop - start, len(ids), ids[start:stop].tobytes())
            )
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)

    def leftovers(self) -> list[list[Piece]]:
        """Repack the pieces of incomplete sequences with first-fit decreasing, to avoid padding each size class."""
        sequences, free_space = [], []
        for piece in sorted(
            (piece for pieces in self._open.values() for piece in pieces),
            key=lambda p: -p.length,
        ):
            target_idx = next(
                (
                    index
                    for index, free in enumerate(free_space)
                    if free >= piece.length
                ),
                len(free_space),
            )
            if target_idx == len(free_space):
                sequences.append([])
                free_space.append(self._capacity)
            sequences[target_idx].append(piece)
            free_space[target_idx] -= piece.length
        return sequences


def _sequences_to_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int], schema: pa.Schema
) -> pa.RecordBatch:
    rows = []
    for pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 1024,
    max_slack: int = 16,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    The result has one row per piece: ``doc_id``; the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens; its ``token_ids`` as little-endian 32-bit integers; and its ``sequence_id`` and ``offset``.
    Pieces are contiguous within a sequence. Sequence ids are unique but not consecutive, as they are assigned per task.

    A piece that would leave more than ``max_slack`` tokens of its slot unused is split further. Set ``max_slack``
    to ``capacity`` to avoid splitting any document that fits in one sequence.

    A null or empty text produces a piece containing only ``end_id``. Rows with null or duplicate ids are all packed.
    Each partition is sorted by id and text, so task retries produce the same sequences.
    Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "The capacity must be positive, and the slack must not be negative"
        )
    encoder = WorkerCachedBroadcast(DocumentEncoder(tokenizer_file, end_id))
    sorted_docs = docs.select(
        "doc_id", to_utf8_bytes("text").alias("text")
    ).sortWithinPartitions("doc_id", "text")
    schema = extend_schema(sorted_docs, ["doc_id"], _PIECE_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, max_slack)
        sequence_ids = None
        for rows, texts in iter_text_chunks(batches):
            sequence_ids = sequence_ids or count(
                rows["task"][0].as_py() * _MAX_SEQUENCES_PER_TASK
            )
            token_ids, offsets = encoder.get().encode(texts)
            documents = zip(
                rows["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )
            completed = [
                pieces
                for document in documents
                for pieces in packer.add_document(*document)
            ]
            yield _sequences_to_batch(completed, sequence_ids, arrow_schema)
        yield _sequences_to_batch(packer.leftovers(), sequence_ids, arrow_schema)

    return sorted_docs.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def build_padded_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``token_ids`` padded to ``capacity`` and its piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("token_ids"), col("pieces.length").alias("lengths")
    )
