from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    unpack_token_ids,
    prose,
)
from winledger.llm.packing import HarmonicPacker, pack_documents, build_padded_sequences


def pack_document_lengths(packer: HarmonicPacker, lengths) -> list[list]:
    return [
        pieces
        for length in lengths
        for pieces in packer.add_document(None, np.zeros(length, "<u4"))
    ]


def test_each_size_class_packs_fixed_piece_count_per_sequence():
    packer = HarmonicPacker(capacity=12, max_slack=12)
    completed = pack_document_lengths(packer, [7, 4, 5, 3, 4, 6, 4, 3, 29, 2])
    assert [[piece.length for piece in pieces] for pieces in completed] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
        [12],
    ]
    assert [[piece.length for piece in pieces] for pieces in packer.leftovers()] == [
        [5, 3, 3],
        [2],
    ]


def test_any_remainder_splits_into_few_pieces_within_max_slack():
    packer = HarmonicPacker(capacity=1024, max_slack=16)
    for length in range(1, 1025):
        piece_lengths = np.diff([*packer.cuts(length), length])
        slack = sum(1024 // (1024 // piece_lengths) - piece_lengths)
        unsplit_slack = 1024 // (1024 // length) - length
        assert (
            len(piece_lengths) == 1 if unsplit_slack <= 16 else len(piece_lengths) <= 4
        )
        assert slack <= 16


def test_padding_overhead_is_low():
    lengths = np.random.default_rng(0).lognormal(6, 1, 3000).astype(int) + 1
    packer = HarmonicPacker(capacity=1024, max_slack=16)
    completed = pack_document_lengths(packer, lengths.tolist())
    assert all(
        {1024 // piece.length for piece in pieces} == {len(pieces)}
        for pieces in completed
    )
    assert lengths.sum() / (1024 * len(completed + packer.leftovers())) > 0.98


@pytest.mark.parametrize("capacity", [1024, 37])
def test_every_token_is_packed_exactly_once(spark, byte_bpe, capacity):
    rows = EDGE_CASE_DOCUMENTS + [(100 + i, prose(i, 7 * i)) for i in range(60)]
    pieces_df = pack_documents(
        documents(spark, rows).coalesce(3), byte_bpe.path, end_id=0, capacity=capacity
    )
    assert "Exchange" not in get_executed_plan(pieces_df)

    packed_tokens = Counter()
    sequences = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        ids = unpack_token_ids(piece.token_ids)
        assert (piece.offset, piece.length) == (
            sum(map(len, sequences[piece.sequence_id])),
            len(ids),
        )
        sequences[piece.sequence_id].append(ids)
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    tokenized_docs = [(doc_id, (*byte_bpe.ids(text), 0)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )

    padded_rows = build_padded_sequences(
        pieces_df, pad_id=7, capacity=capacity
    ).collect()
    assert len(padded_rows) == len(sequences)
    for sequence_id, token_ids, lengths in padded_rows:
        *_, content = accumulate(sequences[sequence_id])
        assert (
            unpack_token_ids(token_ids) == content + (7,) * (capacity - len(content))
            and len(content) <= capacity
        )
        assert lengths == list(map(len, sequences[sequence_id]))


def test_packing_is_independent_of_row_order_within_partition(spark, byte_bpe):
    rows = [(i % 20, prose(i, i)) for i in range(60)]
    forward_result, reversed_result = (
        pack_documents(
            documents(spark, ordered_rows).coalesce(1),
            byte_bpe.path,
            end_id=0,
            capacity=128,
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_rejects_invalid_capacity(spark, byte_bpe):
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), byte_bpe.path, end_id=0, capacity=0)
