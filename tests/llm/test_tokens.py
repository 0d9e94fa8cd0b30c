"""Check that token IDs and counts match the tokenizers library's output for unsplit texts."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    Vocabulary,
    documents,
    get_executed_plan,
    prose,
)
from winledger.llm import tokenizing
from winledger.llm.token_counts import MergeTable, TokenCounter, token_count
from winledger.llm.tokenizing import DocumentEncoder, load_tokenizer, tokenizer_path

EDGE_CASE_FRAGMENTS = [*" \n\t\r.,'!%-0aAsßİ\xa0\u2009\u3000\x85\x1f\u0301é中🙂Σ"]
EDGE_CASE_FRAGMENTS += ["'ll", "the", "<|endoftext|>", "  ", "\n\n"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    min_size=1,
)


def encode_utf8(texts) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def encode_to_token_ids(encoder: DocumentEncoder, texts) -> list[tuple]:
    ids, offsets = encoder.encode(encode_utf8(texts))
    return [tuple(row.tolist()) for row in np.split(ids, offsets[1:-1])]


def make_merge_table(*merges: str) -> MergeTable:
    pairs = [merge.split() for merge in merges]
    tokens = dict.fromkeys([*"abc", *map("".join, pairs)])
    return MergeTable(
        {
            "type": "BPE",
            "vocab": {token: n for n, token in enumerate(tokens)},
            "merges": pairs,
        }
    )


def variant(vocabulary: Vocabulary, directory: Path, update_config) -> Vocabulary:
    config = json.loads(Path(vocabulary.path).read_text("utf-8"))
    update_config(config)
    (path := directory / "variant.json").write_text(json.dumps(config))
    return Vocabulary(str(path), load_tokenizer(str(path)))


@pytest.fixture(scope="module")
def encoder(any_bpe):
    return DocumentEncoder(any_bpe.path, end_id=2)


@pytest.fixture(scope="module")
def counter(any_bpe):
    return TokenCounter(any_bpe.path)


@settings(max_examples=300, deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_ids_and_counts_match_reference_tokenizer(any_bpe, encoder, counter, texts):
    expected = [any_bpe.ids(text) for text in texts]
    assert encode_to_token_ids(encoder, texts) == [(*ids, 2) for ids in expected]
    assert counter.count(encode_utf8(texts)).tolist() == list(map(len, expected))


def test_edge_case_texts_with_cache_overflow(any_bpe, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 7)
    monkeypatch.setattr(tokenizing, "_POOL_BYTES", 400_000)
    encoder = DocumentEncoder(any_bpe.path, end_id=2)
    counter = TokenCounter(any_bpe.path)
    expected = [any_bpe.ids(text) for text in EDGE_CASE_TEXTS]
    for _ in range(4):
        assert encode_to_token_ids(encoder, EDGE_CASE_TEXTS) == [
            (*ids, 2) for ids in expected
        ]
        assert counter.count(encode_utf8(EDGE_CASE_TEXTS)).tolist() == list(
            map(len, expected)
        )


def test_invalid_utf8_is_decoded_as_replacement_characters(any_bpe, counter):
    # Synthetic input containing a truncated multi-byte character.
    invalid_utf8 = "café au lait".encode().replace(b"\xa9", b"")
    assert counter.count([invalid_utf8]).tolist() == [
        len(any_bpe.ids(invalid_utf8.decode(errors="replace")))
    ]


@pytest.mark.parametrize(
    "option", [{"add_prefix_space": True}, {"use_regex": False}], ids=str
)
def test_falls_back_to_whole_texts_when_tokenizer_does_not_support_splitting(
    byte_bpe, tmp_path, option
):
    modified_bpe = variant(
        byte_bpe, tmp_path, lambda config: config["pre_tokenizer"].update(option)
    )
    texts = [prose(seed, 60) for seed in range(5)]
    assert encode_to_token_ids(DocumentEncoder(modified_bpe.path, 0), texts) == [
        (*modified_bpe.ids(text), 0) for text in texts
    ]
    assert TokenCounter(modified_bpe.path).count(encode_utf8(texts)).tolist() == [
        len(modified_bpe.ids(text)) for text in texts
    ]


def test_each_sequence_merges_lowest_rank_pair_left_to_right():
    table = make_merge_table("b c", "a a", "a b", "aa aa")
    expected_counts = {
        "": 0,
        "a": 1,
        "aaa": 2,
        "aaaa": 1,
        "aaaaa": 2,
        "abc": 2,
        "abab": 2,
        "aab": 2,
        "axb": 1,
        "x": 0,
    }
    assert (
        dict(zip(expected_counts, table.count(list(expected_counts)).tolist()))
        == expected_counts
    )


def test_rejects_unsupported_tokenizer_models(byte_bpe, tmp_path):
    with pytest.raises(ValueError, match="ranked before"):
        make_merge_table("ab a", "a b")
    with pytest.raises(ValueError, match="Only BPE"):
        MergeTable({"type": "Unigram"})
    with pytest.raises(ValueError, match="plain strings"):
        TokenCounter(
            variant(
                byte_bpe,
                tmp_path,
                lambda config: config["added_tokens"][0].update(lstrip=True),
            ).path
        )


def test_unset_tokenizer_dir_error_names_the_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_path("any.json")


def test_token_count_column_requires_no_shuffle(spark, byte_bpe):
    counts_df = documents(spark, EDGE_CASE_DOCUMENTS).select(
        "doc_id", token_count("text", byte_bpe.path)
    )
    assert counts_df.collect() == [
        (doc_id, len(byte_bpe.ids(text))) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
