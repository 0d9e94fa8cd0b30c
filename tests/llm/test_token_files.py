from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, unpack_token_ids, prose
from winledger.llm.direct_codes import encode, decode_at_positions
from winledger.llm.token_files import TokenFileReader, write_token_files
from winledger.operators.frames import literal_dataframe


def make_zipf_values(count: int) -> np.ndarray:
    return np.minimum(np.random.default_rng(0).zipf(1.25, count), 2**32 - 1).astype(
        np.uint32
    )


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_encode_decode_round_trip(values):
    assert (
        decode_at_positions(
            encode(np.array(values, np.uint32)), np.arange(len(values))
        ).tolist()
        == values
    )


def test_skewed_values_compress_into_multiple_levels_with_random_access():
    values = make_zipf_values(100_000)
    levels = encode(values)
    positions = np.random.default_rng(1).integers(len(values), size=5_000)
    assert len(levels) > 2
    assert 8 * sum(len(part) for level in levels for part in level[1:]) < 11 * len(
        values
    )
    assert np.array_equal(decode_at_positions(levels, positions), values[positions])


def test_decoding_does_not_read_preceding_values():
    values = make_zipf_values(100_000)

    def zero_first_half(data: bytes) -> bytes:
        return bytes(len(data) // 2) + data[len(data) // 2 :]

    levels = [
        level._replace(
            chunks=zero_first_half(level.chunks),
            continues=zero_first_half(level.continues),
        )
        for level in encode(values)
    ]
    assert np.array_equal(
        decode_at_positions(levels, np.arange(90_000, 100_000)), values[90_000:]
    )


def test_token_files_store_all_documents_in_order_and_support_position_lookup(
    spark, word_bpe, tmp_path, setting, any_size
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = EDGE_CASE_DOCUMENTS + [(1000 - i, prose(i, 25)) for i in range(120)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path / "ids"),
        word_bpe.path,
        end_id=2,
        segment_tokens=300,
    )
    reader = TokenFileReader(spark, str(tmp_path / "ids"))

    stored_rows, token_stream = (
        sorted(reader.documents().collect(), key=lambda row: row.start),
        [],
    )
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (
            len(token_stream),
            len(unpack_token_ids(row.token_ids)),
        )
        token_stream += unpack_token_ids(row.token_ids)
    expected = Counter((doc_id, (*word_bpe.ids(text), 2)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, unpack_token_ids(row.token_ids)) for row in stored_rows)
        == expected
    )
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids

    parts = [
        pq.read_table(path)["doc_ids"].to_pylist()
        for path in sorted(tmp_path.glob("ids/segments/part-*"))
    ]
    assert (
        len(parts) > 1
        and [doc_id for part in parts for segment in part for doc_id in segment]
        == sorted_doc_ids
    )

    positions = [
        None,
        -1,
        0,
        0,
        len(token_stream) - 1,
        len(token_stream),
        *range(1, len(token_stream), 97),
    ]
    actual = reader.tokens_at(
        literal_dataframe(
            spark, [(position,) for position in positions], "position long"
        )
    ).collect()
    assert sorted(actual) == sorted(
        {
            (pos, token_stream[pos])
            for pos in positions
            if pos is not None and 0 <= pos < len(token_stream)
        }
    )


def test_existing_output_directory_is_not_overwritten(spark, word_bpe, tmp_path):
    (tmp_path / "segments").mkdir()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, [(1, "text")]), str(tmp_path), word_bpe.path, end_id=2
        )
