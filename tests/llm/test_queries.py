"""Test the queries and the pipeline on edge-case rows, empty tables and a generated corpus."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    token_ids_crc32,
    junk,
    prose,
    write_tables,
)
from winledger.llm import queries
from winledger.sources.scratch import materialize_scratch_table

SEGMENT_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
EXPECTED_LEADING_COLUMNS = {
    queries.page_texts: "page_id long, url string, text string, n_chars long",
    queries.benchmark_overlap: (
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    ),
    queries.stored_token_ids: "doc_id long, start long, n_tokens long, ids_crc32 long",
    queries.document_token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    queries.language_model_scores: (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ),
    queries.packing_layout: SEGMENT_SCHEMA,
    queries.near_duplicates: "doc_id long, fingerprint string, component_id long",
    queries.quality_scores: "doc_id long, held_out boolean, score double, predicted integer",
    queries.url_verdicts: "page_id long, host string, path string, rule string, verdict string",
    corpus_pipeline.run: SEGMENT_SCHEMA,
}
EDGE_CASE_PAGES = [
    (1, None, None),
    (None, "", ""),
    *[(2, "https://example.org/es/1", "<p>é🙂")] * 2,
]
# This benchmark item is synthetic.
QUESTION = (
    "Which of the nine tin geese flew over the old mill on the first day of winter?"
)


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Return futures holding the schema and rows of every query on edge-case and empty tables.

    Queries run concurrently because query planning dominates their runtime.
    """
    items = [(10, "two words"), (9, "words"), (None, None)]
    labels = [(3, 1), (4, None), (None, 0)]
    edge_case_tables = {
        "documents": EDGE_CASE_DOCUMENTS,
        "pages": EDGE_CASE_PAGES,
        "benchmark": items,
        "labels": labels,
    }
    datasets = {"odd": edge_case_tables, "empty": {}}
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in datasets.items()
    }

    def run_query(query, input_dir):
        result_df = query(spark.newSession(), input_dir)
        return (
            ", ".join(
                f"{field.name} {field.dataType.typeName()}"
                for field in result_df.schema
            ),
            result_df.collect(),
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            (query, name): pool.submit(run_query, query, input_dirs[name])
            for query in EXPECTED_LEADING_COLUMNS
            for name in input_dirs
        }


@pytest.mark.parametrize(
    "query", EXPECTED_LEADING_COLUMNS, ids=lambda query: query.__name__
)
def test_returns_expected_schema_and_ids_for_edge_case_and_empty_inputs(answers, query):
    (schema, rows), empty_result = (
        answers[query, dataset].result() for dataset in ("odd", "empty")
    )
    assert schema.startswith(EXPECTED_LEADING_COLUMNS[query]) and empty_result == (
        schema,
        [],
    )
    first_rows = [
        row
        for row in rows
        if EXPECTED_LEADING_COLUMNS[query] != SEGMENT_SCHEMA or row.start == 0
    ]
    input_ids = Counter(
        row[0]
        for row in (
            EDGE_CASE_PAGES if schema.startswith("page_id") else EDGE_CASE_DOCUMENTS
        )
    )
    # The pipeline keeps one of the four blank texts and one copy of the duplicate row. Document 4 is contaminated.
    dropped_ids = Counter([1, 2, None, 20, 4] if query is corpus_pipeline.run else [])
    assert Counter(row[0] for row in first_rows) == input_ids - dropped_ids


def test_queries_return_expected_values(answers, byte_bpe, word_bpe):
    def get_row(query, key):
        return next(row for row in answers[query, "odd"].result()[1] if row[0] == key)

    assert get_row(queries.page_texts, 2)[2:4] == ("é🙂", 2)
    assert get_row(queries.benchmark_overlap, 4)[1:] == (
        2,
        2,
        2,
        hashlib.sha256(b"10,9").hexdigest(),
        True,
    )
    assert get_row(queries.benchmark_overlap, 0)[1:] == (
        0,
        0,
        0,
        hashlib.sha256(b"").hexdigest(),
        False,
    )
    assert get_row(queries.stored_token_ids, 4)[2:] == (
        3,
        token_ids_crc32([*word_bpe.ids("Two WORDS"), 2]),
    )
    assert [get_row(queries.document_token_counts, key)[1:] for key in (0, 3)] == [
        (0, 0, False),
        (3, 1, False),
    ]
    assert get_row(queries.document_token_counts, 10).over_limit
    assert get_row(queries.packing_layout, 3)[1:5] == (
        0,
        2,
        token_ids_crc32([*byte_bpe.ids("one"), 0]),
        2,
    )
    assert get_row(queries.near_duplicates, 2)[1:] == ("0" * 16, 0)
    assert get_row(queries.url_verdicts, 2)[1:5] == (
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    )

    scores = answers[queries.language_model_scores, "odd"].result()[1]
    assert {score.train_tokens for score in scores} == {
        sum(score.n_tokens for score in scores if not score.held_out)
    }
    for num_folds, rows in (
        (7, scores),
        (4, answers[queries.quality_scores, "odd"].result()[1]),
    ):
        expected = [
            row.doc_id is not None
            and zlib.crc32(str(row.doc_id).encode()) % num_folds == 2
            for row in rows
        ]
        assert [row.held_out for row in rows] == expected


def test_quality_scores_have_high_recall_on_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    scores = queries.quality_scores(spark, sample).filter("held_out").collect()
    for label in (0, 1):
        predicted = [row.predicted for row in scores if labels.get(row.doc_id) == label]
        assert predicted.count(label) >= 0.94 * len(predicted) > 0


def test_each_stage_drops_exactly_its_target_documents(spark, tmp_path, byte_bpe):
    clean = {doc_id: prose(doc_id, 60 + 5 * doc_id) for doc_id in range(150)}
    low_quality = {doc_id: junk(doc_id, 150) for doc_id in range(200, 280)}
    duplicates = {
        300: clean[7],
        301: clean[7],
        302: clean[149].replace(" ", "  "),
        303: clean[148] + " more",
    }
    contaminated = {400: f"{prose('before', 100)} {QUESTION} {prose('after', 100)}"}
    labels = [
        *((doc_id, 1) for doc_id in range(100)),
        *((doc_id, 0) for doc_id in range(200, 260)),
    ]
    rows = (clean | low_quality | duplicates | contaminated).items()
    input_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, QUESTION)]
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_dropped in zip(
        filter_stages, (low_quality, duplicates, contaminated), strict=True
    ):
        filtered_df = materialize_scratch_table(stage(spark, docs, input_dir), name)
        assert sorted(filtered_df.collect()) == sorted(
            row for row in docs.collect() if row.doc_id not in expected_dropped
        )
        docs = filtered_df
    token_counts = (
        pack(spark, docs, input_dir).groupBy("doc_id").sum("length").collect()
    )
    assert dict(token_counts) == {
        doc_id: len(byte_bpe.ids(text)) + 1 for doc_id, text in clean.items()
    }
