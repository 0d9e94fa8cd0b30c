from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    junk,
    prose,
    count_row_tuples,
)
from winledger.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_overlapping_chunks,
)
from winledger.llm.quality_classifier import QualityClassifier, train_quality_classifier
from winledger.operators.frames import literal_dataframe


def make_labelled_rows(doc_ids):
    return [
        (n, (prose if n % 3 else junk)(n, 40 + n % 200), int(n % 3 > 0))
        for n in doc_ids
    ]


def train_on_rows(spark, rows, num_partitions=4, **options):
    docs = documents(spark, [row[:2] for row in rows]).repartition(num_partitions)
    labels = literal_dataframe(
        spark, [(doc_id, label) for doc_id, _, label in rows], "doc_id long, label int"
    )
    return train_quality_classifier(docs, labels, **options)


@pytest.fixture(scope="module")
def classifier(spark):
    edge_case_rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS] + [
        (500, "same", 0),
        (500, "same", 1),
        (None, "", 0),
    ]
    return train_on_rows(
        spark, make_labelled_rows(range(100, 400)) + edge_case_rows, steps=250
    )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 272, 273, 5000])
def test_chunks_overlap_and_cover_the_whole_text(length):
    text = (
        np.random.default_rng(length)
        .integers(255, size=length, dtype=np.uint8)
        .tobytes()
    )
    chunks, bounds = split_overlapping_chunks([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[bounds[1] : bounds[2]]]
    assert text_chunks and all(chunk.rstrip(b"\xff") in text for chunk in text_chunks)
    assert all(
        any(text[start : start + 16] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, layer.shape) for layer in ByteNetwork.untrained(rng, 0))
    )
    texts = [rng.bytes(200) for _ in range(4)]
    labels = np.array([0, 1, 1, 0.5])

    def compute_loss(model: ByteNetwork) -> float:
        probs = model.probabilities(texts)
        return -np.mean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs))

    for name, gradient in (
        network.gradient(split_overlapping_chunks(texts)[0], labels)._asdict().items()
    ):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_accurately(classifier):
    _, texts, labels = zip(*make_labelled_rows(range(1000, 1300)))
    scores = classifier.network.probabilities([text.encode() for text in texts])
    assert np.mean((scores >= 0.7) == np.array(labels)) >= 0.97


def test_low_quality_document_scores_low_despite_good_prefix(classifier):
    prefix = prose("opening", 400)
    prefix_score, full_score = classifier.network.probabilities(
        [prefix.encode(), f"{prefix} {junk(1, 9000)}".encode()]
    )
    assert prefix_score > 0.7 > full_score


def test_scores_edge_cases_and_keeps_accepted_rows_unchanged(spark, classifier):
    rows = [*EDGE_CASE_DOCUMENTS, (99, junk(2, 100))]
    docs = documents(spark, rows)
    scores = [score for (score,) in docs.select(classifier.score("text")).collect()]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == pytest.approx(scores[1])
        and scores[-1] < 0.7
    )
    accepted_df = classifier.drop_rejected(docs, 0.7)
    assert accepted_df.dtypes == docs.dtypes and "Exchange" not in get_executed_plan(
        accepted_df
    )
    assert count_row_tuples(accepted_df, "doc_id", "text") == Counter(
        row for row, score in zip(rows, scores) if score >= 0.7
    )


def test_sampling_and_training_are_independent_of_row_order_and_partitioning(spark):
    rows = make_labelled_rows(range(60))
    first, second = (
        train_on_rows(spark, *args, max_documents=20, steps=3)
        for args in ((rows, 1), (rows[::-1], 5))
    )
    assert all(map(np.array_equal, first.network, second.network))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([None, 1], 1), ([0, 0], 0)], ids=str
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    constant_classifier = train_on_rows(
        spark, [(doc_id, "some text", label) for doc_id, label in enumerate(labels)]
    )
    assert constant_classifier.network.probabilities(
        [b"", b"anything"]
    ) == pytest.approx([score] * 2, abs=1e-6)


def test_save_and_load_round_trip(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path / "quality.json"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "quality.json"))
    assert all(map(np.array_equal, classifier.network, loaded.network))
