"""Document quality classification with a byte-level convolutional network.

The network is trained on a bounded sample of the labelled documents. It has only a few thousand weights, so it is
serialized with the scoring tasks, which process each text in full without a shuffle. The text is the only feature.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64
from pyspark.sql.types import BinaryType, DoubleType

from winledger.llm.arrays import get_lengths, lengths_to_offsets
from winledger.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_overlapping_chunks,
    fit_network,
)
from winledger.llm.tasks import map_texts
from winledger.operators.joins import lookup_join
from winledger.sources.files import Location

_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class QualityClassifier:
    network: ByteNetwork

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1 for the full text. Null is scored as an empty string."""
        return map_texts(text, self.network.probabilities, DoubleType())

    def drop_rejected(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score("text") >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new JSON file."""
        weights = {
            name: layer.tolist() for name, layer in self.network._asdict().items()
        }
        Location(spark, path).create_text(json.dumps(weights))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "QualityClassifier":
        weights = json.loads(Location(spark, path).read_text())
        return QualityClassifier(
            ByteNetwork(
                **{name: np.array(layer, np.float32) for name, layer in weights.items()}
            )
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chunks: int, seed: int
) -> DataFrame:
    """Return ``label`` and ``chunks`` for the labelled documents with the lowest id hashes, plus a stable sort key."""

    def sample_chunks(texts: list[bytes]) -> list[bytes]:
        chunks, offsets = split_overlapping_chunks(texts)
        return [
            doc_chunks[:: -(-len(doc_chunks) // max_chunks)].tobytes()
            for doc_chunks in np.split(chunks, offsets[1:-1])
        ]

    sample_key = xxhash64("doc_id", lit(seed))
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        "label between 0 and 1"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    sampled_labels = (
        lookup_join(docs.select("doc_id"), mean_labels, ["doc_id"], "inner")
        .distinct()
        .orderBy(sample_key)
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    chunks = map_texts("text", sample_chunks, BinaryType())
    examples = labelled_docs.select(
        sample_key.alias("draw"), "label", chunks.alias("chunks")
    )
    # Deduplicate to one example when an id has multiple texts.
    return examples.groupBy("draw", "label").agg(F.min("chunks").alias("chunks"))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8192,
    max_chunks: int = 24,
    steps: int = 800,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on ``labels`` (``doc_id`` and ``label``, where 1 is high quality and 0 is low quality).

    Samples up to ``max_documents`` labelled documents by id hash and takes up to ``max_chunks`` evenly spaced
    chunks from each. With the defaults, the sample is under 30 MB. The result does not depend on the
    partitioning.

    Null labels and labels with no matching document are ignored, and conflicting labels are averaged. If no
    document is labelled low quality, every text scores 1; if all are, every text scores 0.
    """
    sample = (
        _sample_training_data(docs, labels, max_documents, max_chunks, seed)
        .toArrow()
        .sort_by("draw")
    )
    targets = sample["label"].to_numpy()
    examples = sample["chunks"].to_pylist()
    if (all_positive := (targets == 1).all()) or not targets.any():
        log_odds = _MAX_LOG_ODDS if all_positive else -_MAX_LOG_ODDS
        return QualityClassifier(
            ByteNetwork.untrained(np.random.default_rng(seed), log_odds)
        )
    chunks = np.frombuffer(b"".join(examples), np.uint8).reshape(-1, CHUNK_BYTES)
    return QualityClassifier(
        fit_network(
            chunks,
            lengths_to_offsets(get_lengths(examples) // CHUNK_BYTES),
            targets,
            steps,
            seed,
        )
    )
