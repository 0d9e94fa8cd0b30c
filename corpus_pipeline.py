"""Filter, deduplicate and decontaminate raw documents, then pack them into training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Filter stages return the retained rows unchanged, with all columns. Every stage treats
null text as empty, accepts null or duplicate ids, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from winledger.llm.decontamination import drop_contaminated
from winledger.llm.queries import (
    QUALITY_THRESHOLD,
    train_classifier_from_labels,
    build_packed_pieces,
    read_texts,
)
from winledger.llm.simhash import drop_near_duplicates
from winledger.session import build_session
from winledger.sources.scratch import scratch_scope, materialize_scratch_table
from winledger.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop the documents it rejects."""
    return train_classifier_from_labels(spark, sf_dir).drop_rejected(
        docs, QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1024-token sequence."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
