"""Queries that apply the text operators to the tables in a directory, using production settings.

The directory contains ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality). Large outputs, such as token ids, are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from winledger.llm.decontamination import find_contamination
from winledger.llm.packing import pack_documents
from winledger.llm.quality_classifier import QualityClassifier, train_quality_classifier
from winledger.llm.simhash import find_near_duplicate_groups
from winledger.llm.site_templates import extract_main_text
from winledger.llm.suffix_tree import train_language_model
from winledger.llm.tasks import to_utf8_bytes
from winledger.llm.token_counts import token_count
from winledger.llm.token_files import write_token_files
from winledger.llm.tokenizing import tokenizer_path
from winledger.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from winledger.operators.sizing import repartition_small_scan
from winledger.sources.scratch import create_scratch_dir
from winledger.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_texts(
    spark: SparkSession, location: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it across cores if it is so small that Spark would use a single task."""
    return repartition_small_scan(
        read_table(spark, location, table_name), bytes_per_core=4 << 20
    )


def _is_held_out(folds: int) -> Column:
    """Return whether the CRC32 of a document's id assigns it to the holdout fold (2). Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(2)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the article of each web page as plain text, with the site template removed."""
    texts = extract_main_text(read_texts(spark, location, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    contamination = find_contamination(
        read_texts(spark, location), read_table(spark, location, "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to ``target``, then read them back and summarize each document."""
    target = target or create_scratch_dir(spark, "token-files")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files = write_token_files(
        read_table(spark, location, "documents"), target, tokenizer, end_id=2
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_token_counts(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the sequence length."""
    counts = read_texts(spark, location).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree language model trained on six of seven folds."""
    docs = read_texts(spark, location)
    is_held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece with its ``token_ids`` and their checksum."""
    pieces = pack_documents(
        docs,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=0,
        capacity=SEQUENCE_TOKENS,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_texts(spark, location), tokenizer_dir).drop(
        "token_ids"
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component at Hamming distance 3 or less."""
    groups = find_near_duplicate_groups(read_texts(spark, location))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def train_classifier_from_labels(
    spark: SparkSession, location: str
) -> QualityClassifier:
    """Train the quality classifier on the labels from three of four folds."""
    labels = read_table(spark, location, "labels").filter(~_is_held_out(folds=4))
    docs = read_table(spark, location, "documents")
    return train_quality_classifier(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    score = train_classifier_from_labels(spark, location).score("text")
    scored = read_texts(spark, location).select(
        "doc_id", _is_held_out(folds=4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, either by rule or by similarity to URLs that match a rule."""
    return classify_urls(read_table(spark, location, "pages"), URL_RULES)
