"""Store a corpus as a single stream of token IDs, using directly addressable codes for random access to any token.

The output directory holds three Parquet tables, so Spark's commit protocol handles executor failures and any file
system is supported:

- ``segments``: groups of consecutive whole documents, in files ordered by stream position. Each row has its
  ``part`` (the partition that wrote it), its ``offset`` within that partition, ``n_tokens``, ``doc_ids``,
  ``doc_lengths``, and the encoded ``levels`` (see ``direct_codes.Level``). No further compression is applied.
- ``parts``: the stream position at which each partition starts.
- ``pages``: an index from each fixed-size position range to the segments that overlap it. Written last.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from winledger.llm.arrays import batch_slices, lengths_to_offsets
from winledger.llm.direct_codes import LEVEL_SCHEMA, Level, encode, decode_at_positions
from winledger.llm.tasks import WorkerCachedBroadcast, iter_text_chunks, to_utf8_bytes
from winledger.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from winledger.operators.joins import lookup_join
from winledger.sources.files import literal_path

_PAGE_BITS = 16
_SEGMENT_COLUMNS = f"part int, offset long, n_tokens long, doc_lengths array<long>, levels array<{LEVEL_SCHEMA}>"
# Small row groups limit reader and writer memory, and let readers skip to the segment they need.
_SEGMENT_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _parse_levels(segment: pa.StructScalar) -> list[Level]:
    return [Level(**level) for level in segment["levels"].as_py()]


class TokenFileReader:
    """Reads a directory written by ``write_token_files``."""

    def __init__(self, spark: SparkSession, path: str):
        self._segments, self._parts, self._pages = (
            spark.read.parquet(literal_path(f"{path}/{name}"))
            for name in ("segments", "parts", "pages")
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` position, ``n_tokens`` and little-endian 32-bit ``token_ids``."""
        id_field = StructField(
            "doc_id", self._segments.schema["doc_ids"].dataType.elementType
        )
        schema = StructType(
            [
                id_field,
                *StructType.fromDDL("start long, n_tokens long, token_ids binary"),
            ]
        )

        def decode_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in (
                segment for batch in batches for segment in batch.to_struct_array()
            ):
                lengths = segment["doc_lengths"].values.to_numpy()
                doc_offsets = lengths_to_offsets(lengths)
                ids = decode_at_positions(
                    _parse_levels(segment), np.arange(doc_offsets[-1])
                ).astype(TOKEN_ID_DTYPE)
                token_ids = [
                    document.tobytes() for document in np.split(ids, doc_offsets[1:-1])
                ]
                starts = segment["start"].as_py() + doc_offsets[:-1]
                yield pa.record_batch(
                    [segment["doc_ids"].values, starts, lengths, token_ids],
                    schema.names,
                )

        segments_df = lookup_join(self._segments, self._parts, ["part"]).withColumn(
            "start", expr("part_start + offset")
        )
        return segments_df.select(
            "start", "doc_ids", "doc_lengths", "levels"
        ).mapInArrow(decode_documents, schema)

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""

        def decode_tokens(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in (
                segment for batch in batches for segment in batch.to_struct_array()
            ):
                positions = segment["positions"].values.to_numpy()
                ids = decode_at_positions(
                    _parse_levels(segment), positions - segment["start"].as_py()
                )
                yield pa.record_batch({"position": positions, "token_id": ids})

        distinct_df = positions_df.select(col("position").cast("long")).distinct()
        candidates_df = distinct_df.withColumn(
            "page", shiftright("position", _PAGE_BITS)
        ).join(self._pages, "page")
        matched_df = candidates_df.where(
            "position >= start and position < start + n_tokens"
        )
        requests_df = matched_df.groupBy("part", "offset", "start").agg(
            collect_list("position").alias("positions")
        )
        segments_df = self._segments.select("part", "offset", "levels").join(
            requests_df, ["part", "offset"]
        )
        return segments_df.mapInArrow(decode_tokens, "position long, token_id long")


def _segments(
    docs: DataFrame,
    encoder: WorkerCachedBroadcast[DocumentEncoder],
    segment_tokens: int,
) -> DataFrame:
    # Use the input partition ID as the last sort key so that heavily duplicated rows are still spread across tasks.
    texts_df = docs.select(
        "doc_id",
        to_utf8_bytes("text").alias("text"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = StructType.fromDDL(_SEGMENT_COLUMNS).add(
        "doc_ids", ArrayType(texts_df.schema["doc_id"].dataType)
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for rows, text_chunk in iter_text_chunks(batches):
            ids, doc_offsets = encoder.get().encode(text_chunk)
            partition_id = rows["part"][0].as_py()
            lengths = np.diff(doc_offsets)
            segments = []
            for doc_slice in batch_slices(lengths, segment_tokens):
                tokens = ids[doc_offsets[doc_slice.start] : doc_offsets[doc_slice.stop]]
                doc_ids = rows["doc_id"][doc_slice].to_pylist()
                segments.append(
                    (
                        partition_id,
                        offset,
                        len(tokens),
                        lengths[doc_slice],
                        encode(tokens),
                        doc_ids,
                    )
                )
                offset += len(tokens)
            yield pa.RecordBatch.from_struct_array(pa.array(segments, arrow_type))

    return sorted_df.select(
        "doc_id", "text", spark_partition_id().alias("part")
    ).mapInArrow(encode_partition, schema)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    segment_tokens: int = 1 << 16,
) -> TokenFileReader:
    """Tokenize documents, append ``end_id`` to each, and write them to a new directory in ascending ``doc_id`` order.

    A null or empty text is written as just ``end_id``. Null IDs sort last, and rows with duplicate IDs are all
    written, ordered by text hash. A document with more than ``segment_tokens`` tokens gets its own segment.
    Other columns are ignored, and empty input produces files with no documents.
    """
    spark = docs.sparkSession
    segments_df = _segments(
        docs,
        WorkerCachedBroadcast(DocumentEncoder(tokenizer_file, end_id)),
        segment_tokens,
    )
    segments_df.write.options(**_SEGMENT_FILE_OPTIONS).parquet(f"{path}/segments")
    sizes_df = spark.read.parquet(literal_path(f"{path}/segments")).select(
        "part", "offset", "n_tokens"
    )

    # This unpartitioned window only processes one row per write task.
    running_total = F.sum("n_tokens").over(Window.orderBy("part"))
    parts_df = sizes_df.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts_df.select(
        "part", (running_total - col("n_tokens")).alias("part_start")
    ).write.parquet(f"{path}/parts")

    joined_df = lookup_join(
        sizes_df, spark.read.parquet(literal_path(f"{path}/parts")), ["part"]
    )
    start = col("part_start") + col("offset")
    pages = sequence(
        shiftright(start, _PAGE_BITS),
        shiftright(start + col("n_tokens") - 1, _PAGE_BITS),
    )
    joined_df.select(
        explode(pages).alias("page"), start.alias("start"), *sizes_df.columns
    ).write.parquet(f"{path}/pages")
    return TokenFileReader(spark, path)
