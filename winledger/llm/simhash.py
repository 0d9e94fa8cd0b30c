"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are scanned once to compute 64-bit fingerprints. The fingerprints are deduplicated, pigeonring filtering links
those within a small Hamming distance, and the connected components form the near-duplicate groups.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, struct, to_json
from pyspark.sql.types import LongType

from winledger.llm.pigeonring import near_links
from winledger.llm.tasks import map_texts, text_digest
from winledger.llm.words import shingle_hashes
from winledger.operators.graphs import connected_components
from winledger.operators.joins import lookup_join
from winledger.sources.scratch import materialize_scratch_table

# Small enough that the 16-bit counters cannot overflow.
_HASHES_PER_CHUNK = 1 << 15


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer: the bitwise majority of its word shingle hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank texts hash to zero.
    """
    return map_texts(
        text,
        lambda texts: [_majority_bits(shingle_hashes(t, shingle_words)) for t in texts],
        LongType(),
    )


def _with_component_min(
    df: DataFrame, value: Column, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Add a ``minimum`` column with the smallest ``value`` in each row's connected component of near fingerprints."""
    fingerprints = materialize_scratch_table(
        df.groupBy("fingerprint").agg(F.min(value).alias("value")),
        "distinct-fingerprints",
    )
    components = connected_components(
        near_links(fingerprints, max_distance, bucket_limit)
    )
    with_roots = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_mins = with_roots.groupBy("root").agg(F.min("value").alias("minimum"))
    labels = materialize_scratch_table(
        lookup_join(with_roots, component_mins, ["root"]).select(
            "fingerprint", "minimum"
        ),
        "group-labels",
    )
    return lookup_join(df, labels, ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected component is a group.
    Texts without words get no special treatment. Every row is returned, including those with null or duplicate ids;
    ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = materialize_scratch_table(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    grouped = _with_component_min(
        fingerprints, col("doc_id"), max_distance, bucket_limit
    )
    return grouped.select("doc_id", "fingerprint", col("minimum").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``find_near_duplicate_groups`` group.

    Null ids sort last. Ties are broken by a hash of the id and text; if both are equal, one arbitrary row is kept.
    Null, empty and blank texts form one group. All columns are preserved, and empty input produces an empty result.
    """
    row_key = text_digest(
        to_json(struct("doc_id", text_digest("text").alias("text")))
    ).alias("identity")
    fingerprints = docs.select(
        "doc_id", row_key, simhash("text", shingle_words).alias("fingerprint")
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "identity")
    ranked = _with_component_min(
        materialize_scratch_table(fingerprints, "fingerprints"),
        sort_key,
        max_distance,
        bucket_limit,
    )

    # Materialize only the keys that need handling: rows to drop, and retained rows that have exact duplicates.
    retained_counts = ranked.groupBy("identity").agg(
        count_if(expr("identity = minimum.identity")).alias("winning_rows")
    )
    duplicate_keys = materialize_scratch_table(
        retained_counts.filter("winning_rows != 1"), "duplicates"
    )
    keyed_docs = docs.select(struct("*").alias("row"), row_key)
    deduplicated = lookup_join(keyed_docs, duplicate_keys, ["identity"], "left_anti")
    tied_keys = duplicate_keys.filter("winning_rows > 1")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(
                keyed_docs, tied_keys, ["identity"], "left_semi"
            ).dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")
