"""Test data and helpers for the text operators. All texts are synthetic."""

import random
import zlib
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from winledger.llm.tokenizing import tokenizer_path
from winledger.operators.frames import literal_dataframe

TABLE_SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key count digest row identity fingerprint start length offset window host path verdict score task part origin "
    "label n_words n_tokens n_chars held_out winning_rows _salt_0 _parts"
).split()

_SYLLABLES = "an ble ché do er fu gü hi in jo ka lü me ño or pa qui re st th un ve wa xe yo zu".split()


class Vocabulary(NamedTuple):
    """A tokenizer file path and the reference tokenizer loaded from it by the ``tokenizers`` library."""

    path: str
    tokenizer: Tokenizer

    @staticmethod
    def named(name: str) -> "Vocabulary":
        return Vocabulary(
            tokenizer_path(name), Tokenizer.from_file(tokenizer_path(name))
        )

    def ids(self, text: str | None) -> tuple[int, ...]:
        return tuple(self.tokenizer.encode(text or "", add_special_tokens=False).ids)

    def __repr__(self) -> str:
        return self.path


def prose(seed, words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    pseudo_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in pseudo_words
    ).strip()


def junk(seed, words: int) -> str:
    """Generate low-quality text. The seed selects all caps, symbol noise, table cells or repeated words."""
    base_words = prose(seed, words).split()
    return [
        " ".join(f"{word.upper()}!!" for word in base_words),
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in base_words),
        " | ".join(base_words),
        " ".join(word for word in base_words[:3] for _ in range(words // 3)),
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul STRASSE straße ΟΔΟΣ e\u0301",
    "no\u00a0break\u00a0  wide\u3000 \n space\u2028 \x85 \x1c \x00 end",
    "漢字だけの文章です。🙂🙂 \U0001d54f 12,345.67",
    "it's <|endoftext|>they'll  <|endoftext|> <|startoftext|><|endoftext",
    "a" * 3001 + " " * 500 + "=" * 777,
    prose("long", 40_000),
]

# All edge-case texts, plus null ids, a duplicate row, one id with two texts, and the minimum and maximum ids.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, prose("nameless", 30)),
    *[(20, prose("twice", 50))] * 2,
    (21, prose("first", 40)),
    (21, prose("second", 40)),
    (-(2**63), prose("lowest", 20)),
    (2**63 - 1, prose("highest", 20)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        literal_dataframe(spark, list(rows), "doc_id long, text string")
    )


def pages(spark, rows) -> DataFrame:
    return with_conflicting_columns(
        literal_dataframe(spark, list(rows), "page_id long, url string, html string")
    )


def write_tables(output_dir: Path, **tables) -> str:
    """Write all four tables as Parquet, each with conflicting extra columns. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def count_row_tuples(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def lower_ascii(text: str | None) -> str:
    return "".join(
        chr(ord(char) + 32) if "A" <= char <= "Z" else char for char in text or ""
    )


def unpack_token_ids(packed: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed, "<u4").tolist())


def token_ids_crc32(token_ids) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def clear_shuffle_outputs(spark) -> None:
    """Unregister all shuffle outputs to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
