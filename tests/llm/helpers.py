"""Synthetic texts and small corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\0b c d e",
    "😀 ÉCOLE İstanbul 東京",
    "x" * 50_000,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "key",
    "row",
    "count",
    "node",
    "group",
    "position",
    "range",
    "stream",
    "label",
    "_key_hash",
    "a.b",
]


def words(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words interspersed with stop words and periods."""
    stop_words = ["the", "of", "and", "to"]
    tokens = [
        word if i % 3 else stop_words[i % 4]
        for i, word in enumerate(words(seed, num_words))
    ]
    return " ".join(f"{word}." if i % 9 == 8 else word for i, word in enumerate(tokens))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each internal column name and each of ``extra_names``, with its own name as the value."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_names]],
    )


def conflicting_columns_preserved(df: DataFrame) -> bool:
    """Return whether the ``INTERNAL_COLUMN_NAMES`` columns added by :func:`add_conflicting_columns` are unchanged."""
    return all(
        row[name] == name for row in df.collect() for name in INTERNAL_COLUMN_NAMES
    )


def sample(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read ``columns`` from a sample table, sorted by the first column."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node_name in get_physical_plan(df)
        for node_name in ("Python", "InArrow", "Pandas")
    )
