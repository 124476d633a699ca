"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import make_df

LONG_TEXT = "\n".join(f"line {number} of a very long text." for number in range(30_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "1234 !?",
    "word",
    "Ünïcode İ ſ K 𝒳 😀 日本語の文章 ▁ \x00 \r\n no break",
    "x" * 20_000,
    LONG_TEXT,
]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "identity",
    "size",
    "start",
    "removed",
    "lines",
    "blob",
    "n",
    "a.b",
]


def make_documents_df(
    spark: SparkSession, rows, extra_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, adding ``CONFLICTING_COLUMNS`` by default."""
    extras = CONFLICTING_COLUMNS if extra_columns else []
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extras)]
    )
    return make_df(spark, schema, [(*row, *extras) for row in rows])


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def random_words(
    rng: random.Random, length: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words
