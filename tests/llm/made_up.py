"""Synthetic documents in three artificial languages, and edge cases every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SYLLABLES = {
    "aa": "ka ki ko na ni no ta to mu su ra ri".split(),
    "bb": "sch ein ung ber lich tz pf ö ach ver ge st".split(),
    "cc": "ва но ст ро ли же ка мы ще ду пр ой".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "😀 中文\u00a0é\x00\ufeff",
    "long " * 60_000,
    "y" * 200_000,
]
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row text_key n count root label lot value path place token part x a.b".split()
)


def prose(dice: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random text with two to four syllables per word."""
    words = (
        "".join(dice.choices(SYLLABLES[lang], k=dice.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def junk(dice: random.Random, n_words: int) -> str:
    """Generate low-quality text with symbols between the words."""
    separator = dice.choice(["### ", " | ", "$$$ "])
    return separator.join(prose(dice, n_words).split())


def replace_random_words(dice: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words = text.split()
    for i in dice.sample(range(len(words)), n_edits):
        words[i] = prose(dice, 1)
    return " ".join(words)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that test for name collisions, each with its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def collect_output_by_id(df: DataFrame, output_col: str) -> list:
    """Collect `output_col` sorted by the first column, asserting conflicting columns are intact."""
    rows = df.collect()
    assert df.columns.count(output_col) == 1
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [row[output_col] for row in sorted(rows, key=lambda row: row[0])]
