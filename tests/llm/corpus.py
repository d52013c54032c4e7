"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import create_df

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Ünï 日本語 😀 a\u00a0b İß\x00",
    "a\r\nb\r\n",
]
# Column names that operators use internally, including a case variant and one that needs quoting.
COLLIDING_COLUMNS = (
    "key digest unit plan first mask count name value c0 c1 _spare0 _SPARE1 a.b".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random words mixed with stop words. Texts from different seeds barely overlap."""
    rng = random.Random(seed)
    return " ".join(
        (
            "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
            if i % 4
            else rng.choice(["the", "of", "and"])
        )
        for i in range(n_words)
    )


def create_texts_df(
    spark: SparkSession, texts: list[str | None], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential IDs starting at 0."""
    return create_df(spark, schema, list(enumerate(texts))).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each set to the literal "extra"."""
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns)),
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert len(table) and all(
        set(table[name].to_pylist()) == {"extra"} for name in COLLIDING_COLUMNS
    )
    assert len({name.lower() for name in table.column_names}) == table.num_columns


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect a column's values ordered by ID, null IDs last."""
    return (
        df.select(id_column, F.col(column).alias("value"))
        .toArrow()
        .sort_by(id_column)[1]
        .to_pylist()
    )
