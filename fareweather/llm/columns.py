"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import all_of

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(name: str) -> Column:
    """Cast the named column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: str = "text") -> Column:
    """Count the words in the named column, returning 0 for null."""
    return F.size(words(sanitize_text(text))).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how ``body`` uses it.

    Spark would otherwise re-evaluate an expression inside an array function for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a column name that does not collide with existing or reserved names."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name
        for i in range(len(used_names) + 1)
        if (name := f"_spare{i}") not in used_names
    )


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as a single struct column; return the result and that column's name.

    ``on`` maps the lookup's join keys to expressions over ``df``. The join is null-safe, and the
    struct is null for unmatched rows. Lookup column names cannot collide with those of ``df``.
    """
    struct_name = unused_column_name(df)
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(struct_name))
    join_condition = all_of(
        value.eqNullSafe(F.col(struct_name)[key]) for key, value in on.items()
    )
    return df.join(struct_df, join_condition, "left"), struct_name
