"""Threshold-based text quality rules, compiled into one projection of built-in functions.

No shuffle, explode or UDF is needed. A text of n words takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.llm.columns import (
    WORD_PATTERN,
    let,
    unused_column_name,
    sanitize_text,
    words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
# The most common stop words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par sur au pas avec ne
    el y los se del las por con una no su para es al lo como
    """.split())
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
_NGRAM_SIZE = 5


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds on a count or ratio. Both bounds are optional.

    Texts with fewer than ``from_words`` words are exempt, as ratios are unreliable on short texts.
    """

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


# Based on the Gopher web-text rules (Rae et al., 2021), relaxed for short texts and whole books.
DEFAULT_RULES = (
    QualityRule("n_words", at_least=10),
    QualityRule("repeated_word_share", at_most=0.2),
    QualityRule("mean_word_length", at_least=2, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("stop_word_share", at_least=0.05, from_words=50),
    QualityRule("duplicate_line_share", at_most=0.3, from_words=50),
    QualityRule("bullet_line_share", at_most=0.9, from_words=50),
    QualityRule("ellipsis_line_share", at_most=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Evaluate the rules and add ``COUNT_COLUMNS``, ``failed_rules`` and ``kept`` to each row.

    ``failed_rules`` lists the measure of each failed rule, in rule order. Lines are split on
    ``\\n`` and counted only if they contain a word. ``n_dup_lines`` counts duplicates of earlier
    lines. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.

    No rows are dropped, and each is evaluated independently, including duplicates. Null or empty
    text has counts of 0, and a ratio with a zero denominator is 0. Bounds are inclusive. Existing
    columns with the output names are overwritten.
    """

    def add_failed_rules(counts: Column) -> Column:
        violations = (
            F.when(_violates_rule(rule, counts), rule.measure) for rule in rules
        )
        return counts.withField(
            "failed", F.array_compact(F.array(*violations).cast("array<string>"))
        )

    temp_col = unused_column_name(docs)
    report = F.col(temp_col)
    return (
        docs.withColumn(
            temp_col,
            let(_compute_counts(sanitize_text(text), stop_words), add_failed_rules),
        )
        .withColumns({name: report[name] for name in COUNT_COLUMNS})
        .withColumns(
            {"failed_rules": report["failed"], "kept": F.size(report["failed"]) == 0}
        )
        .drop(temp_col)
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
    elif rule.measure in COUNT_COLUMNS:
        value = counts[rule.measure]
    else:
        raise ValueError(
            f"unknown measure {rule.measure!r}; choose from {[*COUNT_COLUMNS, *RATIOS]}"
        )
    below_min = F.lit(False) if rule.at_least is None else value < rule.at_least
    above_max = F.lit(False) if rule.at_most is None else value > rule.at_most
    return (counts["n_words"] >= rule.from_words) & (below_min | above_max)


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts_struct(parts: Column) -> Column:
        tokens, lines = parts["words"], parts["lines"]
        joined_tokens = F.array_join(tokens, "")
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(joined_tokens),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stop_words": F.size(
                F.filter(tokens, lambda w: F.lower(w).isin(sorted(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.struct(words(text).alias("words"), lines_with_words.alias("lines")),
        build_counts_struct,
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        _ELLIPSIS_LINE_PATTERN
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by repeated n-grams, skipping the sort if all their hashes are unique."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (_NGRAM_SIZE - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, _NGRAM_SIZE))
    )
    all_unique = F.size(F.array_distinct(hashes)) == F.size(tokens) - (_NGRAM_SIZE - 1)

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", F.slice(tokens, start, _NGRAM_SIZE))
        return F.struct(ngram_text.alias("text"), start.alias("at"))

    repeated_starts = let(
        F.sort_array(F.transform(starts, build_ngram)), _find_repeated_ngram_starts
    )
    return F.when((F.size(tokens) <= _NGRAM_SIZE) | all_unique, 0).otherwise(
        let(repeated_starts, _count_covered_words)
    )


def _find_repeated_ngram_starts(in_order: Column) -> Column:
    def has_adjacent_duplicate(ngram: Column, index: Column) -> Column:
        prev_text, next_text = (
            F.get(in_order, index + offset)["text"] for offset in (-1, 1)
        )
        return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

    return F.sort_array(F.filter(in_order, has_adjacent_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(_NGRAM_SIZE))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
    )
