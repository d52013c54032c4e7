"""Detect credentials in text using regex patterns and guess-cost estimation.

Fixed patterns match token assignments, access keys and long hexadecimal strings. Passwords have no
fixed format, so values found in a credential context are segmented as an attacker would guess them.
The lowest-cost segmentation separates strong secrets, weak secrets and placeholder or masked values.

The scan runs in a single pass with no shuffle. Results contain offsets, never the secret values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from fareweather.llm.batches import with_batch_columns
from fareweather.llm.columns import sanitize_text
from fareweather.llm.guess_cost import COMMON_WORDS, GuessCostEstimator


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret, reported as the span of the full match.

    ``min_length`` applies to the last capture group, or to the full match if there is no group.
    """

    kind: str
    pattern: str
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
SECRET_KINDS = (*(rule.kind for rule in SECRET_PATTERNS), "strong", "weak")

_SECRET_NAME_PATTERN = "(?:password|passwd|passphrase|passcode|pwd|secret|token|(?:api|access|private)[_-]?key)"
_UNQUOTED_VALUE_PATTERN = r"""[^\s"'`,;&]*[^\s"'`,;&.)]"""
# Contexts in which credentials appear. The value is the only group that participates in a match.
_CONTEXT_PATTERNS = (
    rf"""(?i){_SECRET_NAME_PATTERN}(?:_key)?["']?[ \t]*(?:=>|:=|[:=])[ \t]*"""
    rf"""(?:"([^"\n]+)"|'([^'\n]+)'|({_UNQUOTED_VALUE_PATTERN}))""",
    rf"""(?i)--{_SECRET_NAME_PATTERN}[ \t]+["']?({_UNQUOTED_VALUE_PATTERN})""",
    rf"""(?i)<{_SECRET_NAME_PATTERN}>([^<\n]+)</""",
    rf"""(?i)authorization:[ \t]*(?:bearer|basic)[ \t]+({_UNQUOTED_VALUE_PATTERN})""",
    r"""://[^\s/:@]+:([^\s/@]+)@""",
)
_PROSE_CONTEXT_PATTERN = (
    rf"""(?i)pass(?:word|phrase|code) (?:is|was):? ["']?({_UNQUOTED_VALUE_PATTERN})"""
)
# Values that only reference a secret: variables, template fields and function calls.
_REFERENCE_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|%\(|\{|<.*>$|[A-Za-z_.]+[(\[][A-Za-z_.)\]]*$"
)
# Words used as placeholders for secrets in documentation.
_PLACEHOLDER_WORDS = frozenset("""
    your my the password secret token api key here goes change me example sample dummy placeholder
    insert enter replace redacted hidden required optional string value none null true false todo
    """.split())
_FILLER_CHARS = "xX*#.-_ "
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "guess_bits": pa.float64(),
        "segments": pa.list_(pa.string()),
    }
)


def scan_secrets(
    docs: DataFrame,
    *,
    words: Sequence[str] = COMMON_WORDS,
    strong_bits: float = 40.0,
    min_length: int = 6,
    text: str = "text",
) -> DataFrame:
    """Add or replace a ``secrets`` column of detected spans, sorted by start and then kind.

    Offsets are in code points, and the end is exclusive.

    Each of the ``SECRET_PATTERNS`` reports its leftmost non-overlapping matches in full, so an
    ``assign`` span runs from the credential name to the end of its value. Independently, a value of
    at least ``min_length`` characters in a credential context is ``strong`` if its guess cost is at
    least ``strong_bits``, and ``weak`` otherwise. These two kinds include ``guess_bits`` and the
    patterns of their ``segments``. Values made up only of placeholders and masks are ignored.
    ``words`` is the attacker's dictionary, ordered from most to least likely.

    All rows, including duplicates, are preserved and scanned independently. Null or empty text
    produces no spans.
    """
    score_candidate = partial(
        _score_candidate,
        GuessCostEstimator([*words, *sorted(_PLACEHOLDER_WORDS)]),
        strong_bits,
        min_length,
    )

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        spans = [set() for _ in range(len(texts))]
        for rule in SECRET_PATTERNS:
            for row, match in _find_matches(texts, rule.pattern):
                if len(match[match.lastindex or 0]) >= rule.min_length:
                    spans[row].add((rule.kind, *match.span(), None, None))
        for row, start, value in _extract_context_values(texts):
            spans[row].update(score_candidate(start, value))
        sorted_spans = [
            sorted(row_spans, key=lambda s: (s[1], SECRET_KINDS.index(s[0]), s[2]))
            for row_spans in spans
        ]
        return [pa.array(sorted_spans, pa.list_(_SPAN_TYPE))]

    schema = f"secrets array<{from_arrow_type(_SPAN_TYPE).simpleString()}>"
    return with_batch_columns(docs, sanitize_text(text), scan_batch, schema)


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match[str]]]:
    """Yield (row index, match) pairs, prefiltering the texts with Arrow's regex engine."""
    regex = re.compile(pattern, re.ASCII)
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(has_match).tolist():
        for match in regex.finditer(texts[row].as_py()):
            yield row, match


def _extract_context_values(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    combined_pattern = "|".join(
        f"(?:{pattern})" for pattern in (*_CONTEXT_PATTERNS, _PROSE_CONTEXT_PATTERN)
    )
    rows = np.flatnonzero(pc.match_substring_regex(texts, combined_pattern)).tolist()
    texts = texts.take(pa.array(rows, pa.int64()))
    for pattern in (*_CONTEXT_PATTERNS, _PROSE_CONTEXT_PATTERN):
        for i, match in _find_matches(texts, pattern):
            start = match.start(match.lastindex)
            value = match[match.lastindex]
            # Skip alphabetic values in prose to avoid matching "the password is encrypted".
            if (
                pattern is not _PROSE_CONTEXT_PATTERN
                or not value.replace("-", "").isalpha()
            ):
                yield rows[i], start, value


def _score_candidate(
    guesser: GuessCostEstimator,
    strong_bits: float,
    min_length: int,
    start: int,
    value: str,
) -> Iterator[tuple]:
    if len(value) < min_length or _REFERENCE_PATTERN.match(value):
        return
    bits, segments = guesser.cheapest(value)
    parts = (value[segment.start : segment.end].lower() for segment in segments)
    if not all(
        part in _PLACEHOLDER_WORDS or not part.strip(_FILLER_CHARS) for part in parts
    ):
        kind = "strong" if bits >= strong_bits else "weak"
        yield kind, start, start + len(value), bits, tuple(
            segment.pattern for segment in segments
        )
