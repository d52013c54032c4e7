"""Line deduplication with a fixed-depth log-template tree (based on Drain, He et al., 2017).

Tokens that look like values are masked. Each line is then routed to a leaf by its token count and
leading tokens. Lines in a leaf share a template if they differ in only a few positions, which also
become variable fields. Each token count also has a wildcard branch that groups lines differing only
in their leading tokens, such as a name before a fixed message. Lines whose templates recur across
documents are dropped.

A log parser compares each line with its leaf's templates in arrival order. In a corpus, one leaf
can hold billions of lines, so the remainder of each line is instead split into a few segments
(``stretches``), and the line emits all of its candidate templates: itself, and variants with some
segments wildcarded. Counting candidates is a regular aggregation, which is order-independent and
never collects a whole leaf. Lines whose differences span more segments are compared token by token
in ``alike_lines``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import sum_columns
from fareweather.llm import arrays
from fareweather.llm.alike_lines import TOKEN_BYTES, find_recurring_wordings
from fareweather.llm.batches import with_batch_columns
from fareweather.llm.columns import WORD_PATTERN, let, sanitize_text, left_join_lookup
from fareweather.operators.joins import materialize_lookup
from fareweather.sources.scratch import materialize, noted_tables, release

WILDCARD = "<*>"
# A token containing any of these is treated as a value: a number, date, id, address, path or setting.
_VALUE_CHARS = frozenset("0123456789@/=")
_IS_VALUE_CHAR = np.array([chr(byte) in _VALUE_CHARS for byte in range(256)])
_TOKEN_PATTERN = re.compile(WORD_PATTERN)
# Template shape of the wildcard branch: only the leading tokens are wildcarded.
_WILDCARD_PREFIX = (0,)
_LINE_COLUMNS = ("key", "digest", "text_tokens", "line_no", "n_tokens")


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for line parsing and recurring-template detection.

    The tree levels are the token count and the first ``leading_tokens`` tokens. The rest of a line
    is split into ``stretches`` equal segments, of which ``open_stretches`` may be wildcarded if at
    least ``min_constants`` constant tokens remain. When segment wildcards are enabled, the leading
    tokens may be wildcarded instead. Values are masked in every line that has a constant token;
    lines with only values are matched literally. A line whose fraction of constant tokens is below
    ``min_constant_share`` is also parsed unmasked, so that matching values count as evidence.

    Lines in a leaf also share a template if at least a ``min_similarity`` fraction of their tokens
    match, including ``min_constants`` constant tokens, regardless of where the differences are.
    Setting ``open_stretches=0`` disables both kinds of fuzzy matching.

    A template is recurring if it appears in at least ``min_documents`` documents and its document
    count times its constant token count reaches ``min_evidence``. Short lines, which can repeat by
    chance, therefore need more documents. This threshold is waived for near-duplicate documents:
    those with at least a ``min_copied_share`` fraction of their tokens in lines that recur or that
    appear verbatim in ``min_documents`` documents. All such lines are removed from them.
    """

    leading_tokens: int = 2
    stretches: int = 5
    open_stretches: int = 2
    min_constants: int = 4
    min_constant_share: float = 0.4
    min_documents: int = 2
    min_evidence: int = 12
    min_copied_share: float = 0.5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.leading_tokens < 0 or not 0 <= self.open_stretches < self.stretches:
            raise ValueError(
                "leading_tokens must be 0 or more, and some stretch must stay closed"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the sets of segments a template can wildcard; segment 0 is the leading tokens."""
        leaf_shapes = combinations(range(1, self.stretches + 1), self.open_stretches)
        prefix_shapes = (
            [_WILDCARD_PREFIX] if self.leading_tokens and self.open_stretches else []
        )
        return sorted({(), *prefix_shapes, *leaf_shapes})

    def cuts(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the segment boundaries for lines with the given token counts."""
        prefix_len = np.minimum(n_tokens, self.leading_tokens)[:, None]
        offsets = (
            (n_tokens[:, None] - prefix_len)
            * np.arange(self.stretches + 1)
            // self.stretches
        )
        return np.hstack((np.zeros_like(prefix_len), prefix_len + offsets))


def dedup_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = True,
    explain: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove ``\\n``-delimited lines from ``text`` if their template recurs across documents.

    With ``keep_first``, each template is ignored for the matching document with the smallest
    ``key``, so one copy of duplicated text is retained. ``explain`` adds or replaces the columns
    ``dropped_lines`` (zero-based line numbers) and ``templates``. Other columns are unchanged.

    All rows are preserved, even if their text becomes empty. Null texts and blank lines are left
    unchanged. Rows with the same key count as one document, so duplicate rows get identical
    results; null is treated as a separate key that sorts last. Templates are identified by 64-bit
    hashes and tokens by 32-bit hashes.
    """
    digest = F.xxhash64(text)
    with noted_tables() as temp_tables:
        lines_df = materialize(_parse_lines(docs, tree, F.col(key), digest, text))
        shared_leaf_df = lines_df.join(
            materialize_lookup(_find_shared_leaves(lines_df)), "leaf"
        )
        matches_df = _repeats(_match_templates(lines_df, shared_leaf_df, tree), tree)
        if tree.open_stretches:
            matches_df = matches_df.unionByName(
                _find_scattered_repeats(shared_leaf_df.filter("varied"), tree)
            )
    drops_df = materialize_lookup(_find_lines_to_drop(matches_df, tree, keep_first))
    release(*temp_tables)
    joined_df, struct_name = left_join_lookup(
        docs, drops_df, {"key": F.col(key), "digest": digest}
    )
    dropped = F.col(struct_name)["dropped"]
    if explain:
        source = F.struct(F.when(dropped.isNotNull(), sanitize_text(text)), dropped)
        schema = "dropped_lines array<int>, templates array<string>"
        joined_df = with_batch_columns(
            joined_df, source, partial(_explain_batch, tree), schema
        )

    def drop_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped["line_no"]
        )
        return F.concat_ws(
            "\n", F.transform(keep_indices, lambda line_no: lines[line_no])
        )

    cleaned = F.when(dropped.isNull(), F.col(text)).otherwise(
        let(F.split(text, "\n"), drop_lines)
    )
    return joined_df.withColumn(text, cleaned).drop(struct_name)


def _parse_lines(
    docs: DataFrame, tree: TemplateTree, key: Column, digest: Column, text: str
) -> DataFrame:
    """Return one row per line variant, with its leaf and per-segment hashes and constant counts.

    A line consisting mostly of values has a second, unmasked ``literal`` variant. ``verbatim`` is
    the hash of the unmasked line and ``wording`` the hash of the masked line. ``text_tokens`` is
    the document's token count, and ``tokens`` packs one hash per token, with zero for masked values.
    """
    line_schema = (
        "line_no: int, literal: boolean, leaf: long, hashes: array<int>, constants: array<int>, "
        "verbatim: long, n_tokens: int, text_tokens: long, wording: long, tokens: binary"
    )
    parsed_df = with_batch_columns(
        docs,
        sanitize_text(text),
        partial(_parse_batch, tree),
        f"lines array<struct<{line_schema}>>",
        keep=[key.alias("key"), digest.alias("digest")],
    )
    return parsed_df.select("key", "digest", F.inline("lines"))


def _parse_batch(tree: TemplateTree, texts: pa.Array) -> list[pa.Array]:
    content, text_offsets = arrays.pack_texts(texts, b"\n")
    starts, ends = arrays.runs(arrays.non_whitespace_mask(content))
    newlines = np.flatnonzero(content == ord("\n"))
    first_line = np.searchsorted(newlines, text_offsets)
    token_counts = np.diff(np.searchsorted(starts, newlines), prepend=0)
    lines = np.flatnonzero(token_counts)
    n_tokens = token_counts[lines]
    line_offsets = arrays.offsets_of(n_tokens)

    masked = np.zeros(len(starts), bool)
    masked[
        np.searchsorted(ends, np.flatnonzero(_IS_VALUE_CHAR.take(content)), "right")
    ] = True
    n_constants = np.diff(arrays.offsets_of(~masked)[line_offsets])
    needs_literal_variant = (n_constants > 0) & (
        n_constants < tree.min_constant_share * n_tokens
    )
    variants = np.repeat(np.arange(len(lines)), 1 + needs_literal_variant)
    literal = np.diff(variants, prepend=-1) == 0
    literal |= n_constants[variants] == 0
    lines = lines[variants]
    n_tokens = n_tokens[variants]
    token_indices = arrays.concat_ranges(line_offsets[variants], n_tokens)
    line_offsets = arrays.offsets_of(n_tokens)
    masked = masked[token_indices] & np.repeat(~literal, n_tokens)

    # Hash each token with its position so that any segment's hash is a difference of prefix sums.
    positions = arrays.concat_ranges(np.ones_like(n_tokens), n_tokens).astype(np.uint64)
    token_hashes = arrays.hash_spans(content, starts, ends - starts)[token_indices]
    positional_hashes = arrays.mix64(token_hashes * ~masked + positions)
    verbatim_sums = np.cumulative_sum(
        arrays.mix64(token_hashes + positions), include_initial=True
    )
    segment_offsets = line_offsets[:-1, None] + tree.cuts(n_tokens)
    segment_hashes = np.diff(
        np.cumulative_sum(positional_hashes, include_initial=True)[segment_offsets]
    )
    constant_counts = np.diff(arrays.offsets_of(~masked)[segment_offsets])

    def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        return arrays.to_list_array(offsets, matrix.astype(np.int32).ravel())

    packed = (token_hashes * ~masked).astype(f"<u{TOKEN_BYTES}").view(np.uint8)
    doc_offsets = np.searchsorted(lines, first_line)
    fields = {
        "line_no": (
            lines - first_line[arrays.offsets_to_group_ids(doc_offsets)]
        ).astype(np.int32),
        "literal": literal,
        "leaf": arrays.mix64(segment_hashes[:, 0] + n_tokens.astype(np.uint64)).view(
            np.int64
        ),
        "hashes": matrix_to_lists(segment_hashes[:, 1:]),
        "constants": matrix_to_lists(constant_counts),
        "verbatim": np.diff(verbatim_sums[line_offsets]).view(np.int64),
        "n_tokens": n_tokens.astype(np.int32),
        "text_tokens": np.diff(np.searchsorted(starts, text_offsets))[
            arrays.offsets_to_group_ids(doc_offsets)
        ],
        "wording": segment_hashes.sum(axis=1).view(np.int64),
        "tokens": arrays.unpacked(packed, line_offsets * TOKEN_BYTES).cast(pa.binary()),
    }
    return [
        arrays.to_list_array(
            doc_offsets, pa.StructArray.from_arrays(fields.values(), [*fields])
        )
    ]


def _find_shared_leaves(lines_df: DataFrame) -> DataFrame:
    """Return leaves with multiple lines; ``varied`` flags those whose masked lines differ."""
    return (
        lines_df.groupBy("leaf")
        .agg(
            F.count("*").alias("n"),
            (F.min("wording") != F.max("wording")).alias("varied"),
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )


def _match_templates(
    lines_df: DataFrame, shared_leaf_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return one row per line and candidate template.

    Leaf-level templates are generated only for the lines in ``shared_leaf_df``.
    """
    shapes = tree.shapes()

    def build_template(wildcard_segments: tuple[int, ...]) -> Column:
        shape = F.lit(shapes.index(wildcard_segments))
        fixed_segments = [
            i for i in range(tree.stretches + 1) if i not in wildcard_segments
        ]
        hashes = (
            F.col("hashes")[i - 1] if i else F.col("leaf") for i in fixed_segments
        )
        return F.struct(
            shape.alias("shape"),
            F.xxhash64(shape, *hashes).alias("template"),
            sum_columns(F.col("constants")[i] for i in fixed_segments).alias(
                "n_constants"
            ),
        )

    def explode_templates(df: DataFrame, *templates: Column) -> DataFrame:
        return df.select(
            *_LINE_COLUMNS, "literal", "varied", F.inline(F.array(*templates))
        )

    # The unmasked line has no evidence score, so it only counts in near-duplicate documents.
    verbatim = F.struct(
        F.lit(0).alias("shape"),
        F.col("verbatim").alias("template"),
        F.lit(None).cast("int").alias("n_constants"),
    )
    leaf_templates = [
        build_template(shape) for shape in shapes if shape != _WILDCARD_PREFIX
    ]
    candidates_df = explode_templates(shared_leaf_df, verbatim, *leaf_templates)
    if _WILDCARD_PREFIX in shapes:
        candidates_df = candidates_df.union(
            explode_templates(
                lines_df.withColumn("varied", F.lit(True)),
                build_template(_WILDCARD_PREFIX),
            )
        )
    allows_wildcards = F.col("varied") & (F.col("n_constants") >= tree.min_constants)
    return candidates_df.filter((F.col("shape") == 0) | allows_wildcards)


def _repeats(candidates_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per line and recurring template; ``weak`` flags possible chance matches."""
    doc_count = F.col("documents")
    is_weak = F.col("n_constants").isNull()
    recurring_df = (
        candidates_df.select("template", "n_constants", "key")
        .distinct()
        .groupBy("template", "n_constants")
        .agg(F.count("*").alias("documents"), F.min("key").alias("first"))
        .filter(doc_count >= tree.min_documents)
        .filter(is_weak | (doc_count * F.col("n_constants") >= tree.min_evidence))
    )
    matches_df = candidates_df.join(
        materialize_lookup(recurring_df.select("template", "first")), "template"
    )
    positions = F.array().cast("array<int>").alias("places")
    return matches_df.select(
        *_LINE_COLUMNS, "literal", "first", is_weak.alias("weak"), "shape", positions
    )


def _find_scattered_repeats(lines_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Like ``_repeats``, but wildcard single token positions (``places``) instead of segments."""
    recurring_df = find_recurring_wordings(
        lines_df,
        leading_tokens=tree.leading_tokens,
        min_similarity=tree.min_similarity,
        min_constants=tree.min_constants,
        min_documents=tree.min_documents,
        min_evidence=tree.min_evidence,
    )
    return lines_df.join(materialize_lookup(recurring_df), "wording").select(
        *_LINE_COLUMNS,
        "literal",
        "first",
        F.lit(False).alias("weak"),
        F.lit(0).alias("shape"),
        "places",
    )


def _find_lines_to_drop(
    matches_df: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return one row per affected text, listing the lines to drop and their template shapes."""
    if keep_first:
        matches_df = matches_df.filter(~F.col("key").eqNullSafe(F.col("first")))
    is_near_duplicate = F.sum("n_tokens") >= tree.min_copied_share * F.col(
        "text_tokens"
    )
    drop_entry = F.struct("line_no", "fit.shape", "fit.places", "fit.literal")
    strong_matches = F.collect_list(F.when(~F.col("fit.weak"), drop_entry))
    dropped = F.when(is_near_duplicate, F.collect_list(drop_entry)).otherwise(
        strong_matches
    )
    return (
        matches_df.groupBy(*_LINE_COLUMNS)
        .agg(F.min(F.struct("weak", "literal", "shape", "places")).alias("fit"))
        .groupBy("key", "digest", "text_tokens")
        .agg(F.sort_array(dropped).alias("dropped"))
        .filter(F.size("dropped") > 0)
    )


def _explain_batch(tree: TemplateTree, rows: pa.StructArray) -> list[pa.Array]:
    line_numbers = []
    templates = []
    shapes = tree.shapes()
    for text, dropped in zip(rows.field(0).to_pylist(), rows.field(1).to_pylist()):
        lines, entries = (text or "").split("\n"), [
            entry.values() for entry in dropped or ()
        ]
        line_numbers.append([line_no for line_no, *_ in entries])
        templates.append(
            [
                _render_template(tree, lines[i], shapes[shape], *args)
                for i, shape, *args in entries
            ]
        )
    return [
        pa.array(line_numbers, pa.list_(pa.int32())),
        pa.array(templates, pa.list_(pa.string())),
    ]


def _render_template(
    tree: TemplateTree,
    line: str,
    wildcard_segments: tuple[int, ...],
    positions: list[int],
    literal: bool,
) -> str:
    tokens = _TOKEN_PATTERN.findall(line)
    if not literal:
        tokens = [
            token if _VALUE_CHARS.isdisjoint(token) else WILDCARD for token in tokens
        ]
    if wildcard_segments:
        (offsets,) = tree.cuts(np.array([len(tokens)]))
        for i in wildcard_segments:
            tokens[offsets[i] : offsets[i + 1]] = [WILDCARD] * (
                offsets[i + 1] - offsets[i]
            )
    for position in positions:
        tokens[position] = WILDCARD
    return " ".join(tokens)
