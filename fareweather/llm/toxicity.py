"""Multi-label toxicity classification with a linear classifier chain (Read et al., 2011).

Each link predicts one category from the text's words and the probabilities of all preceding
categories. Links are trained on out-of-fold probabilities, from models that never saw the example,
so the weight given to earlier links reflects their accuracy on unseen text.

Spark draws a bounded sample of the labelled documents and selects its discriminative terms, on
which the chain is fitted. Scoring is a single pass over the full texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareweather.llm import arrays
from fareweather.llm.batches import with_batch_columns
from fareweather.llm.columns import unused_column_name, sanitize_text
from fareweather.llm.logistic import LogisticModel, SparseMatrix, fit_logistic
from fareweather.llm.term_screen import telling_terms
from fareweather.operators.joins import materialize_lookup
from fareweather.sources.scratch import materialize, noted_tables, release

# Word prefixes of these byte lengths are also terms, so words with the same stem share features.
_STEM_BYTES = (4, 5, 6)
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 sequence lengths by lead byte, for Latin-1 symbols, general punctuation and symbols,
# and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_TERM_LISTS_SCHEMA = "terms array<int>, weights array<float>"


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Settings for training a classifier chain.

    The hash-based sample is capped at ``max_examples`` labelled documents and ``max_cells`` distinct
    (document, term) pairs, which bounds training memory and model size. ``min_evidence`` is passed
    to ``telling_terms`` and ``ridge`` to ``fit_logistic``.
    """

    max_examples: int = 12_000
    max_cells: int = 8_000_000
    folds: int = 4
    min_evidence: float = 12.0
    ridge: float = 0.3

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("out-of-fold predictions need two folds or more")


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain of linear models, one per category, over the hashed ``vocabulary`` terms."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[LogisticModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        rows, terms, n_words = _hash_terms(texts)
        columns = pc.index_in(terms, pa.array(self.vocabulary)).fill_null(-1).to_numpy()
        entries = _compute_term_weights(
            rows[columns >= 0], columns[columns >= 0], n_words
        )
        features = SparseMatrix(*entries, len(texts), len(self.vocabulary))
        probs = np.zeros((len(texts), 0))
        for link in self.links:
            probs = np.column_stack((probs, link.probabilities(features, probs)))
        return probs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: ChainTrainingConfig = ChainTrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has ``key`` and one 0/1 column per category.

    A null label excludes the document from that link only. Labels with a null or unmatched key are
    ignored. Texts are deduplicated, keeping the maximum label, so no text appears in two folds.
    A category with no positive examples gets a probability near 0 for every text.
    """
    with noted_tables() as scratch_tables:
        examples = _sample_training_examples(
            docs, labels, categories, training, key, text
        )
    label_cols = [f"label{i}" for i in range(len(categories))]
    vocabulary, scales = telling_terms(
        examples, label_cols, training.folds, training.min_evidence
    )
    sample, features = _collect_training_features(examples, vocabulary)
    release(*scratch_tables)
    targets = [sample[name].to_numpy() for name in label_cols]
    links = fit_links(
        features, targets, sample["fold"].to_numpy(), scales, training.ridge
    )
    used_columns = np.unique(np.concatenate([link.columns for link in links]))
    return ClassifierChain(
        tuple(categories),
        vocabulary[used_columns],
        tuple(
            replace(link, columns=np.searchsorted(used_columns, link.columns))
            for link in links
        ),
    )


def fit_links(
    features: SparseMatrix,
    targets: Sequence[np.ndarray],
    folds: np.ndarray,
    scales: np.ndarray,
    ridge: float,
) -> list[LogisticModel]:
    """Fit one model per target, adding earlier models' out-of-fold probabilities as features."""
    links = []
    previous_probs = np.zeros((features.height, 0))
    for target, (*fold_scales, scale) in zip(targets, scales):
        links.append(fit_logistic(features, previous_probs, target, scale, ridge))
        out_of_fold = np.zeros(features.height)
        for fold, fold_scale in enumerate(
            fold_scales if len(links) < len(targets) else ()
        ):
            held_out = folds == fold
            train_target = np.where(held_out, np.nan, target)
            fold_model = fit_logistic(
                features, previous_probs, train_target, fold_scale, ridge
            )
            out_of_fold[held_out] = fold_model.probabilities(features, previous_probs)[
                held_out
            ]
        previous_probs = np.column_stack((previous_probs, out_of_fold))
    return links


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add or replace a ``p_<category>`` probability column per category and a ``toxic`` flag.

    ``toxic`` is true if the last category's probability is at least ``threshold``. All rows are
    preserved, and identical texts get identical scores. Null or empty text is scored as text with
    no vocabulary terms.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        probs = chain.probabilities(texts)
        return [*map(pa.array, probs.T), pa.array(probs[:, -1] >= threshold)]

    schema = (
        "".join(f"`p_{name}` double, " for name in chain.categories) + "toxic boolean"
    )
    return with_batch_columns(docs, sanitize_text(text), score_batch, schema)


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, leaving all columns unchanged."""

    def score_last_category(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(chain.probabilities(texts)[:, -1])]

    score_col = unused_column_name(docs)
    scored = with_batch_columns(
        docs, sanitize_text(text), score_last_category, f"{score_col} double"
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: ChainTrainingConfig,
    key: str,
    text: str,
) -> DataFrame:
    targets = {
        f"label{i}": F.col(name).cast("double") for i, name in enumerate(categories)
    }
    sampled_labels = (
        labels.select(
            F.col(key).alias("key"), *(v.alias(name) for name, v in targets.items())
        )
        .filter(F.isnotnull("key") & F.coalesce(*targets).isNotNull())
        .orderBy(F.xxhash64("key"), *targets)
        .limit(training.max_examples)
    )
    examples = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(materialize_lookup(sampled_labels), "key")
        .groupBy(sanitize_text("text").alias("text"))
        .agg(*(F.max(name).alias(name) for name in targets))
    )
    featurised = with_batch_columns(
        examples,
        F.col("text"),
        _build_term_lists,
        _TERM_LISTS_SCHEMA,
        keep=[F.xxhash64("text").alias("digest"), *map(F.col, targets)],
    )
    materialized = materialize(featurised.withColumn("cells", F.size("terms")))
    running_total = F.sum("cells").over(Window.orderBy("digest"))
    within_limit = materialized.select(
        F.when(running_total <= training.max_cells, F.col("digest")).alias("digest")
    )
    max_digest = within_limit.agg(F.max("digest")).first()[0]
    fold = F.pmod("digest", F.lit(training.folds))
    return materialized.filter(F.col("digest") <= F.lit(max_digest)).withColumn(
        "fold", fold
    )


def _collect_training_features(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[pa.Table, SparseMatrix]:
    """Collect the examples to the driver, keeping only terms in the vocabulary."""

    def filter_terms(term_lists: pa.StructArray) -> list[pa.Array]:
        terms, weights = term_lists.flatten()
        columns = pc.index_in(terms.flatten(), pa.array(vocabulary))
        valid_indices = np.flatnonzero(columns.is_valid())
        offsets = np.searchsorted(
            valid_indices, arrays.offsets_of(terms.value_lengths().to_numpy())
        )
        return [
            arrays.to_list_array(offsets, flat.take(valid_indices))
            for flat in (columns, weights.flatten())
        ]

    filtered = with_batch_columns(
        examples, F.struct("terms", "weights"), filter_terms, _TERM_LISTS_SCHEMA
    )
    sample = filtered.toArrow().sort_by("digest")
    rows = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["terms"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "weights")
    )
    return sample, SparseMatrix(rows, columns, values, len(sample), len(vocabulary))


def _build_term_lists(texts: pa.Array) -> list[pa.Array]:
    rows, terms, weights = _compute_term_weights(*_hash_terms(texts))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [
        arrays.to_list_array(offsets, terms),
        arrays.to_list_array(offsets, weights),
    ]


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and 31-bit hash of every word and stem, and the word count per text."""
    content, offsets = arrays.pack_texts(pc.utf8_lower(texts), b" ")
    in_term = _IS_TERM_BYTE.take(content)
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        in_term[np.flatnonzero(content == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    starts, ends = arrays.runs(in_term)
    row_offsets = np.searchsorted(starts, offsets)
    lengths = ends - starts
    stem_indices = [np.flatnonzero(lengths > size) for size in _STEM_BYTES]
    word_indices = np.concatenate((np.arange(len(starts)), *stem_indices))
    term_lengths = np.concatenate(
        (lengths, np.repeat(_STEM_BYTES, [len(indices) for indices in stem_indices]))
    )
    terms = arrays.hash_spans(content, starts[word_indices], term_lengths) >> np.uint64(
        33
    )
    return (
        arrays.offsets_to_group_ids(row_offsets)[word_indices],
        terms.astype(np.int32),
        np.diff(row_offsets),
    )


def _compute_term_weights(
    rows: np.ndarray, terms: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight each distinct (row, term) pair by the geometric mean of count and relative frequency.

    In long texts, raw counts alone would overweight incidental words, while relative frequency
    alone would dilute a toxic passage.
    """
    packed_pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    rows = packed_pairs >> 32
    weights = np.sqrt(counts / np.sqrt(n_words[rows]))
    return rows, packed_pairs.astype(np.int32), weights.astype(np.float32)
