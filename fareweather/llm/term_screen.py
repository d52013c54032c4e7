"""Feature selection for linear text classifiers, using term counts aggregated in Spark.

A term is selected if a likelihood-ratio test shows it is more frequent in positive examples. It is
scaled by its log frequency ratio, so the most discriminative terms get the least ridge shrinkage
(Wang and Manning, 2012). Selection is repeated with each fold held out to prevent label leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def telling_terms(
    examples: DataFrame, labels: Sequence[str], folds: int, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms selected for any model, and scales by (label, held-out fold, term).

    ``examples`` contains each example's distinct ``terms``, ``fold`` and labels. An extra, final
    fold index holds out no data. A scale of 0 means the model does not use the term.
    """
    models = list(product(labels, range(folds + 1)))
    count_exprs = [
        F.expr(
            f"count_if({label} = {value} AND fold <> {fold}) AS {label}_{fold}_{value}"
        )
        for (label, fold), value in product(models, (1, 0))
    ]
    class_sizes = examples.agg(*count_exprs).first()

    def build_scale_sql(label: str, fold: int) -> str:
        pos = f"{label}_{fold}_1"
        neg = f"{label}_{fold}_0"
        if not (class_sizes[pos] and class_sizes[neg]):
            return "0D"
        total = class_sizes[pos] + class_sizes[neg]
        alt_log_likelihood = f"{_log_likelihood_sql(pos, class_sizes[pos])} + {_log_likelihood_sql(neg, class_sizes[neg])}"
        g_statistic = f"2 * ({alt_log_likelihood} - {_log_likelihood_sql(f'({pos} + {neg})', total)})"
        ratio = f"({pos} / {class_sizes[pos]} + 1 / {total}) / ({neg} / {class_sizes[neg]} + 1 / {total})"
        return f"if({ratio} > 1 AND {g_statistic} >= {min_evidence}, ln({ratio}), 0D)"

    scale_exprs = [
        f"{build_scale_sql(*model)} AS scale{i}" for i, model in enumerate(models)
    ]
    terms, *scales = (
        examples.select(F.explode("terms").alias("term"), "fold", *labels)
        # Most terms occur in only one example, so partial aggregates would be larger than raw rows.
        .repartition("term")
        .groupBy("term")
        .agg(*count_exprs)
        .selectExpr("term", *scale_exprs)
        .filter(" OR ".join(f"scale{i} > 0" for i in range(len(models))))
        .toArrow()
        .sort_by("term")
        .columns
    )
    return terms.to_numpy(), np.array(scales).reshape(
        len(labels), folds + 1, len(terms)
    )


def _log_likelihood_sql(successes: str, trials: int) -> str:
    parts = (
        f"{n} * ln(greatest({n}, 1) / {trials})"
        for n in (successes, f"({trials} - {successes})")
    )
    return f"({' + '.join(parts)})"
