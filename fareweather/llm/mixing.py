"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one guaranteed copy of each document. For
the remaining 0.4, each document gets an inclusion probability, and their sum sets the sample size.
Documents are ranked by the odds of a uniform random number divided by their inclusion odds, and the
lowest ranks are selected.

The sampling plan is computed on a narrow table and yields one cutoff per source, so texts are never
sorted. Ranks are computed in buckets, so a large source is never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.llm.columns import unused_column_name, left_join_lookup, word_count
from fareweather.operators.columns import explode_range
from fareweather.operators.joins import materialize_lookup
from fareweather.operators.ranks import with_running_total
from fareweather.sources.scratch import materialize, noted_tables, release

# Document size at which the default preference is half that of a very long document.
_STUB_SIZE = 100
_ROWS_PER_BUCKET = 200
_MOST_BUCKETS = 100_000
# Resolution of the histograms used to compare draws, in bins per unit of log-odds ratio.
_BINS_PER_UNIT = 32


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings.

    ``weights`` maps sources to weights. Unlisted sources get 0, and ``None`` is the key for the
    null source. A sequence is assigned round-robin to the sources in code-point order, nulls last.
    A budget of ``total`` times the corpus size is split by weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed. Each source draws
    ``draws`` fixed-size samples and uses the one whose total size is closest to its target.

    If a few documents dominate a source, every fixed-size sample can be far from the target. A
    different sample size is then used if it reduces the error by more than ``tolerance`` times the
    target. One draw with an infinite tolerance gives plain Pareto sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_copies: int = 2
    draws: int = 16
    tolerance: float = 0.03
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total < 0:
            raise ValueError(
                "weights must be given, and neither they nor the total be negative"
            )
        if self.max_copies < 1 or self.draws < 1:
            raise ValueError("max_copies and draws must be 1 or more")


def allocate_copies(
    docs: DataFrame,
    mix: MixConfig,
    *,
    size: Column | None = None,
    preference: Column | None = None,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies`` to every row.

    ``size`` defaults to the word count of ``text``; null and negative sizes are treated as 0.
    ``preference``, from 0 to 1, biases the inclusion probabilities within a source without changing
    its expected size. The default slightly favours longer documents, and null is treated as 0.

    Random numbers are hashes of the ``identity`` columns (nulls allowed), so results are
    deterministic. Duplicate rows therefore tie: they all count, and are selected or skipped
    together. Null is treated as a source of its own, and a source of size 0 gets no copies.
    Existing columns with the output names are overwritten.
    """
    allocated_df, temp_col = _with_allocation(
        docs, mix, size, preference, source, identity
    )
    fields = allocated_df.schema[temp_col].dataType.names
    return allocated_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def mix_sources(
    docs: DataFrame,
    mix: MixConfig,
    *,
    size: Column | None = None,
    preference: Column | None = None,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return each row, unchanged, once per copy assigned by ``allocate_copies``."""
    allocated_df, temp_col = _with_allocation(
        docs, mix, size, preference, source, identity
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col(temp_col)["copies"]))
    return allocated_df.withColumn(temp_col, exploded_copies).drop(temp_col)


def _with_allocation(
    docs: DataFrame,
    mix: MixConfig,
    size: Column | None,
    preference: Column | None,
    source: str,
    identity: Sequence[str],
) -> tuple[DataFrame, str]:
    temp_col = unused_column_name(docs)
    unit = F.col(temp_col)
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    raw_preference = unit / (unit + _STUB_SIZE) if preference is None else preference
    annotated_df = docs.withColumn(temp_col, size).withColumn(
        temp_col,
        F.struct(
            F.col(source).cast("string").alias("source"),
            unit.alias("size"),
            F.least(F.greatest(raw_preference, F.lit(0.0)), F.lit(1.0)).alias(
                "preference"
            ),
            F.xxhash64(F.lit(mix.seed), *identity).alias("ticket"),
        ),
    )
    units_df = annotated_df.select(unit.alias("unit"))
    joined_df, plan_col = left_join_lookup(
        annotated_df, _build_sampling_plan(units_df, mix), {"source": unit["source"]}
    )
    plan = F.col(plan_col)
    is_sampled = F.coalesce(
        _rank_key(unit, plan, plan.choice.draw) <= plan["cutoff"], F.lit(False)
    )
    allocation = F.struct(
        unit["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        _inclusion_probability(unit, plan).alias("inclusion"),
        (plan["whole"] + is_sampled.cast("int")).alias("copies"),
    )
    return joined_df.withColumn(temp_col, allocation).drop(plan_col), temp_col


def _build_sampling_plan(units_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Return one row per source with its quota, selected draw and inclusive rank key cutoff."""
    with noted_tables() as scratch_tables:
        units_df = materialize(units_df)
        quotas_df = materialize_lookup(_compute_quotas(units_df, mix))
        draws_df = materialize_lookup(
            _add_plan_column(
                quotas_df,
                _select_best_draws(_get_sampling_candidates(units_df, quotas_df), mix),
                "choice",
            )
        )
    plan_df = materialize_lookup(
        _add_plan_column(
            draws_df,
            _compute_cutoffs(_get_sampling_candidates(units_df, draws_df)),
            "cutoff",
        )
    )
    release(*scratch_tables)
    return plan_df


def _compute_quotas(units_df: DataFrame, mix: MixConfig) -> DataFrame:
    # Decimal sums are order-independent, which keeps rank keys deterministic across runs.
    preference = F.col("unit.preference").cast("decimal(7, 6)")
    source_stats_df = units_df.groupBy("unit.source").agg(
        F.count("*").alias("documents"),
        F.sum("unit.size").alias("source_size"),
        F.sum(preference).cast("double").alias("liking"),
        F.sum(preference * F.col("unit.size")).cast("double").alias("sized_liking"),
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    n_docs = F.col("documents")
    mean_preference = F.coalesce(
        F.try_divide("sized_liking", "source_size"), F.lit(0.0)
    )
    expected_count = n_docs * fraction + _max_tilt(fraction) * (
        F.col("liking") - n_docs * mean_preference
    )
    return _with_targets(source_stats_df, mix).select(
        "source",
        "documents",
        "source_size",
        "target",
        F.floor(rate).cast("int").alias("whole"),
        fraction.alias("fraction"),
        mean_preference.alias("centre"),
        F.round(expected_count).cast("long").alias("sample_size"),
    )


def _with_targets(source_stats_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Add each source's target size using closed-form water-filling.

    Sources reach their caps in order of cap per unit weight. For each source, assuming that all
    earlier ones are capped gives a candidate level (size per unit weight) for the rest. The true
    level is the maximum candidate. The unpartitioned windows only process one row per source.
    """
    if isinstance(mix.weights, Mapping):
        source_weights = {
            name: weight for name, weight in mix.weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*source_weights]), F.lit([float(w) for w in source_weights.values()])
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("source")
        )
        configured_weight = F.when(
            F.isnull("source"), float(mix.weights.get(None, 0))
        ).otherwise(mapped_weight)
    else:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        configured_weight = F.get(
            F.lit([float(weight) for weight in mix.weights]),
            source_index % len(mix.weights),
        )
    weight = F.col("weight")
    cap = F.col("source_size") * mix.max_copies
    running_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = mix.total * F.sum("source_size").over(full_window)
    remaining_budget = budget - F.sum(cap).over(running_window) + cap
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return (
        source_stats_df.withColumn("weight", F.coalesce(configured_weight, F.lit(0.0)))
        .withColumn("level", F.when(weight > 0, remaining_budget / remaining_weight))
        .withColumn("target", F.least(cap.cast("double"), level * weight))
    )


def _max_tilt(fraction: Column) -> Column:
    return F.least(fraction, 1 - fraction)


def _inclusion_probability(unit: Column, plan: Column) -> Column:
    """Return the source's sampling fraction, adjusted for the document's preference.

    The adjustment is centred on the size-weighted mean preference to preserve the expected size.
    """
    return plan["fraction"] + _max_tilt(plan["fraction"]) * (
        unit["preference"] - plan["centre"]
    )


def _rank_key(unit: Column, plan: Column, draw: Column) -> Column:
    """Return the Pareto rank key, ``log(random odds / inclusion odds)``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(unit["ticket"], draw), 12) + 0.5
    ) / 2.0**52
    inclusion = F.least(
        F.greatest(_inclusion_probability(unit, plan), F.lit(1e-15)), F.lit(1 - 1e-15)
    )
    return F.log(uniform / (1 - uniform) * (1 - inclusion) / inclusion)


def _get_sampling_candidates(units_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join each sampling unit to its source's ``plan`` and keep sources that need a sample."""
    joined_df, plan_col = left_join_lookup(
        units_df, plan_df, {"source": F.col("unit.source")}
    )
    return joined_df.withColumnRenamed(plan_col, "plan").filter(
        F.col("plan.sample_size") > 0
    )


def _select_best_draws(units_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the best draw and sample size for each source as a ``choice`` struct."""
    unit, plan = F.col("unit"), F.col("plan")
    histogram_df = (
        explode_range(units_df, "draw", 0, mix.draws - 1)
        .groupBy(
            "unit.source",
            "plan.sample_size",
            "plan.target",
            (plan["fraction"] * plan["source_size"]).alias("wanted"),
            "draw",
            F.floor(_rank_key(unit, plan, F.col("draw")) * _BINS_PER_UNIT).alias("bin"),
        )
        .agg(F.count("*").alias("n"), F.sum("unit.size").alias("size"))
    )
    bin_window = Window.partitionBy("source", "draw").orderBy("bin")
    running_count = F.sum("n").over(bin_window)
    is_planned_cutoff = (running_count - F.col("sample_size")).between(
        0, F.col("n") - 1
    )
    cutoff_rank = F.when(is_planned_cutoff, F.col("sample_size")).otherwise(
        running_count
    )
    estimated_size = F.sum("size").over(bin_window) - (
        running_count - cutoff_rank
    ) / F.col("n") * F.col("size")
    penalty = F.when(is_planned_cutoff, 0.0).otherwise(mix.tolerance * F.col("target"))
    return (
        histogram_df.withColumns(
            {
                "miss": F.abs(estimated_size - F.col("wanted")) + penalty,
                "sample_size": cutoff_rank,
            }
        )
        .groupBy("source")
        .agg(F.min(F.struct("miss", "draw", "sample_size")).alias("choice"))
    )


def _compute_cutoffs(units_df: DataFrame) -> DataFrame:
    plan = F.col("plan")
    # For any inclusion probabilities, one unit of log-odds holds at most a quarter of the rank keys.
    n_buckets = F.least(plan["documents"] / _ROWS_PER_BUCKET, F.lit(_MOST_BUCKETS))
    keyed_df = units_df.select(
        "unit.source",
        "plan.choice.sample_size",
        _rank_key(F.col("unit"), plan, plan.choice.draw).alias("key"),
        (n_buckets / 4).alias("per_unit"),
    )
    key_counts_df = keyed_df.groupBy(*keyed_df.columns).count()
    bucket = F.floor(F.col("key") * F.col("per_unit"))
    ranked_df = with_running_total(
        key_counts_df, ["source"], "key", "count", bucket=bucket
    )
    midpoint_in_sample = F.col("running") - F.col("count") / 2 <= F.col("sample_size")
    return (
        ranked_df.filter(midpoint_in_sample)
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )


def _add_plan_column(
    plan_df: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    joined_df, lookup_col = left_join_lookup(
        plan_df, lookup_df, {"source": F.col("source")}
    )
    return joined_df.select(*plan_df.columns, F.col(lookup_col)[column].alias(column))
