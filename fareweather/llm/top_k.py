"""Exact top-k search by inner product over vector-approximation files.

Vectors and queries are hash-partitioned into bounded-size blocks. Each task searches a tile: one
query block paired with one vector block. Neither side is broadcast or collected. Tasks return k
rows per query, which are merged with a limit that Spark also applies before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweather.llm import arrays
from fareweather.llm.approximation_file import ApproximationFile
from fareweather.llm.batches import ship_package
from fareweather.operators.columns import explode_range
from fareweather.sources.scratch import materialize_with_metrics

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)
# The tile count grows with queries times vectors. Past this cap, each task searches several tiles.
_MOST_TASKS = 50_000


@dataclass(frozen=True)
class SearchConfig:
    """Settings for top-``k`` search, with each component x quantised to floor(``scale`` * x).

    ``bits`` per component and the mean block sizes affect speed and memory use but not results.
    """

    k: int = 10
    scale: float = 1024.0
    bits: int = 6
    vectors_per_block: int = 16_384
    queries_per_block: int = 8_192

    def __post_init__(self) -> None:
        sizes = self.k, self.bits, self.vectors_per_block, self.queries_per_block
        if min(sizes) < 1 or self.bits > 8:
            raise ValueError(
                "k and the block sizes must be positive, and bits from 1 to 8"
            )


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``key`` and ``score`` for each query's top k vectors.

    Both inputs need an integer ``key`` and a ``vector`` column; other columns are ignored. A query
    never matches its own key. Ties go to the smaller key. If there are fewer than k candidates, all
    are returned. Rows with a null key, a null vector, or a null or non-finite component are dropped.
    Rows are deduplicated, and different queries with the same key share a ranking. Shorter vectors
    are zero-padded. Scores are clamped to the range of a long.
    """
    ship_package(vectors.sparkSession)
    query_blocks, n_query_blocks = _assign_blocks(
        _filter_valid_vectors(queries, key, vector), config.queries_per_block
    )
    vector_blocks, n_vector_blocks = _assign_blocks(
        _prune_duplicate_vectors(_filter_valid_vectors(vectors, key, vector), config.k),
        config.vectors_per_block,
    )
    query_blocks = explode_range(
        query_blocks.withColumnRenamed("block", "across"),
        "down",
        0,
        n_vector_blocks - 1,
    )
    vector_blocks = explode_range(
        vector_blocks.withColumnRenamed("block", "down"),
        "across",
        0,
        n_query_blocks - 1,
    )

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_vectors, config)

    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tile_cols = ("across", "down")
    n_tasks = min(2 * n_query_blocks * n_vector_blocks, _MOST_TASKS)
    sides = (
        side.repartition(n_tasks, *tile_cols).groupBy(*tile_cols)
        for side in (query_blocks, vector_blocks)
    )
    tiles = next(sides).cogroup(next(sides))
    candidates = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
    )
    return ranked.filter(F.col("rank") <= config.k)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component.cast("double")) < float("inf"), F.lit(False))

    projected = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    return projected.filter(F.isnotnull("id") & F.forall("vector", is_finite))


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest IDs for each distinct vector.

    Identical vectors tie, so only k can be returned. The extra ID allows for an excluded self-match.
    """
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("place", rank).filter(F.col("place") <= k + 1).drop("place")
    )


def _assign_blocks(df: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(df.distinct(), n=F.count("*"))
    n_blocks = max(ceil(metrics["n"] / rows_per_block), 1)
    return (
        materialized.withColumn(
            "block", F.pmod(F.hash("id", "vector"), F.lit(n_blocks))
        ),
        n_blocks,
    )


def _search_tile(
    queries: pa.Table, vectors: pa.Table, config: SearchConfig
) -> pa.Table:
    pairs = product(
        _group_by_similar_length(queries), _group_by_similar_length(vectors)
    )
    return pa.concat_tables(
        [_RESULT_SCHEMA.empty_table(), *(_search(*pair, config) for pair in pairs)]
    )


def _group_by_similar_length(table: pa.Table) -> list[pa.Table]:
    """Bucket vectors by length so padding at most doubles their size, even with long outliers."""
    _, exponents = np.frexp(pc.list_value_length(table["vector"]).to_numpy())
    return [table.filter(exponents == exponent) for exponent in np.unique(exponents)]


def _search(queries: pa.Table, vectors: pa.Table, config: SearchConfig) -> pa.Table:
    query_matrix, vector_matrix = (
        _quantise_vectors(side["vector"], config.scale) for side in (queries, vectors)
    )
    n_dims = min(query_matrix.shape[1], vector_matrix.shape[1])
    query_ids = queries["id"].to_numpy()
    index = ApproximationFile(
        vectors["id"].to_numpy(), vector_matrix[:, :n_dims], config.bits
    )
    ids, scores, _ = zip(*index.search(query_ids, query_matrix[:, :n_dims], config.k))
    columns = [
        np.repeat(query_ids, [*map(len, ids)]),
        np.concatenate(ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _quantise_vectors(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()))
    flat_indices = arrays.concat_ranges(
        np.arange(len(lists)) * matrix.shape[1], lengths
    )
    matrix.flat[flat_indices] = lists.flatten().cast(pa.float64()).to_numpy()
    # Clip to keep the sums finite. Products with larger components would overflow a long anyway.
    limit = 2.0**200 / scale
    return np.floor(np.clip(matrix, -limit, limit) * scale)
