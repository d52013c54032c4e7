"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.operators.columns import stack_variants
from fareweather.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its smallest node.
    Iterations grow logarithmically with chain length, and no step collects an adjacency list.
    """
    canonical_edges = materialize(
        edges.select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        ).distinct()
    )
    pairs = canonical_edges.filter(F.col("high") != F.col("low"))
    while not _is_star_forest(pairs):
        previous_pairs = pairs
        pairs = materialize(_small_star(_large_star(pairs)))
        release(previous_pairs)
    nodes = canonical_edges.select(
        F.explode(F.array("high", "low")).alias("node")
    ).distinct()
    return nodes.join(pairs.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def _min_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(pairs).withColumnRenamed("high", "low")
    min_node = F.coalesce("lowest", "low").alias("low")
    return pairs.join(min_neighbours, "low", "left").select("high", min_node)


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    leaf = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = pairs.join(_min_neighbours(pairs), "high")
    return joined.select(leaf.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = stack_variants(
        {"node": "high", "leaf": F.lit(True)}, {"node": "low", "leaf": F.lit(False)}
    )
    violates_star = F.bool_or("leaf") & (F.count("*") > 1)
    nodes = pairs.select(endpoints).groupBy("node").agg(violates_star.alias("tangled"))
    return nodes.filter("tangled").isEmpty()
