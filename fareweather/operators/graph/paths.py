"""All-pairs shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.sources.scratch import materialize, materialize_with_metrics, release

_STEPS_PER_PASS = 3


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``length`` from ``src`` to ``dst``, breaking ties by fewest ``hops``.

    Edges are directed and their lengths are non-negative integers. Each step extends only the
    paths that improved in the previous step, by one edge. ``edges`` is read more than once;
    materialize it if expensive.
    """
    nodes, node_metrics = materialize_with_metrics(
        edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct(),
        size=F.count("*"),
    )
    # Pack (length, hops) into one sortable integer cost; hops always stay below the node count.
    base = node_metrics["size"] + 1
    cost, node = F.col("cost"), F.col("node")
    edge_costs = edges.select(
        "src", "dst", (F.col("length").cast("long") * base + 1).alias("cost")
    )
    paths = edge_costs.withColumn("fresh", F.lit(True))
    # Zero-cost self-loops preserve known paths, improved or not, through each step's single join.
    self_loops = nodes.select(
        node.alias("src"),
        node.alias("dst"),
        F.lit(0).alias("cost"),
        F.explode(F.lit([True, False])).alias("fresh"),
    )
    transitions = materialize(
        paths.unionByName(self_loops).toDF("dst", "next", "toll", "fresh")
    )

    improved = True
    while improved:
        previous_paths = paths
        paths, metrics = materialize_with_metrics(
            _extend_paths(paths, transitions), fresh=F.count_if("fresh")
        )
        release(previous_paths)
        improved = metrics["fresh"] > 0
    release(nodes, transitions)
    return paths.filter(F.col("src") != F.col("dst")).select(
        "src",
        "dst",
        F.expr(f"cost div {base}").alias("length"),
        (cost % base).cast("int").alias("hops"),
    )


def _extend_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass of edge relaxation; ``fresh`` flags paths that improved in the final step."""
    min_cost = F.min(F.col("cost") + F.col("toll"))
    previous_cost = F.min(F.when(F.col("toll") == 0, F.col("cost")))
    new_dst = F.col("next").alias("dst")
    aggs = (min_cost, ~min_cost.eqNullSafe(previous_cost))
    for _ in range(_STEPS_PER_PASS):
        extended = (
            paths.join(transitions, ["dst", "fresh"]).groupBy("src", new_dst).agg(*aggs)
        )
        paths = extended.toDF("src", "dst", "cost", "fresh")
    return paths
