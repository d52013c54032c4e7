"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import zero_if_null, sum_where
from fareweather.operators.columns import stack_variants, union_all
from fareweather.sources.scratch import materialize_with_metrics, release

_STEPS_PER_PASS = 5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges with positive ``weight``.

    The random walk follows an edge with probability ``damping``. Otherwise, and always at a
    dangling node, it teleports to a random node. Iteration stops once the relative L1 change of a
    step is within ``tolerance``. ``edges`` is read more than once; materialize it if expensive.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    links, counts = materialize_with_metrics(
        _links(edges), nodes=F.count("dead_end"), dead_ends=F.count_if("dead_end")
    )
    scores = links.filter(F.isnotnull("dead_end")).select(
        F.col("src").alias("node"), F.lit(1.0).alias("score")
    )
    if not counts["nodes"]:
        return scores

    score = F.col("score")
    metrics = {"total": counts["nodes"], "stranded": counts["dead_ends"]}
    while True:
        # The teleport term is held constant within a pass. Its magnitude only scales the solution.
        teleport = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / counts["nodes"]
        previous_scores = scores
        scores, metrics = materialize_with_metrics(
            _update_scores(links, scores, teleport, damping),
            total=F.sum(score),
            stranded=sum_where(F.col("dead_end"), score),
            moved=F.sum(F.abs(score - F.col("previous"))),
        )
        release(previous_scores)
        if metrics["moved"] <= tolerance * metrics["total"]:
            release(links)
            return scores.select("node", (score / metrics["total"]).alias("score"))


def _links(edges: DataFrame) -> DataFrame:
    """Return each edge's transition probability (``share``), plus one self-loop per node.

    The self-loops flag dangling nodes and contribute no score. They preserve every node and its
    previous score through the single join in each step.
    """
    endpoints = stack_variants(
        {"src": "src", "weight": "weight"}, {"src": "dst", "weight": F.lit(0)}
    )
    nodes = edges.select(endpoints).groupBy("src").agg(F.sum("weight").alias("outflow"))
    probability = F.col("weight") / F.col("outflow")
    transitions = edges.join(nodes, "src").select(
        "src", "dst", probability.alias("share")
    )
    is_dangling = F.col("outflow") == 0
    self_loops = nodes.select(
        "src", F.col("src").alias("dst"), is_dangling.alias("dead_end")
    )
    return union_all([transitions, self_loops])


def _update_scores(
    links: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one pass of power iteration; ``previous`` is each score before the final step."""
    score = F.col("score")
    join_condition = F.col("node") == F.col("src")
    target = F.col("dst").alias("node")
    aggs = [
        (teleport + damping * zero_if_null(F.sum(F.col("share") * score))).alias(
            "score"
        ),
        F.max(F.when(F.isnotnull("dead_end"), score)).alias("previous"),
        F.bool_or("dead_end").alias("dead_end"),
    ]
    for _ in range(_STEPS_PER_PASS):
        scores = (
            links.join(scores.select("node", "score"), join_condition)
            .groupBy(target)
            .agg(*aggs)
        )
    return scores
