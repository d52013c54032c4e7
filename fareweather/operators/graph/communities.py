"""Community detection by modularity optimisation (Louvain method).

Follows Blondel et al., "Fast unfolding of communities in large networks" (2008): move nodes to
better communities, then move whole communities, and repeat. Here nodes move in parallel. Parallel
moves can cancel out, so an iteration is accepted only if the measured modularity increases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import zero_if_null
from fareweather.operators.columns import stack_variants
from fareweather.sources.scratch import materialize, materialize_with_metrics, release

# Computes each node's modularity term, best move and the gain of that move. `pull` is the edge
# weight between a node and a community minus the weight expected at random. A singleton may only
# join a larger community, because two singletons would otherwise swap indefinitely.
_BEST_MOVES_SQL = """
WITH members AS (
    SELECT node, strength, community, volume
    FROM {labels}
    JOIN (SELECT community, sum(strength) AS volume FROM {labels} GROUP BY community)
    USING (community)
), options AS (
    SELECT own.node, own.strength, own.community, own.volume, next.community AS target,
           own.volume > own.strength
               OR (next.volume, next.community) > (own.volume, own.community) AS allowed,
           sum(weight) - own.strength / :ends * next.volume AS pull
    FROM {ties} AS ties
    JOIN members AS own ON own.node = ties.node
    JOIN members AS next ON next.node = ties.other
    GROUP BY own.node, own.strength, own.community, own.volume, next.community, next.volume
), choices AS (
    SELECT node, strength, community, max(pull) FILTER (WHERE target = community) AS hold,
           max((pull, target)) FILTER (WHERE target <> community AND allowed) AS best
    FROM options
    GROUP BY node, strength, community
)
SELECT node, strength, community, hold / :ends AS term, best.target,
       2 * (best.pull - hold - strength / :ends * strength) / :ends AS gain
FROM choices
"""


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's ``strength``, ``community`` and best move, plus graph-level metrics."""

    nodes: DataFrame
    modularity: float
    all_gains: float
    best_gain: float
    best_node: object


@dataclass(frozen=True)
class _Graph:
    """A symmetric edge list, ``ties`` (``node``, ``other``, ``weight``), and its total weight.

    Every node also has a zero-weight self-loop, so its current community is always a candidate.
    """

    ties: DataFrame
    ends: float
    tolerance: float

    def assess(self, labels: DataFrame) -> _CommunityAssignment:
        """Compute the modularity of an assignment and each node's best move."""
        moves = labels.sparkSession.sql(
            _BEST_MOVES_SQL, {"ends": self.ends}, labels=labels, ties=self.ties
        )
        nodes, metrics = materialize_with_metrics(
            moves,
            modularity=F.expr("coalesce(sum(term), 0)"),
            all_gains=F.expr("coalesce(sum(greatest(gain, 0)), 0)"),
            best_gain=F.max("gain"),
            best_node=F.expr("max_by(node, (gain, node))"),
        )
        return _CommunityAssignment(nodes, **metrics)

    def climb(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Move nodes until the total gain of the remaining moves is within the tolerance."""
        while assignment.all_gains > self.tolerance:
            trials = []
            for move_filter in _iter_move_filters(assignment):
                community = F.coalesce(
                    F.when(move_filter, F.col("target")), "community"
                )
                trials.append(
                    self.assess(assignment.nodes.withColumn("community", community))
                )
                if (
                    trials[-1].modularity
                    > assignment.modularity + assignment.best_gain / 2
                ):
                    break
            release(assignment.nodes, *(rejected.nodes for rejected in trials[:-1]))
            assignment = trials[-1]
        return assignment

    def optimise(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Alternate node moves and community merges until neither gains more than the tolerance."""
        while True:
            assignment = self.climb(assignment)
            coarse_graph, singletons = self._coarsen(assignment.nodes)
            merged = coarse_graph.climb(singletons)
            release(coarse_graph.ties)
            if merged is singletons:
                release(singletons.nodes)
                return assignment
            merge_mapping = merged.nodes.select("node", "community").toDF(
                "community", "merged"
            )
            relabelled = assignment.nodes.join(merge_mapping, "community")
            previous = assignment
            assignment = self.assess(
                relabelled.withColumn("community", F.col("merged"))
            )
            release(previous.nodes, merged.nodes)

    def _coarsen(self, nodes: DataFrame) -> tuple[_Graph, _CommunityAssignment]:
        """Collapse each community into a node; return that graph and its singleton assignment."""
        labels = nodes.select("node", "community")
        edges = (
            self.ties.join(labels, "node")
            .join(labels.toDF("other", "target"), "other")
            .groupBy("community", "target")
            .agg(F.expr("sum(if(community = target, 0, weight))"))
        )
        graph = _Graph(
            materialize(edges.toDF(*self.ties.columns)), self.ends, self.tolerance
        )
        singletons = nodes.groupBy("community").agg(F.sum("strength").alias("strength"))
        return graph, graph.assess(singletons.withColumn("node", F.col("community")))


def _iter_move_filters(assignment: _CommunityAssignment) -> Iterator[Column]:
    """Yield a filter of nodes to move per trial. The last, the single best move, always succeeds.

    The first holds back a hash-sampled quarter of the improving moves to prevent most mutual swaps.
    """
    gain = F.col("gain")
    is_best = F.col("node") == assignment.best_node
    is_deferred = F.pmod(F.hash("node", "gain"), F.lit(4)) == 0
    yield (gain > 0) & (is_best | ~is_deferred)
    yield gain > assignment.best_gain / 4
    yield is_best


def communities(
    edges: DataFrame, baseline: DataFrame, tolerance: float = 9e-4
) -> DataFrame:
    """Detect communities such that no single node move or merge gains more than ``tolerance``.

    ``edges`` are undirected, have a ``weight`` and contain no self-loops. ``baseline`` maps every
    ``node`` to a numeric ``community``, and the result's modularity is never below the baseline's.
    Returns each node that has an edge with its ``strength``, its ``community`` (labelled by the
    smallest member) and the overall ``modularity``.
    """
    symmetric_edges_with_loops = stack_variants(
        {"node": "src", "other": "dst", "weight": "weight"},
        {"node": "dst", "other": "src", "weight": "weight"},
        *(
            {"node": endpoint, "other": endpoint, "weight": F.lit(0)}
            for endpoint in ("src", "dst")
        ),
    )
    grouped_edges = edges.select(symmetric_edges_with_loops).groupBy("node", "other")
    adjacency, metrics = materialize_with_metrics(
        grouped_edges.agg(F.sum("weight").alias("weight")),
        ends=zero_if_null(F.sum("weight")),
    )
    graph = _Graph(adjacency, float(metrics["ends"]), tolerance)
    strengths = materialize(
        adjacency.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    best = graph.optimise(
        graph.assess(strengths.withColumn("community", F.col("node")))
    )
    baseline_assignment = graph.assess(strengths.join(baseline, "node"))
    if baseline_assignment.modularity > best.modularity:
        best = graph.optimise(baseline_assignment)
    release(adjacency, strengths)

    community_labels = best.nodes.groupBy("community").agg(F.min("node").alias("name"))
    return best.nodes.join(community_labels, "community").select(
        "node",
        "strength",
        F.col("name").alias("community"),
        F.lit(best.modularity).alias("modularity"),
    )
