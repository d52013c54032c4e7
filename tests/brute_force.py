"""Brute-force reference implementations for verifying the library's Spark results."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from itertools import product

import numpy as np


def parse_time(text: str | None) -> datetime | None:
    pattern = r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)(?::[0-5]\d)?"
    if not (match := re.fullmatch(pattern, text or "", re.ASCII)):
        return None
    month, day, year, hour, minute = map(int, match.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def trip_duration_minutes(trip: dict) -> int | None:
    pickup = parse_time(trip["pu_date"])
    dropoff = parse_time(trip["do_date"])
    return int((dropoff - pickup).total_seconds() // 60) if pickup and dropoff else None


def route_counts(trips: list[dict]) -> Counter:
    routes = ((trip["pu_location_id"], trip["do_location_id"]) for trip in trips)
    return Counter(route for route in routes if None not in route)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def pagerank(weights: Counter, damping: float = 0.85) -> dict[int, float]:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights[src, dst] for dst in nodes] for src in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def shortest_paths(
    lengths: dict[tuple[int, int], int],
) -> dict[tuple[int, int], tuple[int, int]]:
    nodes = {node for edge in lengths for node in edge}
    shortest = {edge: (length, 1) for edge, length in lengths.items()}
    for via, src, dst in product(nodes, repeat=3):
        if src != dst and (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(map(sum, zip(shortest[src, via], shortest[via, dst])))
            shortest[src, dst] = min(shortest.get((src, dst), candidate), candidate)
    return shortest


def modularity(weights: Counter, community: dict[int, object]) -> float:
    total_weight = sum(weights.values())
    community_degrees = Counter()
    for (a, b), weight in weights.items():
        community_degrees[community[a]] += weight
        community_degrees[community[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in community_degrees.values()
    )


def optimal_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the minimum k-means cost by exhaustive search, fixing the first point in cluster 0."""
    labels = np.array(
        [(0, *rest) for rest in product(range(k), repeat=len(points) - 1)]
    )
    membership = np.eye(k)[labels]
    cluster_sums = np.einsum("lpk,pd->lkd", membership, points)
    explained = (cluster_sums**2).sum(axis=2) / np.maximum(membership.sum(axis=1), 1)
    return float((points**2).sum() - explained.sum(axis=1).max())
