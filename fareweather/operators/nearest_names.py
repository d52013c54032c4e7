"""Exact nearest-neighbour search on names by edit distance, using equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import zero_if_null
from fareweather.operators.columns import union_all
from fareweather.sources.scratch import materialize_with_metrics

_INITIAL_RADIUS = 4

# Positional n-grams of up to three characters, plus one empty n-gram per name.
_NGRAMS_SQL = """
SELECT candidate, name AS other, length(name) AS size, place,
       substring(name, place + 1, width) AS gram
FROM (SELECT DISTINCT candidate, name FROM {candidates})
LATERAL VIEW explode(sequence(0, least(length(name), 3))) AS width
LATERAL VIEW explode(sequence(0, if(width > 0, length(name) - width, 0))) AS place
"""

# Pigeonhole filter: `radius` edits leave at least one of radius + 1 disjoint n-grams intact, so
# only names of similar length with that n-gram at a similar position are compared. Names too short
# for that many n-grams are joined on length alone, via the empty n-gram.
_CLOSEST_WITHIN_RADIUS_SQL = """
WITH probes AS (
    SELECT seeker, name, size, nth * stride AS start,
           substring(name, nth * stride + 1, least(stride, 3)) AS gram
    FROM (SELECT *, int(length(name) div (:radius + 1)) AS stride FROM {seekers})
    LATERAL VIEW explode(sequence(0, if(stride > 0, :radius, 0))) AS nth
    LATERAL VIEW explode(sequence(length(name) - :radius, length(name) + :radius)) AS size
), pairs AS (
    SELECT DISTINCT seeker, name, candidate, other
    FROM probes JOIN {grams} USING (gram, size)
    WHERE abs(place - start) + abs(size - length(name) - (place - start)) <= :radius
), owners AS (
    SELECT seeker, candidate, min(levenshtein(name, other)) AS distance
    FROM pairs
    GROUP BY seeker, candidate
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY seeker ORDER BY distance, candidate) AS rank
    FROM owners
    WHERE distance <= :radius
)
SELECT * FROM ranked WHERE rank <= :count
"""


def find_nearest_names(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest ``candidate`` values per ``seeker``, with ``distance`` and ``rank``.

    Both inputs have one row per ``name``; an id with several names uses its minimum distance. Ties
    go to the smaller candidate. For queries with fewer than ``k`` matches, the search radius
    doubles until it covers the longest name, so the result is exact.
    """
    spark = queries.sparkSession
    pending, query_metrics = materialize_with_metrics(
        queries.distinct(), longest=zero_if_null(F.max(F.length("name")))
    )
    ngrams, candidate_metrics = materialize_with_metrics(
        spark.sql(_NGRAMS_SQL, candidates=candidates),
        longest=zero_if_null(F.max("size")),
    )
    num_pending = pending.select("seeker").distinct().count()
    is_kth_match = F.col("rank") == k

    results, radius = [], _INITIAL_RADIUS
    while True:
        closest = spark.sql(
            _CLOSEST_WITHIN_RADIUS_SQL,
            {"radius": radius, "count": k},
            seekers=pending,
            grams=ngrams,
        )
        ranked, metrics = materialize_with_metrics(
            closest, settled=F.count_if(is_kth_match)
        )
        num_pending -= metrics["settled"]
        if not num_pending or radius >= max(
            query_metrics["longest"], candidate_metrics["longest"]
        ):
            return union_all([*results, ranked])
        completed = ranked.filter(is_kth_match).select("seeker")
        results.append(ranked.join(completed, "seeker", "semi"))
        pending = pending.join(completed, "seeker", "anti")
        radius *= 2
