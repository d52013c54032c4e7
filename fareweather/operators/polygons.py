"""Point-in-polygon join using ray casting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweather.functions.values import all_of, is_finite
from fareweather.operators.columns import with_computed, explode_range
from fareweather.operators.joins import materialize_lookup
from fareweather.sources.scratch import materialize_with_metrics

# In well-known text (WKT), a ring is a parenthesised list of points and a polygon a list of rings.
_RING_PATTERN = r"\(([^()]*+)\)"
_POLYGON_PATTERN = r"\(\s*+(?:\([^()]*+\)[\s,]*+)++\)"


def find_covering_polygons(points: DataFrame, geometries: DataFrame) -> DataFrame:
    """Return each distinct covered point (``x``, ``y``) with the sorted ``names`` of its polygons.

    ``geometries`` has a ``name`` and an ``outline``, a planar WKT polygon or multipolygon. Holes
    are excluded, and geometries may overlap or be duplicated. Edges are bucketed by the horizontal
    strips they span, so each point is joined only to edges near its y coordinate.
    """
    x, y, x1, y1, x2, y2 = map(F.col, ("x", "y", "x1", "y1", "x2", "y2"))
    edges, metrics = materialize_with_metrics(
        _extract_edges(geometries), height=F.avg(F.abs(y2 - y1))
    )

    def to_strip(y_coord: Column) -> Column:
        return F.floor(y_coord / (metrics["height"] or 1.0))

    edge_index = materialize_lookup(
        explode_range(
            edges, "strip", to_strip(F.least(y1, y2)), to_strip(F.greatest(y1, y2))
        )
    )
    intersection_x = x1 + F.try_divide((y - y1) * (x2 - x1), y2 - y1)
    # Skip rings entirely east of the point: the ray crosses them an even number of times.
    ray_intersects = (
        ((y1 > y) != (y2 > y)) & (x >= F.col("west")) & (x < intersection_x)
    )
    return (
        points.select(x, y)
        .distinct()
        .join(edge_index, (to_strip(y) == F.col("strip")) & ray_intersects)
        .groupBy(x, y, "name", "polygon")
        .count()
        .filter(F.col("count") % 2 == 1)
        .groupBy(x, y)
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
    )


def _extract_edges(geometries: DataFrame) -> DataFrame:
    def parse_vertex(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
        x, y = (F.get(tokens, axis).try_cast("double") for axis in (0, 1))
        return F.struct(x.alias("x"), y.alias("y"))

    def build_edge(start: Column, index: Column) -> Column:
        end = F.get("corners", (index + 1) % F.size("corners"))
        coords = {"x1": start.x, "y1": start.y, "x2": end.x, "y2": end.y}
        return F.struct(*(value.alias(name) for name, value in coords.items()))

    polygon = F.explode(
        F.regexp_extract_all("outline", F.lit(_POLYGON_PATTERN), 0)
    ).alias("polygon")
    ring = F.explode(F.regexp_extract_all("polygon", F.lit(_RING_PATTERN))).alias(
        "ring"
    )
    polygons = geometries.select("name", polygon).distinct()
    rings = polygons.select("name", ring, F.xxhash64("polygon").alias("polygon"))
    vertices = F.transform(F.split("ring", ","), parse_vertex)
    return (
        with_computed(rings, corners=vertices, west=F.array_min("corners.x"))
        .select("name", "polygon", "west", F.inline(F.transform("corners", build_edge)))
        .filter(
            all_of(map(is_finite, ("x1", "y1", "x2", "y2")))
            & (F.col("y1") != F.col("y2"))
        )
    )
