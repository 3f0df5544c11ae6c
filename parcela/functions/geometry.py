"""Geometry as Spark column expressions.

Polygons are nested arrays of ``struct(x, y)`` points (parts -> rings ->
points, x = longitude or easting).  Point-in-polygon is ray casting over an
array of edges with the OGC ``contains`` rule: a point on any edge or vertex
is outside, holes are outside, and parity over all rings handles holes and
multi-part zones.  Everything stays in the JVM; no per-row Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.schemas import EDGE

# Web Mercator (EPSG:3857) sphere radius in metres.
EARTH_RADIUS_M = 6378137.0

# CRS names accepted as plain longitude/latitude degrees.
LONLAT_CRS = ("EPSG:4326", "OGC:CRS84", "CRS84")
# CRS names accepted as spherical Web Mercator metres.
WEB_MERCATOR_CRS = ("EPSG:3857",)


def finite_or_null(c: Column) -> Column:
    """Widen to double; NaN and infinities become NULL."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def mercator_to_lon(x: Column) -> Column:
    return x / F.lit(EARTH_RADIUS_M) * F.lit(180.0 / math.pi)


def mercator_to_lat(y: Column) -> Column:
    return (F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2)) * F.lit(180.0 / math.pi)


def lon_to_mercator(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * lon * F.lit(math.pi / 180.0)


def lat_to_mercator(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + lat * F.lit(math.pi / 360.0)))


def ring_edges(ring: Column) -> Column:
    """Edges between consecutive points of a ring, closing it if needed."""
    n = F.size(ring)
    head = F.slice(ring, F.lit(1), n - 1)
    tail = F.slice(ring, F.lit(2), n - 1)
    consecutive = F.zip_with(
        head,
        tail,
        lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")),
    )
    first = F.get(ring, 0)
    last = F.get(ring, n - 1)
    closing = F.array(
        F.struct(last["x"].alias("x1"), last["y"].alias("y1"), first["x"].alias("x2"), first["y"].alias("y2"))
    )
    open_ring = (first["x"] != last["x"]) | (first["y"] != last["y"])
    empty = F.array().cast(T.ArrayType(EDGE))
    return (
        F.when(n < 2, empty)
        .when(open_ring, F.concat(consecutive, closing))
        .otherwise(consecutive)
    )


def zone_edges(parts: Column) -> Column:
    """All edges of all rings of all parts, as one flat array."""
    return F.flatten(F.transform(F.flatten(parts), ring_edges))


def _edge_cross(e: Column, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return (
        (_edge_cross(e, x, y) == 0)
        & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
    )


def _crosses_ray(e: Column, x: Column, y: Column) -> Column:
    """The edge crosses the ray from (x, y) towards +x (half-open in y)."""
    return ((e["y1"] > y) != (e["y2"] > y)) & ((_edge_cross(e, x, y) > 0) == (e["y2"] > e["y1"]))


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Strict containment of (x, y) by the polygon whose edges are given.

    One pass over the edges: -1 once the point lies on an edge, else the
    number of ray crossings.  Inside means never on an edge and odd parity.
    NULL coordinates give false.
    """
    state = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: F.when(acc < 0, acc)
        .when(_on_edge(e, x, y), F.lit(-1))
        .when(_crosses_ray(e, x, y), acc + 1)
        .otherwise(acc),
    )
    # On an edge the state is -1, and -1 % 2 is -1 in Spark, so one test
    # covers both rules without evaluating the fold twice.
    return F.coalesce(state % 2 == 1, F.lit(False))
