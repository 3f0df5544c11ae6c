"""Distributed point-in-polygon lookup through a grid-cell index.

Spark has no spatial join, and a bare ``contains`` condition plans as a
nested loop.  Instead each zone is cut into the grid cells its bounding box
touches, keeping only the edges that can matter for a point in that cell
(edges whose y-range meets the cell's band and that reach its left side or
beyond).  Cells become one index row each, holding the candidate zones in
layer order.  Orders compute their cell with ``floor`` and equi-join the
index, so each order meets at most one index row: orders are neither
multiplied nor, when the index is broadcast, shuffled.  A zone that covers a
whole cell is kept there without edges (NULL), and one that only has edges
to the right of a cell it doesn't cover isn't kept, so most orders need no
ray casting.

The index size depends only on the layer and the cell size, never on the
orders.  It is measured before the join and broadcast only under a byte
limit; above it the join shuffles on the cell key (adaptive execution splits
a hot cell).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.functions.geometry import contains_point, finite_or_null, zone_edges

# Grid cells per zone side, on average.  Finer cells give shorter edge lists
# per candidate at the price of a larger index.
DEFAULT_CELLS_PER_ZONE = 8
# Upper bound on (zone, cell) index entries; the cell size grows until under it.
MAX_INDEX_ENTRIES = 4_000_000
# Broadcast the cell index only below this estimated size.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
_EDGE_BYTES = 40
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class CellIndex:
    """A zone table cut into grid cells: (cx, cy, candidates)."""

    cells: DataFrame
    cell_size: float
    broadcastable: bool


def with_edges(zones: DataFrame) -> DataFrame:
    """Zone table -> (zone_order, label, edges, bounding box)."""
    edges = zone_edges(F.col("parts"))
    return (
        zones.select("zone_order", "label", edges.alias("edges"))
        .where(F.size("edges") > 0)
        .select(
            "zone_order",
            "label",
            "edges",
            F.array_min(F.transform("edges", lambda e: F.least(e["x1"], e["x2"]))).alias("min_x"),
            F.array_max(F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"]))).alias("max_x"),
            F.array_min(F.transform("edges", lambda e: F.least(e["y1"], e["y2"]))).alias("min_y"),
            F.array_max(F.transform("edges", lambda e: F.greatest(e["y1"], e["y2"]))).alias("max_y"),
        )
    )


def _cell_of(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def _entries(zones_e: DataFrame, size: float) -> DataFrame:
    return zones_e.select(
        "*",
        F.explode(F.sequence(_cell_of(F.col("min_x"), size), _cell_of(F.col("max_x"), size))).alias("cx"),
    ).select("*", F.explode(F.sequence(_cell_of(F.col("min_y"), size), _cell_of(F.col("max_y"), size))).alias("cy"))


def choose_cell_size(zones_e: DataFrame, cells_per_zone: int = DEFAULT_CELLS_PER_ZONE) -> float:
    """Cell size from the layer's typical zone extent, capped in entry count.

    Only scalars computed by aggregates reach the driver.
    """
    stats = zones_e.agg(
        F.expr("percentile_approx(greatest(max_x - min_x, max_y - min_y), 0.5)").alias("typical"),
        F.max(F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))).alias("largest"),
    ).first()
    typical = stats["typical"] or 0.0
    largest = stats["largest"] or 0.0
    if not typical or typical <= 0 or not math.isfinite(typical):
        typical = largest if largest and largest > 0 else 1.0
    size = typical / cells_per_zone
    while True:
        found = zones_e.agg(
            F.count("*").alias("zones"),
            F.sum(
                (_cell_of(F.col("max_x"), size) - _cell_of(F.col("min_x"), size) + 1)
                * (_cell_of(F.col("max_y"), size) - _cell_of(F.col("min_y"), size) + 1)
            ).alias("n"),
        ).first()
        # A zone fills one cell at least, and four once cells are as large as it.
        if (found["n"] or 0) <= max(MAX_INDEX_ENTRIES, 4 * found["zones"]):
            return size
        size *= 2.0


def build_cell_index(
    zones: DataFrame, cell_size: float | None = None, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES, persist: bool = False
) -> CellIndex:
    """Cut a zone table into a cell index with per-cell clipped edge lists.

    With ``persist`` the decoded layer and the index are kept for reuse by
    later jobs; both are small and recomputed from the layer if lost.
    """
    zones_e = with_edges(zones)
    if persist:
        zones_e = zones_e.persist()
    size = cell_size or choose_cell_size(zones_e)
    margin = size * 1e-6
    entries = _entries(zones_e, size)
    x0 = F.col("cx") * F.lit(size) - F.lit(margin)
    y0 = F.col("cy") * F.lit(size) - F.lit(margin)
    y1 = (F.col("cy") + 1) * F.lit(size) + F.lit(margin)
    # Keep edges that a point of this cell can lie on or whose crossing can
    # count for its rightward ray.
    clipped = F.filter(
        "edges",
        lambda e: (F.greatest(e["y1"], e["y2"]) >= y0)
        & (F.least(e["y1"], e["y2"]) <= y1)
        & (F.greatest(e["x1"], e["x2"]) >= x0),
    )
    # Without an edge in the cell, all of its points are inside the zone or none is.
    x1 = (F.col("cx") + 1) * F.lit(size) + F.lit(margin)
    undivided = F.forall("clipped", lambda e: F.least(e["x1"], e["x2"]) > x1)
    covered = contains_point(F.col("clipped"), (F.col("cx") + 0.5) * F.lit(size), (F.col("cy") + 0.5) * F.lit(size))
    cells = (
        entries.withColumn("clipped", clipped)
        .where(F.size("clipped") > 0)
        .withColumns({"undivided": undivided, "covered": covered})
        .where("covered OR NOT undivided")
        .select("cx", "cy", F.struct("zone_order", "label", F.when(~F.col("undivided"), F.col("clipped")).alias("edges")).alias("zone"))
        .groupBy("cx", "cy")
        .agg(F.array_sort(F.collect_list("zone")).alias("candidates"))
    )
    if persist:
        cells = cells.persist()
    est = cells.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.aggregate("candidates", F.lit(0), lambda acc, z: acc + F.coalesce(F.size(z["edges"]), F.lit(0)) + 1)).alias("items"),
    ).first()
    est_bytes = (est["rows"] or 0) * _ENTRY_BYTES + (est["items"] or 0) * _EDGE_BYTES
    return CellIndex(cells=cells, cell_size=size, broadcastable=est_bytes <= broadcast_limit_bytes)


def with_candidates(points: DataFrame, index: CellIndex, lon="longitude", lat="latitude", prefix="_z") -> DataFrame:
    """Attach each point's cell candidates (left join: every point is kept).

    Adds ``{prefix}x``, ``{prefix}y`` (finite doubles or NULL) and
    ``{prefix}cand`` (candidate zones in layer order, or NULL).
    """
    px, py, pcx, pcy = f"{prefix}x", f"{prefix}y", f"{prefix}cx", f"{prefix}cy"
    pts = points.withColumns({px: finite_or_null(F.col(lon)), py: finite_or_null(F.col(lat))}).withColumns(
        {pcx: _cell_of(F.col(px), index.cell_size), pcy: _cell_of(F.col(py), index.cell_size)}
    )
    cells = index.cells.select(F.col("cx").alias(pcx), F.col("cy").alias(pcy), F.col("candidates").alias(f"{prefix}cand"))
    if index.broadcastable:
        cells = F.broadcast(cells)
    return pts.join(cells, [pcx, pcy], "left").drop(pcx, pcy)


def containing(cand: Column, x: Column, y: Column) -> Column:
    """Candidates that strictly contain (x, y), in layer order."""
    return F.filter(cand, lambda z: z["edges"].isNull() | contains_point(z["edges"], x, y))


def assign_zone(points: DataFrame, index: CellIndex, label_col: str, lon="longitude", lat="latitude", order_col: str | None = None) -> DataFrame:
    """Label each point with the first zone (lowest zone_order) containing it.

    The first containing zone wins even if its label is NULL.  No zone, or a
    NULL, NaN or infinite coordinate, gives NULL.  One output row per input row.
    """
    p = "_z"
    joined = with_candidates(points, index, lon, lat, prefix=p)
    first = F.get(containing(F.col(f"{p}cand"), F.col(f"{p}x"), F.col(f"{p}y")), 0)
    cols = {label_col: first["label"]}
    if order_col:
        cols[order_col] = first["zone_order"]
    return joined.withColumns(cols).drop(f"{p}x", f"{p}y", f"{p}cand")


def containing_zones(points: DataFrame, index: CellIndex, out_col: str, lon="longitude", lat="latitude") -> DataFrame:
    """Attach the array of all zones (zone_order, label) strictly containing each point."""
    p = "_z"
    joined = with_candidates(points, index, lon, lat, prefix=p)
    hits = F.transform(
        containing(F.col(f"{p}cand"), F.col(f"{p}x"), F.col(f"{p}y")),
        lambda z: F.struct(z["zone_order"].alias("zone_order"), z["label"].alias("label")),
    )
    empty = F.array().cast("array<struct<zone_order:bigint,label:string>>")
    return joined.withColumn(out_col, F.coalesce(hits, empty)).drop(f"{p}x", f"{p}y", f"{p}cand")
