"""Nearest zone of points that lie in none, by growing rings of grid cells.

Each round cuts the zones' edges into cells and gives every cell the edges in
and around it.  A point looks into its own cell only, with an equi-join.  What
it finds is nearest if it is no farther than a cell is wide, since all nearer
edges would be there too; other points go on with wider cells.  Points far
outside the layer meet all its edges in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.functions.geometry import finite_or_null
from parcela.operators.spatial import build_cell_index, containing_zones, with_edges

# Distances closer than this are equal, and smaller ones are 0.
TIE = 1e-9
# Cells of each round, as shares of the layer's extent.
_SHARES = (1 / 64, 1 / 8)


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    """Distance from (x, y) to the nearest point of an edge."""
    dx, dy = edge["x2"] - edge["x1"], edge["y2"] - edge["y1"]
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((x - edge["x1"]) * dx + (y - edge["y1"]) * dy) / length).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - edge["x1"] - along * dx, y - edge["y1"] - along * dy)


def _cell(value: Column, size: float | None) -> Column:
    return F.lit(0).cast("long") if size is None else F.floor(value / size)


def _around(edges: DataFrame, size: float | None) -> DataFrame:
    """For each cell the zones with edges in it or beside it; without a size, one cell holds all."""

    def cells(low: Column, high: Column) -> Column:
        reach = 0 if size is None else 1
        return F.explode(F.sequence(_cell(low, size) - reach, _cell(high, size) + reach))

    placed = edges.withColumn("cx", cells(F.least("edge.x1", "edge.x2"), F.greatest("edge.x1", "edge.x2")))
    placed = placed.withColumn("cy", cells(F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")))
    zones = placed.groupBy("cx", "cy", "zone_order", "label").agg(F.collect_list("edge").alias("edges"))
    return zones.groupBy("cx", "cy").agg(F.collect_list(F.struct("zone_order", "label", "edges")).alias("near"))


def nearest_zone(points: DataFrame, zones: DataFrame, label_col: str, distance_col: str = "distance") -> DataFrame:
    """Add the label of each point's nearest labelled zone and the distance to its area.

    Points need finite ``longitude`` and ``latitude``.  Inside a zone or on
    its edge the distance is 0, in a hole it is not.  Of equally near zones
    the lowest in the layer wins.  Without labelled zones both columns are NULL.
    """
    labelled = zones.where("label IS NOT NULL")
    edges = with_edges(labelled).select("zone_order", "label", F.explode("edges").alias("edge")).persist()
    extent = edges.agg(F.max(F.greatest("edge.x1", "edge.y1")) - F.min(F.least("edge.x1", "edge.y1")), F.max("edge.x1") - F.min("edge.x1"), F.max("edge.y1") - F.min("edge.y1")).first()
    columns = [*points.columns, label_col, distance_col]
    if extent[0] is None:
        return points.withColumns({label_col: F.lit(None).cast("string"), distance_col: F.lit(None).cast("double")})
    x, y = F.col("_x"), F.col("_y")
    left = containing_zones(points, build_cell_index(labelled), "_inside").withColumns({"_x": finite_or_null(F.col("longitude")), "_y": finite_or_null(F.col("latitude"))})
    found = None
    for share in (*_SHARES, None):
        size = None if share is None else max(extent[1], extent[2]) * share
        cells = _around(edges, size)
        looked = left.withColumns({"cx": _cell(x, size), "cy": _cell(y, size)}).join(cells, ["cx", "cy"], "left").drop("cx", "cy")
        inside = F.transform("_inside", lambda z: z["zone_order"])
        distances = F.transform(
            F.coalesce("near", F.array().cast(cells.schema["near"].dataType)),
            lambda z: F.struct(
                z["zone_order"].alias("zone_order"),
                z["label"].alias("label"),
                F.when(F.array_contains(inside, z["zone_order"]), 0.0).otherwise(F.array_min(F.transform(z["edges"], lambda e: distance_to_edge(e, x, y)))).alias("distance"),
            ),
        )
        # A zone around the point may have no edge near it.
        within = F.transform("_inside", lambda z: F.struct(z["zone_order"].alias("zone_order"), z["label"].alias("label"), F.lit(0.0).alias("distance")))
        looked = looked.withColumn("_all", F.concat(distances, within)).drop("near")
        looked = looked.withColumn("_least", F.array_min(F.transform("_all", lambda z: z["distance"]))).checkpoint()
        enough = F.lit(True) if size is None else F.coalesce(F.col("_least") + TIE <= size, F.lit(False))
        best = F.array_min(F.filter("_all", lambda z: z["distance"] <= F.col("_least") + TIE))
        done = looked.where(enough).withColumns({label_col: best["label"], distance_col: F.when(best["distance"] >= TIE, best["distance"]).otherwise(0.0)}).select(*columns)
        found = done if found is None else found.unionByName(done)
        left = looked.where(~enough).drop("_all", "_least")
        if left.isEmpty():
            break
    edges.unpersist()
    return found
