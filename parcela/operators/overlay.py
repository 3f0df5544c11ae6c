"""Shared areas of two polygon layers, each read as a map in which the first zone wins.

The plane is cut into horizontal strips at every vertex and crossing of
edges.  Within a strip edges do not cross, so each zone covers the stretches
between its first and second edge, its third and fourth, and so on, and each
stretch between neighbouring edges is a trapezoid of one district and one
postal code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.operators.spatial import with_edges

# Edges are compared with those in the same cell of a grid this fine across the layers.
_CELLS = 64


def _edges(layers: dict[str, DataFrame]) -> DataFrame:
    """All edges that are not level, from their lower end up."""
    found = None
    for name, zones in layers.items():
        part = with_edges(zones).select(F.lit(name).alias("layer"), "zone_order", "label", F.explode("edges").alias("e"))
        found = part if found is None else found.unionByName(part)
    rising = F.col("e.y1") < F.col("e.y2")

    def end(first: str, second: str) -> Column:
        return F.when(rising, F.col(f"e.{first}")).otherwise(F.col(f"e.{second}"))

    ends = [end("x1", "x2").alias("x1"), end("y1", "y2").alias("y1"), end("x2", "x1").alias("x2"), end("y2", "y1").alias("y2")]
    return found.where("e.y1 <> e.y2").select("layer", "zone_order", "label", *ends)


def _crossings(edges: DataFrame) -> DataFrame:
    """The heights at which edges cross each other."""
    size = edges.agg(F.greatest(F.max(F.greatest("x1", "x2")) - F.min(F.least("x1", "x2")), F.max("y2") - F.min("y1")) / _CELLS).first()[0] or 1.0
    line = edges.select("x1", "y1", "x2", "y2").distinct()
    placed = line.withColumn("cx", F.explode(F.sequence(F.floor(F.least("x1", "x2") / size), F.floor(F.greatest("x1", "x2") / size))))
    placed = placed.withColumn("cy", F.explode(F.sequence(F.floor(F.col("y1") / size), F.floor(F.col("y2") / size))))
    a = placed.select("cx", "cy", F.struct("x1", "y1", "x2", "y2").alias("a"))
    b = placed.select("cx", "cy", F.struct("x1", "y1", "x2", "y2").alias("b"))
    ax, ay, bx, by = (F.col(f"{k}2") - F.col(f"{k}1") for k in ("a.x", "a.y", "b.x", "b.y"))
    turn = ax * by - ay * bx
    dx, dy = F.col("b.x1") - F.col("a.x1"), F.col("b.y1") - F.col("a.y1")
    on_a, on_b = (dx * by - dy * bx) / turn, (dx * ay - dy * ax) / turn
    pairs = a.join(b, ["cx", "cy"]).where((F.col("a") < F.col("b")) & (turn != 0))
    return pairs.where(on_a.between(0, 1) & on_b.between(0, 1)).select((F.col("a.y1") + on_a * ay).alias("y")).distinct()


def shared_areas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Area for each pair of labels of two zone tables: first, second, area.

    A point has the label of the lowest zone of a layer that covers it, which
    may be NULL, and NULL where no zone does.  Points outside all zones of
    the first layer are left out.
    """
    edges = _edges({"first": first, "second": second}).persist()
    heights = edges.select(F.col("y1").alias("y")).union(edges.select("y2")).union(_crossings(edges)).distinct()
    # As many rows as the layers have vertices and crossings, whatever the orders are.
    strips = heights.select("y", F.row_number().over(Window.orderBy("y")).alias("strip"), F.lead("y").over(Window.orderBy("y")).alias("top")).persist()
    spans = edges.join(strips.select(F.col("y").alias("y1"), F.col("strip").alias("low")), "y1").join(strips.select(F.col("y").alias("y2"), F.col("strip").alias("high")), "y2")
    spans = spans.withColumn("strip", F.explode(F.sequence(F.col("low"), F.col("high") - 1))).join(strips, "strip")
    middle = (F.col("y") + F.col("top")) / 2
    crossed = spans.select(
        "strip", (F.col("top") - F.col("y")).alias("height"), "layer", "zone_order", "label",
        (F.col("x1") + (middle - F.col("y1")) / (F.col("y2") - F.col("y1")) * (F.col("x2") - F.col("x1"))).alias("x"),
    )
    in_zone, in_strip = Window.partitionBy("strip", "layer", "zone_order").orderBy("x"), Window.partitionBy("strip").orderBy("x")
    covered = crossed.withColumns({"nth": F.row_number().over(in_zone), "until": F.lead("x").over(in_zone)}).where("nth % 2 = 1")
    pieces = crossed.select("strip", "height", "x").distinct().withColumn("end", F.lead("x").over(in_strip)).where("end > x")
    cover = covered.select("strip", "layer", "zone_order", "label", F.col("x").alias("start"), "until")
    over = pieces.join(cover, "strip").where("start <= x AND until >= end")

    def winner(layer: str) -> Column:
        return F.min(F.when(F.col("layer") == layer, F.struct("zone_order", "label"))).alias(layer)

    areas = over.groupBy("strip", "height", "x", "end").agg(winner("first"), winner("second")).where("first IS NOT NULL")
    area = F.sum((F.col("end") - F.col("x")) * F.col("height")).alias("area")
    return areas.groupBy(F.col("first.label").alias("first"), F.col("second.label").alias("second")).agg(area)
