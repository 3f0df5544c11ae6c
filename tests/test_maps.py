"""Projections, nearest zones and shared areas against independent computations on made-up shapes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcela.functions.projection import from_degrees, to_degrees
from parcela.operators.nearest import nearest_zone
from parcela.operators.overlay import shared_areas
from parcela.plans import jobs
from parcela.sources import lake

ZONE = "zone_order long, label string, parts array<array<array<struct<x: double, y: double>>>>"


def square(x, y, size=1.0):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def zones(spark, *features):
    rows = [(i, label, [[[(float(x), float(y)) for x, y in ring] for ring in part] for part in parts]) for i, (label, parts) in enumerate(features)]
    return spark.createDataFrame(rows, ZONE)


def test_known_utm_position(spark):
    # 33.3 N 44.4 E is 444140.54 E 3684706.36 N in zone 38 north.
    at = spark.range(1).select(from_degrees(F.lit(44.4), F.lit(33.3), F.lit("EPSG:32638")).alias("p")).first()["p"]
    assert (round(at["x"], 2), round(at["y"], 2)) == (444140.54, 3684706.36)


def test_northing_on_the_central_meridian_is_the_scaled_arc(spark):
    f, a = 1 / 298.257223563, 6378137.0
    e2 = f * (2 - f)
    for latitude in (6.25, 51.5, -33.9, 80.0):
        t = np.linspace(0, math.radians(latitude), 200_001)
        arc = np.trapezoid(a * (1 - e2) / (1 - e2 * np.sin(t) ** 2) ** 1.5, t)
        crs, false = ("EPSG:32618", 0) if latitude > 0 else ("EPSG:32718", 10_000_000)
        at = spark.range(1).select(from_degrees(F.lit(-75.0), F.lit(latitude), F.lit(crs)).alias("p")).first()["p"]
        assert abs(at["x"] - 500_000) < 1e-6 and abs(at["y"] - false - 0.9996 * arc) < 1e-3


@pytest.mark.parametrize("crs", ["EPSG:4326", "EPSG:3857", "EPSG:32618", "EPSG:32718", "EPSG:32617"])
def test_points_return_to_where_they_were(spark, crs):
    points = spark.range(400).select((F.col("id") % 20 * 0.3 - 78).alias("lon"), (F.floor(F.col("id") / 20) * 8.0 - 79).alias("lat"))
    there = points.withColumn("p", from_degrees(F.col("lon"), F.col("lat"), F.lit(crs)))
    back = there.withColumn("q", to_degrees(F.col("p.x"), F.col("p.y"), F.lit(crs)))
    off = back.agg(F.max(F.greatest(F.abs(F.col("q.x") - F.col("lon")), F.abs(F.col("q.y") - F.col("lat"))))).first()[0]
    assert off < 1e-9


@pytest.mark.parametrize("crs", ["EPSG:32661", "EPSG:32600", "EPSG:27700", None])
def test_unknown_systems_raise(spark, crs):
    with pytest.raises(Exception, match="unsupported CRS"):
        spark.range(1).select(from_degrees(F.lit(1.0), F.lit(1.0), F.lit(crs).cast("string"))).collect()


def test_converted_layers_return_to_the_stored_vertices(spark, sf001, workdir):
    from parcela.sources.zones import converted_layer, layer_vertices

    jobs.convert_zone_layers(spark, sf001, lake_root=workdir)
    t = jobs.OrderTables(spark, sf001)
    for name, layer in (("district", t.district_zones()), ("postal", t.postal_zones())):
        stored = lake.read_latest(spark, f"{workdir}/zones/{name}")
        back = layer_vertices(converted_layer(stored, "EPSG:32618", "EPSG:4326")).withColumnsRenamed({"x": "bx", "y": "by"})
        both = layer_vertices(layer).join(back, ["feature_index", "part", "ring", "vertex"])
        assert both.count() == layer_vertices(layer).count()
        assert both.where("abs(x - bx) > 1e-8 OR abs(y - by) > 1e-8").isEmpty()


def test_nearest_zone_on_borders_in_holes_and_far_away(spark):
    layer = zones(
        spark,
        (None, [[square(4, 0)]]),
        ("holed", [[square(0, 0, 3), square(1, 1)]]),
        ("right", [[square(3, 0)]]),
        ("low", [[square(0, -1)], [square(50, -1)]]),
    )
    places = {
        (1.5, 1.6): ("holed", 0.4), (3.0, 0.5): ("holed", 0.0), (3.5, 0.5): ("right", 0.0), (4.5, 0.5): ("right", 0.5), (0.5, 0.0): ("holed", 0.0),
        (52.0, 1.0): ("low", math.sqrt(2)), (-1000.0, 1.5): ("holed", 1000.0), (3.0e38, 0.0): ("holed", 3.0e38), (0.5, -3.0): ("low", 2.0),
    }
    points = spark.createDataFrame(list(places), "longitude double, latitude double")
    found = {(r["longitude"], r["latitude"]): (r["name"], r["distance"]) for r in nearest_zone(points, layer, "name").collect()}
    assert found.keys() == places.keys()
    for place, (name, distance) in places.items():
        assert found[place][0] == name and found[place][1] == pytest.approx(distance, rel=1e-12)
    nothing = nearest_zone(points, layer.where("label IS NULL"), "name")
    assert nothing.where("name IS NULL AND distance IS NULL").count() == len(places)


def test_shared_areas_of_overlaps_holes_and_gaps(spark):
    districts = zones(spark, (None, [[square(0, 0)]]), ("a", [[square(0, 0, 4)[::-1], square(1, 1)]]), ("b", [[square(3, 0, 4)]]))
    postal = zones(spark, ("01", [[[(0, 0), (4, 4), (0, 4), (0, 0)]]]), ("02", [[square(0, 0, 5)]]))
    found = {(r["first"], r["second"]): r["area"] for r in shared_areas(districts, postal).collect()}
    assert found == pytest.approx({(None, "01"): 0.5, (None, "02"): 0.5, ("a", "01"): 7.0, ("a", "02"): 7.0, ("b", "02"): 4.0, ("b", None): 8.0})


def test_district_shares_add_up_and_match_sampled_points(spark, sf001):
    found = jobs.district_postal_area(spark, sf001).toPandas()
    assert np.allclose(found.groupby("comuna", dropna=False)["share"].sum(), 1)
    t, rng = jobs.OrderTables(spark, sf001), np.random.default_rng(2)
    vertices = t.district_zones().selectExpr("explode(flatten(flatten(parts))) AS p").select("p.x", "p.y").toPandas()
    low, high = vertices.min().to_numpy(), vertices.max().to_numpy()
    drawn = spark.createDataFrame((low + rng.random((60_000, 2)) * (high - low)).tolist(), "longitude double, latitude double")
    from parcela.operators import silver

    labelled = silver.assign_postal_code(silver.assign_district(drawn, t.district_index(), order_col="district"), t.postal_index()).where("district IS NOT NULL")
    sampled = labelled.groupBy("comuna", "codigo_postal").count().toPandas().merge(found, how="outer").fillna({"count": 0, "area": 0})
    estimate = sampled["count"] / 60_000 * np.prod(high - low)
    assert (abs(estimate - sampled["area"]) < 0.02 * found["area"].sum()).all()
    assert estimate.sum() == pytest.approx(found["area"].sum(), rel=0.02)
