"""Point-in-polygon lookup against a brute-force exact reference."""

from __future__ import annotations

import struct
from fractions import Fraction

import pytest

from parcela.functions.wkb import WkbError, decode_wkb_polygons
from parcela.operators.spatial import assign_zone, build_cell_index, containing_zones
from parcela.schemas import MULTIPOLYGON

ZONE_SCHEMA = "zone_order bigint, label string, parts " + MULTIPOLYGON.simpleString()


def square(x0, y0, x1, y1, clockwise=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return ring[::-1] if clockwise else ring


def parts_of(*polys):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in polys]


# Zones: a square with a square hole, a second square sharing its right edge,
# an unlabelled square overlapping both (later in order), an L-shaped
# concave zone and a two-part zone.
ZONES = [
    (0, "A", parts_of([square(0, 0, 4, 4), square(1, 1, 2, 2, clockwise=True)])),
    (1, "B", parts_of([square(4, 0, 8, 4, clockwise=True)])),
    (2, None, parts_of([square(3, 3, 5, 6)])),
    (3, "L", parts_of([[(10, 0), (14, 0), (14, 1), (11, 1), (11, 4), (10, 4), (10, 0)]])),
    (4, "M", parts_of([square(20, 0, 21, 1)], [square(22, 0, 23, 1)])),
]


def exact_contains(poly_rings, x, y):
    """Strict containment with exact rational arithmetic."""
    x, y = Fraction(x), Fraction(y)
    crossings = 0
    for ring in poly_rings:
        pts = [(Fraction(p["x"]), Fraction(p["y"])) for p in ring]
        for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y) and (cross > 0) == (y2 > y1):
                crossings += 1
    return crossings % 2 == 1


def brute_label(x, y):
    if x is None or y is None or x != x or y != y or abs(x) == float("inf") or abs(y) == float("inf"):
        return None, None
    for order, label, parts in ZONES:
        rings = [r for poly in parts for r in poly]
        if exact_contains(rings, x, y):
            return order, label
    return None, None


CASES = [
    (0.5, 0.5), (1.5, 1.5), (1.0, 1.5), (4.0, 2.0), (6.0, 2.0), (3.5, 3.5), (4.5, 5.0), (4.0, 3.0),
    (0.0, 0.0), (10.5, 3.0), (12.0, 2.0), (12.0, 0.5), (11.0, 2.0), (20.5, 0.5), (22.5, 0.5),
    (21.5, 0.5), (3.0, 1.0), (None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0), (100.0, 100.0),
]


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, ZONE_SCHEMA)


@pytest.mark.parametrize("cell_size", [None, 0.37, 5.0])
def test_hand_made_points(spark, zones, cell_size):
    pts = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(CASES)], "id int, longitude double, latitude double")
    index = build_cell_index(zones, cell_size=cell_size)
    got = {r.id: (r.zone_order, r.label) for r in assign_zone(pts, index, "label", order_col="zone_order").collect()}
    for i, (x, y) in enumerate(CASES):
        assert got[i] == brute_label(x, y), (x, y)


def test_grid_points_match_brute_force(spark, zones):
    pts = [(i, x / 4, y / 4) for i, (x, y) in enumerate((x, y) for x in range(-4, 100) for y in range(-4, 28))]
    df = spark.createDataFrame(pts, "id int, longitude double, latitude double")
    got = {r.id: r.label for r in assign_zone(df, build_cell_index(zones), "label").collect()}
    assert len(got) == len(pts)
    for i, x, y in pts:
        assert got[i] == brute_label(x, y)[1], (x, y)


def test_all_containing_zones(spark, zones):
    df = spark.createDataFrame([(1, 3.5, 3.5), (2, 4.5, 3.5), (3, 50.0, 50.0)], "id int, longitude double, latitude double")
    got = {r.id: [z.zone_order for z in r.hits] for r in containing_zones(df, build_cell_index(zones), "hits").collect()}
    assert got == {1: [0, 2], 2: [1, 2], 3: []}


def test_index_is_broadcast_and_no_python_on_points(spark, zones):
    df = spark.createDataFrame([(1, 0.5, 0.5)], "id int, longitude double, latitude double")
    plan = assign_zone(df, build_cell_index(zones), "label")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def wkb_polygon(rings, big_endian=False):
    e = ">" if big_endian else "<"
    out = struct.pack("B", 0 if big_endian else 1) + struct.pack(e + "II", 3, len(rings))
    for ring in rings:
        out += struct.pack(e + "I", len(ring))
        for x, y in ring:
            out += struct.pack(e + "dd", x, y)
    return out


def test_wkb_byte_orders_and_multipolygon():
    ring = square(0.5, 0.25, 2.0, 3.0)
    little = decode_wkb_polygons(wkb_polygon([ring]))
    big = decode_wkb_polygons(wkb_polygon([ring], big_endian=True))
    assert little == big == [[[list(p) for p in ring]]]
    # A big-endian MultiPolygon header holding one little- and one big-endian part.
    multi = struct.pack(">BII", 0, 6, 2) + wkb_polygon([ring]) + wkb_polygon([square(5, 5, 6, 6)], big_endian=True)
    parts = decode_wkb_polygons(multi)
    assert len(parts) == 2 and parts[1][0][0] == [5.0, 5.0]
    with pytest.raises(WkbError):
        decode_wkb_polygons(struct.pack("<BIdd", 1, 1, 0.0, 0.0))


def test_geoparquet_footer_names_the_geometry_column(spark, sf001, tmp_path):
    from parcela.sources.zones import district_geometry_column, geoparquet_metadata

    assert geoparquet_metadata(spark, f"{sf001}/district_zones.parquet")["primary_column"] == "geometry"
    assert district_geometry_column(spark, f"{sf001}/district_zones.parquet") == "geometry"

    import json

    import pyarrow as pa
    import pyarrow.parquet as pq

    # A made-up layer declaring a projected CRS, which must be refused.
    geo = {"primary_column": "shape", "columns": {"shape": {"encoding": "WKB", "crs": {"id": {"authority": "EPSG", "code": 3116}}}}}
    table = pa.table({"shape": pa.array([b""], pa.binary())}).replace_schema_metadata({"geo": json.dumps(geo)})
    pq.write_table(table, tmp_path / "projected.parquet")
    with pytest.raises(ValueError):
        district_geometry_column(spark, f"file:{tmp_path}/projected.parquet")


def test_cells_without_a_border_need_no_edges(spark):
    zones = spark.createDataFrame([(0, "A", parts_of([square(0, 0, 4, 4), square(1, 1, 3, 3, clockwise=True)])), (1, "B", parts_of([square(0, 0, 4, 4)]))], ZONE_SCHEMA)
    cells = {(r.cx, r.cy): [(z.label, z.edges is None) for z in r.candidates] for r in build_cell_index(zones, cell_size=0.25).cells.collect()}
    assert cells[2, 2] == [("A", True), ("B", True)]
    assert cells[8, 8] == [("B", True)]  # in the hole of A
    assert cells[4, 4] == [("A", False), ("B", True)]  # at the corner of the hole
