"""Row order of the sorted reports, and jobs whose results SQL does not state."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from parcela.plans import jobs, synth


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _nulls_last(value):
    return (value is None, -value if value is not None else 0)


LARGEST_FIRST = {
    "order_commissions": (jobs.order_commissions, "final_commission"),
    "units_by_customer": (jobs.units_by_customer, "total_quantity_products"),
    "units_by_district": (jobs.units_by_district, "total_quantity_products_sells"),
    "units_by_district_named": (jobs.units_by_district_named, "total_quantity_products_sells"),
    "customers_by_district": (jobs.customers_by_district, "num_customers"),
    "commission_by_employee": (jobs.commission_by_employee, "total_commission"),
    "orders_by_customer": (jobs.orders_by_customer, "orders"),
    "units_by_postal_code": (jobs.units_by_postal_code, "units"),
}


@pytest.mark.parametrize("name", sorted(LARGEST_FIRST))
def test_reports_list_the_largest_first(spark, folder, name):
    job, measure = LARGEST_FIRST[name]
    values = [row[measure] for row in job(spark, folder).collect()]
    assert values and values == sorted(values, key=_nulls_last)


def test_employee_years_are_in_order(spark, folder):
    found = [(row["employee_id"], row["sale_year"]) for row in jobs.units_by_employee_year(spark, folder).collect()]
    assert found and found == sorted(found, key=lambda r: [(v is not None, v if v is not None else 0) for v in r])


def test_postal_layer_summary_counts_the_stored_geometry(spark, folder):
    got = {row["zone_order"]: row for row in jobs.read_postal_layer(spark, folder).collect()}
    stored = spark.read.parquet(f"{folder}/postal_zones.parquet").collect()
    assert len(got) == len({row["feature_index"] for row in stored})
    for row in stored:
        shape, summary = json.loads(row["geometry"]), got[row["feature_index"]]
        parts = shape["coordinates"] if shape["type"] == "MultiPolygon" else [shape["coordinates"]]
        points = [point for part in parts for ring in part for point in ring]
        assert (summary["parts"], summary["rings"], summary["vertices"]) == (len(parts), sum(map(len, parts)), len(points))
        if row["crs"] == "EPSG:3857":
            radius = 6378137
            points = [(math.degrees(x / radius), math.degrees(2 * math.atan(math.exp(y / radius)) - math.pi / 2)) for x, y in points]
        bounds = [edge(point[axis] for point in points) for edge in (min, max) for axis in (0, 1)]
        assert [summary[c] for c in ("min_lon", "min_lat", "max_lon", "max_lat")] == pytest.approx(bounds, abs=1e-9)
        assert summary["label"] == (None if row["codigo_postal"] is None else str(row["codigo_postal"]))


def test_projected_points(spark, folder):
    points = {row["order_id"]: row for row in jobs.project_order_points(spark, folder).collect()}
    silver = jobs.dedupe_orders(spark, folder).select("order_id", "longitude", "latitude").collect()
    assert len(points) == len(silver)
    for row in silver:
        lon, lat, got = row["longitude"], row["latitude"], points[row["order_id"]]
        if lon is None or lat is None or not math.isfinite(lon) or not math.isfinite(lat) or abs(lat) >= 90:
            assert got["x"] is None and got["y"] is None
        else:
            assert got["x"] == pytest.approx(6378137 * math.radians(lon), abs=1e-6)
            assert got["y"] == pytest.approx(6378137 * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)), abs=1e-6)


def test_monthly_customer_estimate_is_close(spark, folder):
    orders = jobs.dedupe_orders(spark, folder)
    stamp = F.try_to_timestamp("date", F.lit("yyyy-MM-dd HH:mm:ss"))
    valid = orders.where(F.date_format(stamp, "yyyy-MM-dd HH:mm:ss") == F.col("date"))
    exact = valid.groupBy(F.substring("date", 1, 7).alias("month")).agg(F.countDistinct("customer_id").alias("n"))
    exact = {row["month"]: row["n"] for row in exact.collect()}
    got = {row["month"]: row["customers"] for row in jobs.approx_customers_by_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[month] - n) <= 0.05 * n for month, n in exact.items())


def test_sampled_keys_are_uniform_and_repeatable(spark):
    # Made-up snapshots: ids repeat, and one is missing.
    customers = spark.createDataFrame([(k,) for k in [*range(10), 3, 3, 3, None]], "customer_id bigint")
    employees = spark.createDataFrame([(7,), (8,), (8,)], "employee_id bigint")
    pairs = synth.sample_dimension_keys(spark, customers, employees, n=20_000, seed=5).collect()
    assert sorted(row["sample_id"] for row in pairs) == list(range(20_000))
    counts = {}
    for row in pairs:
        counts[row["customer_id"], row["employee_id"]] = counts.get((row["customer_id"], row["employee_id"]), 0) + 1
    assert len(counts) == 20 and all(800 < n < 1200 for n in counts.values())
    again = synth.sample_dimension_keys(spark, customers.repartition(7), employees.repartition(3), n=20_000, seed=5)
    assert sorted(again.collect()) == sorted(pairs)


def test_no_keys_give_no_samples(spark):
    customers = spark.createDataFrame([(None,)], "customer_id bigint")
    employees = spark.createDataFrame([(7,)], "employee_id bigint")
    assert synth.sample_dimension_keys(spark, customers, employees, n=10).count() == 0
