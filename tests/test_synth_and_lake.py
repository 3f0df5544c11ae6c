"""Stand-in order invariants, lake round trips and plan shape."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from conftest import rows
from parcela import schemas
from parcela.operators.spatial import assign_zone, build_cell_index
from parcela.plans import jobs, synth
from parcela.sources import lake

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_sampled_points_lie_in_their_zone(spark, sf001):
    t = jobs.OrderTables(spark, sf001)
    pts = synth.sample_points_in_zones(spark, t.district_zones(), n=2000, seed=3)
    assert pts.count() == 2000
    zones = t.district_zones()
    # Strictly inside its own feature: look the point up in a one-zone index.
    for order in [0, 8, 19]:
        own = pts.where(F.col("zone_order") == order)
        index = build_cell_index(zones.where(F.col("zone_order") == order))
        labelled = assign_zone(own, index, "hit", order_col="hit_order")
        assert labelled.where(F.col("hit_order").isNull()).count() == 0
    per_zone = pts.groupBy("zone_order").count().collect()
    assert len(per_zone) == zones.count()


def test_synthesized_orders(spark, sf001):
    df = jobs.synthesize_orders(spark, sf001, n=3000, seed=11).cache()
    assert df.count() == 3000
    assert df.select("order_id").distinct().count() == 3000
    assert all(UUID4.match(r.order_id) for r in df.select("order_id").collect())
    lo, hi = df.agg(F.min("date"), F.max("date")).first()
    assert "2021-01-01 00:00:00" <= lo and hi <= "2024-06-21 00:00:00"
    q = df.agg(F.min("quantity_products"), F.max("quantity_products")).first()
    assert 1 <= q[0] and q[1] <= 100
    known_c = {r[0] for r in spark.read.parquet(f"{sf001}/customers.parquet").select("customer_id").collect()}
    known_e = {r[0] for r in spark.read.parquet(f"{sf001}/employees.parquet").select("employee_id").collect()}
    sample = df.select("customer_id", "employee_id").collect()
    assert all(r.customer_id in known_c and r.employee_id in known_e for r in sample)
    again = jobs.synthesize_orders(spark, sf001, n=3000, seed=11).repartition(5)
    assert rows(again) == rows(df)


def test_dimension_load_twice_keeps_one_copy(spark, sf001, workdir):
    first = jobs.load_customer_dimension(spark, sf001, workdir).count()
    second = jobs.load_customer_dimension(spark, sf001, workdir).count()
    assert first == second == spark.read.parquet(f"{sf001}/customers.parquet").count()
    assert spark.newSession().table("customers_table").count() == first


def test_publish_is_idempotent_and_visible_from_new_session(spark, sf001):
    n = jobs.bronze_listing(spark, sf001).count()
    assert jobs.bronze_listing(spark, sf001).count() == n
    assert spark.newSession().table("bronze_data_table").count() == n


def test_gold_refresh_rerun_leaves_reports_unchanged(spark, sf001, workdir):
    first = rows(jobs.refresh_gold_reports(spark, sf001, workdir))
    stored = rows(lake.read_latest(spark, f"{workdir}/gold/units_by_district"))
    assert rows(jobs.refresh_gold_reports(spark, sf001, workdir)) == first
    assert rows(lake.read_latest(spark, f"{workdir}/gold/units_by_district")) == stored


def test_silver_plan_keeps_orders_in_the_jvm(spark, sf001):
    plan = jobs.OrderTables(spark, sf001).full_silver()._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # Python runs only for the zone layer's WKB decoding, never on the order path.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "ArrowEvalPython" in line or "BatchEvalPython" in line:
            depth = len(line) - len(line.lstrip(" +-:"))
            subtree = []
            for below in lines[i + 1 :]:
                if len(below) - len(below.lstrip(" +-:")) <= depth:
                    break
                subtree.append(below)
            assert not any("landed_orders" in b for b in subtree)


def test_export_round_trip(spark, sf001, workdir):
    import json
    import math

    out = {r.order_id: json.loads(r.json) for r in jobs.OrderTables(spark, sf001).full_silver().limit(0).collect()}
    assert out == {}
    from parcela.plans import feed_jobs

    exported = feed_jobs.export_orders_json(spark, sf001, workdir).collect()
    silver = {r.order_id: r for r in jobs.OrderTables(spark, sf001).full_silver().collect()}
    assert len(exported) == len(silver)
    for r in exported:
        obj = json.loads(r.json)
        row = silver[r.order_id]
        for name in schemas.SILVER_COLUMNS:
            v = getattr(row, name)
            if v is None:
                assert name not in obj
            elif isinstance(v, float) and math.isnan(v):
                assert math.isnan(obj[name])
            elif name in ("latitude", "longitude"):
                import numpy as np

                assert float(np.float32(obj[name])) == v
            else:
                assert obj[name] == v


def test_order_ids_of_large_sample_ids_stay_unique(spark):
    from pyspark.sql import functions as F

    from parcela.plans.synth import _uuid4

    ids = spark.range(4 * 10**9, 4 * 10**9 + 5000).select(_uuid4(0, F.col("id")).alias("order_id"))
    assert ids.distinct().count() == 5000
