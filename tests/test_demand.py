"""Hub placement and compaction keep every order."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import rows
from parcela.plans import compaction, jobs
from parcela.sources import lake


def test_hubs_stand_at_the_mean_of_their_orders(spark, sf001):
    t = jobs.OrderTables(spark, sf001)
    inside = t.silver(district=True, district_order_col="zone_order").where("zone_order IS NOT NULL")
    points = inside.select("longitude", "latitude").toPandas().to_numpy("f8")
    hubs = jobs.place_delivery_hubs(spark, sf001, k=10).toPandas().sort_values("hub")
    at = hubs[["longitude", "latitude"]].to_numpy()
    apart = ((points[:, None] - at[None]) ** 2).sum(axis=2)
    nearest = apart.argmin(axis=1)
    assert hubs["hub"].tolist() == list(range(10)) and hubs["orders"].sum() == len(points)
    for k in range(10):
        assert np.abs(points[nearest == k].mean(axis=0) - at[k]).max() < 1e-4
    assert apart.min(axis=1).sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()


def test_compaction_bounds_the_files_of_a_day(spark, sf001, workdir):
    landed = jobs.OrderTables(spark, sf001).table("landed_orders")
    found = compaction.compact_by_day(landed, workdir, rows_per_file=5).collect()
    assert all(day["files"] <= -(-day["row_count"] // 5) for day in found)
    assert rows(lake.read_latest(spark, workdir).select(landed.columns)) == rows(landed)


def test_compaction_takes_days_in_utc(spark, workdir):
    rows_ = spark.sql("SELECT timestamp_micros(1735693200000000) AS landed_at")  # 2025-01-01 01:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        assert compaction.compact_by_day(rows_, workdir).selectExpr("string(landing_day)").first()[0] == "2025-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_failed_check_leaves_the_older_layer(spark, workdir):
    def refuse(written):
        raise RuntimeError("refused")

    lake.write_checked_version(spark.range(3).selectExpr("id", "id AS day"), workdir, ["day"], lambda written: None)
    with pytest.raises(RuntimeError):
        lake.write_checked_version(spark.range(9).selectExpr("id", "id AS day"), workdir, ["day"], refuse)
    assert lake.read_latest(spark, workdir).count() == 3
