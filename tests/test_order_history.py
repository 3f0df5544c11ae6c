"""Silver by year, re-entered orders, periods, forecasts and the feed's schema on made-up rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows
from parcela import schemas
from parcela.functions import wire
from parcela.operators import forecast
from parcela.plans import jobs, order_history
from parcela.plans.silver_by_year import SilverByYear
from parcela.sources import feed


def landed(spark, *orders):
    """Orders as (order_id, date, landed day of 2024, quantity, customer)."""
    table = [(6.2, -75.5, date, customer, 1, quantity, order, datetime(2024, 1, 1) + timedelta(days=day)) for order, date, day, quantity, customer in orders]
    return spark.createDataFrame(table, schemas.LANDED_ORDERS)


def test_a_refresh_writes_only_the_years_it_changes(spark, workdir):
    layer = SilverByYear(spark, workdir, None, None)
    first = landed(spark, ("a", "2022-05-01 10:00:00", 5, 1, 1), ("b", "2023-05-01 10:00:00", 5, 2, 1), ("c", "", 5, 3, 1), ("d", None, 5, 4, 1), (None, "abcd", 5, 5, 1))
    layer.refresh(first)
    before = {r["folder"]: r["version"] for r in layer.years().collect()}
    assert set(before) == {"=2022", "=2023", "=", "-", "=abcd"}
    # One new order, one that lost to the stored delivery, and one that wins and moves to another year.
    late = landed(spark, ("e", "2023-07-01 10:00:00", 9, 6, 1), ("a", "2021-05-01 10:00:00", 9, 7, 1), ("c", "2024-01-01 10:00:00", 1, 8, 1))
    found = {r["year"]: (r["orders"], r["added"], r["replaced"]) for r in layer.refresh(late).collect()}
    assert found == {"2022": (1, 0, False), "2023": (2, 1, True), None: (1, 0, False), "abcd": (1, 0, False), "2024": (1, 0, True)}
    after = {r["folder"]: r["version"] for r in layer.years().collect()}
    assert after["=2022"] == before["=2022"] and after["=2023"] != before["=2023"] and "=" not in after
    assert not layer.refresh(late).where("replaced").count() and {r["folder"]: r["version"] for r in layer.years().collect()} == after
    assert rows(layer.read(), ["order_id", "year", "quantity_products"]) == sorted(
        [("a", "2022", 1), ("b", "2023", 2), ("c", "2024", 8), ("d", None, 4), (None, "abcd", 5), ("e", "2023", 6)], key=repr
    )


def test_reports_skip_the_files_of_other_years(spark, sf001, workdir):
    from parcela.plans import reports

    jobs.refresh_silver_by_year(spark, sf001, workdir)
    layer = SilverByYear(spark, f"{workdir}/silver_by_year", None, None)
    assert rows(layer.silver()) == rows(jobs.OrderTables(spark, sf001).full_silver())
    report = reports.units_by_district(layer.silver())
    assert rows(report) == rows(jobs.units_by_district(spark, sf001))
    read = reports.in_years(layer.read()).select("quantity_products")
    read.collect()
    scan = read._jdf.queryExecution().executedPlan()
    while not scan.nodeName().startswith("Scan"):
        scan = scan.children().head()
    assert scan.metrics().apply("numPartitions").value() == 2 < layer.years().count()


def test_reentered_orders_of_a_busy_customer(spark):
    rng = np.random.default_rng(3)
    start = datetime(2023, 1, 1)
    # One customer, so many orders in one place and hour that most repeat an earlier one.
    drawn = [
        (float(6.2 + rng.integers(8) * 0.0004), float(-75.5 + rng.integers(8) * 0.0004), str(start + timedelta(seconds=int(rng.integers(6000)))), 1, 1, int(rng.integers(3)), f"o{i}", start)
        for i in range(400)
    ]
    table = spark.createDataFrame(drawn, schemas.LANDED_ORDERS)
    found = {r["order_id"]: (r["first_order_id"], r["seconds_apart"], r["same_quantity"]) for r in order_history.reentered_orders(table).collect()}
    orders = sorted((datetime.fromisoformat(date), order, np.float32(lat), np.float32(lon), quantity) for lat, lon, date, _, _, quantity, order, _ in drawn)
    want = {}
    for i, (at, order, lat, lon, quantity) in enumerate(orders):
        for earlier, other, y, x, units in orders[:i]:
            if (at - earlier).seconds <= 600 and np.hypot(float(lat) - float(y), float(lon) - float(x)) <= 0.001:
                want[order] = (other, (at - earlier).seconds, units == quantity)
                break
    assert found == want and len(found) > 200


def test_stored_sketches_answer_any_period(spark, workdir):
    silver = spark.range(120_000).select(
        F.concat(F.lit("S"), F.col("id") % 2).alias("comuna"),
        (F.xxhash64("id") % 30_000).alias("customer_id"),
        F.date_format(F.dateadd(F.lit("2023-01-01").cast("date"), (F.col("id") % 365).cast("int")), "yyyy-MM-dd 12:00:00").alias("date"),
    ).persist()
    order_history.daily_customers(silver).write.parquet(f"{workdir}/daily")
    first, second = ("2023-02-01", "2023-09-30"), ("2023-08-01", "2023-12-31")
    seen = silver.groupBy("comuna", "customer_id").agg(*[F.max(F.substring("date", 1, 10).between(*p)).alias(n) for p, n in ((first, "a"), (second, "b"))])
    exact = seen.groupBy("comuna").agg(F.count_if("a"), F.count_if("b"), F.count_if(F.col("a") & ~F.col("b")), F.count_if(F.col("a") | F.col("b")))
    exact = {r[0]: tuple(r)[1:] for r in exact.collect()}
    found = {r[0]: tuple(r)[1:] for r in order_history.customers_of_periods(spark.read.parquet(f"{workdir}/daily"), first, second).collect()}
    assert found.keys() == exact.keys()
    for name, numbers in exact.items():
        assert all(abs(a - b) <= 0.05 * numbers[3] for a, b in zip(found[name], numbers))


def test_forecasts_beat_last_years_month():
    rng, months = np.random.default_rng(5), np.arange(60)
    ours = naive = 0.0
    for _ in range(40):
        units = 1000 + 5 * months + 300 * np.sin(months * np.pi / 6 + rng.random() * 6) + rng.normal(0, 60, 60)
        ours += np.abs(forecast.fitted_forecast(units[:-6], 6) - units[-6:]).sum()
        naive += np.abs(units[-18:-12] - units[-6:]).sum()
    assert ours < 0.9 * naive


def test_forecasts_of_short_and_empty_series():
    for size in (0, 1, 5, 13):
        found = forecast.fitted_forecast(np.zeros(size), 6)
        assert len(found) == 6 and (found == 0).all()


def test_district_forecasts_beat_last_years_month(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = jobs.units_forecast_by_district(spark, root).toPandas()
    assert (found.groupby("Comuna", dropna=False).size() == 12).all() and (found["forecast"] >= 0).all()
    held = found[found["held_back"]]
    silver = jobs.OrderTables(spark, root).silver(district=True, keep_date=True)
    monthly = silver.where("date LIKE '2023%'").groupBy("comuna", F.substring("date", 1, 7).alias("month")).agg(F.sum("quantity_products").alias("before")).toPandas()
    monthly["month"] = monthly["month"].str.replace("2023", "2024")
    year_before = held[held["month"] >= "2024"].merge(monthly, how="left", left_on=["Comuna", "month"], right_on=["comuna", "month"]).fillna({"before": 0})
    assert (year_before["units"] - year_before["forecast"]).abs().sum() < (year_before["units"] - year_before["before"]).abs().sum()


def test_new_keys_and_types_of_the_feed_show(spark):
    days = [datetime(2024, 12, 30, 23), datetime(2024, 12, 31, 1)]
    texts = [(0, '{"a": 1, "b": "x"}'), (0, '{"a": NaN}'), (0, "{}"), (0, "{a}"), (1, '{"a": 1, "a": 2.0, "c": [1]}'), (1, '{"\\u0061": ' + "9" * 5000 + "}")]
    objects = spark.createDataFrame([(days[day], text) for day, text in texts], "received_at timestamp, object string")
    found = {(r["day"].day, r["key"], r["value_type"]): (r["objects"], r["day_objects"], r["is_new"]) for r in feed.schema_by_day(objects).collect()}
    assert found == {
        (30, "a", "integer"): (1, 3, True), (30, "a", "number"): (1, 3, True), (30, "b", "string"): (1, 3, True),
        (31, "a", "number"): (1, 2, False), (31, "a", "integer"): (1, 2, False), (31, "c", "array"): (1, 2, True),
    }


@pytest.mark.parametrize("text, types", [('{"x": -0, "y": 1e5, "z": null}', {"x": "integer", "y": "number", "z": "null"}), ("[1]", None), ('{"x": 01}', None)])
def test_value_types(text, types):
    assert wire.value_types(text) == types
