"""Delivery trips keep their load, visit every order once and are short; made-up orders but for the last test."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pytest

from parcela.operators import routes
from parcela.plans import jobs


def check(planned, orders, limit):
    """Total length by day of planned trips and of taking the orders in turn."""
    both = planned.merge(orders, on=["order_id", "day"])
    assert len(both) == len(planned) == len(orders)
    out = {}
    for day, rows in both.groupby("day"):
        trips = rows.groupby("trip")
        assert sorted(trips.groups) == list(range(1, len(trips) + 1))
        assert all(sorted(t["stop"]) == list(range(1, len(t) + 1)) for _, t in trips)
        assert all(t["weight"].sum() <= limit or len(t) == 1 for _, t in trips)
        rows = rows.sort_values(["trip", "stop"])
        turn = rows.sort_values(["date", "order_id"])
        lengths = [routes.length_of((r["x"] + 1j * r["y"]).to_numpy(), t) for r, t in ((rows, rows["trip"].to_numpy()), (turn, routes.cut_trips(turn["weight"].to_numpy(), limit)))]
        assert lengths[0] <= lengths[1] * (1 + 1e-9)
        out[day] = (len(rows), *lengths)
    return out


@pytest.mark.parametrize("sector_orders", [20_000, 60])
def test_trips_of_a_busy_and_a_quiet_day(spark, sector_orders):
    rng = np.random.default_rng(6)
    table = [(f"o{k}", f"2024-01-0{1 + (k < 3)} 10:{k % 60:02d}:00", date(2024, 1, 1 + (k < 3)), float(x), float(y), int(w)) for k, (x, y, w) in enumerate(zip(*rng.normal(size=(2, 403)), rng.integers(0, 101, 403)))]
    table += [("heavy", "2024-01-01 11:00:00", date(2024, 1, 1), 0.5, 0.5, 900), (None, "2024-01-03 11:00:00", date(2024, 1, 3), 0.0, 0.0, 0)]
    orders = spark.createDataFrame(table, "order_id string, date string, day date, longitude double, latitude double, weight long")
    planned = routes.delivery_routes(orders, 0.0, 0.0, 500, sector_orders).toPandas()
    found = check(planned, orders.withColumnsRenamed({"longitude": "x", "latitude": "y"}).toPandas(), 500)
    busy = found[date(2024, 1, 1)]
    assert busy[1] <= 0.5 * busy[2]


def test_turning_stretches_finds_the_shortest_square():
    corners = np.array([1, 1j, 1 + 1j])
    assert routes.length_of(corners[routes.shortened(corners)], np.zeros(3)) == pytest.approx(4)


def test_busy_days_of_the_city_take_half_the_way(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    planned = jobs.delivery_routes(spark, root).toPandas()
    silver = jobs.OrderTables(spark, root).silver(keep_date=True).selectExpr(
        "order_id", "date", "to_date(try_to_timestamp(date)) AS day", "double(longitude) + 75.61 AS x", "double(latitude) - 6.25 AS y", "greatest(coalesce(quantity_products, 0), 0) AS weight"
    )
    orders = silver.toPandas().merge(planned[["order_id", "day"]], on=["order_id", "day"])
    busy = [day for day in check(planned, orders, 500).values() if day[0] >= 100]
    assert busy and sum(day[1] for day in busy) <= 0.5 * sum(day[2] for day in busy)
