"""Delivery trips from a depot: a sweep around it by rings, each trip shortened by turning stretches round.

A day's orders are routed in one task unless there are very many; then
sectors of about equal numbers are routed apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Orders of a day that are routed together, and the most sectors that a day is cut into.
SECTOR_ORDERS = 20_000
SECTORS = 1_000
# Numbers of rings tried; a trip with more stops than this keeps the order of its sweep.
_RINGS = (1, 2, 3, 5, 8, 13)
_MOST_TURNED = 100


def cut_trips(weights: np.ndarray, limit: float) -> np.ndarray:
    """Trip of each order, taken in turn; one starts when the next order would exceed the limit."""
    trips, trip, load = np.empty(len(weights), "i8"), 0, 0
    for k, weight in enumerate(weights.tolist()):
        if k and load + weight > limit:
            trip, load = trip + 1, 0
        load += weight
        trips[k] = trip
    return trips


def length_of(places: np.ndarray, trips: np.ndarray) -> float:
    """Length of all trips through complex ``places`` in order, from the depot at 0 and back."""
    same = trips[1:] == trips[:-1]
    between = np.where(same, np.abs(np.diff(places)), np.abs(places[1:]) + np.abs(places[:-1]))
    return float(between.sum() + np.abs(places[:1]).sum() + np.abs(places[-1:]).sum())


def shortened(places: np.ndarray) -> np.ndarray:
    """Order of a trip's stops after turning stretches round for as long as that helps."""
    order, stops = np.arange(len(places)), np.concatenate([[0], places, [0]])
    if not 3 <= len(places) + 1 <= _MOST_TURNED:
        return order
    helps = True
    while helps:
        helps = False
        for i in range(1, len(stops) - 2):
            # Stops i to j turned round, for every j after i.
            ends, after = stops[i + 1 : -1], stops[i + 2 :]
            gain = np.abs(stops[i - 1] - stops[i]) + np.abs(ends - after) - np.abs(stops[i - 1] - ends) - np.abs(stops[i] - after)
            best = int(gain.argmax())
            if gain[best] > 1e-12:
                j = i + 1 + best
                stops[i : j + 1], order[i - 1 : j] = stops[i : j + 1][::-1].copy(), order[i - 1 : j][::-1].copy()
                helps = True
    return order


def plan_trips(places: np.ndarray, weights: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Order in which to visit ``places`` and the trip of each visit.

    Never longer than taking them in the given order.
    """
    given = np.arange(len(places))
    ring = np.argsort(np.argsort(np.abs(places), kind="stable"), kind="stable")
    best = None
    for rings in _RINGS:
        sweep = np.lexsort((np.angle(places), ring * rings // max(len(places), 1)))
        trips = cut_trips(weights[sweep], limit)
        found = (length_of(places[sweep], trips), rings, sweep, trips)
        best = min(best, found, key=lambda plan: plan[:2]) if best else found
    _, _, sweep, trips = best
    for start, end in zip(*(np.searchsorted(trips, np.arange(trips[-1] + 1), side) for side in ("left", "right"))):
        sweep[start:end] = sweep[start:end][shortened(places[sweep[start:end]])]
    plain = cut_trips(weights, limit)
    return (given, plain) if length_of(places, plain) <= length_of(places[sweep], trips) else (sweep, trips)


def delivery_routes(orders: DataFrame, longitude: float, latitude: float, limit: int, sector_orders: int = SECTOR_ORDERS) -> DataFrame:
    """Trips of each day's ``orders`` (order_id, date, day, longitude, latitude, weight) from a depot.

    Returns order_id, day, trip and stop, both numbered from 1 without gaps.
    A trip weighs at most ``limit`` unless it has a single order.
    """
    east, north = F.col("longitude").cast("double") - longitude, F.col("latitude").cast("double") - latitude
    placed = orders.select("order_id", "date", "day", "weight", east.alias("x"), north.alias("y"), F.atan2(north, east).alias("angle")).checkpoint()
    shares = [k / SECTORS for k in range(1, SECTORS)]
    days = placed.groupBy("day").agg(F.ceil(F.count("*") / sector_orders).alias("sectors"), F.percentile_approx("angle", shares).alias("angles"))
    # Days with a single sector need no angles, and few have more.
    place = F.size(F.filter("angles", lambda a: a < F.col("angle")))
    many = days.where("sectors > 1")
    sector = F.coalesce(F.floor(place * F.least("sectors", F.lit(SECTORS)) / SECTORS), F.lit(0))
    dealt = placed.join(many, "day", "left").withColumn("sector", sector).drop("angles", "sectors", "angle")

    def route(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["date", "order_id"], na_position="first")
        visits, trips = plan_trips(rows["x"].to_numpy() + 1j * rows["y"].to_numpy(), rows["weight"].to_numpy(), limit)
        out = rows.iloc[visits][["order_id", "day", "sector"]]
        return out.assign(trip=trips + 1, stop=np.arange(len(out)) - np.searchsorted(trips, trips) + 1)

    routed = dealt.groupBy("day", "sector").applyInPandas(route, "order_id string, day date, sector long, trip long, stop long").checkpoint()
    before = F.sum("trips").over(Window.partitionBy("day").orderBy("sector").rowsBetween(Window.unboundedPreceding, -1))
    offsets = routed.groupBy("day", "sector").agg(F.max("trip").alias("trips")).select("day", "sector", F.coalesce(before, F.lit(0)).alias("before"))
    return routed.join(offsets, ["day", "sector"]).select("order_id", "day", (F.col("trip") + F.col("before")).cast("int").alias("trip"), F.col("stop").cast("int").alias("stop"))
