"""The silver winner rule against a brute-force sort, on odd hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from hypothesis import given, settings
from hypothesis import strategies as st

from parcela import schemas
from parcela.operators.dedupe import WINNER_ORDER, dedupe_orders
from parcela.operators.silver import split_order_date

T = dt.datetime(2024, 7, 1, 12, 0, 0)
COLS = [f.name for f in schemas.LANDED_ORDERS.fields]


def brute_force(rows):
    """Per order_id (None one group) keep the smallest row by the winner order, NULLs last."""
    def key(r):
        out = []
        for c in WINNER_ORDER:
            v = r[COLS.index(c)]
            if isinstance(v, float) and math.isnan(v):
                out.append((False, 1, 0.0))
            else:
                out.append((v is None, 0, v if v is not None else 0))
        return out

    groups = {}
    for r in rows:
        groups.setdefault(r[COLS.index("order_id")], []).append(r)
    return sorted((min(g, key=key) for g in groups.values()), key=repr)


# Made-up landed rows: exact copies, a later redelivery with an earlier date,
# ids differing only in case or padding, several NULL ids, NULL landing fields.
ROWS = [
    (6.2, -75.5, "2023-03-07 14:05:09", 1, 2, 10, "a", T),
    (6.2, -75.5, "2023-03-07 14:05:09", 1, 2, 10, "a", T),
    (6.2, -75.5, "2022-01-01 00:00:00", 1, 2, 11, "a", T + dt.timedelta(days=3)),
    (6.3, -75.6, "2023-05-01 10:00:00", 5, 6, 7, "A", T),
    (6.3, -75.6, "2023-05-01 10:00:00", 5, 6, 8, " a ", T),
    (None, None, None, None, None, None, None, T),
    (1.0, 2.0, "2021-01-01 00:00:00", 3, 4, 5, None, T),
    (1.0, 2.0, None, 3, 4, 5, "b", T),
    (1.0, 2.0, "2021-01-01 00:00:00", None, 4, 5, "b", T),
    (float("nan"), 2.0, "2021-01-01 00:00:00", 3, 4, 5, "c", T),
    (1.0, 2.0, "2021-01-01 00:00:00", 3, 4, 5, "c", T),
]


def _as_float32(rows):
    return [tuple(float(np.float32(v)) if i < 2 and v is not None else v for i, v in enumerate(r)) for r in rows]


def test_winner_rule_on_odd_rows(spark):
    rows32 = _as_float32(ROWS)
    df = spark.createDataFrame(rows32, schemas.LANDED_ORDERS)
    got = sorted((tuple(r) for r in dedupe_orders(df).collect()), key=repr)
    assert [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in got] == [
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in brute_force(rows32)
    ]
    by_id = {r.order_id: r for r in dedupe_orders(df).collect()}
    assert by_id["a"].date == "2023-03-07 14:05:09"  # earliest landing wins over an earlier date
    assert {"a", "A", " a ", None, "b", "c"} == set(by_id)
    assert by_id["c"].latitude == 1.0  # NaN sorts after numbers


def test_partitioning_does_not_change_winners(spark):
    df = spark.createDataFrame(ROWS * 3, schemas.LANDED_ORDERS)
    a = sorted(map(repr, dedupe_orders(df).collect()))
    b = sorted(map(repr, dedupe_orders(df.repartition(7)).collect()))
    assert a == b


dates = st.one_of(st.none(), st.sampled_from(["2023-03-07 14:05:09", "2023-03-07", "abcd", "", " x", "2024-1"]))


@settings(max_examples=60, deadline=None)
@given(dates)
def test_date_parts_are_plain_slices(spark, date):
    row = split_order_date(spark.createDataFrame([(date,)], "date string")).first()
    if date is None:
        assert (row.day, row.month, row.year, row.time) == (None, None, None, None)
        return
    token0, _, rest = date.partition(" ")
    assert row.day == token0[8:10] and row.month == token0[5:7] and row.year == token0[0:4]
    assert row.time == (rest.split(" ")[0] if " " in date else None)
