"""Keep one landed row per order id.

The winner of an ``order_id`` group is the first delivered row: earliest
``landed_at``, then smallest ``date`` text, then smallest latitude,
longitude, customer_id, employee_id and quantity_products, NULLs last in
every field.  Ids compare as exact text and all NULL ids form one group.

The winner is found with ``min`` over a struct that encodes that order, so
the plan is a plain aggregate: partial aggregation collapses each group
inside every map task before the shuffle.  A hot id (or the NULL group)
therefore costs one buffer per task instead of one giant sorted partition,
which is what a ``row_number`` window would need.  ``min`` is also
associative and idempotent, so merging winners of separate batches gives the
same result as deduplicating everything at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns deciding the winner, in priority order (all ascending, NULLs last).
WINNER_ORDER = ["landed_at", "date", "latitude", "longitude", "customer_id", "employee_id", "quantity_products"]


def _winner_struct(df: DataFrame, key: str, columns: list[str]) -> tuple[Column, list[str]]:
    rest = [c for c in df.columns if c != key and c not in columns]
    fields = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    for j, c in enumerate(rest):
        fields.append(F.col(c).isNull().alias(f"rn{j}"))
        fields.append(F.col(c).alias(f"rv{j}"))
    return F.struct(*fields), rest


def dedupe_by_winner(df: DataFrame, key: str = "order_id", columns: list[str] = WINNER_ORDER) -> DataFrame:
    """One row per ``key`` value (NULL is one group), the winner by ``columns``.

    Columns outside ``columns`` break remaining ties, so the survivor is
    fully determined.  Output keeps the input's column order.
    """
    w, rest = _winner_struct(df, key, columns)
    agg = df.groupBy(key).agg(F.min(w).alias("_w"))
    out = {key: F.col(key)}
    for i, c in enumerate(columns):
        out[c] = F.col(f"_w.v{i}")
    for j, c in enumerate(rest):
        out[c] = F.col(f"_w.rv{j}")
    return agg.select(*[out[c].alias(c) for c in df.columns])


def dedupe_orders(landed: DataFrame) -> DataFrame:
    """Silver's dedup step: the first delivered landed row per order_id."""
    return dedupe_by_winner(landed, "order_id", WINNER_ORDER)
