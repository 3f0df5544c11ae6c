"""The silver order layer: deduplicated orders with date parts and zones.

``silver_orders`` builds only what a caller asks for, so a report that needs
no district never plans the district lookup.  The order of steps is dedup
first, then per-row enrichment: the lookups are per row, so running them
after the dedup shuffle gives the same rows for a fraction of the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela import schemas
from parcela.functions.dates import date_parts
from parcela.operators.dedupe import dedupe_orders
from parcela.operators.spatial import CellIndex, assign_zone


def split_order_date(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``day``, ``month``, ``year`` and ``time`` text sliced from the date."""
    return df.withColumns(date_parts(date_col))


def assign_district(points: DataFrame, district_index: CellIndex, out_col: str = "comuna", order_col: str | None = None) -> DataFrame:
    """Label points with the first district strictly containing them."""
    return assign_zone(points, district_index, out_col, order_col=order_col)


def assign_postal_code(points: DataFrame, postal_index: CellIndex, out_col: str = "codigo_postal") -> DataFrame:
    """Label points with the first postal zone strictly containing them."""
    return assign_zone(points, postal_index, out_col)


def silver_orders(
    landed: DataFrame,
    district_index: CellIndex | None = None,
    postal_index: CellIndex | None = None,
    keep_date: bool = False,
    district_order_col: str | None = None,
) -> DataFrame:
    """Deduplicated orders with date parts and, when indexes are given, zones.

    Columns: the landed columns (``date`` only with ``keep_date``, no
    ``landed_at``), day, month, year, time, and comuna / codigo_postal for
    the layers supplied.
    """
    df = split_order_date(dedupe_orders(landed))
    if district_index is not None:
        df = assign_district(df, district_index, order_col=district_order_col)
    if postal_index is not None:
        df = assign_postal_code(df, postal_index)
    drop = ["landed_at"] + ([] if keep_date else ["date"])
    return df.drop(*drop)


def conform_silver(df: DataFrame) -> DataFrame:
    """Impose the 12-column silver schema, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SILVER.fields])


def build_silver(landed: DataFrame, district_index: CellIndex, postal_index: CellIndex) -> DataFrame:
    """Silver orders: one row per order_id with date parts, district and postal code."""
    return conform_silver(silver_orders(landed, district_index, postal_index))
