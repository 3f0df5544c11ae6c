"""Data-quality audits of the landed layer, dimensions and zone lookups.

Checks that must give a fixed set of rows (one per reason or per check) are
computed as one conditional aggregate and unpivoted with ``stack``, so a
reason with no rows still appears with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.functions.dates import is_event_time, utc_day, valid_event_time
from parcela.functions.geometry import finite_or_null, lat_to_mercator, lon_to_mercator
from parcela.schemas import LANDED_ORDERS

UNASSIGNED_REASONS = ("no_coordinates", "non_finite", "unlabelled_zone", "outside")

QUALITY_CHECKS = (
    "null_order_id",
    "null_coordinates",
    "non_finite_coordinates",
    "bad_date",
    "quantity_out_of_range",
    "null_customer",
    "null_employee",
    "repeated_order_id",
)


def _non_finite(c: str):
    d = F.col(c).cast("double")
    return F.coalesce(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(False))


def _unpivot(row_df: DataFrame, names, name_col: str, value_col: str) -> DataFrame:
    """One-row DataFrame with a column per name -> one row per name."""
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    return row_df.select(F.expr(f"stack({len(names)}, {args}) as ({name_col}, {value_col})"))


def unassigned_orders_summary(silver_with_zone: DataFrame) -> DataFrame:
    """Why silver orders have no district: one row per reason, counts possibly 0.

    Expects ``comuna`` and ``zone_order`` (the first containing feature, or
    NULL) from the district lookup.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(lat.isNull() | lon.isNull(), "no_coordinates")
        .when(_non_finite("latitude") | _non_finite("longitude"), "non_finite")
        .when(F.col("zone_order").isNotNull(), "unlabelled_zone")
        .otherwise("outside")
    )
    unassigned = silver_with_zone.where(F.col("comuna").isNull()).withColumn("reason", reason)
    counts = unassigned.agg(*[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in UNASSIGNED_REASONS])
    return _unpivot(counts, UNASSIGNED_REASONS, "reason", "orders").select("reason", F.col("orders").cast("bigint"))


def duplicate_order_audit(landed: DataFrame) -> DataFrame:
    """Order ids landed more than once: rows, distinct rows, distinct events.

    Three grouping levels instead of distinct aggregates: exact copies merge
    in the first (with partial aggregation), then events, then ids.  Grouping
    treats NULL = NULL and NaN = NaN.
    """
    cols = [f.name for f in LANDED_ORDERS.fields]
    event_cols = [c for c in cols if c != "landed_at"]
    copies = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    events = copies.groupBy(*event_cols).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows_distinct"))
    return (
        events.groupBy("order_id")
        .agg(
            F.sum("n").cast("bigint").alias("landed_rows"),
            F.sum("rows_distinct").cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_events"),
        )
        .where(F.col("landed_rows") > 1)
    )


def landed_quality_summary(landed: DataFrame) -> DataFrame:
    """Rows failing each basic check, one row per check (counts possibly 0)."""
    lat, lon, qty = F.col("latitude"), F.col("longitude"), F.col("quantity_products")
    flags = {
        "null_order_id": F.col("order_id").isNull(),
        "null_coordinates": lat.isNull() | lon.isNull(),
        "non_finite_coordinates": _non_finite("latitude") | _non_finite("longitude"),
        "bad_date": ~is_event_time("date"),
        "quantity_out_of_range": qty.isNull() | (qty < 1) | (qty > 100),
        "null_customer": F.col("customer_id").isNull(),
        "null_employee": F.col("employee_id").isNull(),
    }
    per_id = landed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()],
    )
    repeated = F.when(F.col("order_id").isNotNull() & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)
    totals = per_id.agg(
        *[F.sum(name).alias(name) for name in flags],
        F.sum(repeated).alias("repeated_order_id"),
    )
    return _unpivot(totals, QUALITY_CHECKS, "check", "rows").select(
        "check", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def arrival_lag_by_day(landed: DataFrame) -> DataFrame:
    """Rows landed per UTC day and the range of valid event dates they carry."""
    valid = valid_event_time("date")
    return landed.groupBy(utc_day("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(valid).alias("dated_rows"),
        F.min(valid).alias("oldest_event"),
        F.max(valid).alias("newest_event"),
    )


def dimension_duplicate_audit(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Ids repeated in the dimension snapshots and whether their copies agree."""

    def audit(df: DataFrame, dimension: str, key: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        return (
            copies.groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(dimension).alias("dimension"), F.col(key).cast("bigint").alias("id"), "rows", "distinct_rows")
        )

    return audit(customers, "customers", "customer_id").unionByName(audit(employees, "employees", "employee_id"))


def postal_overlap_orders(silver_with_zones: DataFrame, zones_col: str = "postal_hits") -> DataFrame:
    """Silver orders strictly inside two or more postal features."""
    hits = F.col(zones_col)
    return silver_with_zones.where(F.size(hits) >= 2).select(
        "order_id",
        F.size(hits).cast("bigint").alias("zones"),
        F.array_min(F.transform(hits, lambda z: z["zone_order"])).alias("first_zone"),
    )


def orders_in_zone(silver_with_zones: DataFrame, zones_col: str = "district_hits") -> DataFrame:
    """Silver orders strictly inside any of the features in the hits column."""
    return silver_with_zones.where(F.size(zones_col) > 0).select("order_id", "latitude", "longitude")


def project_order_points(silver: DataFrame) -> DataFrame:
    """Web Mercator metres of each order's point; NULL when not projectable."""
    lon = finite_or_null(F.col("longitude"))
    lat = finite_or_null(F.col("latitude"))
    ok = lon.isNotNull() & lat.isNotNull() & (F.abs(lat) < 90)
    return silver.select(
        "order_id",
        F.when(ok, lon_to_mercator(lon)).alias("x"),
        F.when(ok, lat_to_mercator(lat)).alias("y"),
    )


def order_corrections(landed: DataFrame) -> DataFrame:
    """Order ids redelivered with different event values, winner against latest.

    For every non-NULL order_id (exact text) whose landed rows carry more
    than one distinct event (all columns but landed_at), compares the row
    silver keeps (the first delivered) with the latest delivery: when the
    latest row corrected the date or quantity, silver still shows the first
    one.  The latest row is the greatest by landed_at, then date, then the
    remaining columns, NULLs lowest.
    """
    from parcela.operators.dedupe import WINNER_ORDER

    cols = [f.name for f in LANDED_ORDERS.fields]
    event_cols = [c for c in cols if c != "landed_at"]
    rows = landed.where(F.col("order_id").isNotNull())
    first_key = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in WINNER_ORDER])
    latest_key = F.struct(*[F.col(c) for c in WINNER_ORDER])
    per_event = rows.groupBy(*event_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(first_key).alias("first"),
        F.max(latest_key).alias("latest"),
    )
    per_id = per_event.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
    )
    return per_id.where(F.col("distinct_events") > 1).select(
        "order_id",
        "landed_rows",
        "distinct_events",
        F.col("first")["landed_at"]["v"].alias("winner_landed_at"),
        F.col("latest")["landed_at"].alias("latest_landed_at"),
        F.col("first")["date"]["v"].alias("winner_date"),
        F.col("latest")["date"].alias("latest_date"),
        F.col("first")["quantity_products"]["v"].alias("winner_quantity"),
        F.col("latest")["quantity_products"].alias("latest_quantity"),
    )
