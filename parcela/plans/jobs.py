"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``.  A
job reads only the tables it needs, builds silver orders on the fly with
only the enrichment it needs (a report without districts never plans the
district lookup) and returns the report's DataFrame.  Jobs with a side
effect in the lake (publishing, loading, refreshing) write below the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcela import schemas
from parcela.functions.dates import utc_day, valid_event_time
from parcela.functions.geometry import finite_or_null
from parcela.operators import silver as silver_ops
from parcela.operators.dedupe import dedupe_orders as dedupe_landed
from parcela.operators.forecast import forecast_months
from parcela.operators.nearest import nearest_zone
from parcela.operators.overlay import shared_areas
from parcela.operators.routes import delivery_routes as plan_routes
from parcela.operators.spatial import CellIndex, build_cell_index, containing_zones
from parcela.plans import audits, compaction, demand, order_history, reports
from parcela.plans.silver_by_year import SilverByYear
from parcela.session import checkpoint_root, scratch_path
from parcela.sources import lake, tables, zones


# Cell indexes already built in this session, by layer path, each with the
# version of the layer that it was built from.  Every later job of the session
# uses the kept (persisted) index until the layer's files change.
_INDEX_CACHE: dict[tuple[str, str], tuple[tuple, CellIndex]] = {}


def _cached_index(spark: SparkSession, path: str, load) -> CellIndex:
    key = (spark.sparkContext.applicationId, path)
    version = lake.path_version(spark, path)
    known = _INDEX_CACHE.get(key)
    if known is None or known[0] != version:
        if known is not None:
            known[1].cells.unpersist()
        known = _INDEX_CACHE[key] = (version, build_cell_index(load(), persist=True))
    return known[1]


class OrderTables:
    """Lazy access to one folder of input tables and the zone indexes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._district_index: CellIndex | None = None
        self._postal_index: CellIndex | None = None

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    def district_zones(self) -> DataFrame:
        path = tables.table_path(self.root, "district_zones")
        column = zones.district_geometry_column(self.spark, path)
        raw = tables.scan_parquet(self.spark, path) if column != "geometry" else self.table("district_zones")
        return zones.read_district_layer(raw, geometry_col=column)

    def postal_zones(self) -> DataFrame:
        return zones.read_postal_layer(self.table("postal_zones"))

    def district_index(self) -> CellIndex:
        if self._district_index is None:
            self._district_index = _cached_index(self.spark, tables.table_path(self.root, "district_zones"), self.district_zones)
        return self._district_index

    def postal_index(self) -> CellIndex:
        if self._postal_index is None:
            self._postal_index = _cached_index(self.spark, tables.table_path(self.root, "postal_zones"), self.postal_zones)
        return self._postal_index

    def silver(self, district=False, postal=False, keep_date=False, district_order_col=None) -> DataFrame:
        return silver_ops.silver_orders(
            self.table("landed_orders"),
            self.district_index() if district else None,
            self.postal_index() if postal else None,
            keep_date=keep_date,
            district_order_col=district_order_col,
        )

    def full_silver(self) -> DataFrame:
        return silver_ops.conform_silver(self.silver(district=True, postal=True))


# ------------------------------------------------------------ silver steps


def dedupe_orders(spark: SparkSession, root: str) -> DataFrame:
    """One landed row per order_id: the first delivered."""
    return dedupe_landed(tables.landed_orders(spark, root))


def split_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Day, month, year and time text of every landed row."""
    landed = tables.landed_orders(spark, root)
    return silver_ops.split_order_date(landed).select("order_id", "date", "day", "month", "year", "time")


def assign_district(spark: SparkSession, root: str) -> DataFrame:
    """District of every landed row (repeats kept)."""
    t = OrderTables(spark, root)
    pts = t.table("landed_orders").select("order_id", "latitude", "longitude")
    return silver_ops.assign_district(pts, t.district_index())


def assign_postal_code(spark: SparkSession, root: str) -> DataFrame:
    """Postal code of every landed row (repeats kept)."""
    t = OrderTables(spark, root)
    pts = t.table("landed_orders").select("order_id", "latitude", "longitude")
    return silver_ops.assign_postal_code(pts, t.postal_index())


def build_silver(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Build silver, store it as a Parquet dataset and return the stored rows."""
    t = OrderTables(spark, root)
    target = lake.write_version(t.full_silver(), lake.layer_path(lake_root or scratch_path(spark, "lake"), "silver"))
    return lake.read_layer(spark, target, schemas.SILVER)


# ------------------------------------------------------------- gold reports


def order_commissions(spark: SparkSession, root: str) -> DataFrame:
    t = OrderTables(spark, root)
    return reports.order_commissions(t.silver(), t.table("employees"))


def units_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_customer(OrderTables(spark, root).silver())


def units_by_employee_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_employee_year(OrderTables(spark, root).silver())


def units_by_district(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_district(OrderTables(spark, root).silver(district=True))


def customers_by_district(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_by_district(OrderTables(spark, root).silver(district=True))


def refresh_gold_reports(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Build the orders once, store them, compute the five gold reports from the
    stored copy, replace each report's folder and return a row-count manifest.

    No report uses the postal code, so it is not looked up."""
    t = OrderTables(spark, root)
    lake_root = lake_root or scratch_path(spark, "lake")
    orders = t.silver(district=True)
    stored = lake.read_layer(spark, lake.write_version(orders, lake.layer_path(lake_root, "gold_input")), orders.schema)
    paths = lake.write_gold_reports(spark, reports.gold_reports(stored, t.table("employees")), lake_root)
    manifest = [(name, lake.read_layer(spark, path).count()) for name, path in paths.items()]
    return spark.createDataFrame(manifest, "report string, row_count bigint")


# ---------------------------------------------------- listings and publishing


def bronze_listing(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landed files as the ``bronze_data_table`` catalog table and list it."""
    return lake.publish_table(spark, "bronze_data_table", tables.table_path(root, "landed_orders"), schemas.LANDED_ORDERS)


def compact_bronze_layer(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Rewrite the landed orders into few files for each landing day; rows and files per day."""
    base = lake.layer_path(lake_root or scratch_path(spark, "lake"), "bronze_by_day")
    return compaction.compact_by_day(tables.landed_orders(spark, root), base)


def load_customer_dimension(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    lake_root = lake_root or scratch_path(spark, "lake")
    return lake.load_dimension(spark, tables.customers(spark, root), lake_root, "customers", "customers_table")


def load_employee_dimension(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    lake_root = lake_root or scratch_path(spark, "lake")
    return lake.load_dimension(spark, tables.employees(spark, root), lake_root, "employees", "employees_table")


def delivery_listing(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish silver and both dimensions as catalog tables, then list deliveries."""
    t = OrderTables(spark, root)
    lake_root = lake_root or scratch_path(spark, "lake")
    silver_path = lake.write_version(t.full_silver(), lake.layer_path(lake_root, "silver"))
    silver_t = lake.publish_table(spark, "silver_data_table", silver_path, schemas.SILVER)
    customers_t = lake.load_dimension(spark, t.table("customers"), lake_root, "customers", "customers_table")
    lake.load_dimension(spark, t.table("employees"), lake_root, "employees", "employees_table")
    return reports.delivery_listing(silver_t, customers_t)


def top_customers_by_units(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_units(OrderTables(spark, root).silver())


def units_by_district_named(spark: SparkSession, root: str) -> DataFrame:
    t = OrderTables(spark, root)
    return reports.units_by_district_named(t.silver(district=True), t.table("district_names"))


def commission_by_employee(spark: SparkSession, root: str) -> DataFrame:
    t = OrderTables(spark, root)
    return reports.commission_by_employee(t.silver(), t.table("employees"))


def orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.orders_by_customer(OrderTables(spark, root).silver())


def top_employees_by_units(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_employees_by_units(OrderTables(spark, root).silver())


def units_by_postal_code(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_postal_code(OrderTables(spark, root).silver(postal=True))


def units_by_district_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_district_month(OrderTables(spark, root).silver(district=True))


def district_postal_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_postal_crosstab(OrderTables(spark, root).silver(district=True, postal=True))


def customer_district_spread(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_district_spread(OrderTables(spark, root).silver(district=True))


def employee_district_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_district_coverage(OrderTables(spark, root).silver(district=True))


def units_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_hour(OrderTables(spark, root).silver())


def customer_order_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_span(OrderTables(spark, root).silver(keep_date=True))


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    t = OrderTables(spark, root)
    return reports.inactive_customers(t.silver(), t.table("customers"))


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    t = OrderTables(spark, root)
    return reports.orphan_orders(t.silver(), t.table("customers"), t.table("employees"))


def district_unit_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_unit_share(OrderTables(spark, root).silver(district=True))


def commission_by_district_year(spark: SparkSession, root: str) -> DataFrame:
    t = OrderTables(spark, root)
    return reports.commission_by_district_year(t.silver(district=True), t.table("employees"))


def units_by_customer_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_by_customer_year(OrderTables(spark, root).silver())


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_customers_by_month(OrderTables(spark, root).silver(keep_date=True))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_retention(OrderTables(spark, root).silver(keep_date=True))


def district_month_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_month_share(OrderTables(spark, root).silver(district=True))


def order_heat_tiles(spark: SparkSession, root: str, zooms: tuple[int, int] = (10, 16)) -> DataFrame:
    return demand.order_heat_tiles(OrderTables(spark, root).silver(), *zooms)


def place_delivery_hubs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Positions of ``k`` hubs near the orders inside the city, with the orders of each."""
    t = OrderTables(spark, root)
    inside = t.silver(district=True, district_order_col="zone_order").where(F.col("zone_order").isNotNull())
    return demand.place_delivery_hubs(inside, k)


def employee_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_year_over_year(OrderTables(spark, root).silver())


def approx_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_customers_by_month(OrderTables(spark, root).silver(keep_date=True))


def customer_order_history(spark: SparkSession, root: str, customer_id: int = 1000) -> DataFrame:
    """All orders of one customer.

    Only ids that have some landed row for this customer can end with a
    winner for it, so the scan is filtered (pushed into Parquet) to find
    them and only those ids are deduplicated and located.
    """
    t = OrderTables(spark, root)
    landed = t.table("landed_orders")
    ids = landed.where(F.col("customer_id") == F.lit(customer_id)).select("order_id").distinct()
    candidates = landed.join(ids, landed["order_id"].eqNullSafe(ids["order_id"]), "left_semi")
    silver = silver_ops.silver_orders(candidates, t.district_index(), None, keep_date=True)
    return reports.customer_order_history(silver, customer_id)


# ------------------------------------------------------------------ audits


def unassigned_orders_summary(spark: SparkSession, root: str) -> DataFrame:
    silver = OrderTables(spark, root).silver(district=True, district_order_col="zone_order")
    return audits.unassigned_orders_summary(silver)


def duplicate_order_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_order_audit(tables.landed_orders(spark, root))


def order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered orders whose later copies changed the event, first kept vs latest."""
    return audits.order_corrections(tables.landed_orders(spark, root))


def landed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.landed_quality_summary(tables.landed_orders(spark, root))


def arrival_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    return audits.arrival_lag_by_day(tables.landed_orders(spark, root))


def dimension_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.dimension_duplicate_audit(tables.customers(spark, root), tables.employees(spark, root))


def postal_overlap_orders(spark: SparkSession, root: str) -> DataFrame:
    t = OrderTables(spark, root)
    hits = containing_zones(t.silver(), t.postal_index(), "postal_hits")
    return audits.postal_overlap_orders(hits)


def orders_in_district(spark: SparkSession, root: str, identificacion: str = "SECTOR 8") -> DataFrame:
    """Silver orders strictly inside any feature labelled ``identificacion``."""
    t = OrderTables(spark, root)
    named = t.district_zones().where(F.col("label") == F.lit(identificacion))
    hits = containing_zones(t.silver(), build_cell_index(named), "district_hits")
    return audits.orders_in_zone(hits)


def zone_layer_validation(spark: SparkSession, root: str) -> DataFrame:
    """Defect checks of both layers, on the stored (unconverted) positions."""
    t = OrderTables(spark, root)
    postal_raw = t.table("postal_zones").select(
        F.col("feature_index").alias("zone_order"),
        F.col("codigo_postal").alias("label"),
        zones.parse_geojson_geometry(F.col("geometry")).alias("parts"),
    )
    return zones.zone_layer_checks(t.district_zones(), "district").unionByName(zones.zone_layer_checks(postal_raw, "postal"))


def read_district_layer(spark: SparkSession, root: str) -> DataFrame:
    return zones.layer_summary(OrderTables(spark, root).district_zones())


def read_postal_layer(spark: SparkSession, root: str) -> DataFrame:
    return zones.layer_summary(OrderTables(spark, root).postal_zones())


def project_order_points(spark: SparkSession, root: str) -> DataFrame:
    return audits.project_order_points(OrderTables(spark, root).silver())


# ------------------------------------------------------------------- maps


def convert_zone_layers(spark: SparkSession, root: str, target: str = "EPSG:32618", lake_root: str | None = None) -> DataFrame:
    """Both zone layers in another coordinate system: one row per vertex.

    The converted layers are stored too, as zone tables with their system.
    """
    t, lake_root = OrderTables(spark, root), lake_root or scratch_path(spark, "lake")
    layers = {
        "district": zones.converted_layer(t.district_zones(), "EPSG:4326", target),
        "postal": zones.read_postal_layer(t.table("postal_zones"), target=target),
    }
    found = []
    for name, layer in layers.items():
        path = lake.write_version(layer.withColumn("crs", F.lit(target)), lake.layer_path(lake_root, f"zones/{name}"))
        found.append(zones.layer_vertices(lake.read_layer(spark, path)).select(F.lit(name).alias("layer"), "*"))
    return found[0].unionByName(found[1])


def nearest_district(spark: SparkSession, root: str) -> DataFrame:
    """The nearest district of each order that lies in none, and how far away it is."""
    t = OrderTables(spark, root)
    outside = t.silver(district=True).where(F.col("comuna").isNull() & finite_or_null(F.col("longitude")).isNotNull() & finite_or_null(F.col("latitude")).isNotNull())
    return nearest_zone(outside.select("order_id", "latitude", "longitude"), t.district_zones(), "nearest_comuna")


def district_postal_area(spark: SparkSession, root: str, least: float = 1e-10) -> DataFrame:
    """How much of each district's area each postal code covers; areas up to ``least`` are left out."""
    t = OrderTables(spark, root)
    areas = shared_areas(t.district_zones(), t.postal_zones()).select(F.col("first").alias("comuna"), F.col("second").alias("codigo_postal"), "area")
    share = F.col("area") / F.sum("area").over(Window.partitionBy("comuna"))
    return areas.withColumn("share", share).where(F.col("area") > least)


def delivery_routes(spark: SparkSession, root: str, longitude: float = -75.61, latitude: float = 6.25, limit: int = 500) -> DataFrame:
    """Round trips from a depot that deliver each day's orders inside the districts, none above the load limit."""
    checkpoint_root(spark)
    silver = OrderTables(spark, root).silver(district=True, keep_date=True, district_order_col="zone_order").where("zone_order IS NOT NULL")
    day, weight = F.to_date(F.substring(valid_event_time("date"), 1, 10)), F.greatest(F.coalesce("quantity_products", F.lit(0)), F.lit(0))
    orders = silver.select("order_id", "date", day.alias("day"), "longitude", "latitude", weight.cast("long").alias("weight")).where("day IS NOT NULL")
    return plan_routes(orders, longitude, latitude, limit)


# ---------------------------------------------------- history and periods


def refresh_silver_by_year(spark: SparkSession, root: str, lake_root: str | None = None, refresh_from: str = "2024-12-01") -> DataFrame:
    """Merge the orders landed since a UTC day into silver stored by year; one row per year.

    If there is no such layer yet, it is first built from the orders before
    that day.  Running again without new orders replaces no year.
    """
    t = OrderTables(spark, root)
    scratch = scratch_path(spark, "lake")
    layer = SilverByYear(spark, lake.layer_path(lake_root or scratch, "silver_by_year"), t.district_index(), t.postal_index())
    landed, recent = t.table("landed_orders"), utc_day("landed_at") >= F.to_date(F.lit(refresh_from))
    if layer.years().isEmpty():
        layer.refresh(landed.where(~recent))
    return layer.refresh(landed.where(recent))


def restated_units_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units of each month as known at the end of each landing month."""
    landed = tables.landed_orders(spark, root)
    return order_history.restated_units(dedupe_landed(landed), landed)


def reentered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that repeat an earlier one of the same customer, minutes and metres apart."""
    return order_history.reentered_orders(dedupe_landed(tables.landed_orders(spark, root)))


def customers_any_period(
    spark: SparkSession,
    root: str,
    first: tuple[str, str] = ("2023-01-01", "2023-12-31"),
    second: tuple[str, str] = ("2024-01-01", "2024-06-21"),
    lake_root: str | None = None,
) -> DataFrame:
    """Distinct customers per district in two periods, and those lost between them.

    Stores a summary for each district and day and answers from these alone;
    with the same ``lake_root`` later periods need no orders.
    """
    base = lake.layer_path(lake_root or scratch_path(spark, "lake"), "daily_customers")

    def build() -> DataFrame:
        return order_history.daily_customers(OrderTables(spark, root).silver(district=True, keep_date=True))

    return order_history.customers_of_periods(lake.refresh_layer(spark, base, tables.table_path(root, "landed_orders"), build), first, second)


def units_forecast_by_district(spark: SparkSession, root: str, last_month: str = "2024-05") -> DataFrame:
    """Monthly units per district: the last half year against its forecast, and the next half year."""
    silver = OrderTables(spark, root).silver(district=True, keep_date=True)
    month = F.substring(valid_event_time("date"), 1, 7)
    monthly = silver.groupBy(F.col("comuna").alias("Comuna"), month.alias("month")).agg(F.coalesce(F.sum(F.col("quantity_products").cast("long")), F.lit(0)).alias("units"))
    return forecast_months(monthly, "Comuna", "2021-01", last_month)


# --------------------------------------------------------- stand-in orders


def sample_points_in_zones(spark: SparkSession, root: str, n: int = 10000, seed: int = 0) -> DataFrame:
    """Random points, each uniform inside a uniformly chosen district."""
    from parcela.plans import synth

    return synth.sample_points_in_zones(spark, OrderTables(spark, root).district_zones(), n, seed)


def sample_dimension_keys(spark: SparkSession, root: str, n: int = 10000, seed: int = 0) -> DataFrame:
    """Customer and employee keys drawn uniformly with replacement."""
    from parcela.plans import synth

    return synth.sample_dimension_keys(spark, tables.customers(spark, root), tables.employees(spark, root), n, seed)


def synthesize_orders(spark: SparkSession, root: str, n: int = 10000, seed: int = 0) -> DataFrame:
    """Stand-in orders shaped like landed orders."""
    from parcela.plans import synth

    t = OrderTables(spark, root)
    return synth.synthesize_orders(spark, t.district_zones(), t.table("customers"), t.table("employees"), n, seed)
