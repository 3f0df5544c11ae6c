"""Each job equals its DuckDB reference SQL on the small and the odd tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from parcela.plans import jobs, reference_sql
from parcela.streaming import stream_jobs

CASES = {
    "dedupe_orders": (jobs.dedupe_orders, reference_sql.DEDUPE_ORDERS_SQL),
    "split_order_date": (jobs.split_order_date, reference_sql.SPLIT_ORDER_DATE_SQL),
    "assign_district": (jobs.assign_district, reference_sql.ASSIGN_DISTRICT_SQL),
    "assign_postal_code": (jobs.assign_postal_code, reference_sql.ASSIGN_POSTAL_CODE_SQL),
    "build_silver": (jobs.build_silver, reference_sql.BUILD_SILVER_SQL),
    "delivery_listing": (jobs.delivery_listing, reference_sql.DELIVERY_LISTING_SQL),
    "order_commissions": (jobs.order_commissions, reference_sql.ORDER_COMMISSIONS_SQL),
    "units_by_customer": (jobs.units_by_customer, reference_sql.UNITS_BY_CUSTOMER_SQL),
    "units_by_employee_year": (jobs.units_by_employee_year, reference_sql.UNITS_BY_EMPLOYEE_YEAR_SQL),
    "units_by_district": (jobs.units_by_district, reference_sql.UNITS_BY_DISTRICT_SQL),
    "customers_by_district": (jobs.customers_by_district, reference_sql.CUSTOMERS_BY_DISTRICT_SQL),
    "refresh_gold_reports": (jobs.refresh_gold_reports, reference_sql.REFRESH_GOLD_REPORTS_SQL),
    "top_customers_by_units": (jobs.top_customers_by_units, reference_sql.TOP_CUSTOMERS_BY_UNITS_SQL),
    "units_by_district_named": (jobs.units_by_district_named, reference_sql.UNITS_BY_DISTRICT_NAMED_SQL),
    "commission_by_employee": (jobs.commission_by_employee, reference_sql.COMMISSION_BY_EMPLOYEE_SQL),
    "orders_by_customer": (jobs.orders_by_customer, reference_sql.ORDERS_BY_CUSTOMER_SQL),
    "top_employees_by_units": (jobs.top_employees_by_units, reference_sql.TOP_EMPLOYEES_BY_UNITS_SQL),
    "units_by_postal_code": (jobs.units_by_postal_code, reference_sql.UNITS_BY_POSTAL_CODE_SQL),
    "units_by_district_month": (jobs.units_by_district_month, reference_sql.UNITS_BY_DISTRICT_MONTH_SQL),
    "district_postal_crosstab": (jobs.district_postal_crosstab, reference_sql.DISTRICT_POSTAL_CROSSTAB_SQL),
    "unassigned_orders_summary": (jobs.unassigned_orders_summary, reference_sql.UNASSIGNED_ORDERS_SUMMARY_SQL),
    "orphan_orders": (jobs.orphan_orders, reference_sql.ORPHAN_ORDERS_SQL),
    "duplicate_order_audit": (jobs.duplicate_order_audit, reference_sql.DUPLICATE_ORDER_AUDIT_SQL),
    "customer_district_spread": (jobs.customer_district_spread, reference_sql.CUSTOMER_DISTRICT_SPREAD_SQL),
    "units_by_hour": (jobs.units_by_hour, reference_sql.UNITS_BY_HOUR_SQL),
    "customer_order_span": (jobs.customer_order_span, reference_sql.CUSTOMER_ORDER_SPAN_SQL),
    "employee_district_coverage": (jobs.employee_district_coverage, reference_sql.EMPLOYEE_DISTRICT_COVERAGE_SQL),
    "landed_quality_summary": (jobs.landed_quality_summary, reference_sql.LANDED_QUALITY_SUMMARY_SQL),
    "postal_overlap_orders": (jobs.postal_overlap_orders, reference_sql.POSTAL_OVERLAP_ORDERS_SQL),
    "arrival_lag_by_day": (jobs.arrival_lag_by_day, reference_sql.ARRIVAL_LAG_BY_DAY_SQL),
    "dimension_duplicate_audit": (jobs.dimension_duplicate_audit, reference_sql.DIMENSION_DUPLICATE_AUDIT_SQL),
    "inactive_customers": (jobs.inactive_customers, reference_sql.INACTIVE_CUSTOMERS_SQL),
    "orders_in_district": (jobs.orders_in_district, reference_sql.ORDERS_IN_DISTRICT_SQL),
    "feed_rate_by_minute": (stream_jobs.feed_rate_by_minute, reference_sql.FEED_RATE_BY_MINUTE_SQL),
    "district_unit_share": (jobs.district_unit_share, reference_sql.DISTRICT_UNIT_SHARE_SQL),
    "commission_by_district_year": (jobs.commission_by_district_year, reference_sql.COMMISSION_BY_DISTRICT_YEAR_SQL),
    "units_by_customer_year": (jobs.units_by_customer_year, reference_sql.UNITS_BY_CUSTOMER_YEAR_SQL),
    "new_customers_by_month": (jobs.new_customers_by_month, reference_sql.NEW_CUSTOMERS_BY_MONTH_SQL),
    "employee_year_over_year": (jobs.employee_year_over_year, reference_sql.EMPLOYEE_YEAR_OVER_YEAR_SQL),
    "customer_order_history": (jobs.customer_order_history, reference_sql.CUSTOMER_ORDER_HISTORY_SQL),
    "bronze_listing": (jobs.bronze_listing, reference_sql.BRONZE_LISTING_SQL),
    "district_month_share": (jobs.district_month_share, reference_sql.DISTRICT_MONTH_SHARE_SQL),
    "customer_retention": (jobs.customer_retention, reference_sql.CUSTOMER_RETENTION_SQL),
    "order_heat_tiles": (jobs.order_heat_tiles, reference_sql.ORDER_HEAT_TILES_SQL),
    "refresh_silver_by_year": (jobs.refresh_silver_by_year, reference_sql.REFRESH_SILVER_BY_YEAR_SQL),
    "restated_units_by_month": (jobs.restated_units_by_month, reference_sql.RESTATED_UNITS_BY_MONTH_SQL),
    "reentered_orders": (jobs.reentered_orders, reference_sql.REENTERED_ORDERS_SQL),
    "customers_any_period": (jobs.customers_any_period, reference_sql.CUSTOMERS_ANY_PERIOD_SQL),
    "nearest_district": (jobs.nearest_district, reference_sql.NEAREST_DISTRICT_SQL),
    "compact_bronze_layer": (jobs.compact_bronze_layer, reference_sql.COMPACT_BRONZE_LAYER_SQL),
    "order_corrections": (jobs.order_corrections, reference_sql.ORDER_CORRECTIONS_SQL),
    "read_district_layer": (jobs.read_district_layer, reference_sql.READ_DISTRICT_LAYER_SQL),
    "zone_layer_validation": (jobs.zone_layer_validation, reference_sql.ZONE_LAYER_VALIDATION_SQL),
    "load_customer_dimension": (jobs.load_customer_dimension, reference_sql.LOAD_CUSTOMER_DIMENSION_SQL),
    "load_employee_dimension": (jobs.load_employee_dimension, reference_sql.LOAD_EMPLOYEE_DIMENSION_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = _rows(job(spark, folder).collect())
    expected = _rows(duck.execute(sql).fetchall())
    assert got == expected


def test_grand_totals_agree(spark, sf001):
    def total(df, col):
        return df.agg({col: "sum"}).first()[0]

    a = total(jobs.units_by_customer(spark, sf001), "total_quantity_products")
    b = total(jobs.units_by_employee_year(spark, sf001), "total_quantity_products_sells")
    c = total(jobs.units_by_district(spark, sf001), "total_quantity_products_sells")
    assert a == b == c
