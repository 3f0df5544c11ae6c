"""Readers for the input tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Reads use
a declared schema so no footer inference or partition discovery changes a
type, and Catalyst can push filters and prune columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcela import schemas

TABLE_SCHEMAS = {
    "landed_orders": schemas.LANDED_ORDERS,
    "order_feed": schemas.ORDER_FEED,
    "feed_closes": schemas.FEED_CLOSES,
    "customers": schemas.CUSTOMERS,
    "employees": schemas.EMPLOYEES,
    "district_zones": schemas.DISTRICT_ZONES,
    "postal_zones": schemas.POSTAL_ZONES,
    "district_names": schemas.DISTRICT_NAMES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet dataset at any Hadoop-compatible URI."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` datasets."""
    return scan_parquet(spark, table_path(root, name), TABLE_SCHEMAS.get(name))


def landed_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_orders")


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customers")


def employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def district_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "district_zones")


def postal_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "postal_zones")


def district_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "district_names")
