"""Schemas of the tables the pipeline reads and writes.

Column names follow the order event wire format and the silver layer,
including the historical spelling ``comission``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDED_ORDERS = T.StructType(
    [
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("date", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("quantity_products", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("connection_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("chunk", T.StringType()),
    ]
)

FEED_CLOSES = T.StructType(
    [
        T.StructField("connection_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("closed_at", T.TimestampType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("comission", T.DoubleType()),
    ]
)

DISTRICT_ZONES = T.StructType(
    [
        T.StructField("feature_index", T.LongType()),
        T.StructField("identificacion", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
    ]
)

POSTAL_ZONES = T.StructType(
    [
        T.StructField("feature_index", T.LongType()),
        T.StructField("codigo_postal", T.StringType()),
        T.StructField("geometry", T.StringType()),
        T.StructField("crs", T.StringType()),
    ]
)

DISTRICT_NAMES = T.StructType(
    [
        T.StructField("nombre", T.StringType()),
        T.StructField("identificacion", T.StringType()),
        T.StructField("subtipo", T.IntegerType()),
    ]
)

# Typed order event, as parsed from one feed object (32-bit ids on the wire).
ORDER_EVENT = T.StructType(
    [
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("date", T.StringType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("quantity_products", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
    ]
)

# The same event with ids as wide as the landed orders store them.
WIDE_ORDER_EVENT = T.StructType([LANDED_ORDERS[f.name] for f in ORDER_EVENT.fields])

EVENT_FIELDS = [f.name for f in ORDER_EVENT.fields]

SILVER = T.StructType(
    [
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("quantity_products", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("codigo_postal", T.StringType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Point -> struct(x, y); rings are arrays of points, polygons arrays of rings.
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

EDGE = T.StructType(
    [
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
    ]
)
