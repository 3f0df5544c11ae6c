"""Feed and export jobs: ``(spark, root)`` -> DataFrame.

The feed jobs read ``order_feed`` and turn it into objects, typed events
and rejects; ``ingest_order_feed`` also lands events and rejects in the lake.
``export_orders_json`` writes silver orders back out in the wire format.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela import schemas
from parcela.plans.jobs import OrderTables
from parcela.session import checkpoint_root, scratch_path
from parcela.sources import feed, lake, tables

# Landed layer written by ingest: the landed columns plus the event's feed key.
INGESTED_COLUMNS = ["connection_id", "position", *schemas.EVENT_FIELDS, "landed_at"]


class TypedFeed:
    """One folder's feed, cut into segments and typed; each step runs once."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_root(spark)
        self.spark = spark
        self.path = tables.table_path(root, "order_feed")
        self.table = tables.order_feed(spark, root)

    @cached_property
    def segments(self) -> DataFrame:
        return feed.split_feed_segments(self.table)

    @cached_property
    def parsed(self) -> DataFrame:
        return feed.parse_order_events(feed.objects_of(self.segments)).checkpoint()

    def events(self) -> DataFrame:
        return feed.landed_events(self.parsed).select(*INGESTED_COLUMNS)

    def rejects(self) -> DataFrame:
        return feed.quarantine_fragments(self.segments, self.parsed)

    def recovered(self) -> DataFrame:
        """Events among the rejected objects when ids may be wide and numbers come as text."""
        rejected = self.parsed.where(~F.col("valid")).select("connection_id", "position", "object", "received_at")
        return feed.landed_events(feed.parse_order_events(rejected, wide=True))

    def layer(self, lake_root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The lake layer ``name``, written anew only if the feed changed.

        A chunk that arrives late may join texts that were cut before and
        move every later object of its connection, so a grown feed replaces
        the layer instead of adding to it.
        """
        return lake.refresh_layer(self.spark, lake.layer_path(lake_root, name), self.path, build)


def split_feed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Complete top-level JSON objects of every connection, in order."""
    return feed.objects_of(feed.split_feed_segments(tables.order_feed(spark, root)))


def parse_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Every feed object typed against the event schema, with a validity flag."""
    parsed = feed.parse_order_events(split_feed_objects(spark, root))
    return parsed.select("connection_id", "position", "valid", *schemas.EVENT_FIELDS)


def ingest_order_feed(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Cut and type the feed, land valid events and quarantine the rest.

    Returns the landed events.  Running again on the same feed writes nothing.
    """
    typed, lake_root = TypedFeed(spark, root), lake_root or scratch_path(spark, "lake")
    typed.layer(lake_root, "quarantine", typed.rejects)
    return typed.layer(lake_root, "landed", typed.events)


def quarantine_bad_events(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Every fragment of feed text that yields no event, with the reason.

    Rejects are also written to ``quarantine/`` next to the landed layer.
    """
    typed = TypedFeed(spark, root)
    return typed.layer(lake_root or scratch_path(spark, "lake"), "quarantine", typed.rejects)


def recover_rejected_events(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Orders rejected only because numbers came as text or ids exceed 32 bits.

    They are kept in a layer of their own, ``recovered/``.
    """
    typed = TypedFeed(spark, root)
    return typed.layer(lake_root or scratch_path(spark, "lake"), "recovered", typed.recovered)


def feed_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys and value types of the feed's objects on each day, and which are new."""
    return feed.schema_by_day(split_feed_objects(spark, root))


def as_landed(events: DataFrame) -> DataFrame:
    """Ingested events in the shape of the landed orders."""
    return events.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LANDED_ORDERS.fields])


def publish_bronze_layer(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish the landed orders and all ingested feed events as ``bronze_layer``.

    The catalog gets one table for each of the two and a view that unites
    them, so publishing copies no landed order.
    """
    lake_root = lake_root or scratch_path(spark, "lake")
    ingest_order_feed(spark, root, lake_root)
    ingested = lake.latest_version(spark, lake.layer_path(lake_root, "landed"))
    lake.publish_table(spark, "bronze_data_table", tables.table_path(root, "landed_orders"), schemas.LANDED_ORDERS)
    lake.publish_table(spark, "ingested_events_table", ingested)
    columns = [f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.LANDED_ORDERS.fields]
    both = [f"SELECT {', '.join(columns)} FROM {table}" for table in ("bronze_data_table", "ingested_events_table")]
    spark.sql(f"CREATE OR REPLACE VIEW bronze_layer AS {' UNION ALL '.join(both)}")
    return spark.table("bronze_layer")


def orders_json(silver: DataFrame) -> DataFrame:
    """One JSON object per silver order, in the feed's wire format.

    NULL fields are omitted; NaN and infinite coordinates are written as the
    bare tokens NaN, Infinity and -Infinity, as the feed sends them.
    """
    raw = F.to_json(F.struct(*[F.col(c) for c in schemas.SILVER_COLUMNS]))
    bare = F.regexp_replace(raw, r'^\{"latitude":"(NaN|Infinity|-Infinity)"', r'{"latitude":$1')
    bare = F.regexp_replace(bare, r'([{,])"longitude":"(NaN|Infinity|-Infinity)"', r'$1"longitude":$2')
    return silver.select("order_id", bare.alias("json"))


def export_orders_json(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Write silver orders as JSON lines files and return (order_id, json)."""
    checkpoint_root(spark)
    t = OrderTables(spark, root)
    out = orders_json(t.full_silver()).checkpoint()
    base = lake.layer_path(lake_root or scratch_path(spark, "lake"), "export/orders_json")
    path = f"{base}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out.select("json").write.mode("errorifexists").option("compression", "gzip").text(path)
    return out
