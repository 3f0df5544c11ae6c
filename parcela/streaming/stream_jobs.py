"""Streaming jobs: ``(spark, root)`` -> DataFrame of the accumulated result.

Each job reads its input table as a stream, runs until the available input
is processed (or, with a ``trigger`` such as ``"30 seconds"``, keeps running
and returns at once), keeps its progress in a checkpoint folder and returns
what it has published.  Passing the same ``work_dir`` again resumes from the
checkpoint: already processed input is not read twice, and a rerun with no
new input changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela import schemas
from parcela.operators import silver as silver_ops
from parcela.plans import feed_jobs, reports
from parcela.plans.feed_jobs import as_landed
from parcela.plans.jobs import OrderTables
from parcela.session import checkpoint_root, scratch_path
from parcela.sources import lake, tables
from parcela.streaming import silver_stream
from parcela.streaming.feed_stream import FeedIngest, read_feed_stream
from parcela.streaming.silver_stream import CHANGE_SCHEMA, LANDED_COLUMNS, ChangeLog, read_landed_stream


def _work_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    checkpoint_root(spark)
    return work_dir or scratch_path(spark, name)


def _order_changes(spark: SparkSession, root: str, landed: DataFrame, folder: str, trigger: str | None, district: bool = True, postal: bool = False) -> ChangeLog:
    """Keep the winners of ``landed`` orders, with the zones that later steps use, and log their changes."""
    t = OrderTables(spark, root)
    changes = silver_stream.winner_changes(landed, t.district_index() if district else None, t.postal_index() if postal else None)
    log = ChangeLog(spark, f"{folder}/changes", CHANGE_SCHEMA)
    log.write(changes, trigger)
    return log


def _landed(spark: SparkSession, root: str, landed_path: str | None, max_files_per_trigger: int | None) -> DataFrame:
    return read_landed_stream(spark, landed_path or tables.table_path(root, "landed_orders"), max_files_per_trigger)


def _published(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    latest = lake.read_latest(spark, folder)
    return latest if latest is not None else spark.createDataFrame([], schema)


def _lines(spark: SparkSession, changes: DataFrame, table: DataFrame, key: str, columns: list, folder: str, trigger: str | None) -> ChangeLog:
    """Log the lines that a join with ``table`` gives each order; they go when the order's row is replaced.

    A replaced row needs no partner to be taken back: its lines are found by
    order and revision, even if ``table`` has changed since.
    """
    other = table.withColumn("known", F.lit(True)).withColumnRenamed(key, "table_key")
    joined = changes.join(other, (F.col(key) == F.col("table_key")) & (F.col("op") == 1), "left")
    lines = joined.where("known OR op = -1").select("order_id", "revision", "op", *columns)
    log = ChangeLog(spark, folder, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema.fields))
    log.write(lines, trigger)
    return log


def _commission_lines(spark: SparkSession, root: str, changes: DataFrame, folder: str, trigger: str | None) -> ChangeLog:
    rates = reports.distinct_rows(tables.employees(spark, root).select("employee_id", "comission"))
    amount = (F.col("quantity_products").cast("double") * F.col("comission")).alias("final_commission")
    return _lines(spark, changes, rates, "employee_id", ["employee_id", amount], folder, trigger)


def stream_refresh_silver(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, landed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert streamed landed orders into silver and refresh gold after each change.

    The reports that are sums are published anew under ``lake/gold`` after
    each batch of changes; commissions are one line for each order, so only
    the lines that change are written.
    """
    work_dir = _work_dir(spark, "stream-silver", work_dir)
    log = _order_changes(spark, root, _landed(spark, root, landed_path, max_files_per_trigger), work_dir, trigger, postal=True)

    def publish(totals: DataFrame) -> None:
        for name, report in silver_stream.gold_reports(totals).items():
            lake.write_version(report, lake.layer_path(f"{work_dir}/lake", f"gold/{name}"))

    silver_stream.publish_totals(silver_stream.gold_totals(log.stream()), publish, f"{work_dir}/gold-checkpoint", trigger)
    _commission_lines(spark, root, log.stream(), f"{work_dir}/lake/gold/order_commissions", trigger)
    return silver_ops.conform_silver(log.current())


def stream_units_by_district(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, landed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Units per district for 2023-2024, published after each batch of changed orders."""
    work_dir = _work_dir(spark, "stream-units", work_dir)
    return _district_units(spark, root, _landed(spark, root, landed_path, max_files_per_trigger), work_dir, trigger)[1]


def _district_units(spark: SparkSession, root: str, landed: DataFrame, work_dir: str, trigger: str | None) -> tuple[ChangeLog, DataFrame]:
    log, out = _order_changes(spark, root, landed, work_dir, trigger), f"{work_dir}/units_by_district"
    totals = silver_stream.net_totals(reports.in_years(log.stream()), "comuna")
    silver_stream.publish_totals(totals, lambda now: lake.write_version(silver_stream.district_units(now), out), f"{work_dir}/totals-checkpoint", trigger)
    return log, _published(spark, out, "Comuna string, total_quantity_products_sells bigint")


def stream_customers_by_district_approx(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, landed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct customers per district for 2023-2024, kept current per batch.

    Streaming state counts the orders of each pair of district and customer,
    so a customer whose last order there is replaced no longer counts.  The
    number this keeps is exact, well inside the allowed estimate error.
    """
    work_dir = _work_dir(spark, "stream-customers", work_dir)
    log, out = _order_changes(spark, root, _landed(spark, root, landed_path, max_files_per_trigger), work_dir, trigger), f"{work_dir}/customers_by_district"
    totals = silver_stream.net_totals(reports.in_years(log.stream()), "comuna", "customer_id")
    silver_stream.publish_totals(totals, lambda now: lake.write_version(silver_stream.district_customers(now), out), f"{work_dir}/totals-checkpoint", trigger)
    return _published(spark, out, "Comuna string, num_customers bigint")


def stream_delivery_listing(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, landed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery lines for streamed orders; a changed winner replaces its lines."""
    work_dir = _work_dir(spark, "stream-listing", work_dir)
    log = _order_changes(spark, root, _landed(spark, root, landed_path, max_files_per_trigger), work_dir, trigger, postal=True)
    customers = reports.distinct_rows(tables.customers(spark, root))
    lines = _lines(spark, log.stream(), customers, "customer_id", reports.listing_columns(), f"{work_dir}/delivery_listing", trigger)
    return lines.current().drop("order_id")


def stream_order_commissions(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, landed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-order commissions for streamed orders; a changed winner replaces its line."""
    work_dir = _work_dir(spark, "stream-commissions", work_dir)
    log = _order_changes(spark, root, _landed(spark, root, landed_path, max_files_per_trigger), work_dir, trigger, district=False)
    lines = _commission_lines(spark, root, log.stream(), f"{work_dir}/order_commissions", trigger)
    return lines.current().drop("order_id").orderBy(F.col("final_commission").desc_nulls_last())


# ------------------------------------------------------------------- feed


def _feed(spark: SparkSession, root: str, feed_path: str | None, max_files_per_trigger: int | None) -> DataFrame:
    return read_feed_stream(spark, feed_path or tables.table_path(root, "order_feed"), max_files_per_trigger)


def stream_ingest_order_feed(
    spark: SparkSession,
    root: str,
    work_dir: str | None = None,
    trigger: str | None = None,
    feed_path: str | None = None,
    max_files_per_trigger: int | None = None,
    finish: bool = True,
    quiet_seconds: float | None = None,
) -> DataFrame:
    """Land feed events continuously; returns every event landed so far.

    Run once (no trigger) with ``finish``, the available input is then
    settled: reads held behind gaps are cut and the connections' open
    fragments are quarantined, as the batch ingest does.  A later read takes
    the settlement back, so finishing after every run-once pass is safe.
    With a trigger, connections settle after ``quiet_seconds`` without reads.
    """
    ingest = FeedIngest(spark, f"{_work_dir(spark, 'stream-feed', work_dir)}/lake")
    reads = _feed(spark, root, feed_path, max_files_per_trigger)
    ingest.start(reads, trigger=trigger, quiet_seconds=quiet_seconds)
    if finish and not trigger:
        ingest.declare_complete()
        ingest.start(reads)
    return ingest.landed()


def stream_settle_connections(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, feed_path: str | None = None, closes_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle each connection once it has closed and all its reads are there; one row per connection.

    A connection is open, settled, or damaged while reads are missing; a late
    read can still complete it.  Events and rejects of settled connections
    are counted from the layers they were appended to.
    """
    ingest = FeedIngest(spark, f"{_work_dir(spark, 'stream-connections', work_dir)}/lake")
    closes = read_feed_stream(spark, closes_path or tables.table_path(root, "feed_closes"), max_files_per_trigger, schemas.FEED_CLOSES)
    ingest.start(_feed(spark, root, feed_path, max_files_per_trigger), closes, trigger)
    return ingest.connections()


def stream_feed_units_by_district(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed to district totals: land new events, merge them with the landed history, update the totals.

    An order already landed only counts once under the winner rule.  Run
    once, events behind a gap that has not filled count as well.  They are
    added to the returned totals and not to the stored state, so a read that
    fills the gap later can still change them.
    """
    work_dir = _work_dir(spark, "stream-feed-units", work_dir)
    ingest, reads = FeedIngest(spark, f"{work_dir}/lake"), _feed(spark, root, feed_path, max_files_per_trigger)
    ingest.start(reads, trigger=trigger)
    if not trigger:
        ingest.declare_complete()
        ingest.start(reads)
    landed = _landed(spark, root, None, max_files_per_trigger).select(*LANDED_COLUMNS).union(as_landed(ingest.landed_stream()).select(*LANDED_COLUMNS))
    log, totals = _district_units(spark, root, landed, work_dir, trigger)
    settled = ingest.landed(settled=True)
    if trigger or settled.isEmpty():
        return totals
    orders = log.current().select(*LANDED_COLUMNS).unionByName(as_landed(settled))
    return reports.units_by_district(silver_ops.silver_orders(orders, OrderTables(spark, root).district_index()))


def feed_rate_by_minute(spark: SparkSession, root: str, work_dir: str | None = None, trigger: str | None = None, feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct chunks and characters received per UTC minute.

    A native streaming dedup on (connection_id, seq) keeps each chunk once
    (its state lives in the checkpoint), and a streaming aggregate keeps
    the per-minute totals; every trigger republishes the full table.
    """
    work_dir = _work_dir(spark, "stream-feed-rate", work_dir)
    source = read_feed_stream(spark, feed_path or tables.table_path(root, "order_feed"), max_files_per_trigger)
    minute = F.timestamp_micros(F.floor(F.unix_micros("received_at") / F.lit(60_000_000)) * F.lit(60_000_000))
    rates = (
        source.dropDuplicates(["connection_id", "seq"])
        .groupBy(minute.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("chunks"), F.sum(F.length("chunk")).cast("bigint").alias("characters"))
    )
    out_path = f"{work_dir}/feed_rate_by_minute"

    def publish(df: DataFrame, batch_id: int) -> None:
        lake.write_version(df, out_path)

    writer = rates.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{work_dir}/checkpoint")
    if trigger:
        writer.trigger(processingTime=trigger).start()
        current = lake.read_latest(spark, out_path)
        return current if current is not None else spark.createDataFrame([], "window_start timestamp, chunks bigint, characters bigint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return lake.read_latest(spark, out_path)


# ------------------------------------------------------------ refresh cycle


def run_refresh_cycle(
    spark: SparkSession,
    root: str,
    lake_root: str | None = None,
    interval_seconds: float = 30.0,
    cycles: int | None = 1,
) -> DataFrame:
    """Repeat ingest, silver, dimension load, publishing and gold refresh.

    Each cycle ingests the feed if it changed, publishes it with the landed
    orders as the bronze layer, builds silver over that layer, loads both
    dimensions, publishes the catalog tables and replaces the gold reports.
    Cycles start every ``interval_seconds``; ``cycles=None`` runs until
    stopped.  Returns the last cycle's manifest (step, rows).
    """
    checkpoint_root(spark)
    lake_root = lake_root or scratch_path(spark, "lake")
    done = 0
    manifest = []
    while cycles is None or done < cycles:
        started = time.monotonic()
        t = OrderTables(spark, root)
        bronze = feed_jobs.publish_bronze_layer(spark, root, lake_root)
        silver = silver_ops.build_silver(bronze, t.district_index(), t.postal_index())
        silver_path = lake.write_version(silver, lake.layer_path(lake_root, "silver"))
        silver_t = lake.publish_table(spark, "silver_data_table", silver_path, schemas.SILVER)
        customers_t = lake.load_dimension(spark, t.table("customers"), lake_root, "customers", "customers_table")
        employees_t = lake.load_dimension(spark, t.table("employees"), lake_root, "employees", "employees_table")
        paths = lake.write_gold_reports(spark, reports.gold_reports(silver_t, employees_t), lake_root)
        manifest = [
            ("bronze_layer", bronze.count()),
            ("ingested_events_table", spark.table("ingested_events_table").count()),
            ("silver_data_table", silver_t.count()),
            ("customers_table", customers_t.count()),
            ("employees_table", employees_t.count()),
        ] + [(f"gold/{name}", lake.read_layer(spark, path).count()) for name, path in paths.items()]
        done += 1
        if cycles is not None and done >= cycles:
            break
        time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))
    return spark.createDataFrame(manifest, "step string, rows bigint")
