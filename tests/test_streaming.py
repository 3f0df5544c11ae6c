"""Streams equal the batch jobs whatever the arrival order, and restarts are safe."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import datetime

import pytest
from conftest import rows
from parcela import schemas
from parcela.plans import feed_jobs, jobs
from parcela.session import STATE_STORE
from parcela.streaming import stream_jobs
from pyspark.sql import Window
from pyspark.sql import functions as F


def split_landed(spark, sf001, folder, parts=4):
    """Write landed_orders as ``parts`` files, latest landings first, so later
    files often hold the rows that win."""
    landed = spark.read.schema(schemas.LANDED_ORDERS).parquet(f"{sf001}/landed_orders.parquet")
    ranked = landed.withColumn("_r", F.row_number().over(Window.orderBy(F.col("landed_at").desc(), "order_id")))
    return [_single_file(ranked.where(F.col("_r") % parts == k).drop("_r"), folder, f"part{k}.parquet") for k in range(parts)]


def _single_file(df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` directly inside ``folder``."""
    staging = tempfile.mkdtemp(prefix="parcela-stage-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    (part,) = glob.glob(os.path.join(staging, "out", "part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    os.rename(part, target)
    return target


def test_silver_stream_in_reverse_landing_order(spark, sf001, workdir):
    landed_dir = os.path.join(workdir, "landed")
    split_landed(spark, sf001, landed_dir)
    work = os.path.join(workdir, "stream")
    units = stream_jobs.stream_units_by_district(spark, sf001, work_dir=work, landed_path=landed_dir, max_files_per_trigger=1)
    assert rows(units) == rows(jobs.units_by_district(spark, sf001))
    silver = stream_jobs.stream_refresh_silver(spark, sf001, work_dir=work + "-s", landed_path=landed_dir, max_files_per_trigger=1)
    assert rows(silver) == rows(jobs.OrderTables(spark, sf001).full_silver())
    commissions = stream_jobs.stream_order_commissions(spark, sf001, work_dir=work + "-c", landed_path=landed_dir, max_files_per_trigger=1)
    assert rows(commissions) == rows(jobs.order_commissions(spark, sf001))
    listing = stream_jobs.stream_delivery_listing(spark, sf001, work_dir=work + "-l", landed_path=landed_dir, max_files_per_trigger=1)
    assert rows(listing) == rows(jobs.delivery_listing(spark, sf001))


def test_restart_and_rerun_change_nothing(spark, sf001, workdir):
    staging = os.path.join(workdir, "staging")
    paths = split_landed(spark, sf001, staging)
    landed_dir = os.path.join(workdir, "landed")
    os.makedirs(landed_dir)
    work = os.path.join(workdir, "stream")
    for p in paths[:2]:
        os.rename(p, os.path.join(landed_dir, os.path.basename(p)))
    stream_jobs.stream_units_by_district(spark, sf001, work_dir=work, landed_path=landed_dir)
    for p in paths[2:]:
        os.rename(p, os.path.join(landed_dir, os.path.basename(p)))
    first = rows(stream_jobs.stream_units_by_district(spark, sf001, work_dir=work, landed_path=landed_dir))
    assert first == rows(jobs.units_by_district(spark, sf001))
    again = rows(stream_jobs.stream_units_by_district(spark, sf001, work_dir=work, landed_path=landed_dir))
    assert again == first


def test_customers_stream_in_reverse_landing_order(spark, sf001, workdir):
    landed_dir = os.path.join(workdir, "landed")
    split_landed(spark, sf001, landed_dir)
    got = stream_jobs.stream_customers_by_district_approx(
        spark, sf001, work_dir=os.path.join(workdir, "stream"), landed_path=landed_dir, max_files_per_trigger=1
    )
    approx = {r.Comuna: r.num_customers for r in got.collect()}
    exact = {r.Comuna: r.num_customers for r in jobs.customers_by_district(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    # The per-batch pair counts make the kept count exact.
    assert approx == exact


def split_feed(spark, sf001, folder):
    """Feed reads in three files that deliver seq numbers out of order, plus a repeated read."""
    fd = spark.read.schema(schemas.ORDER_FEED).parquet(f"{sf001}/order_feed.parquet")
    paths = []
    for k, residue in enumerate([2, 0, 1]):
        part = fd.where(F.col("seq") % 3 == residue)
        if k == 2:
            part = part.unionByName(fd.where(F.col("seq") == 0))
        paths.append(_single_file(part, folder, f"part{k}.parquet"))
    return paths


def test_feed_stream_out_of_order_equals_batch(spark, sf001, workdir):
    feed_dir = os.path.join(workdir, "feed")
    split_feed(spark, sf001, feed_dir)
    work = os.path.join(workdir, "stream")
    got = stream_jobs.stream_ingest_order_feed(spark, sf001, work_dir=work, feed_path=feed_dir, max_files_per_trigger=1)
    expected = feed_jobs.ingest_order_feed(spark, sf001, os.path.join(workdir, "lake"))
    assert rows(got) == rows(expected)
    again = stream_jobs.stream_ingest_order_feed(spark, sf001, work_dir=work, feed_path=feed_dir, max_files_per_trigger=1)
    assert rows(again) == rows(expected)


def test_feed_to_district_totals(spark, sf001, workdir):
    got = stream_jobs.stream_feed_units_by_district(spark, sf001, work_dir=workdir)
    events = feed_jobs.ingest_order_feed(spark, sf001, os.path.join(workdir, "lake")).select(
        "latitude", "longitude", "date",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("employee_id").cast("bigint").alias("employee_id"),
        "quantity_products", "order_id", "landed_at",
    )
    t = jobs.OrderTables(spark, sf001)
    from parcela.operators import silver as silver_ops
    from parcela.plans import reports

    union = t.table("landed_orders").unionByName(events)
    expected = reports.units_by_district(silver_ops.silver_orders(union, t.district_index()))
    assert rows(got) == rows(expected)


def test_finish_settles_gaps_and_open_fragments(spark, sf001, workdir):
    from parcela.streaming.feed_stream import FeedIngest

    feed_dir = os.path.join(workdir, "feed")
    fd = spark.read.schema(schemas.ORDER_FEED).parquet(f"{sf001}/order_feed.parquet")
    # Seq 5 never arrives: a permanent gap the batch ingest simply ignores.
    _single_file(fd.where(F.col("seq") < 5), feed_dir, "part0.parquet")
    _single_file(fd.where(F.col("seq") > 5), feed_dir, "part1.parquet")
    gapped = fd.where(F.col("seq") != 5)
    gapped_dir = os.path.join(workdir, "gapped")
    _single_file(gapped, gapped_dir, "gapped.parquet")
    work = os.path.join(workdir, "stream")
    got = stream_jobs.stream_ingest_order_feed(
        spark, sf001, work_dir=work, feed_path=feed_dir, max_files_per_trigger=1, finish=True
    )
    expected_root = os.path.join(workdir, "tables")
    os.makedirs(expected_root)
    os.rename(os.path.join(gapped_dir, "gapped.parquet"), os.path.join(expected_root, "order_feed.parquet"))
    expected = feed_jobs.ingest_order_feed(spark, expected_root, os.path.join(workdir, "lake"))
    assert rows(got) == rows(expected)
    stream_rejects = FeedIngest(spark, f"{work}/lake").quarantine()
    batch_rejects = feed_jobs.quarantine_bad_events(spark, expected_root, os.path.join(workdir, "lake2"))
    assert rows(stream_rejects) == rows(batch_rejects)


def test_connection_first_seen_in_a_later_batch(spark, workdir):
    from test_feed_split import CHUNKS, feed_df

    folder = os.path.join(workdir, "feed")
    # Connection 1 starts in the first file; connection 2 (several chunks)
    # appears only in the second one.
    # Connection 3 splits an object across its two chunks.
    chunks = CHUNKS + [(3, 0, '{"order_id": "x", "quantity_pro'), (3, 1, 'ducts": 4}')]
    first = [c for c in chunks if c[0] == 1 and c[1] <= 1]
    second = [c for c in chunks if c not in first]
    _single_file(feed_df(spark, first), folder, "part0.parquet")
    _single_file(feed_df(spark, second), folder, "part1.parquet")
    tables = os.path.join(workdir, "tables")
    _single_file(feed_df(spark, chunks), tables, "order_feed.parquet")
    got = stream_jobs.stream_ingest_order_feed(
        spark, tables, work_dir=os.path.join(workdir, "stream"), feed_path=folder, max_files_per_trigger=1
    )
    expected = feed_jobs.ingest_order_feed(spark, tables, os.path.join(workdir, "lake"))
    assert rows(got) == rows(expected)


def test_district_totals_count_events_behind_a_gap(spark, sf001, workdir):
    from parcela.operators import silver as silver_ops
    from parcela.plans import reports

    # Only the tables that the job needs are there; chunk 5 comes later.
    root = os.path.join(workdir, "tables")
    os.makedirs(root)
    for name in ("landed_orders", "district_zones"):
        shutil.copy(f"{sf001}/{name}.parquet", root)
    feed = spark.read.schema(schemas.ORDER_FEED).parquet(f"{sf001}/order_feed.parquet")
    path = os.path.join(root, "order_feed.parquet")
    for rest in (feed.where("seq <> 5"), feed.where("seq = 5")):
        rest.write.mode("append").parquet(path)
        got = stream_jobs.stream_feed_units_by_district(spark, root, work_dir=os.path.join(workdir, "stream"))
        events = feed_jobs.as_landed(feed_jobs.ingest_order_feed(spark, root, os.path.join(workdir, "lake")))
        t = jobs.OrderTables(spark, root)
        expected = reports.units_by_district(silver_ops.silver_orders(t.table("landed_orders").unionByName(events), t.district_index()))
        assert rows(got) == rows(expected)


def test_a_batch_reads_only_its_own_orders(spark, sf001, workdir):
    from parcela.streaming.silver_stream import CHANGE_SCHEMA, ChangeLog, read_landed_stream, winner_changes

    landed_dir = os.path.join(workdir, "landed")
    paths = split_landed(spark, sf001, landed_dir, parts=6)
    changes = winner_changes(read_landed_stream(spark, landed_dir, 1), None, None, buckets=16)
    query = ChangeLog(spark, os.path.join(workdir, "changes"), CHANGE_SCHEMA).write(changes)
    read = sorted(p["numInputRows"] for p in query.recentProgress if p["numInputRows"])
    assert read == sorted(spark.read.parquet(path).count() for path in paths)


def test_gold_reports_follow_the_silver_stream(spark, sf001, workdir):
    from parcela.plans import reports
    from parcela.sources import lake

    landed_dir = os.path.join(workdir, "landed")
    split_landed(spark, sf001, landed_dir)
    work = os.path.join(workdir, "stream")
    silver = stream_jobs.stream_refresh_silver(spark, sf001, work_dir=work, landed_path=landed_dir, max_files_per_trigger=1)
    employees = jobs.OrderTables(spark, sf001).table("employees")
    for name, report in reports.gold_reports(silver, employees).items():
        if name != "order_commissions":
            assert rows(lake.read_latest(spark, f"{work}/lake/gold/{name}")) == rows(report)


# Made-up reads of connections by number: text, and whether a closing row follows.
CONNECTIONS = {
    1: (['{"order_id": "a"}', ' HELLO {"order_id": "b', '"}{"order'], True),
    2: (['{"order_id": "c"}', '{"order_id": 5}'], True),
    3: (['{"order_id": "d"}', "{", "}"], True),
    4: (['{"order_id": "e"}'], False),
    5: ([], True),
}


def _connection_tables(spark, folder, missing=()):
    at = datetime(2024, 12, 30)
    reads = [(c, i, at, text) for c, (texts, _) in CONNECTIONS.items() for i, text in enumerate(texts) if (c, i) not in missing]
    closes = [(c, len(texts), at) for c, (texts, closed) in CONNECTIONS.items() if closed]
    spark.createDataFrame(reads * 2, schemas.ORDER_FEED).write.mode("append").parquet(f"{folder}/order_feed.parquet")
    spark.createDataFrame(closes * 2, schemas.FEED_CLOSES).write.mode("append").parquet(f"{folder}/feed_closes.parquet")


def _states(df):
    return {r["connection_id"]: (r["state"], r["missing_reads"], r["events"], r["rejects"]) for r in df.collect()}


def test_connections_settle_once_closed_and_whole(spark, workdir):
    _connection_tables(spark, workdir, missing=[(3, 1)])
    work = os.path.join(workdir, "stream")
    done = {1: ("settled", 0, 2, 2), 2: ("settled", 0, 1, 1), 4: ("open", None, None, None), 5: ("settled", 0, 0, 0)}
    for _ in range(2):
        assert _states(stream_jobs.stream_settle_connections(spark, workdir, work)) == done | {3: ("damaged", 1, None, None)}
    # The missing read turns up late, among copies of the others.
    _connection_tables(spark, workdir)
    assert _states(stream_jobs.stream_settle_connections(spark, workdir, work)) == done | {3: ("settled", 0, 2, 0)}


def test_settled_connections_agree_with_the_batch_ingest(spark, sf001, workdir):
    found = _states(stream_jobs.stream_settle_connections(spark, sf001, os.path.join(workdir, "stream")))
    events = {r[0]: r[1] for r in feed_jobs.ingest_order_feed(spark, sf001, os.path.join(workdir, "lake")).groupBy("connection_id").count().collect()}
    rejects = {r[0]: r[1] for r in feed_jobs.quarantine_bad_events(spark, sf001, os.path.join(workdir, "lake2")).groupBy("connection_id").count().collect()}
    settled = {c: s for c, s in found.items() if s[0] == "settled"}
    assert settled and settled == {c: ("settled", 0, events.get(c, 0), rejects.get(c, 0)) for c in settled}


def test_a_silent_connection_settles_by_itself(spark, workdir):
    import time

    from parcela.streaming.feed_stream import FeedIngest, read_feed_stream

    _connection_tables(spark, workdir, missing=[(2, 0)])
    ingest = FeedIngest(spark, os.path.join(workdir, "lake"))
    query = ingest.start(read_feed_stream(spark, f"{workdir}/order_feed.parquet"), trigger="1 second", quiet_seconds=1)
    try:
        expected = [(1, "stray_text", "HELLO"), (1, "unterminated", '{"order'), (2, "invalid_event", '{"order_id": 5}')]
        found, until = None, time.monotonic() + 120
        while found != expected and time.monotonic() < until:
            time.sleep(2)
            found = sorted((r["connection_id"], r["reason"], r["fragment"]) for r in ingest.quarantine().collect())
        assert found == expected
    finally:
        query.stop()


@pytest.mark.parametrize(
    "stream, batch",
    [
        (stream_jobs.stream_customers_by_district_approx, jobs.customers_by_district),
        (stream_jobs.stream_delivery_listing, jobs.delivery_listing),
        (stream_jobs.stream_feed_units_by_district, stream_jobs.stream_feed_units_by_district),
        (stream_jobs.stream_ingest_order_feed, feed_jobs.ingest_order_feed),
        (stream_jobs.stream_order_commissions, jobs.order_commissions),
        (stream_jobs.stream_refresh_silver, lambda spark, root: jobs.OrderTables(spark, root).full_silver()),
        (stream_jobs.stream_settle_connections, stream_jobs.stream_settle_connections),
        (stream_jobs.stream_units_by_district, jobs.units_by_district),
    ],
)
def test_streams_run_in_a_session_with_default_settings(spark, sf001, stream, batch):
    expected, own = rows(batch(spark, sf001)), spark.conf.get(STATE_STORE)
    spark.conf.unset(STATE_STORE)
    try:
        default = spark.conf.get(STATE_STORE)
        assert "RocksDB" not in default
        assert rows(stream(spark, sf001)) == expected
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, own)


def test_streams_that_start_at_the_same_time_all_get_their_state_store(spark):
    import threading

    from parcela.streaming.silver_stream import run

    both, first_done, stores = threading.Event(), threading.Event(), {}

    class Writer:
        def __init__(self, name):
            self.name = name

        def trigger(self, **when):
            return self

        def start(self):
            # The second stream starts only after the first one's thread has put the session's setting back.
            if self.name == "first":
                threads[1].start()
                both.wait(1)
            else:
                both.set()
                first_done.wait(10)
            stores[self.name] = spark.conf.get(STATE_STORE)

    def begin(name):
        run(spark, Writer(name), "1 second")
        if name == "first":
            first_done.set()

    threads = [threading.Thread(target=begin, args=(name,)) for name in ("first", "second")]
    own = spark.conf.get(STATE_STORE)
    spark.conf.unset(STATE_STORE)
    try:
        default = spark.conf.get(STATE_STORE)
        threads[0].start()
        for name, thread in zip(("first", "second"), threads):
            thread.join(30)
            assert "RocksDB" in stores[name]
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, own)


def test_refresh_cycle_builds_silver_from_the_whole_bronze_layer(spark, sf001, workdir):
    steps = {r["step"]: r["rows"] for r in stream_jobs.run_refresh_cycle(spark, sf001, workdir).collect()}
    bronze = spark.table("bronze_layer")
    assert steps["bronze_layer"] == bronze.count() > spark.table("bronze_data_table").count()
    assert steps["silver_data_table"] == bronze.select("order_id").distinct().count()
