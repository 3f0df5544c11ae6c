"""Distributed feed splitting equals a character walk over joined text."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows
from feed_reference import connection_texts, split_connection
from parcela import schemas
from parcela.functions import feed_lexer
from parcela.plans import feed_jobs
from parcela.sources import feed, lake

T0 = dt.datetime(2024, 12, 22, 2, 0, 0)

# Made-up feed reads: objects split across chunks, braces and escaped quotes
# inside strings, stray text, a repeated read, reads stored out of order and
# a connection ending in a cut-off object.
CHUNKS = [
    (1, 0, '{"latitude": 6.25, "longitude": -75.5, "date": "2023-03-07 14:05:09", "customer_id": 1'),
    (1, 1, ', "employee_id": 2, "quantity_products": 3, "order_id": "a"}{"nota": "x {y} \\"z'),
    (1, 2, '\\" }", "order_id": "b", "quantity_products": "7"}\nHEARTBEAT\n{"order_id": "c"}  '),
    (1, 2, '\\" }", "order_id": "b", "quantity_products": "7"}\nHEARTBEAT\n{"order_id": "c"}  '),
    (1, 4, 'HEART'),
    (1, 3, '{"order_id": "d", "latitude": NaN}   '),
    (1, 5, 'BEAT {"order_id": "e", "customer_id": 99999999999}{"order_id": "f", "lat'),
    (2, 0, '   {"order_id": "g", "date": "2024-01-01"}'),
    (2, 1, ""),
    (2, 2, '{"order_id": "h\\\\"}{"a": {"nested": [1, {"b": 2}]}, "order_id": "i"}'),
]


def feed_df(spark, chunks=CHUNKS):
    data = [(c, s, T0 + dt.timedelta(seconds=30 * s + c), text) for c, s, text in chunks]
    return spark.createDataFrame(data, schemas.ORDER_FEED)


def expected(chunks_with_time):
    texts = connection_texts(chunks_with_time)
    objs, stray, unt = set(), [], []
    for conn, (text, owner) in texts.items():
        o, s, u = split_connection(text, owner)
        objs |= {(conn, p, t, r) for p, t, r in o}
        stray += [(conn, f, r) for f, r in s]
        unt += [(conn, f, r) for f, r in u]
    return objs, sorted(stray), sorted(unt)


def check(spark, df):
    data = [(r.connection_id, r.seq, r.received_at, r.chunk) for r in df.collect()]
    exp_obj, exp_stray, exp_unt = expected(data)
    seg = feed.split_feed_segments(df).cache()
    got = {(r.connection_id, r.position, r.object, r.received_at) for r in feed.objects_of(seg).collect()}
    assert got == exp_obj
    parsed = feed.parse_order_events(feed.objects_of(seg))
    rejects = feed.quarantine_fragments(seg, parsed).collect()
    assert sorted((r.connection_id, r.fragment, r.received_at) for r in rejects if r.reason == "stray_text") == exp_stray
    assert sorted((r.connection_id, r.fragment, r.received_at) for r in rejects if r.reason == "unterminated") == exp_unt
    return parsed


def test_hand_made_feed(spark):
    parsed = check(spark, feed_df(spark))
    by_key = {(r.connection_id, r.position): r for r in parsed.collect()}
    assert by_key[(1, 0)].valid and by_key[(1, 0)].order_id == "a"
    assert not by_key[(1, 1)].valid  # quantity sent as a string
    assert by_key[(1, 3)].valid  # NaN latitude is a number
    assert by_key[(1, 3)].latitude != by_key[(1, 3)].latitude  # and stays NaN, not NULL
    assert by_key[(1, 0)].longitude == -75.5
    assert not by_key[(1, 4)].valid  # id above 2^31 - 1
    assert by_key[(2, 2)].valid and by_key[(2, 2)].order_id == "i"


def test_small_branching_gives_same_segments(spark):
    from parcela.operators import scan

    old = scan.DEFAULT_BRANCHING
    try:
        scan.DEFAULT_BRANCHING = 2
        check(spark, feed_df(spark))
    finally:
        scan.DEFAULT_BRANCHING = old


def test_each_chunk_is_cut_once(spark, monkeypatch):
    cuts = spark.sparkContext.accumulator(0)

    def cut(chunks: pd.Series, states: pd.Series) -> pd.Series:
        cuts.add(len(chunks))
        return pd.Series([feed_lexer.cut_pieces(text, int(state)) for text, state in zip(chunks, states)])

    monkeypatch.setattr(feed, "_pieces_udf", F.pandas_udf(cut, feed._cut_pieces.returnType).asNondeterministic())
    feed.split_feed_segments(feed_df(spark))
    assert cuts.value == len(CHUNKS) - 1  # one chunk is a copy


@pytest.mark.parametrize("table_dir", ["sf0.001"])
def test_feed_table(spark, data_dir, table_dir):
    path = f"{data_dir}/{table_dir}/order_feed.parquet"
    df = spark.read.schema(schemas.ORDER_FEED).parquet(path)
    check(spark, df)


def test_ingest_lands_once(spark, sf001, workdir):
    first = feed_jobs.ingest_order_feed(spark, sf001, workdir).count()
    feed_jobs.ingest_order_feed(spark, sf001, workdir)
    assert len(os.listdir(f"{workdir}/landed")) == 1
    landed = lake.read_latest(spark, f"{workdir}/landed")
    assert landed.count() == first
    assert landed.select("connection_id", "position").distinct().count() == first


# Made-up string values with the characters that matter to the splitter.
_text = st.text(alphabet='ab {}"\\,:\n', max_size=12)


@st.composite
def connection_text(draw):
    parts = []
    for _ in range(draw(st.integers(1, 6))):
        if draw(st.booleans()):
            parts.append(draw(st.sampled_from(["", " ", "\n", "HEARTBEAT", " x} "])))
        value = json.dumps(draw(_text))
        nested = draw(st.booleans())
        body = f'"order_id": {value}, "n": {{"k": {json.dumps(draw(_text))}}}' if nested else f'"order_id": {value}'
        parts.append("{" + body + "}")
    if draw(st.booleans()):
        parts.append('{"order_id": "cut')
    return "".join(parts)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(connection_text(), min_size=1, max_size=3), st.integers(1, 40), st.randoms(use_true_random=False))
def test_random_chunking_matches_reference(spark, texts, width, rnd):
    chunks = []
    for conn, text in enumerate(texts, start=1):
        pieces = [text[i : i + width] for i in range(0, len(text), width)] or [""]
        chunks += [(conn, seq, piece) for seq, piece in enumerate(pieces)]
    chunks += rnd.sample(chunks, k=min(3, len(chunks)))
    rnd.shuffle(chunks)
    check(spark, feed_df(spark, chunks))


def test_objects_may_nest_to_any_depth(spark):
    from parcela.sources import feed

    # Made-up chunks: one object 50 levels deep, cut while it is deep, and one after it.
    text = '{"a":' * 50 + "1" + "}" * 50 + '{"b":2}'
    rows = [(1, seq, None, text[at : at + 90]) for seq, at in enumerate(range(0, len(text), 90))]
    table = spark.createDataFrame(rows, "connection_id long, seq long, received_at timestamp, chunk string")
    found = [r["object"] for r in feed.objects_of(feed.split_feed_segments(table)).orderBy("position").collect()]
    assert found == [text[:-7], text[-7:]]


def test_late_chunk_replaces_the_landed_layer(spark, workdir):
    root, lake_root = f"{workdir}/tables", f"{workdir}/lake"
    path = f"{root}/order_feed.parquet"
    late = [c for c in CHUNKS if c[:2] == (1, 1)]
    feed_df(spark, [c for c in CHUNKS if c not in late]).write.parquet(path)
    feed_jobs.ingest_order_feed(spark, root, lake_root)
    feed_df(spark, late).write.mode("append").parquet(path)
    grown = feed_jobs.ingest_order_feed(spark, root, lake_root)
    afresh = f"{workdir}/afresh"
    assert rows(grown) == rows(feed_jobs.ingest_order_feed(spark, root, afresh))
    assert rows(lake.read_latest(spark, f"{lake_root}/quarantine")) == rows(lake.read_latest(spark, f"{afresh}/quarantine"))


def test_bronze_layer_holds_landed_orders_and_events(spark, sf001, workdir):
    landed = spark.read.parquet(f"{sf001}/landed_orders.parquet").count()
    events = feed_jobs.ingest_order_feed(spark, sf001, workdir).count()
    for _ in range(2):
        assert feed_jobs.publish_bronze_layer(spark, sf001, workdir).count() == landed + events
    assert spark.newSession().table("bronze_layer").count() == landed + events


def test_recovered_events(spark, workdir):
    # Made-up events: each line is one object, with whether wider typing accepts it.
    objects = [
        ('{"order_id": "a", "customer_id": 99999999999, "latitude": "6.5"}', True),
        ('{"order_id": "b", "quantity_products": "7"}', True),
        ('{"order_id": "c", "quantity_products": " 7"}', False),
        ('{"order_id": "d", "quantity_products": 99999999999}', False),
        ('{"order_id": "e", "employee_id": "null"}', False),
        ('{"order_id": "f", "employee_id": "1.0"}', False),
        ('{"order_id": "g", "employee_id": ""}', False),
        ('{"order_id": "h", "longitude": "NaN"}', True),
        ('{"order_id": "i", "employee_id": 4}', False),
    ]
    feed_df(spark, [(1, k, text) for k, (text, _) in enumerate(objects)]).write.parquet(f"{workdir}/order_feed.parquet")
    found = feed_jobs.recover_rejected_events(spark, workdir, f"{workdir}/lake")
    assert found.schema["customer_id"].dataType.simpleString() == "bigint"
    assert sorted(r["position"] for r in found.collect()) == [k for k, (_, wide) in enumerate(objects) if wide]
