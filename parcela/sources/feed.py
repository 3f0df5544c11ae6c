"""The raw order feed: chunks -> JSON object texts -> typed order events.

Each feed row is one read of up to 1,024 characters from a producer
connection.  A connection's text is its distinct chunks joined in ``seq``
order; it holds flat JSON objects back to back, possibly split across
chunks, with stray text between them.

Cutting the text never gathers a connection in one place:

1. every chunk is summarised by its lexer transition table (a small Pandas
   UDF over the chunk text);
2. an exclusive prefix scan composes the tables in bounded groups and gives
   each chunk its lexer state at its first character;
3. each chunk is cut into pieces of objects and of in-between text, and a
   second scan numbers the segments that start and the objects that close
   before each chunk;
4. pieces are grouped by the segment they belong to, so only an object's
   own (few) chunks meet in one group.

Objects are typed by field name with a per-object JSON parse (a small helper
in a Pandas UDF); everything else is Spark SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela import schemas
from parcela.functions import feed_lexer, wire
from parcela.functions.dates import utc_day
from parcela.operators.scan import exclusive_scan, max_order_key

# Object nesting that the splitter's tables cover at first; they grow with the feed.
DEFAULT_MAX_DEPTH = 8

_PIECE = T.StructType(
    [
        T.StructField("off", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("new", T.BooleanType()),
        T.StructField("text", T.StringType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField("content", T.BooleanType()),
    ]
)

def _transition_udf(max_depth: int):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def transitions(chunks: pd.Series) -> pd.Series:
        return chunks.map(lambda text: feed_lexer.transition_table(text, max_depth))

    # Nondeterministic only to keep Catalyst from evaluating it before the
    # shuffle that spreads chunks over tasks; the result is deterministic.
    return transitions.asNondeterministic()


@F.pandas_udf(T.ArrayType(_PIECE))
def _cut_pieces(chunks: pd.Series, starts: pd.Series) -> pd.Series:
    return pd.Series([feed_lexer.cut_pieces(text, int(s)) for text, s in zip(chunks, starts)])


_pieces_udf = _cut_pieces.asNondeterministic()


def _compose(f: Column, g: Column) -> Column:
    """Transition table of 'f then g' (OVERFLOW stays OVERFLOW)."""
    return F.transform(f, lambda s: F.when(s < 0, F.lit(-1)).otherwise(F.get(g, s)))


def chunk_start_states(feed: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH, max_seq: int | None = None) -> DataFrame:
    """Distinct chunks with ``start_state``, the lexer state at their first character.

    Repeated (connection_id, seq) rows are copies and count once.
    Connections start between objects.  Behind objects that nest deeper than
    ``max_depth`` the state is negative.
    """
    identity = F.sequence(F.lit(0), F.lit(feed_lexer.n_states(max_depth) - 1))

    def step(state: Column, table: Column) -> Column:
        return F.when(state < 0, F.lit(-1)).otherwise(F.coalesce(F.get(table, state), F.lit(-1)))

    scanned = exclusive_scan(
        feed,
        "connection_id",
        "seq",
        _transition_udf(max_depth)(F.col("chunk")),
        _compose,
        identity,
        payload={"received_at": F.col("received_at"), "chunk": F.col("chunk")},
        out_col="start_state",
        max_key=max_seq,
        step=step,
        seed=F.lit(feed_lexer.OUT),
    )
    return scanned.withColumn("start_state", F.coalesce("start_state", F.lit(feed_lexer.OUT)).cast("int"))


def feed_pieces(chunks_with_state: DataFrame, max_seq: int | None = None) -> DataFrame:
    """Cut chunks into pieces and tie each piece to its segment.

    A segment is one object (from its opening brace) or one run of text
    between objects, identified by the (seq, offset) where it starts; the
    run before a connection's first object starts at seq -1.  Each piece
    carries the ordinal its object gets if it closes in that piece.
    """
    # The cut runs inside the scan, once for each chunk, after it spreads chunks over tasks.
    pieces = F.col("pieces")
    p = chunks_with_state.select("connection_id", "seq", "received_at", "chunk", "start_state")
    closed_here = F.size(F.filter(pieces, lambda x: (x["kind"] == "object") & x["closed"]))
    last_new = F.array_max(F.transform(F.filter(pieces, lambda x: x["new"]), lambda x: x["off"]))
    value = F.struct(
        F.when(last_new.isNotNull(), F.struct(F.col("seq").alias("seq"), last_new.alias("off"))).alias("last"),
        closed_here.cast("bigint").alias("closed"),
    )
    empty = F.struct(
        F.lit(None).cast("struct<seq:bigint,off:int>").alias("last"), F.lit(0).cast("bigint").alias("closed")
    )

    def combine(a: Column, b: Column) -> Column:
        return F.struct(F.coalesce(b["last"], a["last"]).alias("last"), (a["closed"] + b["closed"]).alias("closed"))

    scanned = exclusive_scan(
        p,
        "connection_id",
        "seq",
        value,
        combine,
        empty,
        payload={"received_at": F.col("received_at"), "pieces": pieces},
        out_col="_pre",
        max_key=max_seq,
        shared={"pieces": _pieces_udf(F.col("chunk"), F.col("start_state"))},
    )
    pre = F.coalesce(F.col("_pre"), empty)
    open_seq = F.coalesce(pre["last"]["seq"], F.lit(-1).cast("bigint"))
    open_off = F.coalesce(pre["last"]["off"], F.lit(0))
    # Objects closed earlier in the same chunk precede each piece's object.
    numbered = F.transform(
        "pieces",
        lambda x, i: F.struct(
            x.alias("piece"),
            (
                pre["closed"]
                + F.size(F.filter(F.slice(F.col("pieces"), 1, i), lambda y: (y["kind"] == "object") & y["closed"]))
            ).alias("ordinal"),
        ),
    )
    exploded = scanned.select(
        "connection_id", "seq", "received_at", open_seq.alias("_os"), open_off.alias("_oo"), F.explode(numbered).alias("_n")
    )
    piece = F.col("_n.piece")
    return exploded.select(
        "connection_id",
        "seq",
        "received_at",
        F.when(piece["new"], F.col("seq")).otherwise(F.col("_os")).alias("seg_seq"),
        F.when(piece["new"], piece["off"]).otherwise(F.col("_oo")).alias("seg_off"),
        piece["kind"].alias("kind"),
        piece["text"].alias("text"),
        piece["closed"].alias("closed"),
        piece["content"].alias("content"),
        F.col("_n.ordinal").alias("ordinal"),
    )


def feed_segments(pieces: DataFrame) -> DataFrame:
    """Group pieces into whole segments.

    Columns: connection_id, kind ('object' or 'gap'), text, closed,
    position (0-based ordinal of a closed object in its connection),
    closed_at (received_at of the chunk holding the closing brace),
    last_at (received_at of the chunk holding the segment's last character),
    content_at (received_at of the last chunk with non-blank gap text).
    """
    parts = F.array_sort(
        F.collect_list(
            F.struct("seq", "text", "closed", "content", "received_at", "ordinal")
        )
    )
    seg = pieces.groupBy("connection_id", "seg_seq", "seg_off", "kind").agg(parts.alias("parts"))
    closing = F.get(F.filter("parts", lambda x: x["closed"]), 0)
    nonempty = F.filter("parts", lambda x: F.length(x["text"]) > 0)
    with_content = F.filter("parts", lambda x: x["content"])
    return seg.select(
        "connection_id",
        "seg_seq",
        "seg_off",
        "kind",
        F.array_join(F.transform("parts", lambda x: x["text"]), "").alias("text"),
        F.exists("parts", lambda x: x["closed"]).alias("closed"),
        closing["ordinal"].cast("int").alias("position"),
        closing["received_at"].alias("closed_at"),
        F.get(nonempty, F.size(nonempty) - 1)["received_at"].alias("last_at"),
        F.get(with_content, F.size(with_content) - 1)["received_at"].alias("content_at"),
    )


def split_feed_segments(feed: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """All segments (objects and in-between text) of every connection, stored as a checkpoint.

    Where objects nest deeper than ``max_depth``, which shows in the stored
    segments, the feed is cut again with tables for twice the depth.
    """
    max_seq = max_order_key(feed, "seq")
    while True:
        segments = feed_segments(feed_pieces(chunk_start_states(feed, max_depth, max_seq), max_seq)).checkpoint()
        if segments.where(F.col("kind") == feed_lexer.TOO_DEEP).isEmpty():
            return segments
        max_depth *= 2


def objects_of(segments: DataFrame) -> DataFrame:
    """Complete top-level objects: connection_id, position, object, received_at."""
    return segments.where((F.col("kind") == "object") & F.col("closed")).select(
        "connection_id", "position", F.col("text").alias("object"), F.col("closed_at").alias("received_at")
    )


# ------------------------------------------------------------- event typing


def _parse_udf(event: T.StructType, wide: bool):
    fields = [T.StructField(f.name, T.StringType() if f.name in ("latitude", "longitude") else f.dataType) for f in event.fields]

    @F.pandas_udf(T.StructType([T.StructField("valid", T.BooleanType()), *fields]))
    def parse(texts: pd.Series) -> pd.DataFrame:
        return wire.parse_event_frame(texts, wide)

    return parse


def typed_objects(rows: DataFrame, text: Column, wide: bool = False) -> DataFrame:
    """``rows`` with ``event``: whether the object ``text`` is a valid event, and its fields."""
    return rows.withColumn("event", _parse_udf(schemas.WIDE_ORDER_EVENT if wide else schemas.ORDER_EVENT, wide)(text))


def parse_order_events(objects: DataFrame, wide: bool = False) -> DataFrame:
    """Type every object: connection_id, position, valid and the seven fields.

    ``wide`` also accepts 64-bit ids and numbers sent as text.
    """
    event = schemas.WIDE_ORDER_EVENT if wide else schemas.ORDER_EVENT
    return typed_objects(objects, F.col("object"), wide).select(
        "connection_id",
        "position",
        F.col("event.valid").alias("valid"),
        *[F.col(f"event.{f.name}").cast(f.dataType).alias(f.name) for f in event.fields],
        "object",
        "received_at",
    )


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _value_types(texts: pd.Series) -> pd.Series:
    return texts.map(wire.value_types)


def schema_by_day(objects: DataFrame) -> DataFrame:
    """Keys and value types that the feed's objects carry on each UTC day, and which are new.

    ``objects`` that are not valid JSON are left out, all others count.
    """
    typed = objects.select(utc_day("received_at").alias("day"), _value_types("object").alias("types")).where("types IS NOT NULL")
    # The marker counts objects, those without any key too.
    pairs = F.concat(F.map_entries("types"), F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))))
    counts = typed.select("day", F.explode(pairs).alias("pair")).groupBy("day", "pair.key", F.col("pair.value").alias("value_type")).agg(F.count("*").alias("objects"))
    # From here on one row for each day, key and type.
    day_objects = F.max(F.when(F.col("value_type").isNull(), F.col("objects"))).over(Window.partitionBy("day"))
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("key", "value_type"))
    return counts.withColumns({"day_objects": day_objects, "is_new": is_new}).where("value_type IS NOT NULL").select("day", "key", "value_type", "objects", "day_objects", "is_new")


def landed_events(parsed: DataFrame) -> DataFrame:
    """Valid events with their landing time, in the landed layer's ingest shape."""
    return parsed.where(F.col("valid")).select(
        "connection_id", "position", *schemas.EVENT_FIELDS, F.col("received_at").alias("landed_at")
    )


def quarantine_fragments(segments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every fragment of feed text that yields no event, with the reason."""
    invalid = parsed.where(~F.col("valid")).select(
        "connection_id", F.lit("invalid_event").alias("reason"), F.col("object").alias("fragment"), "received_at"
    )
    stray = segments.where((F.col("kind") == "gap") & F.col("content_at").isNotNull()).select(
        "connection_id",
        F.lit("stray_text").alias("reason"),
        F.expr(r"trim(BOTH ' \t\n\r' FROM text)").alias("fragment"),
        F.col("content_at").alias("received_at"),
    )
    unterminated = segments.where((F.col("kind") == "object") & ~F.col("closed")).select(
        "connection_id", F.lit("unterminated").alias("reason"), F.col("text").alias("fragment"), F.col("last_at").alias("received_at")
    )
    return invalid.unionByName(stray).unionByName(unterminated)
