"""Land feed events continuously; Spark's keyed state carries each connection's open text.

Reads of a connection arrive in any order and more than once.  The state of a
connection is the number of the next read it can use, the text still open
there, and the reads that came early.  A read in turn is cut on the spot:
closed objects leave the state and are typed, and the file sink appends them
to the landed layer or the quarantine exactly once.

Text after a connection's last object, and reads behind one that is missing,
can only be settled once no more is expected: when the connection has closed
and all its reads are there, when nothing came for ``quiet_seconds``, or when
the caller declares the input complete.  A read that still turns up takes the
settlement back, and the connection goes on from where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from parcela import schemas
from parcela.functions import feed_lexer
from parcela.sources import feed, lake
from parcela.streaming.silver_stream import file_stream_path, run

EVENT_COLUMNS = ["connection_id", "position", *schemas.EVENT_FIELDS, "landed_at"]

_READ_SCHEMA = "connection_id long, seq long, at long, chunk string, kind string"
_FRAGMENT_SCHEMA = "connection_id long, settlement int, kind string, position int, text string, at long, missing_reads long, revision int"
_LOG_SCHEMA = (
    "connection_id long, settlement int, position int, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ORDER_EVENT.fields)
    + ", reason string, fragment string, at timestamp, missing_reads long, revision int, layer string"
)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema=schemas.ORDER_FEED) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_stream_path(spark, path))


@dataclass
class _Progress:
    """What a connection has been cut into so far."""

    next_seq: int = 0
    lexer: int = feed_lexer.OUT
    objects: int = 0
    # The segment still open: its text, its last read, and its last read with stray text.
    text: str = ""
    last_at: int | None = None
    content_at: int | None = None
    early: int = 0
    closing_seq: int | None = None
    closed_at: int | None = None
    settlement: int = 0
    settled: bool = False
    revision: int = 0
    state: str = ""
    missing: int | None = None


_PROGRESS_SCHEMA = (
    "next_seq long, lexer int, objects int, text string, last_at long, content_at long, early long, closing_seq long, "
    "closed_at long, settlement int, settled boolean, revision int, state string, missing long"
)


class _Connection(StatefulProcessor):
    """Cuts one connection's reads, in turn, into objects and stray text."""

    _fragment = Row("connection_id", "settlement", "kind", "position", "text", "at", "missing_reads", "revision")

    def __init__(self, quiet_seconds: float | None):
        self._quiet = quiet_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._kept = handle.getValueState("progress", _PROGRESS_SCHEMA)
        self._early = handle.getMapState("early", "seq long", "at long, chunk string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        (connection,) = key
        now, complete = self._load(), False
        for row in rows:
            if row["kind"] == "close":
                now.closing_seq, now.closed_at = row["seq"], row["at"]
            elif row["kind"] == "complete":
                complete = True
            elif row["seq"] >= now.next_seq and not (now.early and self._early.containsKey((row["seq"],))):
                if now.settled:
                    now.settled = False
                    yield self._fragment(connection, now.settlement, "reopened", None, None, None, None, None)
                if row["seq"] > now.next_seq:
                    self._early.updateValue((row["seq"],), (row["at"], row["chunk"]))
                    now.early += 1
                    continue
                yield from self._cut(connection, now, row["at"], row["chunk"])
                while now.early and (found := self._early.getValue((now.next_seq,))) is not None:
                    self._early.removeKey((now.next_seq,))
                    now.early -= 1
                    yield from self._cut(connection, now, *found)
        whole = now.closing_seq is not None and now.closing_seq == now.next_seq and not now.early
        if (whole or complete) and not now.settled:
            yield from self._settle(connection, now)
        yield from self._report(connection, now, whole)
        if self._quiet is not None:
            for timer in self._handle.listTimers():
                self._handle.deleteTimer(timer)
            if not now.settled:
                self._handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + int(self._quiet * 1000))
        self._kept.update(astuple(now))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = self._load()
        if not now.settled:
            yield from self._settle(key[0], now)
            self._kept.update(astuple(now))

    def close(self) -> None:
        pass

    def _load(self) -> _Progress:
        return _Progress(*tuple(self._kept.get())) if self._kept.exists() else _Progress()

    def _cut(self, connection: int, now: _Progress, at: int, chunk: str, settlement: int | None = None) -> Iterator[Row]:
        """Use the next read: what closes in it leaves, the rest stays open in ``now``."""
        for piece in feed_lexer.cut_pieces(chunk, now.lexer):
            if piece["new"]:
                now.text, now.last_at, now.content_at = "", None, None
            now.text += piece["text"]
            now.last_at = at if piece["text"] else now.last_at
            now.content_at = at if piece["content"] else now.content_at
            if piece["closed"]:
                if piece["kind"] == "object":
                    yield self._fragment(connection, settlement, "object", now.objects, now.text, at, None, None)
                    now.objects += 1
                elif now.content_at is not None:
                    yield self._fragment(connection, settlement, "stray_text", None, now.text.strip(feed_lexer.WHITESPACE), now.content_at, None, None)
        now.lexer = feed_lexer.end_state(chunk, now.lexer)
        now.next_seq += 1

    def _settle(self, connection: int, now: _Progress) -> Iterator[Row]:
        """Cut the reads behind a gap and what is still open, leaving ``now`` as it is."""
        now.settlement, now.settled = now.settlement + 1, True
        ahead = replace(now)
        # As many as came early; most connections have none.
        for _, found in sorted((tuple(seq), tuple(read)) for seq, read in self._early.iterator()) if now.early else ():
            yield from self._cut(connection, ahead, *found, now.settlement)
        if ahead.lexer != feed_lexer.OUT:
            yield self._fragment(connection, now.settlement, "unterminated", None, ahead.text, ahead.last_at, None, None)
        elif ahead.content_at is not None:
            yield self._fragment(connection, now.settlement, "stray_text", None, ahead.text.strip(feed_lexer.WHITESPACE), ahead.content_at, None, None)
        yield self._fragment(connection, now.settlement, "complete", None, None, None, None, None)

    def _report(self, connection: int, now: _Progress, whole: bool) -> Iterator[Row]:
        """Say so when the connection's state has changed."""
        state, missing = "open", None
        if now.closing_seq is not None:
            early = sum(1 for seq in self._early.keys() if seq[0] < now.closing_seq) if now.early else 0
            state, missing = "settled" if whole else "damaged", max(0, now.closing_seq - now.next_seq) - early
        if (state, missing) != (now.state, now.missing):
            now.state, now.missing, now.revision = state, missing, now.revision + 1
            yield self._fragment(connection, None, state, None, None, now.closed_at, missing, now.revision)


class FeedIngest:
    """Outputs of a continuous feed ingest below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._rows, self._complete = f"{self.root}/feed", f"{self.root}/complete"

    def start(self, reads: DataFrame, closes: DataFrame | None = None, trigger: str | None = None, quiet_seconds: float | None = None) -> StreamingQuery:
        """Cut and land the stream ``reads``; without a trigger, run over the available input and wait.

        ``closes`` is a stream of connections' ends.  With ``quiet_seconds``
        a connection settles once nothing came for so long, which takes a
        trigger.  Progress depends on both, so keep them for a given root.
        """
        for folder in (self._rows, self._complete):
            lake.make_folder(self.spark, folder)
        rows = reads.select("connection_id", "seq", F.unix_micros("received_at").alias("at"), "chunk", F.lit("read").alias("kind"))
        if closes is not None:
            rows = rows.union(closes.select("connection_id", "seq", F.unix_micros("closed_at"), F.lit(None).cast("string"), F.lit("close")))
        rows = rows.union(self.spark.readStream.schema(_READ_SCHEMA).parquet(self._complete))
        processor = _Connection(quiet_seconds)
        mode = "None" if quiet_seconds is None else "ProcessingTime"
        fragments = rows.groupBy("connection_id").transformWithState(processor, _FRAGMENT_SCHEMA, "Append", mode)
        writer = self._typed(fragments).writeStream.format("parquet").option("path", self._rows).partitionBy("layer")
        return run(self.spark, writer.option("checkpointLocation", f"{self.root}/checkpoint").outputMode("append"), trigger)

    def _typed(self, fragments: DataFrame) -> DataFrame:
        """Objects as events of the landed layer; the rest, and invalid ones, as rejects."""
        at, is_object = F.timestamp_micros("at"), F.col("kind") == "object"
        parsed = feed.typed_objects(fragments, F.when(is_object, F.col("text")))
        event, valid = F.col("event"), is_object & F.col("event.valid")
        rejected = is_object | F.col("kind").isin("stray_text", "unterminated")
        return parsed.select(
            "connection_id",
            "settlement",
            F.when(valid, F.col("position")).alias("position"),
            *[event[f.name].cast(f.dataType).alias(f.name) for f in schemas.ORDER_EVENT.fields],
            F.when(is_object, F.lit("invalid_event")).otherwise(F.col("kind")).alias("reason"),
            F.when(~valid, F.col("text")).alias("fragment"),
            at.alias("at"),
            "missing_reads",
            "revision",
            F.when(valid, "landed").when(rejected, "quarantine").otherwise("connections").alias("layer"),
        )

    def declare_complete(self) -> None:
        """Ask every connection that isn't settled to settle, when the stream runs next."""
        done = self._standing("connections").where("reason = 'complete'").select("connection_id")
        open_ = self._log("connections").select("connection_id").distinct().join(done, "connection_id", "left_anti")
        request = open_.selectExpr("connection_id", "CAST(NULL AS long) AS seq", "CAST(NULL AS long) AS at", "CAST(NULL AS string) AS chunk", "'complete' AS kind")
        if not request.isEmpty():
            request.write.mode("append").parquet(self._complete)

    def _log(self, layer: str) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self._rows).where(F.col("layer") == layer)

    def _standing(self, layer: str) -> DataFrame:
        """Rows of a layer without those of settlements that were taken back."""
        reopened = self._log("connections").where("reason = 'reopened'").select("connection_id", "settlement")
        return self._log(layer).join(reopened, ["connection_id", "settlement"], "left_anti")

    def landed(self, settled: bool | None = None) -> DataFrame:
        """Events landed so far; with ``settled``, only those that a settlement landed, or only the others."""
        rows = self._standing("landed")
        if settled is not None:
            rows = rows.where(F.col("settlement").isNotNull() == settled)
        return rows.withColumnRenamed("at", "landed_at").select(*EVENT_COLUMNS)

    def landed_stream(self) -> DataFrame:
        """The events that no later read can take back, as a stream."""
        rows = self.spark.readStream.schema(_LOG_SCHEMA).parquet(self._rows).where("layer = 'landed' AND settlement IS NULL")
        return rows.withColumnRenamed("at", "landed_at").select(*EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Text that gave no event, with the reason."""
        return self._standing("quarantine").select("connection_id", "reason", "fragment", F.col("at").alias("received_at"))

    def connections(self) -> DataFrame:
        """Latest state of every connection, with its events and rejects once it is settled."""
        latest = self._log("connections").where("revision IS NOT NULL").groupBy("connection_id").agg(F.max(F.struct("revision", "reason", "at", "missing_reads")).alias("last"))
        counts = [
            self._standing(layer).groupBy("connection_id").agg(F.count("*").alias(name)) for layer, name in (("landed", "events"), ("quarantine", "rejects"))
        ]
        settled = F.col("last.reason") == "settled"
        return latest.join(counts[0], "connection_id", "left").join(counts[1], "connection_id", "left").select(
            "connection_id",
            F.col("last.reason").alias("state"),
            F.col("last.at").alias("closed_at"),
            F.col("last.missing_reads").alias("missing_reads"),
            *[F.when(settled, F.coalesce(name, F.lit(0))).alias(name) for name in ("events", "rejects")],
        )
