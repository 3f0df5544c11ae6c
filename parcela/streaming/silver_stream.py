"""Keep silver (and what depends on it) current as landed orders stream in.

Landed rows arrive in any order, an order_id may be redelivered with a row
that wins over the one kept, and event dates are years old, so no watermark
can drop anything.  Spark's keyed state (RocksDB on the executors, saved with
the stream's checkpoint) holds the winner of each order_id, by hash bucket of
ids.  A micro-batch looks up only the ids it brings; what came before is not
read again.

What leaves the state is a stream of changes: ``op`` 1 for a row that becomes
its order's winner and -1 for the row it replaces, both with a ``revision``
number.  Spark's file sink appends them exactly once.  Silver is the changes
that nothing took back, and totals are streaming aggregates in which a
replaced row counts as minus one.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from parcela import schemas
from parcela.operators import silver as silver_ops
from parcela.operators.dedupe import WINNER_ORDER
from parcela.operators.spatial import CellIndex
from parcela.plans.reports import DEFAULT_YEARS, in_years
from parcela.session import RECOMMENDED_CONF, STATE_STORE
from parcela.sources import lake

LANDED_COLUMNS = [f.name for f in schemas.LANDED_ORDERS.fields]

# A kept row: the landed columns (the time as microseconds), its zones and its revision.
_KEPT = [*LANDED_COLUMNS, "comuna", "codigo_postal", "revision"]
_KEPT_SCHEMA = (
    "latitude float, longitude float, date string, customer_id long, employee_id long, quantity_products int, "
    "order_id string, landed_at long, comuna string, codigo_postal string, revision int"
)
CHANGE_SCHEMA = _KEPT_SCHEMA.replace("landed_at long", "landed_at timestamp") + ", op int, day string, month string, year string, time string"

# Held while a stream starts with a session setting of its own.
_STARTING = threading.Lock()

# Groups of order ids.  A stream's checkpoint depends on it, and no more tasks than this can share the state.
BUCKETS = 1024


def file_stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.LANDED_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_stream_path(spark, path))


# ----------------------------------------------------------- winners by order


def _rank(row) -> tuple:
    """Sort key of the winner rule: fields in order, NULLs last, NaN after all numbers."""
    values = (row[_KEPT.index(column)] for column in WINNER_ORDER)
    return tuple((v is None, isinstance(v, float) and math.isnan(v), 0 if v is None or v != v else v) for v in values)


class _Winners(StatefulProcessor):
    """Keeps the winner of each order id in a bucket and reports every change."""

    _change = Row(*_KEPT, "op")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._kept = handle.getMapState("winners", "id string", _KEPT_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        best = {}
        for row in rows:
            held = best.get(row["id"])
            if held is None or _rank(row) < _rank(held):
                best[row["id"]] = row
        # Each lookup is a call to the JVM; a bucket without orders needs none.
        known = self._kept.exists()
        for order, row in best.items():
            old = self._kept.getValue((order,)) if known else None
            if old is not None and _rank(old) <= _rank(row):
                continue
            new = (*tuple(row)[: len(_KEPT) - 1], 0 if old is None else old[-1] + 1)
            self._kept.updateValue((order,), new)
            yield self._change(*new, 1)
            if old is not None:
                yield self._change(*old, -1)

    def close(self) -> None:
        pass


def winner_changes(landed: DataFrame, district_index: CellIndex | None, postal_index: CellIndex | None, buckets: int = BUCKETS) -> DataFrame:
    """Changes to the winners of a stream of landed orders (``CHANGE_SCHEMA``).

    Without an index for a zone layer, that layer's label stays NULL.  Rows
    get their zones before they are kept, so that a row that is taken back
    carries the labels it was given, even if the layers have changed since.
    """
    rows = landed.select(*LANDED_COLUMNS).withColumns({"comuna": F.lit(None).cast("string"), "codigo_postal": F.lit(None).cast("string")})
    if district_index is not None:
        rows = silver_ops.assign_district(rows, district_index)
    if postal_index is not None:
        rows = silver_ops.assign_postal_code(rows, postal_index)
    rows = rows.withColumns({"landed_at": F.unix_micros("landed_at"), "revision": F.lit(0)}).select(
        *_KEPT,
        # State keys can't be null: ids start with "=", and a missing one is "-".
        F.coalesce(F.concat(F.lit("="), "order_id"), F.lit("-")).alias("id"),
        F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias("bucket"),
    )
    changes = rows.groupBy("bucket").transformWithState(_Winners(), f"{_KEPT_SCHEMA}, op int", "Append", "None")
    return silver_ops.split_order_date(changes.withColumn("landed_at", F.timestamp_micros("landed_at")))


# ------------------------------------------------------------ logs of changes


class ChangeLog:
    """A table of changes below ``folder``, written and read by streams."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.rows = f"{folder}/rows"

    def write(self, changes: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Append the stream ``changes``; without a trigger, run over the available input and wait."""
        lake.make_folder(self.spark, self.rows)
        writer = changes.writeStream.format("parquet").option("path", self.rows).option("checkpointLocation", f"{self.folder}/checkpoint")
        return run(self.spark, writer.outputMode("append"), trigger)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.rows)

    def current(self) -> DataFrame:
        """The rows that no later change took back, without op and revision.

        Only the few rows taken back are looked up; the others stay where they are.
        """
        log = self.spark.read.schema(self.schema).parquet(self.rows)
        gone = log.where("op = -1").select(F.col("order_id").alias("gone_id"), F.col("revision").alias("gone_revision"))
        same = F.col("order_id").eqNullSafe(F.col("gone_id")) & (F.col("revision") == F.col("gone_revision"))
        return log.where("op = 1").join(gone, same, "left_anti").drop("op", "revision")


def run(spark: SparkSession, writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a stream every ``trigger``, or run it once over the available input and wait.

    Keyed state needs the RocksDB store, which isn't Spark's default.  A
    stream copies the session's settings when it starts, so the session has
    its own back afterwards.  Streams of several threads start one by one, or
    one would take the setting away from another.
    """
    with _STARTING:
        own = spark.conf.get(STATE_STORE, None)
        spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
        try:
            query = (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()
        finally:
            if own is None:
                spark.conf.unset(STATE_STORE)
            else:
                spark.conf.set(STATE_STORE, own)
    if not trigger:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------- totals


def net_totals(changes: DataFrame, *keys: str) -> DataFrame:
    """Orders and units for each combination of ``keys``, rows taken back subtracted.

    ``units`` is NULL where no order has a quantity, as a plain sum would be.
    """
    quantity = F.col("quantity_products").cast("long")
    sums = changes.groupBy(*keys).agg(
        F.sum("op").alias("orders"), F.sum(F.col("op") * quantity).alias("sum"), F.sum(F.when(quantity.isNotNull(), F.col("op"))).alias("valued")
    )
    return sums.select(*keys, "orders", F.when(F.col("valued") > 0, F.col("sum")).alias("units"))


def publish_totals(totals: DataFrame, publish: Callable[[DataFrame], None], checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Hand the whole table of a streaming aggregate to ``publish`` after each micro-batch.

    The table's size follows its keys, not the orders behind it.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where("orders > 0").persist()
        try:
            publish(kept)
        finally:
            kept.unpersist()

    return run(totals.sparkSession, totals.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint), trigger)


def district_units(totals: DataFrame) -> DataFrame:
    """Units per district from totals by ``comuna`` and any other keys."""
    return (
        totals.groupBy(F.col("comuna").alias("Comuna"))
        .agg(F.sum("units").cast("long").alias("total_quantity_products_sells"))
        .orderBy(F.col("total_quantity_products_sells").desc_nulls_last())
    )


def district_customers(totals: DataFrame) -> DataFrame:
    """Distinct customers per district from totals by ``comuna`` and ``customer_id``."""
    return totals.groupBy(F.col("comuna").alias("Comuna")).agg(F.count("customer_id").alias("num_customers")).orderBy(F.col("num_customers").desc())


_GOLD_KEYS = ("report", "comuna", "customer_id", "employee_id", "sale_year")


def gold_totals(changes: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Totals behind the gold reports, all kept by one streaming aggregate."""

    def keys(report: str, **columns) -> Column:
        kinds = {"comuna": "string", "customer_id": "long", "employee_id": "long", "sale_year": "int"}
        return F.struct(F.lit(report).alias("report"), *[columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])

    groups = F.array(
        keys("district", comuna=F.col("comuna"), customer_id=F.col("customer_id")),
        keys("customer", customer_id=F.col("customer_id")),
        keys("employee", employee_id=F.col("employee_id"), sale_year=F.col("year")),
    )
    return net_totals(in_years(changes, years).select("op", "quantity_products", F.explode(groups).alias("keys")).select("op", "quantity_products", "keys.*"), *_GOLD_KEYS)


def gold_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """The gold reports that are sums over orders, from ``gold_totals``."""
    of = {report: totals.where(F.col("report") == report) for report in ("district", "customer", "employee")}
    return {
        "units_by_customer": of["customer"].select("customer_id", F.col("units").alias("total_quantity_products")).orderBy(F.col("total_quantity_products").desc_nulls_last()),
        "units_by_employee_year": of["employee"]
        .select("employee_id", "sale_year", F.col("units").alias("total_quantity_products_sells"))
        .orderBy(F.col("employee_id").asc_nulls_first(), F.col("sale_year").asc_nulls_first()),
        "units_by_district": district_units(of["district"]),
        "customers_by_district": district_customers(of["district"]),
    }
