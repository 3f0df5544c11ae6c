"""Stand-in orders for load tests, drawn from the real zones and dimensions.

Every random draw is a hash of (seed, sample_id, purpose), never ``rand()``,
so the same seed and ``n`` give the same rows however Spark splits the work,
and any number of rows can be generated in parallel from ``spark.range``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions.geometry import contains_point
from parcela.operators.spatial import with_edges
from parcela.session import checkpoint_root

# Inclusive event-time range of stand-in orders, as UTC epoch seconds:
# 2021-01-01 00:00:00 and 2024-06-21 00:00:00.
FIRST_EVENT_SECOND = 1609459200
LAST_EVENT_SECOND = 1718928000
MAX_POINT_TRIES = 1000
FIRST_ROUND_TRIES = 16
_MASK_53 = (1 << 53) - 1
_MASK_48 = (1 << 48) - 1


def _h(seed: int, tag: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), *cols)


def _unit(seed: int, tag: str, *cols: Column) -> Column:
    """Uniform double in [0, 1) from 53 hash bits."""
    return (_h(seed, tag, *cols).bitwiseAND(F.lit(_MASK_53))).cast("double") / F.lit(float(1 << 53))


def _pick(seed: int, tag: str, n: Column, *cols: Column) -> Column:
    """Uniform integer in [0, n)."""
    return F.pmod(_h(seed, tag, *cols), n)


def _numbered(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL keys numbered densely 0..k-1 in key order, and k.

    Rows are numbered within their partition of the sorted keys, and each
    partition starts where the ones before it end, so no single task sees all
    keys; the sort makes the numbering independent of the input's partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ids = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias(key)).distinct().orderBy(key).checkpoint(eager=True)
    # The upper bits of the generated id hold the partition, the lower 33 the row in it.
    at = F.monotonically_increasing_id()
    placed = ids.select(key, F.shiftright(at, 33).alias("_part"), at.bitwiseAND(F.lit((1 << 33) - 1)).alias("_at"))
    sizes = placed.groupBy("_part").count().orderBy("_part").collect()
    starts = [0, *itertools.accumulate(row["count"] for row in sizes)]
    # One row for each partition.
    offsets = spark.createDataFrame([(row["_part"], start) for row, start in zip(sizes, starts)], "_part bigint, _start bigint")
    return placed.join(F.broadcast(offsets), "_part").select(key, (F.col("_start") + F.col("_at")).alias("_idx")), starts[-1]


def sample_points_in_zones(spark: SparkSession, zones: DataFrame, n: int = 10000, seed: int = 0) -> DataFrame:
    """``n`` points, each uniform inside a uniformly chosen zone.

    Zones are equally likely whatever their area or label.  A point is drawn
    by retrying uniform points of the zone's bounding box until one lies
    strictly inside (edges and holes excluded); the job fails after
    ``MAX_POINT_TRIES`` misses.
    """
    z = with_edges(zones)
    numbered, k = _numbered(z.select("zone_order"), "zone_order")
    z = z.join(numbered, "zone_order")
    sid = F.col("sample_id")
    samples = spark.range(n).withColumnRenamed("id", "sample_id").withColumn("_idx", _pick(seed, "zone", F.lit(k), sid))
    joined = samples.join(z, "_idx")

    def try_point(acc: Column, i: Column) -> Column:
        x = F.col("min_x") + _unit(seed, "x", sid, i) * (F.col("max_x") - F.col("min_x"))
        y = F.col("min_y") + _unit(seed, "y", sid, i) * (F.col("max_y") - F.col("min_y"))
        hit = contains_point(F.col("edges"), x, y)
        return F.when(acc["found"], acc).otherwise(F.struct(hit.alias("found"), x.alias("x"), y.alias("y")))

    start = F.struct(F.lit(False).alias("found"), F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    # Most draws succeed within a few tries; only rows still missing after
    # the first round pay for the long tail of retries.
    first = F.aggregate(F.sequence(F.lit(0), F.lit(FIRST_ROUND_TRIES - 1)), start, try_point)
    rest = F.aggregate(F.sequence(F.lit(FIRST_ROUND_TRIES), F.lit(MAX_POINT_TRIES - 1)), start, try_point)
    out = joined.withColumn("_f", first).withColumn("_p", F.when(F.col("_f.found"), F.col("_f")).otherwise(rest)).select(
        "sample_id",
        "zone_order",
        F.when(F.col("_p.found"), F.col("_p.x"))
        .otherwise(F.raise_error(F.lit(f"no point inside the zone after {MAX_POINT_TRIES} tries")))
        .alias("longitude"),
        F.col("_p.y").alias("latitude"),
    )
    return out


def _with_keys(samples: DataFrame, customers: DataFrame, employees: DataFrame, seed: int) -> DataFrame:
    """``samples`` with a customer_id and an employee_id drawn for each sample_id."""
    for keys, key, tag in ((customers, "customer_id", "customer"), (employees, "employee_id", "employee")):
        numbered, count = _numbered(keys, key)
        samples = samples.withColumn("_idx", _pick(seed, tag, F.lit(max(count, 1)), F.col("sample_id"))).join(numbered, "_idx").drop("_idx")
    return samples


def sample_dimension_keys(spark: SparkSession, customers: DataFrame, employees: DataFrame, n: int = 10000, seed: int = 0) -> DataFrame:
    """``n`` (customer_id, employee_id) pairs drawn uniformly with replacement.

    Keys are the distinct non-NULL ids, so repeated snapshot rows do not
    raise an id's chance.  Without any key on one side there are no pairs.
    """
    samples = spark.range(n).withColumnRenamed("id", "sample_id")
    return _with_keys(samples, customers, employees, seed).select("sample_id", "customer_id", "employee_id")


def _event_time_text(seconds: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss`` of epoch seconds, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    sod = F.pmod(seconds, F.lit(86400))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(sod, F.lit(60))),
    )


def _uuid4(seed: int, sid: Column) -> Column:
    """Lower-case version-4 UUID text, unique per sample_id (n < 2^48)."""
    def hex_of(v: Column, width: int) -> Column:
        return F.lpad(F.lower(F.hex(v)), width, "0")

    h1 = _h(seed, "uuid-a", sid)
    h2 = _h(seed, "uuid-b", sid)
    time_low = hex_of(F.shiftrightunsigned(h1, 32), 8)
    time_mid = hex_of(F.shiftrightunsigned(h1, 16).bitwiseAND(F.lit(0xFFFF)), 4)
    version = F.concat(F.lit("4"), hex_of(h1.bitwiseAND(F.lit(0xFFF)), 3))
    variant = hex_of(F.lit(0x8000).bitwiseOR(h2.bitwiseAND(F.lit(0x3FFF))), 4)
    # The last part is the sample_id under a mask of the seed: no two are equal, and none overflows.
    node = hex_of(sid.bitwiseXOR(_h(seed, "uuid-node")).bitwiseAND(F.lit(_MASK_48)), 12)
    return F.concat_ws("-", time_low, time_mid, version, variant, node)


def synthesize_orders(spark: SparkSession, zones: DataFrame, customers: DataFrame, employees: DataFrame, n: int = 10000, seed: int = 0) -> DataFrame:
    """``n`` stand-in orders shaped like landed orders."""
    points = sample_points_in_zones(spark, zones, n, seed)
    sid = F.col("sample_id")
    span = LAST_EVENT_SECOND - FIRST_EVENT_SECOND + 1
    seconds = F.lit(FIRST_EVENT_SECOND) + _pick(seed, "date", F.lit(span), sid)
    return _with_keys(points, customers, employees, seed).select(
        "sample_id",
        F.col("latitude").cast("float").alias("latitude"),
        F.col("longitude").cast("float").alias("longitude"),
        _event_time_text(seconds).alias("date"),
        "customer_id",
        "employee_id",
        (F.lit(1) + _pick(seed, "quantity", F.lit(100), sid)).cast("int").alias("quantity_products"),
        _uuid4(seed, sid).alias("order_id"),
    )
