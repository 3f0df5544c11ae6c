"""Lake sinks: Parquet layers and catalog tables.

Layout under a lake root (any Hadoop-compatible URI):

* ``landed/``       - bronze: typed order events of the whole feed, replaced when it grows
* ``quarantine/``   - feed text that yields no event, replaced likewise
* ``recovered/``    - rejected events that wider typing rules accept
* ``bronze_by_day/`` - landed orders compacted by landing day
* ``silver/``       - silver orders
* ``customers/``, ``employees/`` - dimension snapshots, replaced on load
* ``gold/<report>/`` - one folder per gold report, replaced on refresh

Writes are gzip Parquet and never delete anything.  A layer that is
"replaced" gets a new version folder and readers take the latest committed
one; what streams append is committed by Spark's own file sink.  Catalog tables
are external tables over those folders: re-publishing re-points the table
and never copies or appends rows.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "gzip"


def layer_path(lake: str, layer: str) -> str:
    return f"{lake.rstrip('/')}/{layer}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def path_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Modification time and length of a file or folder: they change when it is replaced."""
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).getModificationTime(), fs.getContentSummary(hpath).getLength()


def _committed_children(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``base`` starting with ``prefix`` whose write committed."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def write_version(df: DataFrame, base: str, tag: str | None = None) -> str:
    """Write ``df`` as a new version of the layer at ``base``; return its folder.

    A layer is replaced by adding a newer version, never by deleting the old
    one: readers take the latest committed version, so they never see a
    half-written copy, and no existing file is removed.  Retiring old
    versions is left to the storage's retention policy.  ``tag`` ends the
    folder's name, for ``refresh_layer`` to find.
    """
    path = f"{base.rstrip('/')}/v{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    return path


def write_checked_version(df: DataFrame, base: str, partition_by: list[str], check: Callable[[DataFrame], None]) -> DataFrame:
    """Write a new version that readers take only once ``check`` has passed it.

    The write leaves out the commit marker.  ``check`` gets the rows as
    written and raises if they are wrong; the older version then stays the
    latest one.
    """
    spark = df.sparkSession
    path = f"{base.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(*partition_by)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    written = read_layer(spark, path, df.schema)
    check(written)
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker, True).close()
    return written


def refresh_layer(spark: SparkSession, base: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The layer at ``base``, built anew if the files at ``source`` changed since its latest version."""
    modified, length = path_version(spark, source)
    tag = f"{zlib.crc32(source.encode()):08x}-{modified:x}-{length:x}"
    latest = latest_version(spark, base)
    if latest is None or not latest.endswith(tag):
        latest = write_version(build(), base, tag)
    return read_layer(spark, latest)


def latest_version(spark: SparkSession, base: str) -> str | None:
    names = _committed_children(spark, base, "v")
    return f"{base.rstrip('/')}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The latest committed version of the layer at ``base`` (None if there is none)."""
    path = latest_version(spark, base)
    return None if path is None else read_layer(spark, path, schema)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, so that a stream can start before anything is written there."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_table(spark: SparkSession, name: str, path: str, schema=None) -> DataFrame:
    """Register (or re-point) an external Parquet table over ``path``.

    Dropping an external table removes only its definition, never files, so
    publishing is idempotent.  A managed table of the same name is refused
    rather than dropped, since dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def load_dimension(spark: SparkSession, source: DataFrame, lake: str, layer: str, table: str) -> DataFrame:
    """Copy a dimension snapshot into the lake as the layer's new version.

    The catalog table is re-pointed at the new copy, so loading the same
    snapshot twice leaves exactly one copy visible.
    """
    path = write_version(source, layer_path(lake, layer))
    return publish_table(spark, table, path, schema=source.schema)


def write_gold_reports(spark: SparkSession, reports: dict[str, DataFrame], lake: str) -> dict[str, str]:
    """Store each report as a new version of its own folder under ``gold/``."""
    return {name: write_version(df, layer_path(lake, f"gold/{name}")) for name, df in reports.items()}
