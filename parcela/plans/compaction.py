"""Rewrite the landed orders, which arrive in many small files, into few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.functions.dates import utc_day
from parcela.sources import lake

ROWS_PER_FILE = 1_000_000


def _content(rows: DataFrame, columns: list[str]) -> tuple:
    """Row count and an order-free checksum of the given columns."""
    checksum = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return tuple(rows.agg(F.count(F.lit(1)), checksum).first())


def compact_by_day(landed: DataFrame, base: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``landed`` as a layer split by ``landing_day``, with few files a day.

    A day gets one file for each started ``rows_per_file`` rows at most.  The
    new layer replaces an older one only after its rows were found equal to
    the input's.  Returns landing_day, row_count and files of what was written.
    """
    rows = landed.withColumns({"landing_day": utc_day("landed_at"), "_row": F.monotonically_increasing_id()})
    files = landed.groupBy(utc_day("landed_at").alias("landing_day")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    # All rows of one (day, file) pair meet in one task, and a task writes one file for each day.
    dealt = rows.join(files, "landing_day", "left").withColumn("_file", F.col("_row") % F.coalesce("_files", F.lit(1)))
    dealt = dealt.repartition("landing_day", "_file").select(*landed.columns, "landing_day")

    def check(written: DataFrame) -> None:
        before, after = _content(landed, landed.columns), _content(written, landed.columns)
        if before != after:
            raise RuntimeError(f"compacted layer differs from its input: {after} instead of {before} (rows, checksum)")

    written = lake.write_checked_version(dealt, base, ["landing_day"], check)
    per_file = written.groupBy("landing_day", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("landing_day").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).cast("int").alias("files"))
