"""Silver stored by year, so that reports and refreshes touch only the years they need.

Each year's rows lie in a folder of their own, below one for the version that
wrote them.  A small table lists the version that is current for each year;
a refresh writes the years it changes as a new version and then a new list,
so readers see all of a refresh or nothing of it, and no file is removed.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela import schemas
from parcela.operators import silver as silver_ops
from parcela.operators.dedupe import dedupe_orders
from parcela.operators.spatial import CellIndex
from parcela.sources import lake

LANDED_COLUMNS = [f.name for f in schemas.LANDED_ORDERS.fields]
# Silver without the year, which the folder's name gives, and what decides between deliveries of an order.
_STORED = [c for c in schemas.SILVER_COLUMNS if c != "year"] + ["date", "landed_at"]

_TYPES = {f.name: f.dataType.simpleString() for f in (*schemas.SILVER.fields, *schemas.LANDED_ORDERS.fields)}
_SCHEMA = ", ".join(f"{c} {_TYPES[c]}" for c in _STORED) + ", folder string, version string"


def _folder_of(year: Column) -> Column:
    """Folder name of a year's text.  Missing and empty years are told apart by the mark before the text."""
    return F.coalesce(F.concat(F.lit("="), year), F.lit("-"))


def _year_of(folder: Column) -> Column:
    return F.when(folder != "-", F.substring(folder, 2, 1_000_000))


class SilverByYear:
    """The layer below ``base``; without an index for a zone layer that label stays NULL."""

    def __init__(self, spark: SparkSession, base: str, district_index: CellIndex | None, postal_index: CellIndex | None):
        self.spark, self.district_index, self.postal_index = spark, district_index, postal_index
        self._rows, self._list = f"{base.rstrip('/')}/rows", f"{base.rstrip('/')}/years"

    def years(self) -> DataFrame:
        """One row per year: its folder, the version that is current, and its orders."""
        known = lake.read_latest(self.spark, self._list)
        return known if known is not None else self.spark.createDataFrame([], "folder string, version string, orders long")

    def read(self) -> DataFrame:
        """All silver orders, with date and landed_at.  Filters on ``year`` skip the other years' files."""
        # One entry for each year.
        current = [f"{r['folder']}/{r['version']}" for r in self.years().collect()]
        rows = self.spark.createDataFrame([], _SCHEMA) if not current else self.spark.read.schema(_SCHEMA).parquet(self._rows)
        return rows.where(F.concat("folder", F.lit("/"), "version").isin(current)).select(*_STORED, _year_of(F.col("folder")).alias("year"))

    def silver(self) -> DataFrame:
        return silver_ops.conform_silver(self.read())

    def refresh(self, landed: DataFrame) -> DataFrame:
        """Merge newly landed rows into the layer; return year, orders, added and replaced.

        An order already stored changes only if one of the new rows wins over
        it.  Only the years that gain or lose a row are written again.
        """
        new = dedupe_orders(landed.select(*LANDED_COLUMNS)).checkpoint()
        stored = self.read()
        old = _with_ids_of(stored, new, "left_semi").checkpoint()
        winners = dedupe_orders(old.select(*LANDED_COLUMNS).unionByName(new))
        same = reduce(and_, [winners[c].eqNullSafe(old[c]) for c in LANDED_COLUMNS])
        changed = self._enriched(winners.join(old, same, "left_anti")).checkpoint()
        added = _with_ids_of(changed, old, "left_anti").groupBy(_folder_of(F.col("year")).alias("folder")).agg(F.count("*").alias("added"))
        gone = _with_ids_of(old, changed, "left_semi")
        # One value for each year.
        touched = [r[0] for r in changed.select("year").union(gone.select("year")).select(_folder_of(F.col("year"))).distinct().collect()]
        if touched:
            kept = _with_ids_of(stored.where(_folder_of(F.col("year")).isin(touched)), changed, "left_anti")
            self._write(kept.unionByName(changed.select(*kept.columns)), touched)
        summary = self.years().join(added, "folder", "left").select(
            _year_of(F.col("folder")).alias("year"), "orders", F.coalesce("added", F.lit(0)).alias("added"), F.col("folder").isin(touched).alias("replaced")
        )
        return summary.checkpoint()

    def _enriched(self, landed: DataFrame) -> DataFrame:
        rows = silver_ops.split_order_date(landed).withColumns({"comuna": F.lit(None).cast("string"), "codigo_postal": F.lit(None).cast("string")})
        if self.district_index is not None:
            rows = silver_ops.assign_district(rows, self.district_index)
        return rows if self.postal_index is None else silver_ops.assign_postal_code(rows, self.postal_index)

    def _write(self, rows: DataFrame, touched: list[str]) -> None:
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        dealt = rows.select(*_STORED, _folder_of(F.col("year")).alias("folder"), F.lit(version).alias("version"))
        # Rows of a year come from few tasks, and a large year from several.
        dealt.repartition("folder", F.pmod(F.xxhash64("order_id"), F.lit(16))).write.mode("append").option("compression", lake.COMPRESSION).partitionBy("folder", "version").parquet(self._rows)
        written = self.spark.read.parquet(self._rows).where(F.col("version") == version)
        counts = written.groupBy("folder", "version").agg(F.count("*").alias("orders"))
        untouched = self.years().where(~F.col("folder").isin(touched))
        lake.write_version(untouched.unionByName(counts.select(*untouched.columns)).coalesce(1), self._list)


def _with_ids_of(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on order_id, a missing id being an id like any other."""
    ids = others.select(F.col("order_id").alias("other_id")).distinct()
    return rows.join(ids, F.col("order_id").eqNullSafe(F.col("other_id")), how)
