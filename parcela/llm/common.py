"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.session import scratch_path

# Rows that a Python task turns into Python objects at once.
SLICE_ROWS = 512


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage: what was costly to compute is computed once, and a lost
    executor costs a re-read instead of a re-run.  The files also tell the
    optimizer the table's true size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def fold_of(id_column: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def kept_rows(docs: DataFrame, verdicts: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps, each key once.

    ``verdicts`` has a boolean ``kept`` and the columns named by ``keys``,
    whose values say how to compute them from ``docs``.  Only the keys that go
    or repeat are joined; rows with a key that ``verdicts`` lacks stay.
    """
    named = {key: free_name(docs, f"verdict_{key}") for key in keys}
    tagged = docs.withColumns({named[key]: column for key, column in keys.items()})
    counted = verdicts.groupBy(*keys).agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    counted = settle(counted.where(~F.col("kept") | (F.col("rows") > 1)), "verdicts")
    same = reduce(and_, [tagged[named[key]].eqNullSafe(counted[key]) for key in keys])
    single = tagged.join(counted, same, "left_anti")
    repeated = tagged.join(counted.where("kept"), same, "left_semi").dropDuplicates(list(named.values()))
    return single.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
