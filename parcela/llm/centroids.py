"""K-means clusters of vectors, exact on an integer grid, with the dimensions split over tasks.

Vectors are stored by tile (a few thousand rows) and by block of dimensions,
and stay where they are.  In each round the tasks of a block compute exact
partial distances from their columns to the centroids' slices, the blocks'
distances are added for each tile and give the nearest centroid, and each
block then moves its own slices.  Only distances, the chosen clusters and
sums of one row for each cluster travel between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.common import settle, slices

TILE_ROWS = 4096
BLOCK_DIMENSIONS = 32
# Squared distances of larger coordinates could leave 64-bit integers.
LARGEST = 1 << 27


def grid(vector: Column, dimensions: int, scale: int) -> Column:
    """``vector`` as the integers floor(scale * x); null unless it has ``dimensions`` usable components."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    points = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("int"))
    return F.when((F.size(vector) == dimensions) & usable, points)


def _tiles(points: DataFrame, dimensions: int) -> DataFrame:
    """Cut ``points`` (vec_id, point) into tiles: tile, block, the rows' vec_ids (with block 0) and values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in slices(batches, TILE_ROWS):
            matrix = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            for block, at in enumerate(range(0, dimensions, BLOCK_DIMENSIONS)):
                ids = [batch.column(0).to_pylist() if block == 0 else None]
                values = [matrix[:, at : at + BLOCK_DIMENSIONS].astype("<i4").tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tile]), pa.array([block]), pa.array(ids, pa.list_(pa.int64())), pa.array(values)], ["tile", "block", "vec_ids", "values"]
                )
            tile += 1

    return settle(points.mapInArrow(run, "tile long, block long, vec_ids array<long>, values binary"), "vector-tiles")


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The same numbers, none negative, in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _narrow(a.astype("i8") + b.astype("i8"))


def _partial_distances(values: np.ndarray, slice_: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, over one block of dimensions."""
    wide = values.astype("i8")
    return _narrow(np.stack([np.einsum("ij,ij->i", d, d) for d in (wide - c for c in slice_)], axis=1))


def _cluster_sums(values: np.ndarray, chosen: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of each cluster, and their number in the last column."""
    members = [values[chosen == k] for k in range(count)]
    return np.stack([np.append(rows.sum(axis=0, dtype="i8"), len(rows)) for rows in members])


def _place(key: tuple[int, int]) -> int:
    block, tile = key
    return tile * 31 + (tile >> 32) + block


def _distances(shards: RDD, centroids: np.ndarray, partitions: int) -> RDD:
    """Distances of each tile's rows to all centroids: the blocks' parts, added."""

    def part(shard):
        (block, tile), values = shard
        at = block * BLOCK_DIMENSIONS
        return tile, _partial_distances(values, centroids[:, at : at + BLOCK_DIMENSIONS])

    return shards.map(part).reduceByKey(_add, partitions)


def _moved(shards: RDD, centroids: np.ndarray, partitions: int) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    count, blocks = len(centroids), range(-(-centroids.shape[1] // BLOCK_DIMENSIONS))
    chosen = _distances(shards, centroids, partitions).mapValues(lambda d: _narrow(d.argmin(axis=1)))
    # Dealt like the shards, so that the join moves the choices and no vector.
    sent = chosen.flatMap(lambda t: [((block, t[0]), t[1]) for block in blocks]).partitionBy(partitions, _place)
    members = shards.mapValues(lambda v: (0, v)).union(sent.mapValues(lambda c: (1, c))).groupByKey(partitions, _place)

    def sums(group):
        (block, _), parts = group
        (_, values), (_, choice) = sorted(parts, key=lambda part: part[0])
        return block, _cluster_sums(values, choice, count)

    def update(item):
        block, total = item
        at = block * BLOCK_DIMENSIONS
        old, size = centroids[:, at : at + BLOCK_DIMENSIONS], total[:, -1:]
        return block, np.where(size > 0, total[:, :-1] // np.maximum(size, 1), old)

    slices_ = members.map(sums).reduceByKey(np.add, partitions).map(update).collectAsMap()
    return np.concatenate([slices_[block] for block in blocks], axis=1)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, clusters, distances in zip(*batch.columns):
            columns = [ids.values, np.frombuffer(clusters.as_py(), "<i4"), np.frombuffer(distances.as_py(), "<i8")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "cluster", "distance"])


def cluster(vectors: DataFrame, count: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) around ``count`` centroids by Lloyd's rounds.

    Vectors take part if they have ``dimensions`` components, none of them
    null, not finite or too large for exact distances (131,072 at the default
    scale).  Each component x counts as floor(scale * x).  The first centroids
    are the vectors whose ids, after the seed and a colon, have the smallest
    SHA-256; fewer vectors than ``count`` give fewer centroids.  Rows that
    repeat or lack an id are vectors like any other.

    One row per vector: vec_id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all) and centroid,
    the final one of the cluster.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), grid(F.col("embedding"), dimensions, scale).alias("point")).where("point IS NOT NULL")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "point").limit(count).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([row["point"] for row in first], "i8")
    tiles, partitions = _tiles(points, dimensions), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def shard(row):
        width = min(BLOCK_DIMENSIONS, dimensions - row["block"] * BLOCK_DIMENSIONS)
        return (row["block"], row["tile"]), np.frombuffer(row["values"], "<i4").reshape(-1, width)

    shards = tiles.select("block", "tile", "values").rdd.map(shard).partitionBy(partitions, _place).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        centroids = _moved(shards, centroids, partitions)
    nearest = _distances(shards, centroids, partitions).map(
        lambda t: (t[0], bytearray(t[1].argmin(axis=1).astype("<i4").tobytes()), bytearray(t[1].min(axis=1).astype("<i8").tobytes()))
    )
    nearest = settle(spark.createDataFrame(nearest, "tile long, clusters binary, distances binary"), "nearest-centroids")
    shards.unpersist()
    rows = tiles.where("block = 0").join(nearest, "tile").select("vec_ids", "clusters", "distances")
    rows = settle(rows.mapInArrow(_unpacked, "vec_id long, cluster int, distance long"), "clusters")
    # One row for each centroid.
    sums = {row["cluster"]: row["inertia"] for row in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    final = [(k, total, sum(sums.values()), centroids[k].tolist()) for k, total in sums.items()]
    table = spark.createDataFrame(final, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
