"""Merkle manifest of a table of documents: one root hash, and a proof for each row.

Each row is a leaf.  Rows of a source form a tree, its leaves in order of
doc_id, and the sources' subroots form a tree on top.  On every level each
run of ``ARITY`` neighbours becomes one parent.  A node finds the others of
its run by equijoins on their computed places; the rows in a run's first
place then emit the parents.  Places spread evenly over tasks, however large
a source is.

A leaf's proof is its ``path``: for each level the hashes left and right of
it.  Whoever holds a row and its path can recompute the root alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.llm.common import settle

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: each one's byte count, a colon and its text, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all hashes in ``path``, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "").cast("binary"), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place in their tree, from 0 in the given order, and the tree's size.

    A range partitioning puts the rows in order over many tasks; counts for
    each tree and task turn a row's place in its task into its place in the tree.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    placed = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = settle(placed.withColumn("task", F.shiftright("at", 33)), "ordered-leaves")
    counts = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return placed.join(counts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the joined hashes of their run's others: those left and those right of each."""
    slot, found = F.col("place") % arity, nodes
    left, right = [F.lit("")], [F.lit("")]
    for step in range(1, arity):
        others = nodes.select("tree", F.col("place").alias("sibling"), F.col("hash").alias(f"hash_{step}"))
        # For pairs this is place XOR 1.
        sibling = F.col("place") - slot + (slot + step) % arity
        found = found.withColumn("sibling", sibling).join(others, ["tree", "sibling"], "left").drop("sibling")
        hash_ = F.coalesce(f"hash_{step}", F.lit(""))
        right.append(F.when(slot + step < arity, hash_).otherwise(""))
        left.append(F.when(slot + step >= arity, hash_).otherwise(""))
    return found.select(*nodes.columns, F.concat(*left).alias("left"), F.concat(*right).alias("right"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, place, size, hash), lowest first, with siblings.

    A tree ends with the level on which its size is 1.
    """
    levels, size = [], leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves
    while True:
        levels.append(settle(_with_siblings(nodes, arity), "tree-level"))
        if size <= 1:
            return levels
        size = -(-size // arity)
        first = levels[-1].where((F.col("size") > 1) & (F.col("place") % arity == 0))
        nodes = first.select(
            "tree",
            (F.col("place") / arity).cast("long").alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.concat("hash", "right").cast("binary"), 256).alias("hash"),
        )


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [level.where("size = 1").select("tree", "hash") for level in levels])


def _with_paths(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The lowest level with ``path`` and the other columns of ``above``, which has one row for each tree."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    step, below = F.array(F.struct("left", "right")), None
    for level in reversed(levels):
        known = level.where("size = 1").join(above, "tree").select(*level.columns, *carried, "path")
        if below is not None:
            parents = below.select("tree", F.col("place").alias("parent"), *carried, "path")
            inner = level.where("size > 1").withColumn("parent", (F.col("place") / arity).cast("long")).join(parents, ["tree", "parent"])
            known = known.union(inner.select(*level.columns, *carried, F.concat(step, "path").alias("path")))
        below = known
    return below


def leaves(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """One leaf per row of ``docs``: doc_id, source, leaf, and received.

    ``received`` is the leaf of the row as someone else holds it, with the
    given expressions in the place of its fields.
    """
    own = {name: F.col(name) for name in FIELDS}
    return docs.select("doc_id", "source", row_digest(*own.values()).alias("leaf"), row_digest(*(own | (received or {})).values()).alias("received"))


def proofs(rows: DataFrame, arity: int = ARITY) -> DataFrame:
    """Build the trees over ``rows`` (as ``leaves`` gives them) and prove each row.

    Returns the columns of ``rows`` with subroot (of the row's source), root,
    and path, one row per row.  Leaves of a source ascend by doc_id, missing
    ids first, and rows that repeat an id by their hash.  Sources ascend by
    their bytes, a missing one first.  An empty table has no root and no rows.
    """
    # A text for each source, the missing one included, that keeps their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    nodes = rows.select(tree.alias("tree"), F.struct(*rows.columns).alias("row"), F.col("leaf").alias("hash"), F.col("doc_id").alias("id"))
    levels = _levels(_numbered(nodes, "id", "hash").drop("id"), arity)
    sources = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    top = _levels(_numbered(sources, "name"), arity)
    whole = _roots(top).select("tree", F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))
    subroots = _with_paths(top, whole, arity).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    proven = _with_paths(levels, settle(subroots, "subroots"), arity)
    return proven.select("row.*", "subroot", "root", "path")
