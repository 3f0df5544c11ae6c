"""Exclusive prefix scans over ordered rows, in bounded groups.

Some answers depend on everything before a row in a long ordered sequence
(a feed connection's lexer state, the number of objects before a chunk).
A window over the whole sequence would sort one connection in one task, and
one connection may hold a large share of all rows.  Instead the scan works
on a tree: rows are grouped ``branching`` at a time by ``key div B``, each
group is folded with an associative ``combine``, groups are grouped again,
and so on until one group per partition remains.  Prefixes then flow back
down, each group numbering at most ``branching`` children.  Every group is
bounded, every level is an ordinary aggregate and join, and the number of
levels grows with the logarithm of the longest sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.session import checkpoint_root

DEFAULT_BRANCHING = 256


def levels_for(max_key: int, branching: int = DEFAULT_BRANCHING) -> int:
    levels = 1
    while branching**levels <= max_key:
        levels += 1
    return levels


def max_order_key(df: DataFrame, order_col: str) -> int:
    """Largest order key (a single scalar aggregate)."""
    return df.agg(F.max(order_col)).first()[0] or 0


def _by_key(a: Column, b: Column) -> Column:
    return F.when(a["_k"] < b["_k"], F.lit(-1)).when(a["_k"] > b["_k"], F.lit(1)).otherwise(F.lit(0))


def exclusive_scan(
    df: DataFrame,
    partition_col: str,
    order_col: str,
    value: Column,
    combine: Callable[[Column, Column], Column],
    identity: Column,
    payload: dict[str, Column],
    out_col: str = "prefix",
    max_key: int | None = None,
    branching: int | None = None,
    step: Callable[[Column, Column], Column] | None = None,
    seed: Column | None = None,
    shared: dict[str, Column] | None = None,
) -> DataFrame:
    """Fold ``value`` over all earlier rows of each partition.

    Returns one row per distinct (partition, order key) with the
    ``payload`` columns and ``out_col``, the fold of the values of all
    earlier keys.  Rows repeating a key are taken as copies and counted
    once.  ``order_col`` is a non-negative integer; ``combine(a, b)`` is
    associative with ``identity`` neutral and ``a`` preceding ``b``.

    By default ``out_col`` is the monoid prefix.  With ``step`` and ``seed``
    it is instead a running state: ``seed`` before a partition's first row
    and ``step(state, value)`` after each row, which must equal applying
    the combined values (``step(step(s, a), b) == step(s, combine(a, b))``).
    Only that small state travels down the tree.

    ``value`` and the payload are computed after rows meet their level-0
    group, spread over ``spark.sql.shuffle.partitions`` tasks, and level 0
    is checkpointed, so whatever computes them runs once.  A costly column
    that several of them use belongs in ``shared``: it is computed once for
    each row, and they refer to it by name.
    """
    branching = branching or DEFAULT_BRANCHING
    if max_key is None:
        max_key = max_order_key(df, order_col)
    levels = levels_for(max_key, branching)
    names = list(payload)
    step = step or combine
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns({"_p": F.col(partition_col), "_k": F.col(order_col).cast("bigint")}).withColumn(
        "_pk", F.floor(F.col("_k") / F.lit(branching)).cast("bigint")
    )
    keyed = keyed.repartition(n_parts, "_p", "_pk").withColumns(shared or {})
    items = keyed.select(
        "_p", "_k", "_pk", value.alias("_v"), F.struct(*[c.alias(n) for n, c in payload.items()]).alias("_pl")
    )
    groups = []
    for level in range(levels):
        fields = ["_k", "_v"] + (["_pl"] if level == 0 else [])
        ch = F.array_sort(F.collect_list(F.struct(*fields)), _by_key)
        if level > 0:
            items = items.withColumn("_pk", F.floor(F.col("_k") / F.lit(branching)).cast("bigint"))
        g = (
            items.groupBy("_p", "_pk")
            .agg(ch.alias("_ch"))
            .withColumn("_ch", F.filter("_ch", lambda x, i: (i == 0) | (F.get(F.col("_ch"), i - 1)["_k"] != x["_k"])))
            .withColumn("_tot", F.aggregate("_ch", identity, lambda acc, c: combine(acc, c["_v"])))
        )
        if level == 0:
            # Level 0 holds every row and its payload and feeds both passes:
            # write it once instead of recomputing it, cutting the lineage.
            checkpoint_root(df.sparkSession)
            g = g.checkpoint(eager=True)
        groups.append(g)
        items = g.select("_p", F.col("_pk").alias("_k"), F.col("_tot").alias("_v"))

    state = groups[-1].select("_p", "_pk").withColumn("_pre", identity if seed is None else seed)
    for level in range(levels - 1, -1, -1):
        g = groups[level]
        joined = g.select("_p", "_pk", "_ch").join(state, ["_p", "_pk"])
        pre_type = joined.schema["_pre"].dataType.simpleString()
        runs = F.aggregate(
            "_ch",
            F.struct(F.col("_pre").alias("acc"), F.array().cast(f"array<{pre_type}>").alias("out")),
            lambda st, c: F.struct(step(st["acc"], c["_v"]).alias("acc"), F.array_append(st["out"], st["acc"]).alias("out")),
            lambda st: st["out"],
        )
        withpre = joined.withColumn("_runs", runs)
        if level > 0:
            rows = F.transform("_ch", lambda c, i: F.struct(c["_k"].alias("k"), F.get(F.col("_runs"), i).alias("pre")))
            state = withpre.select("_p", F.explode(rows).alias("_e")).select(
                "_p", F.col("_e.k").alias("_pk"), F.col("_e.pre").alias("_pre")
            )
        else:
            rows = F.transform(
                "_ch",
                lambda c, i: F.struct(
                    c["_k"].alias("k"), c["_pl"].alias("pl"), F.get(F.col("_runs"), i).alias("pre")
                ),
            )
            out = withpre.select("_p", F.explode(rows).alias("_e"))
            return out.select(
                F.col("_p").alias(partition_col),
                F.col("_e.k").alias(order_col),
                *[F.col(f"_e.pl.{n}").alias(n) for n in names],
                F.col("_e.pre").alias(out_col),
            )
    raise AssertionError("unreachable")
