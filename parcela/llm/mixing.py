"""Mix text sources to target weights.

Word counts are summed for each source, targets are derived from the weights,
and each document is then emitted ``floor(rate)`` times plus once more with
probability ``rate - floor(rate)``, where ``rate`` is its source's target
over its source's size.  The extra copy is drawn by hashing the document's id
with a seed, so a rerun gives the same mix.

Among ``SEEDS`` seeds, each source takes the one whose draw comes nearest to
its target.  With few or very unequal documents a single draw can miss by
tens of percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.llm.common import free_name, settle

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEEDS = 64

WORD = r"[^\x20\x09-\x0D]+"


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) for each document and seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _copies(rate: Column, seed: Column | int) -> Column:
    return (F.floor(rate) + (_draw(seed) < rate - F.floor(rate)).cast("long")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Source, source_size, target and rate from the rows' ``source`` and ``size``.

    Sources take the weights in turn, by code point, null last.  They share
    the total size by weight; a source's target stops at ``most`` times its
    size, and the excess goes to the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row for each source.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    # Sources reach their limit in the order of limit over weight.  Those up to
    # some place stand at their limits; the level is what a unit of weight gets
    # from the rest.  The highest level that its own source can take is the answer.
    limit = F.col("source_size") * float(most)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    target = F.least(F.coalesce(level * F.col("weight"), limit), limit)
    return levels.withColumn("target", target).select(
        "source", "source_size", "target", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0).alias("rate")
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size"))


def _with_seeds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the seed whose draw comes nearest to each source's target."""
    rated = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("doc_id", "size", "t.*")
    taken = [F.sum(_copies(F.col("rate"), k) * F.col("size")) for k in range(SEEDS)]
    sums = rated.groupBy(*targets.columns).agg(F.array(*taken).alias("taken"))
    misses = F.transform("taken", lambda total, k: F.struct(F.abs(total - F.col("target")).alias("miss"), k.alias("seed")))
    return sums.select(*targets.columns, F.array_min(misses)["seed"].alias("seed"))


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target, rate and the seed of its draw."""
    targets = settle(source_targets(sizes, weights, most), "source-targets")
    return settle(_with_seeds(sizes, targets), "source-plan")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: doc_id, source, size (its words; 0 for null),
    source_size, target, copies and taken (words taken, repeats counted).
    Repeated rows count one by one and share their draw, as do rows of a
    source that have no id.
    """
    sizes = settle(_word_counts(docs), "word-counts")
    plan = source_plan(sizes, weights, most)
    copies = _copies(F.col("rate"), F.col("seed"))
    return (
        sizes.alias("s")
        .join(plan.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "s.source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    All copies of a row are identical.  Documents without words follow their
    source's rate; in a source without any words none is taken.
    """
    plan = source_plan(settle(_word_counts(docs), "word-counts"), weights, most)
    source, times = free_name(docs, "mixed_source"), free_name(docs, "times")
    copies = plan.select(F.col("source").alias(source), "rate", "seed")
    # The document's own columns may be called rate or seed: name the plan's.
    rate, seed = copies["rate"], copies["seed"]
    taken = docs.join(copies, docs["source"].cast("string").eqNullSafe(copies[source]))
    each = F.array_repeat(F.lit(True), _copies(rate, seed).cast("int"))
    return taken.select(*[docs[c] for c in docs.columns], F.explode(each).alias(times)).drop(times)
