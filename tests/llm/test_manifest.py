"""The Merkle manifest against trees built one node at a time.  All documents are made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcela.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, Place int, hash string"


def joined_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(values):
    return joined_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree_over(hashes, arity):
    """The root, and for each hash the runs on its way there as (left, right)."""
    paths, below, level = [[] for _ in hashes], [[i] for i in range(len(hashes))], list(hashes)
    while len(level) > 1:
        above, grouped = [], []
        for start in range(0, len(level), arity):
            run = level[start : start + arity]
            for slot in range(len(run)):
                for leaf in below[start + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            above.append(joined_hash(*run))
            grouped.append(sum(below[start : start + arity], []))
        level, below = above, grouped
    return level[0], paths


def expected(rows, arity):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is not None, row[0] or 0, leaf_hash(row[:5])))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: (sorted(by_source[name]), *tree_over([leaf for *_, leaf in sorted(by_source[name])], arity)) for name in names}
    root, tops = tree_over([trees[name][1] for name in names], arity)
    found = Counter()
    for name, top in zip(names, tops):
        leaves, subroot, paths = trees[name]
        for (_, _, leaf), path in zip(leaves, paths):
            found[leaf, subroot, root, tuple(path + top)] += 1
    return found


ROWS = [(i, ["hot", "hot", "hot", "b", "é", "Z", "", None][i % 8], "en", i, f"text {i}\n") for i in range(150)]
ROWS += [(500, "single", None, None, None), (None, "b", None, None, "x"), (None, "b", None, None, "x"), (3, "b", "en", 3, "again"), (3, "b", "en", 3, "again"), (-4, "-", "", 0, "")]


@pytest.mark.parametrize("arity, rows", [(3, ROWS), (2, ROWS), (3, ROWS[:1]), (3, ROWS[:4])])
def test_proofs_equal_trees_built_by_hand(spark, arity, rows):
    docs = spark.createDataFrame([(*row, "t", 1, "h") for row in rows], SCHEMA).repartition(4)
    proven = manifest.proofs(manifest.leaves(docs), arity).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert Counter((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in proven) == expected(rows, arity)
    assert all(r["folded"] == r["root"] for r in proven)


def test_a_changed_field_is_found(spark):
    docs = spark.createDataFrame([(*row, "t", 1, "h") for row in ROWS[:20]], SCHEMA)
    received = {"lang": F.when(F.col("doc_id") == 7, "de").otherwise(F.col("lang"))}
    proven = manifest.proofs(manifest.leaves(docs, received)).where(manifest.folded_root(F.col("received"), F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in proven.collect()] == [7]


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.proofs(manifest.leaves(spark.createDataFrame([], SCHEMA))).count() == 0
