"""Dimension-sharded k-means against whole-matrix rounds in NumPy, on vectors drawn for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from parcela.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, tile int"


def whole_matrix(ids, vectors, count, rounds):
    """Cluster, squared distance and centroids by the plain definition."""
    points = np.floor(1024 * np.array(vectors, "f8")).astype("i8")
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), points[i].tolist()))
    centres = points[order[:count]]
    for done in range(rounds + 1):
        distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if done < rounds:
            centres = np.stack([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else centres[k] for k in range(len(centres))])
    return nearest, distances.min(axis=1), centres


@pytest.mark.parametrize("dimensions", [64, 40, 3])
def test_rounds_equal_whole_matrix_rounds(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(500, dimensions)).round(2)
    vectors[100:140] = vectors[99]
    ids = [*range(498), None, 7]
    rows = [(i, v.tolist(), "x", 1) for i, v in zip(ids, vectors)]
    # Vectors that take no part.
    plain = vectors[0].tolist()
    rows += [(900, None, "x", 1), (901, [], "x", 1), (902, plain + [0.0], "x", 1), (903, plain[1:] + [None], "x", 1)]
    rows += [(904, plain[1:] + [float("nan")], "x", 1), (905, plain[1:] + [float("-inf")], "x", 1), (906, plain[1:] + [1e30], "x", 1)]
    found = centroids.cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), dimensions=dimensions, rounds=4).collect()
    nearest, distances, centres = whole_matrix(ids, vectors, 8, 4)
    want = sorted((-1 if i is None else i, int(k), int(d)) for i, k, d in zip(ids, nearest, distances))
    assert sorted((-1 if r["vec_id"] is None else r["vec_id"], r["cluster"], r["distance"]) for r in found) == want
    for row in found:
        assert row["centroid"] == centres[row["cluster"]].tolist()
        assert row["cluster_inertia"] == distances[nearest == row["cluster"]].sum() and row["inertia"] == distances.sum()


def test_fewer_vectors_than_clusters(spark):
    rows = [(i, [float(i)] * 64, "x", 1) for i in range(3)]
    found = centroids.cluster(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r["cluster"] for r in found}) == 3 and {r["inertia"] for r in found} == {0}


def test_no_vectors_give_no_rows(spark):
    found = centroids.cluster(spark.createDataFrame([(1, None, "x", 1)], SCHEMA))
    assert found.count() == 0 and "centroid" in found.columns
