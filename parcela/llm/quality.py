"""Text quality by naive Bayes support vectors.

A document is the set of its n-grams of word shapes: letter case, digits and
marks of each word, and whether it repeats the word before.  Shapes stay few
and mean the same in every language.  Each n-gram's indicator is scaled by
the log ratio of its frequencies in good and bad documents, and a linear
model with hinge loss is fitted on the scaled indicators by dual coordinate
descent.  A logistic curve over held-back documents turns margins into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.common import slices
from parcela.llm.labelled import labelled_sample

SAMPLE_PER_CLASS = 4_000
LONGEST_GRAM = 4
# An n-gram must occur in this many documents of the sample.
LEAST_DOCUMENTS = 3
# Every so many-th sampled document sets the probabilities, not the weights.
HELD_BACK = 5


def shape(word: str) -> str:
    """A word's shape: runs of upper (X) and lower (x) case, digits (9), and its marks as they are."""
    out = []
    for sign in word:
        kind = "9" if sign.isdigit() else ("X" if sign.isupper() else "x") if sign.isalpha() else sign
        if not out or out[-1] != kind:
            out.append(kind)
    return "".join(out[:8])


class Shapes:
    """Shape n-grams of texts; remembers the shapes of words it has seen."""

    def __init__(self, memory: int = 200_000):
        self._memory, self._known = memory, {}

    def grams(self, text: str) -> set[str]:
        """The distinct n-grams of one to ``LONGEST_GRAM`` shapes; an empty text has one of its own."""
        words = text.split()
        if not words:
            return {""}
        known = self._known
        if len(known) > self._memory:
            known.clear()
        shapes = []
        for word in words:
            found = known.get(word)
            if found is None:
                found = shape(word)
                if len(word) < 40:
                    known[word] = found
            shapes.append(found)
        lower = [word.casefold() for word in words]
        marked = [shapes[0], *("=" + s if a == b else s for s, a, b in zip(shapes[1:], lower, lower[1:]))]
        grams = set(marked)
        for size in range(2, LONGEST_GRAM + 1):
            grams.update(zip(*(marked[k:] for k in range(size))))
        return {g if isinstance(g, str) else " ".join(g) for g in grams}


@dataclass
class QualityModel:
    """Margin: ``bias`` plus the weights of a document's n-grams; probability: logistic in the margin."""

    weights: dict[str, float]
    bias: float
    slope: float
    shift: float

    def score(self, grams: set[str]) -> float:
        margin = self.bias + sum(self.weights[g] for g in sorted(grams & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50))))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, costs: np.ndarray, size: int, passes: int = 20) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model on sparse ``rows`` of (columns, values).

    ``labels`` are -1 or 1 and ``costs`` bound each row's dual variable.  Every
    pass visits the rows in a fresh order and solves for one dual variable at
    a time, keeping the weights up to date.
    """
    weights, duals, order = np.zeros(size), np.zeros(len(rows)), np.random.default_rng(7)
    norms = [float(values @ values) for _, values in rows]
    for _ in range(passes):
        moved = 0.0
        for k in order.permutation(len(rows)):
            columns, values = rows[k]
            if norms[k] == 0:
                continue
            slack = labels[k] * (weights[columns] @ values) - 1
            dual = min(max(duals[k] - slack / norms[k], 0.0), costs[k])
            if dual != duals[k]:
                weights[columns] += (dual - duals[k]) * labels[k] * values
                moved = max(moved, abs(dual - duals[k]))
                duals[k] = dual
        if moved < 1e-4:
            break
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and shift of the curve from margins to probabilities, by Newton steps."""
    design, theta = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ theta, -50, 50)))
        slope = design.T @ (importance * (chance - labels)) + 1e-2 * (theta - [1.0, 0.0])
        bend = (design * (importance * chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        theta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(theta[0]), 0.0), float(theta[1])


def fit(grams: list[list[str]], labels: np.ndarray, importance: np.ndarray, cost: float = 0.1) -> QualityModel:
    """Fit the model to documents given as lists of n-grams, with 0/1 ``labels``."""
    held = np.arange(len(grams)) % HELD_BACK == 0 if len(grams) >= 50 else np.zeros(len(grams), bool)
    seen: dict[str, int] = {}
    for k in np.flatnonzero(~held):
        for gram in grams[k]:
            seen[gram] = seen.get(gram, 0) + 1
    names = sorted(gram for gram, count in seen.items() if count >= LEAST_DOCUMENTS)
    index = {gram: k for k, gram in enumerate(names)}
    columns = [np.array(sorted(index[g] for g in gram if g in index), "i8") for gram in grams]
    good, bad = np.ones(len(names)), np.ones(len(names))
    for k in np.flatnonzero(~held):
        (good if labels[k] else bad)[columns[k]] += importance[k]
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    rows = [(np.append(c, len(names)), np.append(ratios[c], 1.0)) for c in columns]
    used = np.flatnonzero(~held)
    weights = dual_coordinate_descent([rows[k] for k in used], 2.0 * labels[used] - 1, cost * importance[used] / importance.mean(), len(names) + 1)
    margins = np.array([weights[c] @ v for c, v in rows])
    on = np.flatnonzero(held) if 0 < labels[held].sum() < held.sum() else np.arange(len(grams))
    slope, shift = logistic_curve(margins[on], labels[on], importance[on])
    scaled = ratios * weights[:-1]
    return QualityModel({g: float(w) for g, w in zip(names, scaled) if w}, float(weights[-1]), slope, shift)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the model on up to ``per_class`` good and ``per_class`` bad documents.

    ``labels`` has doc_id and quality (0/1) of the documents to learn from.
    If only one class is there, every document scores as it; without any
    label, every document scores one half.
    """
    sample, stands_for = labelled_sample(docs, labels, "quality", per_class)

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes = Shapes()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "grams": [sorted(shapes.grams(text)) for text in frame["text"]]})

    found = sample.mapInPandas(split, "doc_id long, label int, grams array<string>")
    # N-grams of fewer documents are dropped before the rows reach the driver.
    common = found.select(F.explode("grams").alias("gram")).groupBy("gram").count().where(F.col("count") >= LEAST_DOCUMENTS)
    kept = found.select("doc_id", "label", F.explode("grams").alias("gram")).join(common.select("gram"), "gram", "left_semi")
    kept = kept.groupBy("doc_id", "label").agg(F.collect_list("gram").alias("grams"))
    rows = kept.toPandas().sort_values("doc_id")
    classes = set(rows["label"])
    if len(classes) < 2:
        return QualityModel({}, 0.0, 0.0, {(): 0.0, (0,): -3.0, (1,): 3.0}[tuple(classes)])
    return fit(rows["grams"].tolist(), rows["label"].to_numpy(), rows["label"].map(stands_for).to_numpy("f8"))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (chance of good quality) and predicted (1 from 0.5) of each row.

    Null and empty texts share one feature of their own.  Repeated rows score alike.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in slices(batches):
            score = np.array([model.score(shapes.grams(text or "")) for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype("i4"))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, score double, predicted int")
