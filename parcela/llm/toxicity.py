"""Toxic documents and their offending sentences by multiple-instance learning.

Labels say which documents are toxic, not which sentences.  The model gives
each sentence a probability from the words in it, a document's probability is
their noisy-or (at least one sentence is toxic), and the weights are fitted
so that the documents' probabilities meet their labels.  The same sentence
probabilities then locate the offending sentences.

Sentences without any word that speaks for toxic documents have probability
zero, however many there are.  Toxic labels that no sentence explains are met
by a leak, the same small chance for every document.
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

# Bounds of what the model is fitted on and of its vocabulary.
SAMPLE_PER_CLASS = 6_000
VOCABULARY = 4_096
# A feature must occur in this many toxic documents of the sample.
LEAST_DOCUMENTS = 3
# ... and be this many e-folds more frequent in toxic than in clean ones.
LEAST_RATIO = 1.0
# Pull of the weights towards zero.
RIDGE = 1e-5
# Beside whole words, their first letters are features: word endings vary.
STEMS = (5, 7)

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The features of a lower-case word: itself and its stems."""
    return [word, *(word[:size] + "*" for size in STEMS if len(word) >= size)]


@dataclass
class ToxicityModel:
    """Sentence log-odds: ``bias`` plus the weights of the sentence's distinct features; ``leak`` is every document's."""

    weights: dict[str, float]
    bias: float
    leak: float

    def __post_init__(self):
        self._openings = {feature.rstrip("*")[: STEMS[0]] for feature in self.weights}

    def odds(self, sentence: str) -> float | None:
        """Log-odds of a sentence, or None if it has no known feature."""
        words = {word for word in _WORD.findall(sentence.lower()) if word[: STEMS[0]] in self._openings}
        features = {feature for word in words for feature in word_features(word)} & self.weights.keys()
        return self.bias + sum(self.weights[feature] for feature in sorted(features)) if features else None

    def score(self, text: str, threshold: float = 0.5) -> tuple[float, list[dict]]:
        """The document's probability, and the sentences whose own reaches ``threshold``."""
        openings = self._openings
        silence, offending = np.logaddexp(0.0, self.leak), []
        if not any(word[: STEMS[0]] in openings for word in _WORD.findall(text.lower())):
            return float(-np.expm1(-silence)), offending
        for match in _SENTENCE.finditer(text):
            odds = self.odds(match[0])
            if odds is None:
                continue
            silence += np.logaddexp(0.0, odds)
            chance = float(1 / (1 + np.exp(-odds)))
            if chance >= threshold:
                offending.append({"start": match.start(), "end": match.end(), "score": chance, "text": match[0].strip()})
        return float(-np.expm1(-silence)), offending


def _features_of(text: str) -> set[str]:
    return {feature for word in set(_WORD.findall(text.lower())) for feature in word_features(word)}


def _vocabulary(sample: DataFrame, sizes: dict[int, int]) -> list[str]:
    """The features that speak most for toxic documents."""

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "feature": [sorted(_features_of(text)) for text in frame["text"]]})

    found = sample.select("label", "text").mapInPandas(split, "label int, feature array<string>")
    seen = found.select("label", F.explode("feature").alias("feature")).groupBy("feature")
    seen = seen.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1.0)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1.0))
    useful = seen.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio > LEAST_RATIO))
    return [row["feature"] for row in useful.orderBy((ratio * F.sqrt("toxic")).desc(), "feature").limit(VOCABULARY).collect()]


def _bags(sample: DataFrame, vocabulary: list[str]) -> pd.DataFrame:
    """Each sampled document's label and its sentences with known features."""
    index = {feature: k for k, feature in enumerate(vocabulary)}

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, label in zip(frame["text"], frame["label"]):
                known = [sorted(index[f] for f in _features_of(match) if f in index) for match in _SENTENCE.findall(text)]
                rows.append((label, [features for features in known if features]))
            yield pd.DataFrame(rows, columns=["label", "sentences"])

    return sample.mapInPandas(split, "label int, sentences array<array<int>>").toPandas()


def fit_noisy_or(bags: pd.DataFrame, importance: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """Fit feature weights, bias and leak to the documents' labels by Adam.

    Clean documents lose ``silence``, the sum of their sentences' softplus;
    toxic ones lose ``-log(1 - exp(-silence))``.
    """
    labels = bags["label"].to_numpy()
    known = [np.asarray(features, "i8") for sentences in bags["sentences"] for features in sentences]
    of = np.concatenate([np.repeat(np.arange(len(bags)), [len(s) for s in bags["sentences"]]), np.arange(len(bags))])
    row = np.repeat(np.arange(len(known)), [len(features) for features in known])
    column = np.concatenate(known) if known else np.empty(0, "i8")
    theta, share = np.zeros(size + 2), importance / importance.sum()
    # After the weights come the bias and the leak, which acts as one more sentence of each document.
    theta[size:] = -4.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = np.clip(np.append(np.bincount(row, theta[column], len(known)) + theta[size], np.full(len(bags), theta[size + 1])), -30, 30)
        silence = np.bincount(of, np.logaddexp(0.0, odds), len(labels))
        pull = share * np.where(labels == 1, -1 / np.expm1(np.clip(silence, 1e-9, 500)), 1.0)
        slope = pull[of] / (1 + np.exp(-odds))
        gradient = np.concatenate([np.bincount(column, slope[row], size) + RIDGE * theta[:size], [slope[: len(known)].sum(), slope[len(known) :].sum()]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:size], float(theta[size]), float(theta[size + 1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the model on up to ``per_class`` toxic and ``per_class`` clean documents.

    ``labels`` has doc_id and toxic (0/1) of the documents to learn from.
    Unless both classes are there, no document scores as toxic.
    """
    sample, stands_for = labelled_sample(docs, labels, "toxic", per_class)
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, -20.0, -20.0)
    vocabulary = _vocabulary(sample, sizes)
    bags = _bags(sample, vocabulary)
    weights, bias, leak = fit_noisy_or(bags, bags["label"].map(stands_for).to_numpy(), len(vocabulary))
    return ToxicityModel({feature: float(weight) for feature, weight in zip(vocabulary, weights)}, bias, leak)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, predicted (1 from 0.5) and the offending sentences of each row.

    ``sentences`` lists start, end (in characters), score and text.  Null and
    empty texts have no sentence and score the leak.  Repeated rows score alike.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("text", pa.string())]))
        for batch in slices(batches):
            found = [model.score(text or "") for text in batch.column(1).to_pylist()]
            score = np.array([chance for chance, _ in found])
            columns = [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype("i4")), pa.array([s for _, s in found], kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "sentences"])

    schema = "doc_id long, score double, predicted int, sentences array<struct<start:int,end:int,score:double,text:string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half, in one pass and with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean = [model.score(text or "")[0] < 0.5 for text in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
