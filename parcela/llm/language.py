"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of four-character sequences, counted over the
documents to learn from.  A document is given the language whose model needs
the fewest nats per character (the length-normalised cross-entropy).  The
models sit side by side in arrays sorted by the hashed sequence, so a batch
of texts is scored by binary search.

Two calibrations use a fold of documents that is not counted: how the
differences between cross-entropies turn into a probability (from a bounded
sample), and how high each language's cross-entropy may be before a text is
rejected as being in none of the languages (from all of the fold).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.common import fold_of, slices

ORDER = 4
UNDETERMINED = "und"
# One fold in so many sets the calibrations; so many of its documents set the probabilities.
CALIBRATION_FOLDS = 9
CALIBRATION_DOCUMENTS = 2_000
# The share of each language's documents not to reject.
ACCEPTED = 0.995

_BETWEEN = re.compile(r"[\W\d_]+")


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All four-character sequences of the texts, packed into 64 bits, and how many each text has.

    Text is lower case, everything but letters counts as one space, and each
    text starts and ends with spaces.  Characters are UTF-16 units.
    """
    plain = [_BETWEEN.sub(" ", text.lower()).strip() for text in texts]
    # What is left may still be number signs of other scripts.
    plain = [text if text.isascii() or any(map(str.isalpha, text)) else "" for text in plain]
    units = np.frombuffer("".join(["   " + text + " " if text else "" for text in plain]).encode("utf-16-le"), "<u2").astype("u8")
    counts = np.array([len(text.encode("utf-16-le")) // 2 + 1 if text else 0 for text in plain], "i8")
    if not len(units):
        return np.empty(0, "u8"), counts
    packed = units[:-3] << np.uint64(48) | units[1:-2] << np.uint64(32) | units[2:-1] << np.uint64(16) | units[3:]
    # The three sequences that straddle two texts go.
    ends = np.cumsum(counts + 3 * (counts > 0))
    keep = np.ones(len(units), bool)
    for back in range(1, ORDER):
        keep[ends[counts > 0] - back] = False
    return packed[keep[: len(packed)]], counts


def count_sequences(docs: DataFrame) -> DataFrame:
    """How often each language has each four-character sequence: lang, gram, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = {}
        for batch in slices(batches):
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                grams, _ = sequences([texts[k] for k in np.flatnonzero(langs == lang)])
                parts = totals.setdefault(lang, [])
                parts.append(np.unique(grams, return_counts=True))
                if len(parts) == 16:
                    totals[lang] = [_summed(parts)]
        for lang, parts in totals.items():
            grams, counts = _summed(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view("i8")), pa.array(counts)], ["lang", "gram", "count"])

    found = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL").mapInArrow(count, "lang string, gram long, count long")
    return found.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype("i8")


@dataclass
class _Level:
    """One order of one language: sorted sequences with their share, sorted contexts with the share they leave."""

    grams: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> _Level:
        contexts, place = np.unique(grams >> np.uint64(16), return_inverse=True)
        total = np.bincount(place, counts, len(contexts))
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        share = (counts - discount) / total[place]
        left = discount * np.bincount(place, minlength=len(contexts)) / total
        return cls(grams, share.astype("f4"), contexts, left.astype("f4"))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.float32(missing))


class CharacterModel:
    """Interpolated Kneser-Ney model of one language, from its four-character counts.

    Shorter sequences count by how many different characters precede them.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        self.levels = [_Level.build(grams, counts)]
        for size in range(ORDER - 1, 0, -1):
            grams, counts = np.unique(grams & np.uint64((1 << 16 * size) - 1), return_counts=True)
            self.levels.insert(0, _Level.build(grams, counts))
        # A character never seen shares what single characters leave with 65,535 others.
        self.unseen = float(self.levels[0].left[0]) / (1 << 16)

    def nats(self, grams: np.ndarray) -> np.ndarray:
        """Negative log-probability of each sequence's last character after the others."""
        chance = np.full(len(grams), self.unseen, "f4")
        for size, level in enumerate(self.levels, 1):
            wanted = grams & np.uint64((1 << 16 * size) - 1)
            left = 1.0 if size == 1 else _find(level.contexts, level.left, wanted >> np.uint64(16), 1.0)
            chance = _find(level.grams, level.share, wanted, 0.0) + left * chance
        return -np.log(chance)


@dataclass
class LanguageModel:
    """The languages' models, the sharpness of their comparison, and the highest cross-entropy accepted for each."""

    languages: list[str]
    models: list[CharacterModel]
    sharpness: float = 1.0
    limits: np.ndarray = field(default_factory=lambda: np.empty(0))

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character, one row per text and one column per language, and the texts' lengths."""
        grams, counts = sequences(texts)
        out = np.full((len(texts), len(self.models)), np.inf)
        if len(grams):
            distinct, place = np.unique(grams, return_inverse=True)
            full = np.flatnonzero(counts)
            starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
            for k, model in enumerate(self.models):
                out[full, k] = np.add.reduceat(model.nats(distinct)[place].astype("f8"), starts) / counts[full]
        return out, counts

    def chances(self, entropies: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each language, given that it is one of them."""
        odds = -self.sharpness * np.sqrt(counts)[:, None] * (entropies - entropies.min(axis=1, keepdims=True))
        odds = np.exp(odds)
        return odds / odds.sum(axis=1, keepdims=True)


def _calibrate(model: LanguageModel, sample: pd.DataFrame) -> None:
    entropies, counts = model.cross_entropies(sample["text"].tolist())
    full = counts > 0
    if not full.any():
        return
    entropies, counts = entropies[full], counts[full]
    truth = np.array([model.languages.index(lang) for lang in sample["lang"][full]])

    def surprise(sharpness: float) -> float:
        model.sharpness = sharpness
        # A few labels are wrong: no document may count without bound.
        return -np.log(0.01 + 0.99 * model.chances(entropies, counts)[np.arange(len(truth)), truth]).mean()

    model.sharpness = min((0.25 * 2**k for k in range(10)), key=surprise)


def _limits(model: LanguageModel, apart: DataFrame) -> np.ndarray:
    """The highest cross-entropy to accept for each language, from all documents ``apart`` that are found to be in theirs."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            entropies, counts = model.cross_entropies(batch.column(0).to_pylist())
            found = np.array(model.languages, object)[entropies.argmin(axis=1)]
            right = np.flatnonzero((counts > 0) & (found == np.array(batch.column(1).to_pylist(), object)))
            # Rounded up, so that few distinct values are counted however many documents there are.
            best = np.ceil(entropies[right].min(axis=1) * 1000) / 1000
            yield pa.RecordBatch.from_arrays([pa.array(found[right], pa.string()), pa.array(best)], ["lang", "best"])

    scored = apart.select("text", "lang").mapInArrow(score, "lang string, best double")
    reach = F.percentile("best", F.lit(ACCEPTED)).alias("reach")
    # Fewer documents than one to reject cannot show how far a language's texts reach.
    shown = scored.groupBy("lang").agg(reach, F.count("*").alias("documents")).where(F.col("documents") >= round(1 / (1 - ACCEPTED)))
    limits = {row["lang"]: row["reach"] for row in shown.collect()}
    return np.array([limits.get(lang, np.inf) for lang in model.languages])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from the text and lang of all rows of ``docs`` that have both.

    One fold of the rows is not counted and sets the calibrations instead,
    except for languages that have rows nowhere else.  A language with
    fewer than 200 documents to calibrate with has no limit.  The driver
    receives the distinct four-character sequences of each language, which an
    alphabet bounds however long the corpus is.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    in_fold = fold_of("doc_id", CALIBRATION_FOLDS) == 0
    apart = known.where(in_fold)
    counts = count_sequences(known.where(~in_fold)).toPandas()
    only_apart = sorted({row["lang"] for row in apart.select("lang").distinct().collect()} - set(counts["lang"]))
    if only_apart:
        counts = pd.concat([counts, count_sequences(apart.where(F.col("lang").isin(only_apart))).toPandas()])
        apart = apart.where(~F.col("lang").isin(only_apart))
    languages = sorted(set(counts["lang"]))
    by_lang = {lang: rows for lang, rows in counts.groupby("lang")}
    models = [CharacterModel(by_lang[x]["gram"].to_numpy("i8").view("u8"), by_lang[x]["count"].to_numpy()) for x in languages]
    model = LanguageModel(languages, models)
    if languages:
        chosen = apart.select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_DOCUMENTS)
        _calibrate(model, apart.select("doc_id", "text").join(chosen, "doc_id").toPandas())
        model.limits = _limits(model, apart)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score, cross_entropy and accepted of each row.

    ``lang_pred`` is the likeliest learned language and ``score`` its
    probability; ``accepted`` is false where even its cross-entropy is beyond
    what that language's own texts reach.  Texts that are null or have no
    letter are ``und`` with score 0, as is everything if nothing was learned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names = np.array([UNDETERMINED] * batch.num_rows, object)
            accepted = np.zeros(batch.num_rows, bool)
            score, best = np.zeros(batch.num_rows), np.full(batch.num_rows, np.nan)
            if model.languages:
                entropies, counts = model.cross_entropies([text or "" for text in batch.column(1).to_pylist()])
                full = np.flatnonzero(counts)
                if len(full):
                    first = entropies[full].argmin(axis=1)
                    names[full] = np.array(model.languages, object)[first]
                    score[full] = model.chances(entropies[full], counts[full])[np.arange(len(full)), first]
                    best[full] = entropies[full, first]
                    accepted[full] = best[full] <= model.limits[first]
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(best, from_pandas=True), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"])

    schema = "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
