"""Near duplicates by SimHash fingerprints, compared bit-sliced.

Fingerprints within a small radius agree on most of their blocks of bits.
Each distinct fingerprint is posted under every choice of blocks that must
agree, and fingerprints posted together are compared.  A comparison stores
the bits of a block of fingerprints vertically, one plane for each bit, so
one machine word holds the same bit of 64 fingerprints.  Distances to all 64
are counted at once in carry-save counters, also one plane for each binary
digit, and a block is abandoned when every distance has passed the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.common import kept_rows, settle, slices
from parcela.llm.components import smallest_reachable

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Blocks that a fingerprint is cut into; all but ``max_distance`` of them agree.
BLOCKS = 6
# Fingerprints posted together are compared in tiles of this many.
TILE = 4096
# Small groups are compared together up to about this many.
SLAB = 1024
# Shingle hashes whose bits are unpacked at once.
_UNPACKED = 1 << 17


def _bit_sums(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return np.add.reduceat(bits, starts, axis=0, dtype="i8")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: the majority of its shingles' XXH64 bits.

    A-Z count as lower case, words are split at ASCII white space, and
    repeated shingles count each time.  Fewer words than a shingle make one
    shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :])], "<u8")
    counts = sum(_bit_sums(hashes[at : at + _UNPACKED], np.zeros(1, "i8"))[0] for at in range(0, len(hashes), _UNPACKED))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and bits, the fingerprint as a signed long, of each row; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text or b"", shingle_words) for text in batch.column(1).to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, "doc_id long, bits long")


def near_pairs(prints: np.ndarray, max_distance: int, labels: np.ndarray) -> None:
    """Merge in ``labels`` the components of fingerprints at most ``max_distance`` bits apart."""
    count = len(prints)
    width = -(-count // 64)
    padded = np.zeros(width * 64, "u8")
    padded[:count] = prints
    bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    digits = max_distance.bit_length()
    everything = ~np.uint64(0)
    rows = max(1, (1 << 17) // width)
    for top in range(0, count, rows):
        mine = prints[top : top + rows]
        # What needs no comparison counts as passed: earlier rows, the row itself, padding.
        later = np.arange(width * 64)[None, :] > np.arange(top, top + len(mine))[:, None]
        later[:, count:] = False
        passed = ~np.packbits(later, axis=1, bitorder="little").view("<u8")
        counter = [np.zeros_like(passed) for _ in range(digits)]
        for bit in range(64):
            carry = planes[bit] ^ np.where((mine >> np.uint64(bit)) & np.uint64(1) == 1, everything, np.uint64(0))[:, None]
            for digit in range(digits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            passed |= carry
            if max_distance + 1 < 1 << digits:
                passed |= _above(counter, max_distance)
            if bit % 8 == 7 and (passed == everything).all():
                break
        else:
            row, word = np.nonzero(passed != everything)
            near = np.unpackbits((~passed[row, word]).view("u1").reshape(-1, 8), axis=1, bitorder="little")
            pair, at = np.nonzero(near)
            _merge(labels, row[pair] + top, word[pair] * 64 + at)


def _above(counter: list[np.ndarray], limit: int) -> np.ndarray:
    """Where the number held by the counter planes exceeds ``limit``."""
    above, equal = np.zeros_like(counter[0]), np.full_like(counter[0], ~np.uint64(0))
    for digit in range(len(counter) - 1, -1, -1):
        if limit >> digit & 1:
            equal &= counter[digit]
        else:
            above |= equal & counter[digit]
            equal &= ~counter[digit]
    return above


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give nodes joined by a pair the smallest label of their component."""
    while len(a):
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links(max_distance: int):
    """Compare sorted groups of posted fingerprints; yields links that keep every component joined."""

    def compare(prints: np.ndarray, nodes: np.ndarray) -> pd.DataFrame:
        prints, first = np.unique(prints, return_index=True)
        nodes, labels = nodes[first], np.arange(len(prints))
        near_pairs(prints, max_distance, labels)
        linked = labels != np.arange(len(prints))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) < SLAB:
                continue
            rows = pd.concat(waiting)
            group = rows[["choice", "agree", "tile_a", "tile_b"]].to_numpy()
            starts = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
            bits, nodes, done = rows["bits"].to_numpy().view("u8"), rows["node"].to_numpy(), 0
            # Whole groups only: the last one may go on in the next frame.
            for end in starts:
                if end - done >= SLAB or end == starts[-1]:
                    yield compare(bits[done:end], nodes[done:end])
                    done = end
            waiting = [rows.iloc[done:]]
        if waiting:
            rows = pd.concat(waiting)
            yield compare(rows["bits"].to_numpy().view("u8"), rows["node"].to_numpy())

    return scan


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints are near, enough to join every component.

    ``prints`` has distinct ``bits`` with their ``node``.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    choices = [sum(chosen) for chosen in itertools.combinations(masks, blocks - max_distance)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in choices]
    posts = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(mask)).alias("agree")) for k, mask in enumerate(signed)])
    posted = prints.select("bits", "node", F.explode(posts).alias("post")).select("bits", "node", "post.*")
    # A crowded post is cut into tiles, and each pair of tiles is compared on its own.
    crowded = posted.groupBy("choice", "agree").count().where(F.col("count") > TILE)
    crowded = settle(crowded.select("choice", "agree", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")), "crowded-posts")
    tiled = posted.join(crowded, ["choice", "agree"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    pairs = tiled.select("choice", "agree", "bits", "node", "tile", other)
    pairs = pairs.select("choice", "agree", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"), "bits", "node")
    key = ["choice", "agree", "tile_a", "tile_b"]
    return pairs.repartition(*key).sortWithinPartitions(*key).mapInPandas(_links(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Components of documents linked by fingerprints at most ``max_distance`` bits apart.

    One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable.  Texts without words, null
    ones too, have fingerprint zero.  Rows without an id link nothing; they
    get the component of an equal fingerprint, or null.
    """
    found = settle(fingerprints(docs, shingle_words), "fingerprints")
    prints = settle(found.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "distinct-fingerprints")
    roots = smallest_reachable(near_links(prints, max_distance))
    components = prints.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return found.join(components, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` with one document for each component, the one with the smallest doc_id.

    Rows without an id all stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance).where("doc_id IS NOT NULL")
    return kept_rows(docs, found.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")), {"doc_id": F.col("doc_id").cast("long")})
