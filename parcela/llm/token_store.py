"""Token ids of documents in binary shard files with constant-time keyed access.

A store is a folder of shards.  A shard holds the documents of one range of
ids in ascending order and is one file:

=============  =============================================================
payload        the raw ids, back to back from byte 0, 2 or 4 bytes each
offsets        unsigned 64-bit: first id of each document, then the end
levels         the minimal perfect hash, one bit array for each level
fingerprints   unsigned 32-bit, by hash value: a check of the key
places         unsigned 32-bit, by hash value: place of the document
footer         JSON with the counts, its length (unsigned 32-bit), ``MAGIC``
=============  =============================================================

All numbers are little-endian.  The minimal perfect hash sends each key of
the shard to its own slot with a few array reads and stores no keys: on each
level every remaining key hashes to a bit, keys alone on theirs stay, the
rest move on.  The fingerprint tells keys that were never stored.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.llm.common import settle, slices
from parcela.llm.tokens import encoder

MAGIC = b"TOKIDS01"
# Bits of a level for each key that reaches it.
_ROOM = 2


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys (the SplitMix64 finalizer)."""
    with np.errstate(over="ignore"):
        x = keys.astype("u8") + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct integer keys."""

    def __init__(self, words: np.ndarray, sizes: list[int]):
        self.words, self.sizes = words, sizes
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype="u8")]).astype("u8")

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes, rest = [], [], np.asarray(keys)
        while len(rest):
            size = -(-_ROOM * len(rest) // 64) * 64
            bit = mix(rest, len(sizes)) % np.uint64(size)
            alone = np.bincount(bit.astype("i8"), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            rest = rest[~alone[bit]]
        return cls(np.concatenate(levels) if levels else np.empty(0, "<u8"), sizes)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that no level holds."""
        out, open_, base = np.full(len(keys), -1, "i8"), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = mix(keys[open_], level) % np.uint64(size)
            word, shift = base + (bit >> np.uint64(6)).astype("i8"), bit & np.uint64(63)
            here = (self.words[word] >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(self.words[word] & ((np.uint64(1) << shift) - np.uint64(1)))
            out[open_[here]] = (self.ranks[word] + below)[here]
            open_, base = open_[~here], base + size // 64
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1_000) >> np.uint64(32)).astype("<u4")


class Shard:
    """Reads one shard file by key or by place."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        end = self._file.size()
        size, magic = struct.unpack("<I8s", self._file.read_at(12, end - 12))
        if magic != MAGIC:
            raise ValueError(f"{uri} is no token shard")
        info = json.loads(self._file.read_at(size, end - 12 - size))
        self._width = info["width"]
        at = info["tokens"] * self._width

        def array(kind: str, count: int) -> np.ndarray:
            nonlocal at
            raw = self._file.read_at(np.dtype(kind).itemsize * count, at)
            at += len(raw)
            return np.frombuffer(raw, kind)

        self.offsets = array("<u8", info["documents"] + 1)
        self._hash = PerfectHash(array("<u8", sum(info["levels"]) // 64), info["levels"])
        self._fingerprints = array("<u4", info["keys"])
        self._places = array("<u4", info["keys"])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key's first document in the shard; -1 where the key isn't stored."""
        slots = self._hash.slots(keys)
        found = slots >= 0
        found[found] = self._fingerprints[slots[found]] == _fingerprints(keys[found])
        out = np.full(len(keys), -1, "i8")
        out[found] = self._places[slots[found]]
        return out

    def ids(self, place: int) -> np.ndarray:
        """The token ids of the document at ``place``."""
        start, end = (int(x) for x in self.offsets[place : place + 2])
        raw = self._file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(raw, f"<u{self._width}")

    def close(self) -> None:
        self._file.close()


def _index(keys: list[int | None], lengths: list[int], width: int) -> bytes:
    """What follows a shard's payload; ``keys`` ascend, None first."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype="u8")]).astype("<u8")
    unkeyed = keys.count(None)
    distinct, first = np.unique(np.array(keys[unkeyed:], "i8"), return_index=True)
    table = PerfectHash.build(distinct)
    fingerprints, places = np.empty(len(distinct), "<u4"), np.empty(len(distinct), "<u4")
    slots = table.slots(distinct)
    fingerprints[slots], places[slots] = _fingerprints(distinct), first + unkeyed
    info = {"width": width, "tokens": int(offsets[-1]), "documents": len(keys), "keys": len(distinct), "levels": table.sizes}
    footer = json.dumps(info).encode()
    arrays = (offsets, table.words.astype("<u8"), fingerprints, places)
    return b"".join([x.tobytes() for x in arrays]) + footer + struct.pack("<I8s", len(footer), MAGIC)


def write_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shard_documents: int = 8192) -> DataFrame:
    """Encode ``docs`` into shards of about ``shard_documents`` below ``folder``, in ascending doc_id order.

    Each document's ids are closed by ``end_id``.  ``folder`` is a URI that
    executors can write to.  Returns the catalog: the file of each doc_id.  A
    task that runs again writes a new file, and the catalog names only the
    files of tasks that succeeded.  A null text counts as empty.  Rows that
    repeat an id are all kept, side by side, and the key leads to the first;
    rows without an id come first and have no key.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(tokenizer_path)
        width = 2 if max(text_encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        keys, lengths = [], []
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in slices(batches):
                for text in batch.column(1).to_pylist():
                    ids = np.frombuffer(text_encoder.encode(text or "") + end, "<u4")
                    lengths.append(len(ids))
                    out.write(ids.astype(f"<u{width}").tobytes())
                keys += batch.column(0).to_pylist()
            out.write(_index(keys, lengths, width))
        for at in range(0, len(keys), 10_000):
            part = keys[at : at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"] * len(part)), pa.array(part, pa.int64())], ["file", "doc_id"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    shards = max(1, -(-rows.count() // shard_documents))
    ordered = rows.repartitionByRange(shards, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    return settle(ordered.mapInArrow(write, "file string, doc_id long"), "token-catalog")


def read_store(catalog: DataFrame) -> DataFrame:
    """Look up every document of ``catalog`` in its shard by key and read its ids.

    Returns doc_id, start (ids of all documents before it in the store),
    n_tokens, and ids_crc32 over the ids as little-endian unsigned 32-bit
    integers.  An id that its shard doesn't hold raises.
    """

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows["file"].iloc[0])
        # Rows that repeat an id, or have none, stand side by side in the shard.
        nth = rows.groupby("doc_id", dropna=False).cumcount().to_numpy()
        known = rows["doc_id"].notna().to_numpy()
        places = np.zeros(len(rows), "i8")
        places[known] = shard.places(rows["doc_id"][known].astype("i8").to_numpy())
        if (places < 0).any():
            raise KeyError(f"{(places < 0).sum()} documents are missing in {rows['file'].iloc[0]}")
        places += nth
        out = pd.DataFrame({"file": rows["file"], "doc_id": rows["doc_id"].astype("Int64"), "start": shard.offsets[places].astype("i8")})
        out["n_tokens"] = shard.offsets[places + 1].astype("i8") - out["start"].to_numpy()
        out["ids_crc32"] = [zlib.crc32(shard.ids(place).astype("<u4").tobytes()) for place in places]
        shard.close()
        return out

    schema = "file string, doc_id long, start long, n_tokens long, ids_crc32 long"
    # Rows of the catalog are small and the shards behind them are not: spread by shard, not by bytes.
    spread = catalog.repartition(max(1, catalog.select("file").distinct().count()), "file")
    found = settle(spread.groupBy("file").applyInPandas(read, schema), "token-store")
    shards = found.groupBy("file").agg(F.min("doc_id").alias("first"), F.max(F.col("doc_id").isNull()).alias("unkeyed"), F.sum("n_tokens").alias("tokens"))
    # One row for each shard file.
    before = Window.orderBy(F.col("unkeyed").desc(), "first").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return found.join(bases, "file").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
