"""Pack tokenized documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, number of documents, and
attention cost (the sum of squared piece lengths, what block-diagonal
attention computes).  Pieces are placed from the longest to the shortest.
Each goes to the open sequence that has room for it under every capacity and
scores best, either by the weighted norm of the room it would leave
(``"norm"``: tightest fit) or by the weighted dot product of the piece's
demand and the room (``"dot"``: most alike in shape).

Pieces are dealt evenly over independent groups of bounded size, so no task
sees more than ``GROUP_PIECES`` pieces; a group leaves at most a few
sequences partly filled among thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.llm.common import settle, slices
from parcela.llm.tokens import encoder

# Bounds of a group: its tokens and its pieces.
GROUP_TOKENS = 16_000_000
GROUP_PIECES = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int, with_ids: bool = False) -> DataFrame:
    """The token ids of each document, closed by ``end_id`` and cut every ``longest`` tokens.

    One row per piece: doc_id, piece (from 0), start (tokens before it in its
    document), length and ids_crc32; with ``with_ids`` also the ids
    (``token_ids``).  A null text counts as empty and gives a piece of one
    token.  Repeated rows and rows without an id give their own pieces.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in slices(batches):
            ids, parts, starts, raw = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = encode(text or "") + end
                for part, at in enumerate(range(0, len(tokens), 4 * longest)):
                    ids.append(doc_id)
                    parts.append(part)
                    starts.append(at // 4)
                    raw.append(tokens[at : at + 4 * longest])
            columns = [
                pa.array(ids, pa.int64()),
                pa.array(parts, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array([len(r) // 4 for r in raw], pa.int64()),
                pa.array([zlib.crc32(r) for r in raw], pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(r, "<u4").astype("i4") for r in raw], pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, PIECES + (", token_ids array<int>" if with_ids else ""))


def best_fit(lengths: np.ndarray, capacity: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece of one group.

    ``capacity`` holds the most tokens, documents and attention cost of a bin.
    Room and demand count as parts of the capacity; the weight of each is the
    average demand for it, so the scarcest one decides.
    """
    lengths = np.asarray(lengths, "f8")
    demand = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1) / capacity
    if (demand > 1).any():
        raise ValueError("a piece exceeds a sequence's capacity")
    weights = demand.mean(axis=0) if len(lengths) else np.ones(3)
    smallest = demand.min(axis=0) if len(lengths) else np.zeros(3)
    bins = np.empty(len(lengths), "i8")
    offsets = np.empty(len(lengths), "i8")
    slack = 1e-9
    room, name, used, opened = np.empty((64, 3)), np.empty(64, "i8"), np.empty(64, "i8"), 0
    count = 0
    for k in np.argsort(-lengths, kind="stable"):
        want = demand[k]
        left = room[:count] - want
        fits = np.flatnonzero((left >= -slack).all(axis=1))
        if len(fits):
            if rule == "norm":
                score = (left[fits] ** 2) @ weights
            else:
                score = -(room[fits] @ (weights * want))
            to = fits[np.argmin(score)]
        else:
            if count == len(room):
                # Bins too full for even the smallest piece leave the table.
                alive = np.flatnonzero((room >= smallest - slack).all(axis=1))
                count = len(alive)
                size = max(64, 2 * count)
                room, name, used = (np.resize(x[alive], (size, *x.shape[1:])) if count else np.empty((size, *x.shape[1:]), x.dtype) for x in (room, name, used))
            to = count
            room[to], name[to], used[to] = 1.0, opened, 0
            count, opened = count + 1, opened + 1
        bins[k], offsets[k] = name[to], used[to]
        room[to] -= want
        used[to] += int(lengths[k])
    return bins, offsets


def pack(
    pieces: DataFrame,
    max_tokens: int = 4096,
    max_documents: int | None = None,
    max_attention: int | None = None,
    rule: str = "norm",
) -> DataFrame:
    """Place each piece into a sequence; adds ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` of at least 1 in each row; its other columns
    pass through.  A missing capacity is one that tokens alone imply.
    Repeated rows are placed one by one.  No rows in, no rows out.
    """
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], "f8")
    table = settle(pieces, "pieces")
    size = table.agg(F.sum("length").alias("tokens"), F.count("*").alias("rows")).first()
    groups = max(1, -(-(size["tokens"] or 0) // GROUP_TOKENS), -(-size["rows"] // GROUP_PIECES))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity, rule)
        placed = rows.drop(columns="packing_group")
        placed["sequence_id"] = (int(key[0]) << 32) + bins
        placed["offset"] = offsets
        return placed

    schema = T.StructType([*table.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = table.withColumn("packing_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("packing_group").applyInPandas(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: one row per sequence, from pieces that kept their ``token_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.flatten(F.transform("parts", lambda p: p["token_ids"])).alias("token_ids"),
        F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"),
    )
