"""Byte-level BPE ids of texts by a file of ranks, and the bytes behind them.

The split pattern decides where a text may be cut: each of its matches, a
pre-token, is encoded for itself.  A text longer than a chunk is cut into
chunks that overlap, so that many tasks can look for pre-tokens at once.  A
chunk may begin inside a pre-token and count wrongly at first, but soon ends
a word where the chunk before it does too, and from there on both agree:
there the two are stitched.  The pieces between the stitches are encoded in
parallel, and their ids joined are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.llm.common import settle, slices

# How the rank files' vocabularies split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a chunk, and those it shares with the next one.
CHUNK = 1 << 16
OVERLAP = 1 << 10
# Where no stitch is found, chunk and overlap grow so many times.
_WIDER = 8

# The library's pattern matcher runs out of stack in longer runs of white space.
_LONG_SPACE = regex.compile(r"\s{100000,}(?!\S)")


class BytePairs:
    """Encodes texts and decodes ids with one file of ranks (base64 bytes and rank on each line)."""

    def __init__(self, uri: str):
        import tiktoken

        system, path = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
        with system.open_input_stream(path) as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.read().splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            ids.append(self._encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
            ids.append(np.array(self._encoding._encode_single_piece(run[0]), "u4"))
            at = run.end()
        ids.append(self._encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, which need not be whole characters."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def byte_pairs(uri: str) -> BytePairs:
    """One encoder for each file of ranks and Python process."""
    return BytePairs(uri)


def _id_lists(texts: list[str], pairs: BytePairs) -> pa.Array:
    ids = [pairs.encode(text) for text in texts]
    offsets = np.cumsum([0, *map(len, ids)]).astype("i4")
    values = np.concatenate(ids) if ids else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype("i4")))


def _encoded(texts: DataFrame, ranks: str) -> DataFrame:
    """``texts`` with token_ids in the place of its last column, the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = _id_lists(batch.column(batch.num_columns - 1).to_pylist(), byte_pairs(ranks))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "token_ids"])

    return texts.mapInArrow(run, texts.drop(texts.columns[-1]).selectExpr("*", "CAST(NULL AS array<int>) AS token_ids").schema)


def word_ends(text: str, start: int, end: int) -> list[int]:
    """Places from ``start`` to before ``end`` where a pre-token ends with a letter and the next one begins without.

    Only letters and marks that every version of Unicode in use agrees on
    count, so that the encoder's own tables cut there too.
    """
    known, found = unicodedata.ucd_3_2_0.category, []
    for token in regex.finditer(PATTERN, text):
        at = token.start()
        if at >= end:
            break
        if at >= max(start, 1) and known(text[at - 1])[0] == "L" and known(text[at])[0] not in "LC":
            found.append(at - start)
    return found


def _cutter(chunk: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row, text = batch.column(0)[0].as_py(), batch.column(1)[0].as_py()
            # A last chunk of an overlap only would hold nothing that the one before lacks.
            for number, at in enumerate(range(0, max(len(text) - overlap, 1), chunk)):
                yield pa.RecordBatch.from_pydict({"row": [row], "chunk": [number], "text": [text[at : at + chunk + overlap]]})

    return run


def _scanner(chunk: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16):
            texts = batch.column(2).to_pylist()
            # Both lists count from where the overlap begins.
            heads = pa.array([word_ends(t, 0, overlap) for t in texts], pa.list_(pa.int32()))
            tails = pa.array([word_ends(t, chunk, chunk + overlap) for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], heads, tails], ["row", "chunk", "heads", "tails"])

    return run


def pieces(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Cut texts between pre-tokens: row, chunk, and piece; a row's pieces joined by chunk are its text.

    ``texts`` has a unique long ``row`` and ``text``.  Chunks of a text that
    finds no stitch in some overlap, such as one within a single endless
    word, are tried again with wider ones, until one chunk holds all of it.
    """
    found = None
    while True:
        cut = texts.select("row", "text").mapInArrow(_cutter(chunk, overlap), "row long, chunk long, text string")
        chunks = settle(cut.repartition("row", "chunk"), "text-chunks")
        scanned = chunks.mapInArrow(_scanner(chunk, overlap), "row long, chunk long, heads array<int>, tails array<int>")
        in_text = Window.partitionBy("row").orderBy("chunk")
        stitch = F.array_min(F.array_intersect(F.lag("tails").over(in_text), "heads"))
        seams = scanned.withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(stitch))
        seams = seams.withColumns({"next": F.lead("start").over(in_text), "last": F.lead("chunk").over(in_text).isNull()})
        seams = settle(seams.select("row", "chunk", "start", "next", "last"), "text-seams")
        lost = seams.where("start IS NULL").select("row").distinct()
        # Up to the next stitch, which lies in the overlap; the last piece takes all that is left.
        length = F.when(F.col("last"), F.length("text")).otherwise(F.lit(chunk) + F.col("next") - F.col("start"))
        good = chunks.join(seams.join(lost, "row", "left_anti"), ["row", "chunk"])
        good = good.select("row", "chunk", F.substring("text", F.col("start") + 1, length).alias("piece"))
        found = good if found is None else found.unionByName(good)
        if lost.isEmpty():
            return found
        texts = texts.join(lost, "row", "left_semi")
        chunk, overlap = chunk * _WIDER, overlap * _WIDER


def encode(docs: DataFrame, ranks: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The ids of every text of ``docs``: doc_id and token_ids, one row per row.

    ``ranks`` is the path or URI of a file of ranks.  No id is a special
    token, whatever the text spells.  A null text counts as empty and has no
    ids.  Rows may repeat or lack an id; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    single = F.length("text") <= chunk
    texts = settle(rows.where(~single).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long-texts")
    parts = _encoded(pieces(texts, chunk, overlap), ranks)
    # What meets here is one text's own ids, which its row of the result holds too.
    joined = parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "token_ids"))).alias("parts"))
    long = texts.select("row", "doc_id").join(joined, "row").select("doc_id", F.flatten("parts.token_ids").alias("token_ids"))
    return _encoded(rows.where(single), ranks).unionByName(long)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``text_bytes``, the bytes that its column token_ids stands for.

    They are UTF-8 if the ids are those of a text.  Null ids give null; an id
    that the file of ranks lacks raises.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs, ids = byte_pairs(ranks), batch.column("token_ids")
            texts = [None if row is None else pairs.decode(row.values.to_numpy(zero_copy_only=False)) for row in map(_present, ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "text_bytes"])

    return encoded.mapInArrow(run, encoded.selectExpr("*", "CAST(NULL AS binary) AS text_bytes").schema)


def _present(ids: pa.ListScalar) -> pa.ListScalar | None:
    return ids if ids.is_valid else None
