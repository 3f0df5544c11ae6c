"""The corpus operators applied to a folder of tables.

Every function takes the session and the folder, covers all rows of its
table, and returns one row per row of it unless it says otherwise.
Classifiers leave a fold of the labelled rows out, so that their accuracy can
be measured on it (``held_out``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm import byte_pairs, centroids, exact_dedup, language, licences, manifest, mixing, neighbours, packing, quality, simhash, token_store, toxicity
from parcela.llm.common import fold_of
from parcela.session import scratch_path
from parcela.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of at most 4,096 tokens: one row per piece of a document, with its place."""
    return pack_texts(read_table(spark, root, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most 4,096 tokens."""
    pieces = packing.tokenized_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, longest=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is toxic, and its offending sentences."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold_of("doc_id", 5) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "sentences")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources to weights 5, 2, 1 takes."""
    return mixing.mixing_plan(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document, and the component of near duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is of good quality."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold_of("doc_id", 3) == 1
    model = quality.train(docs, labels.where(~held_out))
    return quality.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document."""
    docs = read_table(spark, root, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written to shard files and looked up there by key."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, "token-shards")
    return token_store.read_store(token_store.write_store(docs, folder, tokenizer_path("byte_bpe_50k.json"), end_id=2))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector: one row per pair."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licences.scan_licences(read_table(spark, root, "documents"))
    named, starts = F.col("phrases.label"), F.col("phrases.start")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of each document, and the text they decode to, as digests."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each 64-dimensional embedding, of eight, with its distance to the centroid."""
    found = centroids.cluster(read_table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of each document, and whether it finds a copy that lost its line ends.

    Every second document, by the CRC-32 of its id, is checked against such a copy.
    """
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    tampered = F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest.proofs(manifest.leaves(read_table(spark, root, "documents"), {"text": tampered}))
    folded = proven.withColumn("folded_root", manifest.folded_root(F.col("received"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
