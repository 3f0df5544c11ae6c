"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept, and the folder of tables, and all but the last
return rows with the columns of ``documents``.  ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcela.llm import exact_dedup, mixing, simhash, toxicity
from parcela.llm.common import settle
from parcela.llm.queries import pack_texts
from parcela.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model fitted on all labels calls toxic.

    Empty texts stay.
    """
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, root, "labels")))


def remove_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each component of near duplicates, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents so that the sources meet their weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences: one row per piece, with its place."""
    return pack_texts(docs)


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove exact duplicates", remove_duplicates),
    ("remove near duplicates", remove_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on what is written of the one before."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
