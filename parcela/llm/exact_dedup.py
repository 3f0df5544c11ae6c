"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own characters say so, so equal passages give equal
chunks wherever they stand.  Each distinct chunk is brought together once,
under a 64-bit identifier, and identifiers that more than one text would
share are found there.  From then on a document is its recipe, the ordered
list of its chunks' identifiers: documents are compared and grouped by
recipe, and their texts are not moved again.  Recipes that hold a shared
identifier are told apart by the whole text's SHA-256 too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.common import kept_rows, settle

# A chunk has at least 256 characters and ends after the first white space or
# punctuation that follows one of a few letters of several scripts (every tenth code
# point or so of running text), or at 4,096 characters.
CHUNK = r"(?s).{256,4095}?[adlnADLNéо的][\s\p{P}]|.{1,4096}"

# What equal documents have in common.
_SAME = ("recipe", "exact")


def chunks(text: Column) -> Column:
    """The chunks of a text, in order; joined they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` whose texts are identical.

    One row per row of ``docs``: doc_id, keep_id (largest doc_id of the
    group), group_size, kept and text_sha256.  A null text counts as empty.
    Rows that repeat an id and text are equal copies: all say that their id is
    kept.  Rows without an id count in their group; kept is false for them
    unless the whole group has no id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), chunks(text).alias("chunks"))
    recipes = settle(
        texts.select("doc_id", F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")),
        "recipes",
    )
    distinct = texts.select(F.explode("chunks").alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk").distinct()
    shared = settle(distinct.groupBy("id").count().where("count > 1").select("id"), "shared-identifiers")
    listed = recipes.select("recipe").distinct().select("recipe", F.explode("recipe").alias("id"))
    unsure = settle(listed.join(shared, "id", "left_semi").select("recipe").distinct(), "unsure-recipes")
    marked = recipes.join(unsure.withColumn("unsure", F.lit(True)), "recipe", "left").withColumn("exact", F.when(F.col("unsure"), F.col("text_sha256")).otherwise(""))
    groups = marked.groupBy(*_SAME).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return marked.join(groups, list(_SAME)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row for each text, the one with the largest doc_id."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return kept_rows(docs, duplicate_groups(docs), {"doc_id": F.col("doc_id"), "text_sha256": digest})


# The same groups, stated directly over the whole texts.
DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
