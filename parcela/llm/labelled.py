"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.common import settle


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """Up to ``per_class`` documents of each class, and how many rows each sampled one stands for.

    ``labels`` has doc_id and a 0/1 column ``label``; rows where either is null
    teach nothing, and an id labelled both ways counts once, as 1.  Documents
    are taken in the order of their hashed ids.  Returns doc_id, text, label.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    marks = settle(marks, "labels")
    sizes = {row["label"]: row["count"] for row in marks.groupBy("label").count().collect()}
    taken = [marks.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = settle(taken[0].union(taken[1]), "sampled-labels")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights = {k: max(1.0, n / per_class) for k, n in sizes.items()}
    return settle(texts.join(chosen, "doc_id"), "labelled-sample"), weights
