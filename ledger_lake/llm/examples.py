"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.texts import sanitise_text


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, most: int
) -> DataFrame:
    """Sample up to ``most`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels, null ids, ids with
    conflicting labels and ids without a matching document are excluded. If an id has several texts,
    the lexicographically greatest is used.
    """
    consistent_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    sampled_labels = (
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .select("doc_id", "label")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitise_text()).alias("text")
    )
