"""Bounded samples of labelled texts, to fit classifiers on.

A text that repeats counts once, so copies can't fill a sample or outgrow it. Texts are
chosen by their hashes; only hashes are shuffled, and a text is read again once it is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hashed_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(label, text_hash) of the documents in ``labels`` (doc_id, label)."""
    hashed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")).where(F.col(text).isNotNull())
    return hashed.join(labels.toDF("doc_id", "label"), "doc_id").select("label", "text_hash")


def sample_texts(docs: DataFrame, labelled: DataFrame, per_label: int, text: str = "text") -> DataFrame:
    """(label, text, weight): up to ``per_label`` different texts of each label in ``labelled`` (label, text_hash).

    ``weight`` is the number of labelled rows that each text of the sample stands for. The sample is sent to all
    tasks by its hashes, so the number of labels must be small.
    """
    rows = labelled.where("label is not null").groupBy("label", "text_hash").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("text_hash"))
    chosen = rows.withColumn("place", place).where(F.col("place") <= per_label)
    size = rows.groupBy("label").agg((F.sum("n") / F.least(F.count("*"), F.lit(per_label))).alias("weight"))
    wanted = chosen.join(size, "label").select("label", "text_hash", "weight")
    found = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return found.join(F.broadcast(wanted), "text_hash").groupBy("label", "text_hash", "weight").agg(F.first("text").alias("text")).select("label", "text", "weight")
