"""From raw documents to token ids, in stages that each work on what the one before kept.

Each stage takes (spark, docs, root) and returns a DataFrame. ``run`` writes it as
Parquet and hands the stored rows to the next stage, so that a lost executor never
costs more than one stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import jobs, language, mixing, near_copies, pieces, private
from fraudlens.session import scratch_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language (without a letter), and name the language of those that don't state it.

    If no document states a language, there is none to learn from, and it stays null.
    """
    model = language.fit(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    named = docs.withColumn("_p", language.predict(model, F.col("text"))).where(F.col("_p.lang_pred") != language.UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "_p.lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-copies, the one with the smallest id.

    Ids can be missing or repeat, so rows are told apart by a number that is stored with them first.
    """
    folder = scratch_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_copies.near_copy_groups(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*COLUMNS)


def mask_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    model = private.fit(docs)
    found = docs.withColumn("_p", private.find_spans(model, F.coalesce("text", F.lit(""))))
    masked = found.withColumn("text", private.mask(F.col("text"), F.col("_p.spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the targets ask: good text at least once, poor and toxic text as its share allows."""
    labels = jobs.table(spark, root, "labels")
    good = jobs.domains(labels).where("domain = 'good'").select("doc_id")
    return mixing.take(docs, jobs.domain_sample(docs, labels), good, jobs.TARGETS).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    model = jobs.piece_model()
    return pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), model, pieces.piece_scores(docs, model), with_text=False)


STAGES = [
    ("language identification", identify_language),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_private_data),
    ("mixing to target weights", mix_domains),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
