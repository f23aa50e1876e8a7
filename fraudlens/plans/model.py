"""Fraud scoring learned from the ground-truth labels.

Features come from the transaction itself (amount, hour, type, channel,
status, foreign merchant country, card and merchant presence), from its
account's history (activity counts and the amount against the account's
mean, events in the trailing five minutes) and from the reference tables
(account type and balance, merchant category). All are built with Spark
expressions and joins; the model is Spark MLlib's gradient-boosted trees, so
training and scoring are distributed.

Training uses labelled rows whose transaction_id is not divisible by 5; rows
divisible by 5 are held out for evaluation, and their labels are never read
during training. Every transaction gets a score in [0, 1].
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import norm
from fraudlens.operators import sequence
from fraudlens.plans import rules
from fraudlens.schemas import ACCOUNT_TYPES, CHANNELS, TRANSACTION_STATUSES, TRANSACTION_TYPES

TS = "txn_timestamp"
HELD_OUT_MODULUS = 5


def _one_hot(column: str, values) -> dict[str, object]:
    return {f"{column}_{v}": (norm(column) == v).cast("double") for v in values}


def features(
    t: DataFrame, accounts: DataFrame, cards: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, list[str]]:
    """(transaction_id plus feature columns, feature names) for every transaction."""
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    per_account = t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("acct_txns"),
        F.avg(F.col("amount").cast("double")).alias("acct_mean"),
        F.countDistinct(norm("merchant_country")).alias("acct_countries"),
    )
    recent = sequence.trailing_counts(t.select("transaction_id", "account_id", TS), ["account_id"], TS, 300)
    acct = accounts.select(
        "account_id",
        *[(norm("account_type") == v).cast("double").alias(f"acct_{v}") for v in ACCOUNT_TYPES],
        F.coalesce(F.col("balance").cast("double"), F.lit(0.0)).alias("balance"),
    )
    merch = merchants.select(
        "merchant_id",
        F.trim("merchant_category_code").isin(*rules.RISKY_CATEGORY_CODES).cast("double").alias("risky_mcc"),
    )
    card = cards.select("card_id", (norm("card_type") == "credit").cast("double").alias("credit_card"))
    base = t.select(
        "transaction_id",
        "account_id",
        "merchant_id",
        "card_id",
        F.log1p(F.abs(amount)).alias("log_amount"),
        (amount > 50000).cast("double").alias("large_amount"),
        F.hour(TS).cast("double").alias("hour"),
        (F.hour(TS) < 5).cast("double").alias("night"),
        (F.dayofweek(TS)).cast("double").alias("weekday"),
        (norm("merchant_country").isNotNull() & (norm("merchant_country") != "in")).cast("double").alias("foreign"),
        norm("merchant_city").isin(*rules.RISKY_CITIES).cast("double").alias("risky_city"),
        F.col("card_id").isNotNull().cast("double").alias("has_card"),
        F.col("merchant_id").isNotNull().cast("double").alias("has_merchant"),
        *[c.alias(n) for n, c in _one_hot("transaction_type", TRANSACTION_TYPES).items()],
        *[c.alias(n) for n, c in _one_hot("channel", CHANNELS).items()],
        *[c.alias(n) for n, c in _one_hot("status", TRANSACTION_STATUSES).items()],
        amount.alias("_amount"),
    )
    joined = (
        base.join(per_account, "account_id", "left")
        .join(recent.select("transaction_id", F.col("trailing_count").cast("double").alias("recent_5m")), "transaction_id", "left")
        .join(acct, "account_id", "left")
        .join(merch, "merchant_id", "left")
        .join(card, "card_id", "left")
        .withColumn(
            "vs_account_mean",
            F.log1p(F.abs(F.col("_amount"))) - F.log1p(F.abs(F.coalesce("acct_mean", F.lit(0.0)))),
        )
        .withColumn("acct_txns", F.col("acct_txns").cast("double"))
        .withColumn("acct_countries", F.col("acct_countries").cast("double"))
    )
    names = [c for c in joined.columns if c not in ("transaction_id", "account_id", "merchant_id", "card_id", "_amount", "acct_mean")]
    filled = joined.fillna(0.0, subset=names)
    return filled.select("transaction_id", *names), names


def training_rows(feats: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled rows usable for training: known label, id not divisible by 5."""
    known = labels.where(F.col("is_fraud").isNotNull()).select(
        "transaction_id", F.col("is_fraud").cast("double").alias("label")
    )
    keep = F.pmod(F.col("transaction_id"), F.lit(HELD_OUT_MODULUS)) != 0
    return feats.where(keep).join(known.where(keep), "transaction_id")


def train(train_rows: DataFrame, names: list[str], seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train_rows)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """(transaction_id, fraud_score) for every row of ``feats``."""
    scored = model.transform(feats)
    return scored.select(
        "transaction_id", vector_to_array("probability")[1].cast("double").alias("fraud_score")
    )


def held_out_auc(scores: DataFrame, labels: DataFrame) -> float | None:
    """ROC AUC of ``scores`` over held-out labelled rows (id divisible by 5)."""
    held = labels.where(
        F.col("is_fraud").isNotNull() & (F.pmod(F.col("transaction_id"), F.lit(HELD_OUT_MODULUS)) == 0)
    ).select("transaction_id", F.col("is_fraud").cast("double").alias("label"))
    rows = scores.join(held, "transaction_id")
    if rows.isEmpty():
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label")
    return evaluator.evaluate(rows)


def fraud_scores(
    t: DataFrame,
    labels: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    merchants: DataFrame,
    model_path: str,
    scores_path: str,
) -> DataFrame:
    """Train on the labels, save the model, write and return every transaction's score."""
    spark = t.sparkSession
    feats, names = features(t, accounts, cards, merchants)
    feats.write.mode("overwrite").parquet(scores_path + "_features")
    feats = spark.read.parquet(scores_path + "_features")
    model = train(training_rows(feats, labels), names)
    model.write().overwrite().save(model_path)
    score(PipelineModel.load(model_path), feats).write.mode("overwrite").parquet(scores_path)
    return spark.read.parquet(scores_path)
