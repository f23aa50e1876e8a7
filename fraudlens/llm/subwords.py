"""Text quality scored by supervised subword embeddings.

Each word, each pair of neighbouring words and each run of 2 to 5 characters is hashed to
a learned vector. A text is the mean of its vectors, and a softmax layer turns that into
the chance of each label. Both layers are trained together by stochastic gradient descent
on a bounded sample of labelled texts.

As the model is linear in the counts, each bucket's vector and the output layer
fold into one number per bucket once training ends, so that scoring costs one
table lookup for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.features import code_points, gram_buckets, word_hashes

BITS = 13


def buckets(text: str) -> np.ndarray:
    codes = code_points(f" {text} ")
    hashes = word_hashes(codes)
    words = np.concatenate((hashes, hashes[1:] ^ hashes[:-1]))
    return np.concatenate(((words >> np.uint64(64 - BITS)).astype(np.int64), gram_buckets(codes, range(2, 6), BITS)))


def train(x: np.ndarray, y: np.ndarray, dims: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Fit vectors and output layer; return each bucket's pull towards label 1, and last the bias.

    ``x`` has the share of each bucket per text. Both labels weigh by their share in ``y``.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (x.shape[1], dims)).astype(np.float32)
    out, bias = np.zeros((dims, 2), np.float32), np.zeros(2, np.float32)
    scale = np.float32(np.sqrt(x.shape[1]))
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        step = np.float32(rate * (1 - epoch / epochs))
        for rows in np.array_split(order, max(1, len(x) // 32)):
            batch = x[rows] * scale
            hidden = batch @ vectors
            logits = hidden @ out + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = p @ out.T
            out -= step * (hidden.T @ p)
            bias -= step * p.sum(0)
            vectors -= step * (batch.T @ back)
    pull = vectors @ (out[:, 1] - out[:, 0]) * scale
    return np.append(pull, bias[1] - bias[0]).astype(np.float64)


def fit(sample: DataFrame) -> np.ndarray:
    """Learn from a sample (label, text, weight) of texts labelled 0 or 1; other labels and empty texts are passed over.

    With no such row every text scores 0.5; with one label only, its side of 0.5.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counted = (np.bincount(f := buckets(t), minlength=1 << BITS) / len(f) for t in b["text"])
            yield pd.DataFrame({"y": b["label"], "x": [c.astype(np.float16).tobytes() for c in counted], "weight": b["weight"]})

    rows = sample.where(F.col("label").isin(0, 1) & (F.length("text") > 0)).withColumn("label", F.col("label").cast("int"))
    found = rows.mapInPandas(features, "y int, x binary, weight double").toPandas()
    known = set(found["y"])
    if len(known) < 2:
        return np.append(np.zeros(1 << BITS), {(): 0.0, (0,): -2.0, (1,): 2.0}[tuple(known)])
    x = np.stack([np.frombuffer(v, np.float16) for v in found["x"]]).astype(np.float32)
    model = train(x, found["y"].to_numpy())
    weight = found.groupby("y")["weight"].first()
    model[-1] += np.log(weight[1] / weight[0])  # back from the sample's mix of labels to that of all rows
    return model


def score_text(model: np.ndarray, text: str | None) -> float:
    found = buckets(text) if text else np.zeros(0, np.int64)
    z = model[-1] + (model[found].mean() if len(found) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def score(model: np.ndarray, text: Column) -> Column:
    """Chance (0 to 1) that a text has label 1; null and empty texts get the chance without evidence."""

    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(model, t) for t in texts], dtype="float64")

    return apply(text)
