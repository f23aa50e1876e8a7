"""Language identification in two steps: the family first, then the language.

A text is a vector of hashed character 1- to 3-grams (square roots of their
shares, so long and short texts weigh alike). One linear support vector machine
per language family tells the families apart; inside a family, one machine for
each pair of languages votes. Languages that ``FAMILIES`` doesn't list form a
family of their own.

The machines are fitted on a bounded sample of the labelled texts (``per_language``
texts of each language, picked by a hash of the text, whole texts always);
prediction covers every text and runs in Arrow batches, one text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.features import code_points, gram_buckets
from fraudlens.llm.samples import sample_texts

BITS = 12
UNKNOWN = "und"

#: A vector takes 16 KB, often more than its text.
VECTORS_AT_ONCE = 256

#: Languages that are close to one another, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    pairs: tuple[tuple[str, str], ...]
    pair_weights: np.ndarray


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def text_vector(text: str) -> np.ndarray:
    grams = gram_buckets(code_points(f" {text.lower()} "), range(1, 4), BITS)
    v = np.sqrt(np.bincount(grams, minlength=1 << BITS) / len(grams))
    return np.append(v, 1.0).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Linear support vector machine (squared hinge loss) for labels +1 and -1, both classes weighing alike."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * (2.0 + penalty))  # every row has length sqrt(2)
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - rate * (2 * penalty * ahead - 2 * x.T @ (weight * y * short))
        w, ahead = step, step + k / (k + 3) * (step - w)
    return w


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400) -> LanguageModel:
    """Learn from up to ``per_language`` different texts of each language; rows without one or without letters are passed over."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    hashed = rows.select(F.col(lang).alias("label"), F.xxhash64(text).alias("text_hash"))
    chosen = sample_texts(rows, hashed, per_language, text)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for s in range(0, len(b), VECTORS_AT_ONCE):
                part = b.iloc[s : s + VECTORS_AT_ONCE]
                yield pd.DataFrame({"lang": part["label"], "x": [text_vector(t).tobytes() for t in part["text"]]})

    sample = chosen.mapInPandas(vectors, "lang string, x binary").toPandas()
    if sample.empty:
        return LanguageModel((), np.zeros((0, 1 + (1 << BITS))), (), np.zeros((0, 1 + (1 << BITS))))
    langs = sorted(sample["lang"].unique())
    x = np.stack([np.frombuffer(v, np.float32) for v in sample["x"]])
    y = sample["lang"].to_numpy()

    family_of = {k: name for name, members in FAMILIES.items() for k in members}
    groups: dict[str, list[str]] = {}
    for k in langs:
        groups.setdefault(family_of.get(k.lower(), k), []).append(k)
    families = tuple(tuple(g) for _, g in sorted(groups.items()))
    machine = lambda a, b: fit_machine(x[a | b], np.where(a, 1, -1)[a | b].astype(np.float32))
    among = lambda g: np.isin(y, g)
    pairs = tuple((a, b) for g in families for i, a in enumerate(g) for b in g[i + 1 :])
    width = (0, x.shape[1])
    return LanguageModel(
        families,
        np.array([machine(among(g), ~among(g)) for g in families]).reshape(-1, x.shape[1]),
        pairs,
        np.array([machine(y == a, y == b) for a, b in pairs]) if pairs else np.zeros(width),
    )


def predict_text(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The language and a confidence from 0 to 1."""
    if not model.families or not has_letter(text):
        return UNKNOWN, 0.0
    v = text_vector(text)
    margins = model.family_weights @ v
    k = int(np.argmax(margins))
    others = np.delete(margins, k)
    margin = margins[k] - others.max() if len(others) else 2.0
    family = model.families[k]
    votes, least = dict.fromkeys(family, 0.0), dict.fromkeys(family, 2.0)
    for (a, b), m in zip(model.pairs, model.pair_weights @ v, strict=True):
        if a in votes:
            won, lost = (a, b) if m >= 0 else (b, a)
            votes[won] += 1 + min(abs(m), 1) / (1 + len(family))
            least[won], least[lost] = min(least[won], 2 * abs(m)), min(least[lost], -2 * abs(m))
    best = max(family, key=lambda c: votes[c])
    return best, float(1 / (1 + np.exp(-2 * min(margin, least[best]))))


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    ``und`` with score 0 stands for a null text, one without a letter, and any
    text if the model has learned no language. The function is marked as not deterministic,
    as Spark would run it a second time, in a process of its own, for a filter on its result.
    """

    @F.pandas_udf("lang_pred string, score double")
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict_text(model, t) for t in texts], columns=["lang_pred", "score"])

    return apply.asNondeterministic()(text)
