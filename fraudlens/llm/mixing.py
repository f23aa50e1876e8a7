"""Rates at which to take documents so that each domain gets its share of tokens.

Documents don't belong to one domain each. A classifier, fitted on a table of
labelled texts, gives the chances that a text belongs to each domain. Taking a
document of n words at rate r then adds r * n * chance words to each domain.
``fit_rates`` finds rates of zero or more whose expected totals match the
targets, by projected gradient descent on the squared relative errors, starting
from one copy of everything.

The gradient has one number per domain, and a document's rate follows from its
chances and the gradients so far. So a step is one sum over a narrow table of
chances; nothing that is kept or sent grows with the documents, and no rows are
shuffled by key.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import scratch_dir

BUCKETS = 1 << 14


def stored(rows: DataFrame) -> DataFrame:
    """The rows of a table that several jobs read, computed once."""
    path = scratch_dir(rows.sparkSession, "mixing")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def known_targets(sample: DataFrame, targets: dict[str, float]) -> dict[str, float]:
    """The targets of the domains with a text in ``sample``, which alone can be told apart."""
    found = {r["label"] for r in sample.select("label").distinct().collect()}
    return {d: t for d, t in targets.items() if d in found}


def fit_domains(sample: DataFrame, domains: list[str]) -> PipelineModel | None:
    """Fit the domain classifier on a sample (label, text, weight); None if there are fewer than two domains.

    Rows whose label isn't listed are passed over.
    """
    if len(domains) < 2:
        return None
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("label")) - 1
    rows = sample.where(F.col("label").isin(domains)).select(F.col("text").alias("_text"), number.cast("double").alias("_label"), F.col("weight").alias("_weight"))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[\x20\x09-\x0D]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=BUCKETS),
        Normalizer(inputCol="_counts", outputCol="_shares", p=2.0),
        LogisticRegression(featuresCol="_shares", labelCol="_label", weightCol="_weight", probabilityCol="_chances",
                           rawPredictionCol="_raw", predictionCol="_domain", family="multinomial", regParam=1e-4, maxIter=30),
    ]).fit(rows)


def domain_chances(docs: DataFrame, model: PipelineModel | None, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (words) and ``chances`` (one for each domain, adding up to 1). Without a model there is one domain."""
    if model is None:
        words = F.size(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
        return docs.withColumns({"n_tokens": words, "chances": F.array(F.lit(1.0))})
    scored = model.transform(docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))))
    return scored.withColumns({"n_tokens": F.size("_words").cast("long"), "chances": vector_to_array("_chances")}).drop(
        "_text", "_words", "_counts", "_shares", "_raw", "_chances", "_domain"
    )


def rate_after(chances: Column, steps: list[np.ndarray], least: Column | None = None) -> Column:
    """A document's rate after the given steps, each the change of rate per unit of chance; never below ``least`` (0 to 1)."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, map(float, s))) for s in steps))
    dot = lambda s: reduce(add, (chances[i] * s[i] for i in range(len(steps[0]))))
    least = F.lit(0.0) if least is None else least
    return F.aggregate(moves, F.lit(1.0), lambda r, s: F.greatest(least, r + dot(s)))


def fit_rates(scored: DataFrame, shares: list[float], total_tokens: float | None = None, tolerance: float = 1e-3,
              most_steps: int = 40, least: Column | None = None) -> list[np.ndarray]:
    """Steps for ``rate_after`` whose expected domain totals match ``shares`` of ``total_tokens``.

    ``scored`` has n_tokens and chances, and ``least`` is the lowest rate of each row. The total defaults to the tokens there are. Descent ends when
    every domain is within ``tolerance`` of its target (as a part of the total) or the errors stop falling;
    targets that no rates reach get the closest totals in the sense of the squared errors.
    """
    k = len(shares)
    weighed = lambda c: F.coalesce(F.sum(F.col("n_tokens") * c), F.lit(0.0))
    cell = lambda i: F.col("chances")[i]
    first = scored.agg(*(weighed(cell(i)).alias(f"t{i}") for i in range(k)),
                       *(weighed(cell(i) * cell(j)).alias(f"m{i}_{j}") for i in range(k) for j in range(k))).first()
    have = np.array([first[f"t{i}"] for i in range(k)])
    if have.sum() == 0:
        return []
    shared = np.array([[first[f"m{i}_{j}"] for j in range(k)] for i in range(k)])
    target = np.array(shares) / sum(shares) * (total_tokens or have.sum())
    weight = 1 / np.maximum(have, have.sum() * 1e-6)
    curve = np.sqrt(weight)[:, None] * shared * np.sqrt(weight)
    speed = 1 / np.linalg.eigvalsh(curve).max()
    steps: list[np.ndarray] = []
    error, totals = np.inf, have
    for _ in range(most_steps):
        miss = totals - target
        now = float((weight * miss**2).sum())
        if np.abs(miss).max() <= tolerance * target.sum() or now >= error * (1 - 1e-4):
            break
        error = now
        steps.append(-speed * weight * miss)
        rate = rate_after(F.col("chances"), steps, least)
        got = scored.select("n_tokens", "chances", rate.alias("r")).agg(*(weighed(F.col("r") * cell(i)).alias(f"t{i}") for i in range(k))).first()
        totals = np.array([got[f"t{i}"] for i in range(k)])
    return steps


def mix(docs: DataFrame, sample: DataFrame, targets: dict[str, float], doc_id: str = "doc_id", text: str = "text",
        total_tokens: float | None = None) -> DataFrame:
    """(doc_id, n_tokens, chances, rate) for every row of ``docs``.

    ``sample`` (label, text, weight) has texts of the domains; ``targets`` gives each domain's share of tokens.
    A domain without a text in the sample is left out, and the others share its part. A null or empty text has
    no tokens, and gets the rate that its chances imply. Repeated rows keep their own rates.
    """
    sample = stored(sample)
    targets = known_targets(sample, targets)
    model = fit_domains(sample, list(targets))
    scored = stored(domain_chances(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model).drop("text"))
    steps = fit_rates(scored, list(targets.values()) or [1.0], total_tokens)
    return scored.withColumn("rate", rate_after(F.col("chances"), steps))


def copies(rate: Column, doc_id: Column) -> Column:
    """How often to take a document: the rate rounded up or down, by chance fixed by its id, so that the mean is the rate."""
    place = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return F.floor(rate + place).cast("int")


def take(docs: DataFrame, sample: DataFrame, kept: DataFrame, targets: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as its rate says. Texts in the first domain of ``targets`` are never lost.

    These are the documents whose ids are in ``kept`` and those whose likeliest domain it is. Their rates are one
    or more from the start of the fit, so that the rates of the others make up for it. The total grows until the
    first domain's own texts have a rate of one or more: text of the other domains is thinned out or repeated,
    whatever its target needs. Without a text of the first domain in ``sample``, every row is taken once.
    """
    first_domain = next(iter(targets))
    sample = stored(sample)
    targets = known_targets(sample, targets)
    if first_domain not in targets:
        return docs
    model = fit_domains(sample, list(targets))
    named = kept.toDF("_kept").where("_kept is not null").distinct().withColumn("_named", F.lit(True))
    marked = docs.join(named, F.col(doc_id) == F.col("_kept"), "left").drop("_kept")
    likeliest = F.col("chances")[0] == F.array_max("chances")
    least = F.when(F.coalesce("_named", F.lit(False)) | likeliest, 1.0).otherwise(0.0)
    scored = stored(domain_chances(marked, model, text).withColumn("_least", least))
    have = scored.agg(F.sum("n_tokens").alias("all"), F.sum(F.col("n_tokens") * F.col("chances")[0]).alias("first")).first()
    first = next(iter(targets.values())) / sum(targets.values())
    total = max(have["all"] or 0.0, (have["first"] or 0.0) / first)
    steps = fit_rates(scored, list(targets.values()), total, least=F.col("_least"))
    rate = F.col("_rate")  # within the accuracy of the fit, a rate of about one is one
    settled = F.when(F.abs(rate - 1) < 0.02, 1.0).otherwise(rate)
    taken = scored.withColumn("_rate", rate_after(F.col("chances"), steps, F.col("_least"))).withColumn("_copies", copies(settled, F.coalesce(doc_id, F.lit(0))))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).where("_copies > 0").select(*docs.columns)
