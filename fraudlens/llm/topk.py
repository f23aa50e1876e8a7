"""Exact search for the vectors with the highest inner products.

Vectors are dealt out by descending length, so that each slice of the table
holds vectors of about the same length. A slice is searched for a block of
queries at once, in chunks. Both sides are rotated onto the principal axes (a
singular value decomposition), where the first coordinates carry most of a
vector; their partial product plus the product of the remaining lengths bounds
the full product (Cauchy-Schwarz). A chunk ends the search of every query that
its lengths alone rule out; of the rest, only candidates whose bound reaches the
query's k-th best score so far are scored in full, exactly, in whole numbers.

The longest slice is searched first: its scores are the bar for all others.
Slices and query blocks have a bounded size, so a task's memory doesn't depend
on the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import scratch_dir

PACKED = "slice int, part int, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(vec_id, v, size): components floor(scale * x) and their sum of squares; unusable vectors are left out."""
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    v = F.transform(x, lambda c: F.floor(c * scale).cast("double"))
    rows = vectors.where(F.col(vec_id).isNotNull() & usable & (F.size(vector) > 0)).select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"))
    return rows.withColumn("size", F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))


def packed(rows: DataFrame, dims: int, slice_rows: int) -> DataFrame:
    """Rows by descending length, packed into binary matrices of up to ``slice_rows`` rows; shorter vectors end in zeros."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = TaskContext.get().partitionId()
        for part, b in enumerate(batches):
            m = np.zeros((len(b), dims))
            for k, v in enumerate(b["v"]):
                m[k, : len(v)] = v
            yield pd.DataFrame({"slice": [at], "part": [part], "ids": [b["vec_id"].to_numpy().tobytes()], "vectors": [m.tobytes()]})

    slices = max(1, -(-rows.count() // slice_rows))
    dealt = rows.repartitionByRange(slices, F.desc("size"), "vec_id").sortWithinPartitions(F.desc("size"), "vec_id")
    return dealt.select("vec_id", "v").mapInPandas(pack, PACKED)


def unpack(rows: pd.DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_values("part")
    return np.frombuffer(b"".join(rows["ids"]), np.int64), np.frombuffer(b"".join(rows["vectors"]), np.float64).reshape(-1, dims)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows: in floating point while all sums stay below 2^53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search(query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
           axes: np.ndarray, k: int, chunk: int = 1024) -> pd.DataFrame:
    """The best k candidates of each query that score ``bars`` or more; candidates come by descending length."""
    lead = max(1, len(axes) // 4)
    turned_q, turned = queries @ axes, vectors @ axes
    size_q, size = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    rest_q, rest = np.linalg.norm(turned_q[:, lead:], axis=1), np.linalg.norm(turned[:, lead:], axis=1)
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    bars = bars.astype(float)
    for s in range(0, len(ids), chunk):
        slack = 1e-9 * size_q * size[s] + 1e-6
        open_q = np.flatnonzero(size_q * size[s] + slack >= bars)
        if not len(open_q):
            break
        part = slice(s, s + chunk)
        bound = turned_q[open_q, :lead] @ turned[part, :lead].T + rest_q[open_q, None] * rest[part]
        reached = bound + slack[open_q, None] >= bars[open_q, None]
        some = np.flatnonzero(reached.any(0))
        rows = np.flatnonzero(reached.any(1))
        if not len(some):
            continue
        hit, q = reached[np.ix_(rows, some)], open_q[rows]
        cand = ids[part][some]
        scores = products(queries[q], vectors[part][some])
        out = ~hit | (cand == query_ids[q, None])
        scores[out] = np.iinfo(np.int64).min
        all_scores = np.concatenate((best[q], scores), axis=1)
        all_ids = np.concatenate((best_ids[q], np.where(out, np.iinfo(np.int64).max, cand)), axis=1)
        order = np.lexsort((all_ids, -all_scores.astype(np.float64), ~all_scores), axis=1)[:, :k]
        best[q], best_ids[q] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        bars[q] = np.maximum(bars[q], best[q, -1].astype(float))
    full = best_ids != np.iinfo(np.int64).max
    return pd.DataFrame({"query_id": np.repeat(query_ids, k)[full.ravel()], "vec_id": best_ids[full], "score": best[full]})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
                 scale: int = 256, slice_rows: int = 20_000, query_rows: int = 4_000, sample_rows: int = 10_000) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors, ties to the smaller id.

    Components are taken as floor(scale * x). ``queries`` has the columns of ``vectors``. A vector isn't
    compared with one of its own id. Null vectors, empty ones and those with a null or infinite component take
    no part; a shorter vector counts as ending in zeros. Repeated rows are candidates of their own; a
    repeated query id is searched once, with its longest vector. The axes come from ``sample_rows`` vectors;
    they affect the speed only.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors, vec_id, vector, scale)
    asked = whole_numbers(queries, vec_id, vector, scale).groupBy("vec_id").agg(F.max(F.struct("size", "v")).alias("m"))
    asked = asked.select("vec_id", "m.v", "m.size")
    shape = rows.agg(F.max(F.size("v")).alias("dims"), F.count("*").alias("n")).first()
    if not shape["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims = shape["dims"]
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20) <= sample_rows / shape["n"]
    sample = np.zeros((0, dims))
    if taken := rows.where(picked).select("v").limit(2 * sample_rows).toPandas()["v"].tolist():
        sample = np.stack([np.pad(v, (0, dims - len(v))) for v in taken])
    axes = np.linalg.svd(sample.T @ sample + np.eye(dims))[0]

    folder = scratch_dir(spark, "top-products")
    packed(rows, dims, slice_rows).write.parquet(f"{folder}/vectors")
    packed(asked, dims, query_rows).write.parquet(f"{folder}/queries")
    table, blocks = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    slices = [r[0] for r in table.select("slice").distinct().orderBy("slice").collect()]
    numbers = [r[0] for r in blocks.select("slice").distinct().orderBy("slice").collect()]
    if not numbers:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def compare(slice_numbers: list[int], bars: DataFrame | None) -> DataFrame:
        """Every block of queries against every given slice."""
        left = blocks.select(F.col("slice").alias("block"), "part", "ids", "vectors", F.explode(F.array(*map(F.lit, slice_numbers))).alias("slice"))
        left = left.withColumn("bars", F.lit(None).cast("binary"))
        if bars is not None:
            left = left.drop("bars").join(bars, "block", "left")
        right = table.where(F.col("slice").isin(slice_numbers)).withColumn("block", F.explode(F.array(*map(F.lit, numbers))))

        def pair(asked_rows: pd.DataFrame, slice_rows: pd.DataFrame) -> pd.DataFrame:
            if not len(asked_rows) or not len(slice_rows):
                return pd.DataFrame({"block": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
            query_ids, q = unpack(asked_rows, dims)
            ids, v = unpack(slice_rows, dims)
            bar = np.full(len(q), -np.inf)
            if (raw := asked_rows["bars"].iloc[0]) is not None:
                known = np.frombuffer(raw, np.int64).reshape(-1, 2)
                at = np.searchsorted(known[:, 0], query_ids)
                at[at == len(known)] = 0
                bar = np.where(known[at, 0] == query_ids, known[at, 1], bar)
            return search(query_ids, q, bar, ids, v, axes, k).assign(block=asked_rows["block"].iloc[0])

        keys = ("block", "slice")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(pair, f"{FOUND}, block int")

    compare(slices[:1], None).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    found = first
    if len(slices) > 1:
        def pack_bars(rows: pd.DataFrame) -> pd.DataFrame:
            worst = rows.groupby("query_id")["score"].agg(["min", "size"])
            worst = worst[worst["size"] == k].sort_index()
            known = np.stack((worst.index.to_numpy(np.int64), worst["min"].to_numpy(np.int64)), axis=1)
            return pd.DataFrame({"block": rows["block"].iloc[:1], "bars": [known.tobytes() if len(known) else None]})

        bars = first.groupBy("block").applyInPandas(pack_bars, "block int, bars binary")
        found = first.unionByName(compare(slices[1:], bars))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score")
    )
