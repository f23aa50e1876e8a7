"""Groups of near-copies: documents linked by the Jaccard similarity of their word shingles.

A size-aware join finds the links. Sets are joined by what they must share: under
one order of all shingles (rare ones first), two sets whose similarity reaches
the limit have one of their first few shingles in common, and two of their first
few plus one. Small sets are filed under every pair of those shingles, which
hardly ever collide by chance; large sets, which have too many pairs, under the
single shingles. The boundary is where pairs begin to cost more than the chance
meetings in the lists of single shingles. The smaller set of two must share more of
itself, so only its very first shingles count; what very many texts have in common
comes last and brings no two sets together by itself.

Documents with equal sets are one node from the start. In a list, nodes are first
compared with one of them only: the most typical one, whose shingles are the most
frequent. In a group of near-copies that is the text they were made from, or close to it.
Then they are compared with one more for each list; a large group so becomes one
component after comparing each of its members with some others, not each with each.
What remains is every pair of one list whose members are in different components, and
that can still share enough: two sets that first meet late in their order have too much
of their own before. Those are all compared, so no link between components is lost. A comparison first
looks at parity bitmaps, which differ in no more bits than the sets do in shingles;
pairs that pass are compared exactly, on whole texts.

Sets are told apart by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.features import MIX, scramble, word_hashes
from fraudlens.operators.components import connected_components
from fraudlens.session import scratch_dir, small_batches

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MOST_PAIRED = 64

#: Shingles whose frequency is kept (8 bytes each): it orders the most frequent ones, and so affects the speed only.
RANKED = 200_000

#: What a task holds at once: shingles (8 bytes each) that it counts together, sorted by so many ranges of hashes, and keys that it returns.
COUNTED_AT_ONCE = 1 << 22
RANGES = 16
KEYS_AT_ONCE = 1 << 16


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """The different shingles of a text as sorted hashes; a text of fewer words is one shingle, without words none."""
    if not text:
        return np.zeros(0, np.uint64)
    w = word_hashes(LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)])
    if not len(w):
        return w
    size = min(words, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for k in range(size):
        h = h * MIX + w[k : len(w) - size + 1 + k]
    return np.unique(scramble(h))


def set_number(s: np.ndarray) -> int | None:
    return int(scramble(s + MIX).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None


def required(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set it links with, at least."""
    return -(-percent * size // 100)


def needed_of_smaller(percent: int) -> Column:
    """Shingles that a set of ``n`` shares, at least, with any set that it links with and that isn't smaller."""
    return 2 * percent * F.col("n") / (100 + percent)


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def shared_shingles(sets: Collection[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(shingles, in how many sets) of those in two sets or more, for one range of hashes after another: sorting all at once takes much memory."""
    bounds = np.arange(1, RANGES, dtype=np.uint64) * np.uint64((1 << 64) // RANGES)
    cut = [np.split(s, np.searchsorted(s, bounds)) for s in sets]
    for parts in zip(*cut, strict=True):
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        yield found[n > 1], n[n > 1]


def describe(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per document (doc_id, text_hash, n_shingles, set_id) and, with the column ``shingle``, counts of shingles.

    Counts are per few thousand documents, of shingles in two of their sets or more. A row without
    document or shingle sums them up: ``n`` occurrences, ``met`` meetings of two.
    """

    def summary(found: np.ndarray | list[None], n: np.ndarray | list[int], met: int) -> pd.DataFrame:
        none = pd.array([None] * len(found), "Int64")
        return pd.DataFrame({"doc": False, "doc_id": none, "text_hash": none, "n": n, "set_id": none, "shingle": pd.array(found, "Int64"), "met": met})

    def count(sets: Collection[np.ndarray]) -> Iterator[pd.DataFrame]:
        met = 0
        for found, n in shared_shingles(sets):
            met += int((n * (n - 1)).sum())
            yield summary(found.view(np.int64), n, 0)
        yield summary([None], [sum(map(len, sets))], met)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one_each: dict[int, np.ndarray] = {}
        size = 0
        for b in batches:
            numbers, sizes = [], []
            for t in b["text"]:
                s = shingles(t)
                numbers.append(set_number(s))
                sizes.append(len(s))
                if len(s) and numbers[-1] not in one_each:
                    one_each[numbers[-1]] = s
                    size += len(s)
            yield pd.DataFrame({
                "doc": True, "doc_id": b["doc_id"], "text_hash": b["text_hash"], "n": sizes,
                "set_id": pd.array(numbers, "Int64"), "shingle": pd.array([None] * len(b), "Int64"), "met": 0,
            })
            if size > COUNTED_AT_ONCE:
                yield from count(one_each.values())
                one_each, size = {}, 0
        if one_each:
            yield from count(one_each.values())

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "doc boolean, doc_id long, text_hash long, n long, set_id long, shingle long, met long")


def boundary(meetings: float, percent: int) -> int:
    """The largest size at which filing a set under pairs costs no more than under single shingles."""
    cost = lambda n: n * (n - 1) / 2
    free = lambda s: s - required(s, percent)
    cheap = [s for s in range(3, MOST_PAIRED + 1) if cost(free(s) + 2) <= (free(s) + 1) * (1 + meetings)]
    return max(cheap, default=3)


def filed(s: np.ndarray, ranked: np.ndarray, ranks: np.ndarray, split: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The keys that a set is filed under, and for each how much the set can share with one that it first meets there.

    ``ranked``: frequent shingles, sorted; ``ranks``: their places by rising frequency. The last value
    returned is the mean of these places: the higher, the less a set has of its own.
    """
    n = len(s)
    free = n - required(n, percent)
    rank = np.zeros(n, np.int64)
    if len(ranked):
        at = np.minimum(np.searchsorted(ranked, s), len(ranked) - 1)
        rank = np.where(ranked[at] == s, ranks[at], 0)
    first = s[np.lexsort((s, rank))][: free + 2]
    keys, most = [], []
    if n <= split:
        a, b = np.triu_indices(len(first), 1)
        keys.append(scramble(np.minimum(first[a], first[b]) * MIX + np.maximum(first[a], first[b])))
        most.append(n - b + 1)
    if n >= required(split + 1, percent):
        keys.append(first[: free + 1])
        most.append(n - np.arange(free + 1))
    return np.concatenate(keys), np.concatenate(most), int(rank.mean())


def file_sets(docs: DataFrame, text: str, common: np.ndarray, split: int, percent: int) -> DataFrame:
    """(key, set_id, n, most, typical): each set under its keys, once for each task. ``common``: frequent shingles by rising frequency."""
    by_hash = np.argsort(common)
    ranked, ranks = common[by_hash], by_hash + 1

    def table(rows: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        keys, ids, n, most, typical = map(np.concatenate, zip(*rows))
        return pd.DataFrame({"key": keys.view(np.int64), "set_id": ids, "n": n, "most": most, "typical": typical})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for b in batches:
            rows, size = [], 0
            for t in b["text"]:
                s = shingles(t)
                if len(s) >= 3 and (number := set_number(s)) not in done:
                    done.add(number)
                    keys, most, typical = filed(s, ranked, ranks, split, percent)
                    rows.append((keys, np.full(len(keys), number), np.full(len(keys), len(s)), most, np.full(len(keys), typical)))
                    size += len(keys)
                if size > KEYS_AT_ONCE:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    return docs.select(F.col(text).alias("text")).mapInPandas(run, "key long, set_id long, n int, most int, typical int")


def parity_bits(s: np.ndarray) -> bytes:
    """A bit for each hash value modulo the bitmap's size, set if an odd number of shingles has it."""
    size = max(64, 1 << int(len(s)).bit_length())
    return np.packbits(np.bincount((s >> np.uint64(20)).astype(np.int64) % size, minlength=size) & 1).tobytes()


def may_link(a: bytes, b: bytes, total: int, percent: int) -> bool:
    """False only if two sets of ``total`` shingles together differ in too many to link."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(x) < len(y):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= total * (100 - percent)


def sketches(texts: DataFrame) -> DataFrame:
    """(set_id, n, bits) of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["set_id", "n"]].assign(bits=[parity_bits(shingles(t)) for t in b["text"]])

    return texts.mapInPandas(run, "set_id long, n long, bits binary")


def compare(pairs: DataFrame, texts: DataFrame, bitmaps: DataFrame, percent: int, path: str) -> DataFrame:
    """(src, dst) of the pairs (a, b) whose texts are alike. ``texts``: set_id, text; ``bitmaps``: set_id, n, bits.

    Pairs that the bitmaps leave are stored at ``path``, so that a task never runs both comparisons at once.
    """

    @F.pandas_udf("boolean")
    def possible(x: pd.Series, y: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([may_link(a, b, n, percent) for a, b, n in zip(x, y, total, strict=True)], dtype=bool)

    near = (
        pairs.join(bitmaps.toDF("a", "na", "bits_a"), "a")
        .join(bitmaps.toDF("b", "nb", "bits_b"), "b")
        .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        .where(possible("bits_a", "bits_b", F.col("na") + F.col("nb")))
        .select("a", "b")
    )
    near.write.parquet(path)
    near = pairs.sparkSession.read.parquet(path)
    both = near.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(64)(shingles)
        for b in batches:
            same = [alike(known(x), known(y), percent) for x, y in zip(b["text_a"], b["text_b"], strict=True)]
            yield b.loc[same, ["a", "b"]].rename(columns={"a": "src", "b": "dst"})

    return both.mapInPandas(run, "src long, dst long")


def find_components(spark: SparkSession, filed_sets: DataFrame, texts_of: Callable[[DataFrame], DataFrame], folder: str, percent: int) -> DataFrame:
    """(node, component) of all sets with a link, from (key, set_id, n, most, typical) of keys that several sets share."""
    members = filed_sets.select("set_id").distinct()
    texts_of(members).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    sketches(texts).write.parquet(f"{folder}/bitmaps")
    bitmaps = spark.read.parquet(f"{folder}/bitmaps")
    edges = checked = None
    first_of_smaller = F.col("most") >= needed_of_smaller(percent)
    component = filed_sets.withColumn("component", F.col("set_id"))
    for step in ("typical", "mixed", "all"):
        ends = component.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(-F.col("typical") if step == "typical" else F.xxhash64("key", "set_id", F.lit(step)), "component", "set_id")).alias("pivot"),
        ).where(F.col("low") < F.col("high"))
        if step == "all":
            left = component.join(ends.select("key"), "key", "left_semi")
            right = left.select("key", F.col("set_id").alias("b"), F.col("component").alias("other"), F.col("n").alias("nb"), F.col("most").alias("most_b"))
            pairs = left.withColumnRenamed("set_id", "a").where(first_of_smaller).join(right, "key").where(
                (F.col("component") != F.col("other")) & (F.col("n") <= F.col("nb")) & (100 * F.col("n") >= percent * F.col("nb"))
                & ((100 + percent) * F.least("most", "most_b") >= percent * (F.col("n") + F.col("nb")))
            )
        else:
            pairs = component.withColumnRenamed("set_id", "a").join(ends.select("key", F.col("pivot.set_id").alias("b"), F.col("pivot.component").alias("other")), "key").where("component <> other")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs.write.parquet(f"{folder}/pairs-{step}")
        pairs = spark.read.parquet(f"{folder}/pairs-{step}")
        compare(pairs, texts, bitmaps, percent, f"{folder}/near-{step}").write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
        checked = pairs if checked is None else checked.unionByName(pairs)
        edges = links if edges is None else edges.unionByName(links)
        labels = connected_components(edges)
        component = filed_sets.join(labels, filed_sets["set_id"] == labels["node"], "left").select(
            *filed_sets.columns, F.coalesce("component", "set_id").alias("component")
        )
    return labels


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents link when their sets of five-word shingles have a Jaccard similarity of ``percent``/100 or
    more; component_id is the smallest doc_id that links lead to. Null and empty texts have no shingles
    and link with nothing. Rows may repeat an id: each row is a document of its own. In a group without
    any id, component_id is null.
    """
    with small_batches(docs.sparkSession):
        return group_rows(docs, doc_id, text, percent)


def group_rows(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """The work of ``near_copy_groups``. All steps in Python have run when it returns."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-copies")
    describe(docs, doc_id, text).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    rows = described.where("doc").select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "set_id")
    counts = described.where("not doc")
    total = counts.where("shingle is null").agg(F.sum("n").alias("n"), F.sum("met").alias("met")).first()
    if not total["n"]:
        return rows.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    split = boundary(total["met"] / total["n"], percent)
    frequent = counts.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(RANKED)
    common = frequent.toPandas().sort_values(["n", "shingle"])["shingle"].to_numpy(np.int64).view(np.uint64)

    by_key = Window.partitionBy("key")
    shared = (F.min("set_id").over(by_key) < F.max("set_id").over(by_key)) & F.max(F.col("most") >= needed_of_smaller(percent)).over(by_key)
    file_sets(docs, text, common, split, percent).withColumn("shared", shared).where("shared").drop("shared").distinct().write.parquet(f"{folder}/filed")

    def texts_of(members: DataFrame) -> DataFrame:
        chosen = rows.join(members, "set_id", "left_semi").groupBy("set_id").agg(F.min(F.struct("text_hash", "doc_id")).alias("c"), F.first("n_shingles").alias("n"))
        chosen = chosen.select("set_id", "n", F.col("c.text_hash").alias("text_hash"), F.col("c.doc_id").alias("_id"))
        # One hash of text and id for both the join and the choice among equal rows, so that texts are shuffled only once.
        chosen = chosen.select("set_id", "n", F.xxhash64("text_hash", "_id").alias("row_hash"))
        whole = docs.select(F.xxhash64(F.xxhash64(text), F.col(doc_id).cast("long")).alias("row_hash"), F.col(text).alias("text"))
        return whole.join(chosen, "row_hash").dropDuplicates(["row_hash"]).select("set_id", "n", "text")

    labels = find_components(spark, spark.read.parquet(f"{folder}/filed"), texts_of, folder, percent)
    named = rows.join(labels, rows["set_id"] == labels["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    )

