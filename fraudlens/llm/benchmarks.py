"""Benchmark passages in training texts: found, and removed by passage or by document.

The windows of ten words of all benchmark items form a hash set that every task holds.
A task slides a window of the same size over each text, looks the window's hash up, and
compares the words themselves where it is there. Words are runs of letters and digits;
case and what stands between them don't matter.

The set is broadcast only up to a fixed size. A larger benchmark is cut into slices below
it, whose finds are stored one after another and then put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.features import MIX, scramble, word_bounds, word_hashes
from fraudlens.session import scratch_dir

#: Lower-cases A-Z, keeps digits, a-z and all bytes of other characters, and makes the rest spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Bytes of benchmark text in one broadcast set; a task needs about ten times as much memory for it.
MOST_BYTES = 16 << 20

#: Words in one piece of an item, so that the longest item can be shared out too.
PIECE = 4096

FOUND = "struct<n_words:long,ranges:array<struct<first:long,last:long>>,items:array<string>>"


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, from the hashes of the words."""
    h = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        h = h * MIX + words[k : k + len(h)]
    return scramble(h)


class WindowSet:
    """The windows of some pieces of benchmark items, by size and hash."""

    def __init__(self, items: list[str | None], pieces: list[bytes], size: int):
        self.items, self.pieces = items, pieces
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for k, piece in enumerate(pieces):
            codes = np.frombuffer(piece, np.uint8)
            words, (starts, ends) = word_hashes(codes), word_bounds(codes)
            n = min(size, len(words))
            h = window_hashes(words, n)
            found.setdefault(n, []).append((h, np.full(len(h), k), starts[: len(h)], ends[n - 1 :]))
        self.sizes = {}
        for n, parts in found.items():
            h, piece, first, last = map(np.concatenate, zip(*parts))
            order = np.argsort(h, kind="stable")
            h, starts = np.unique(h[order], return_index=True)
            marks = np.zeros(1 << 20, bool)
            marks[h >> np.uint64(44)] = True
            self.sizes[n] = h, np.append(starts, len(order)), piece[order], first[order], last[order], marks

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """The number of words, the runs of words inside windows that occur (end excluded), and their items."""
        plain = (text or b"").translate(PLAIN)
        codes = np.frombuffer(plain, np.uint8)
        words = word_hashes(codes)
        inside = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        bounds = None
        for n, (known, starts, piece, first, last, marks) in self.sizes.items():
            h = window_hashes(words, n)
            at = np.flatnonzero(marks[h >> np.uint64(44)])
            entry = np.minimum(np.searchsorted(known, h[at]), len(known) - 1)
            same = known[entry] == h[at]
            if not same.any():
                continue
            bounds = bounds or word_bounds(codes)
            for k, e in zip(at[same].tolist(), entry[same].tolist()):
                one = starts[e]
                if b" ".join(plain[bounds[0][k] : bounds[1][k + n - 1]].split()) == self.pieces[piece[one]][first[one] : last[one]]:
                    inside[k] += 1
                    inside[k + n] -= 1
                    items.update(self.items[p] for p in piece[one : starts[e + 1]] if self.items[p] is not None)
        edges = np.flatnonzero(np.diff(np.cumsum(inside) > 0, prepend=False))
        return len(words), list(zip(edges[::2].tolist(), edges[1::2].tolist())), sorted(items)


def cut_items(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """(item, piece): the words of each item with single spaces, in pieces that have all of its windows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for item, t in zip(b["item"], b["text"]):
                words = (t or b"").translate(PLAIN).split()
                ends = range(0, max(1, len(words) - size + 1), PIECE) if words else ()
                rows += [(item, b" ".join(words[at : at + PIECE + size - 1])) for at in ends]
            yield pd.DataFrame(rows, columns=["item", "piece"])

    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("binary").alias("text"))
    return rows.mapInPandas(run, "item string, piece binary").distinct()


def finder(windows: DataFrame, size: int) -> Column:
    """A function of a text column that finds the windows of these pieces; they are broadcast."""
    rows = windows.toPandas()
    shared = windows.sparkSession.sparkContext.broadcast((rows["item"].tolist(), [bytes(p) for p in rows["piece"]]))
    kept: list[WindowSet] = []

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(WindowSet(*shared.value, size))
        rows = [kept[0].find(t) for t in texts.to_pylist()]
        ranges = [[{"first": a, "last": b} for a, b in r] for _, r, _ in rows]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        columns = [pa.array([n for n, _, _ in rows], pa.int64()), pa.array(ranges, kind), pa.array([i for _, _, i in rows], pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "ranges", "items"])

    return find


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", size: int = 10, most_bytes: int = MOST_BYTES
) -> DataFrame:
    """Add n_words, ranges, n_hit and items to every row of ``docs``.

    ``ranges`` are the runs of words (from 0, end excluded) inside any window of ``size`` words that an item
    also has; they may touch or overlap if the benchmark was cut into slices. ``n_hit`` counts their words.
    ``items`` names the items (as strings, in order) with such windows. An item of fewer words is one window.
    Null and empty texts have no words. An item without an id marks words, but can't be named. Columns of
    these names are replaced.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "benchmark")
    cut_items(items, item_id, item_text, size).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    total = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    slices = -(-total // most_bytes)
    raw = F.col(text).cast("binary")
    if slices <= 1:
        found = docs.withColumn("_found", finder(pieces, size)(raw))
    else:
        docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/docs")
        docs = spark.read.parquet(f"{folder}/docs")
        for k in range(slices):
            some = pieces.where(F.pmod(F.xxhash64("item", "piece"), F.lit(slices)) == k)
            part = docs.select("_row", finder(some, size)(raw).alias("_found"))
            part.where((F.size("_found.ranges") > 0) | F.lit(k == 0)).write.mode("append").parquet(f"{folder}/found")
        parts = spark.read.parquet(f"{folder}/found").groupBy("_row").agg(
            F.struct(
                F.max("_found.n_words").alias("n_words"),
                F.array_sort(F.flatten(F.collect_list("_found.ranges"))).alias("ranges"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("_found.items")))).alias("items"),
            ).alias("_found")
        )
        found = docs.join(parts, "_row").drop("_row")
    step = lambda done, r: F.struct(
        (done["n"] + F.greatest(r["last"] - F.greatest(r["first"], done["upto"]), F.lit(0))).alias("n"),
        F.greatest(done["upto"], r["last"]).alias("upto"),
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return found.withColumns({
        "n_words": F.col("_found.n_words"), "ranges": F.col("_found.ranges"),
        "n_hit": F.aggregate("_found.ranges", start, step, lambda done: done["n"]), "items": F.col("_found.items"),
    }).drop("_found")


def without_words(text: Column, ranges: Column) -> Column:
    """The text without these runs of words; what stands between them and other words stays."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for t, some in zip(texts.to_pylist(), ranges.to_pylist()):
            if some:
                starts, ends = word_bounds(np.frombuffer(t.translate(PLAIN), np.uint8))
                kept, at = [], 0
                for r in some:
                    kept.append(t[at : max(at, starts[r["first"]])])
                    at = max(at, ends[r["last"] - 1])
                t = b"".join(kept) + t[at:]
            out.append(None if t is None else t.decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return cut(text.cast("binary"), ranges)


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", most_hit: float = 0.5, **options) -> DataFrame:
    """``docs`` without benchmark passages: the passages are cut out, and texts with more than ``most_hit`` of their words in them go.

    Takes the other options of ``find_passages``. Rows keep their columns; texts without passages stay as they are.
    """
    found = find_passages(docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text")), items, "_text", **options)
    left = found.where(F.col("n_hit") <= most_hit * F.col("n_words"))
    clean = F.when(F.col("n_hit") > 0, without_words(F.col("_text"), F.col("ranges"))).otherwise(F.col("_text"))
    return left.select(F.col("_doc").withField(text, clean).alias("_doc")).select("_doc.*")
