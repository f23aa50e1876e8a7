"""Long strings that occur more than once in a corpus, found with suffix arrays and removed.

Every byte inside a string of ``length`` bytes that also starts anywhere else is
removed. One suffix array of a whole corpus would need one machine, so the corpus is
first cut into groups that can be searched apart, without losing a match:

1. Each window of ``length`` bytes names an anchor, its 32-byte string with the smallest
   hash. Equal windows name equal anchors, so a window whose anchor occurs only once
   isn't repeated.
2. Anchors that occur in the same texts form a group. Windows in a row whose anchors are
   of one group make a segment; equal segments count as one, with their number. All
   windows of a segment with a copy are repeated.
3. Each group is joined into one text with its suffix array and Burrows-Wheeler
   transform. Backward extension, breadth first, derives the common prefixes of
   neighbouring suffixes by increasing value, and stops at ``length``: what is then still
   open is a repeated window. The others are taken back from those with a repeated anchor.

A passage that very many documents share has a segment for each different context.
Such groups are cut finer: first at each anchor, then into fewer windows at a time,
regrouped by the bytes that these have in common, in the end into single windows. So
groups stay small however often a passage occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.features import ONE, STEP, powers, scramble
from fraudlens.session import scratch_dir

GRAM = 32
BLOCK = 1 << 22
PLACE = np.uint64(24)
SEGMENT = "key long, part long, text_hash long, start int, lead int, copies long, piece binary"


def anchors(body: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first window, anchor place, anchor hash) of each run of windows with the same anchor, block by block."""
    for s in range(0, len(body) - length + 1, BLOCK):
        part = body[s : s + BLOCK + length - 1]
        up, down = powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + ONE) * up, out=total[1:])
        grams = scramble((total[GRAM:] - total[:-GRAM]) * down[: len(part) - GRAM + 1])
        # The smallest hash in each window, the leftmost of equal ones, from running minima of both directions.
        wide = length - GRAM + 1
        ranked = np.full(-(-len(grams) // wide) * wide, np.iinfo(np.uint64).max)
        ranked[: len(grams)] = (grams >> PLACE << PLACE) | np.arange(len(grams), dtype=np.uint64)
        blocks = ranked.reshape(-1, wide)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - length + 1
        least = np.minimum(behind[:windows], ahead[wide - 1 : wide - 1 + windows])
        at = (least & np.uint64((1 << int(PLACE)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        yield first + s, at[first] + s, grams[at[first]].view(np.int64)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def first_values(body: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` values (7 at most, each below 512) from every place on, as one number."""
    padded = np.concatenate((body, np.zeros(count, body.dtype))).astype(np.int64)
    return sum(padded[k : k + len(body)] << (9 * (count - 1 - k)) for k in range(count))


def suffix_array(body: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` values or more, by doubling the compared length."""
    n, compared = len(body), 7
    rank = first_values(body, compared)
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        group = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if compared >= depth or group[-1] == n - 1:
            return order
        place = np.zeros(n + compared, np.int64)
        place[order] = group + 1
        rank = place[:n] * (n + 1) + place[compared:]
        compared *= 2


def long_prefixes(body: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each place in the suffix array, whether its suffix shares ``least`` values or more with the one before.

    Intervals of suffixes that begin with the same string are extended backwards, breadth first, through the
    Burrows-Wheeler transform. The end of a new interval of strings of n + 1 values marks a common prefix of n,
    unless a shorter one was found there. Intervals that mark nothing new aren't extended. The search begins
    with the intervals of all strings of a few values, which can be read off directly.
    """
    n = len(body)
    before = body[order - 1]
    back = np.empty(n, np.int64)
    back[np.argsort(before, kind="stable")] = np.arange(n)
    open_ = np.ones(n + 1, bool)
    begin = min(7, least)
    values = first_values(body, begin)[order]
    low = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))
    high = np.append(low[1:], n) - 1
    open_[low] = open_[n] = False
    for _ in range(begin, least):
        sizes = high - low + 1
        owner = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        to = back[rows]
        # Rows of one interval with the same value before them go to neighbouring places.
        by_place = np.argsort(to)
        to, owner, value = to[by_place], owner[by_place], before[rows[by_place]]
        new = np.flatnonzero((owner[1:] != owner[:-1]) | (value[1:] != value[:-1]) | (to[1:] != to[:-1] + 1))
        low, high = to[np.concatenate(([0], new + 1))], to[np.concatenate((new, [len(to) - 1]))]
        fresh = open_[high + 1]
        low, high = low[fresh], high[fresh]
        open_[high + 1] = False
        if not len(low):
            break
    return open_[:n]


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the window of ``length`` bytes from each place on occurs elsewhere in the pieces."""
    sizes = np.array([len(p) + 1 for p in pieces])
    body = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes)
    body[ends - 1] = 0
    order = suffix_array(body, length)
    long = long_prefixes(body, order, length)
    repeated = np.zeros(len(body), bool)
    repeated[order] = long | np.append(long[1:], False)
    return [repeated[e - s : e - length] for s, e in zip(sizes, ends, strict=True)]


def runs(flags: np.ndarray) -> np.ndarray:
    """(first, last + 1) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges.reshape(-1, 2)


def short_hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def cut_at_anchors(segments: DataFrame, length: int) -> DataFrame:
    """Segments of the windows with one anchor, keyed by it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for r in b.itertuples(index=False):
                for first, at, keys in anchors(np.frombuffer(r.piece, np.uint8), length):
                    stop = np.append(first[1:], min(first[0] + BLOCK, len(r.piece) - length + 1))
                    for s, e, place, key in zip(first, stop, at, keys, strict=True):
                        piece = r.piece[s : e + length - 1]
                        rows.append((key, short_hash(piece), r.text_hash, r.start + s, place - s, r.copies, piece))
            yield pd.DataFrame(rows, columns=list(b.columns))

    return segments.mapInPandas(run, SEGMENT)


def cut_finer(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Segments of up to ``width`` windows, keyed by the bytes that all windows at the same distance from the anchor share."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for r in b.itertuples(index=False):
                last = len(r.piece) - length
                for cell in range((r.lead - last) // width, r.lead // width + 1):
                    near, far = r.lead - cell * width, r.lead - (cell + 1) * width + 1
                    s, e = max(0, far), min(last, near)
                    piece = r.piece[s : e + length]
                    rows.append((short_hash(r.piece[near : far + length]), short_hash(piece), r.text_hash, r.start + s, r.lead - s, r.copies, piece))
            yield pd.DataFrame(rows, columns=list(b.columns))

    return segments.mapInPandas(run, SEGMENT)


def search_groups(segments: DataFrame, length: int, folder: str, group_bytes: int,
                  cuts: tuple[Callable[[DataFrame, int], DataFrame], ...], least_copies: int = 2) -> DataFrame:
    """(text_hash, first, stop): runs of windows that occur nowhere else, from segments grouped by ``key``.

    Equal segments are searched and cut as one. All windows of a segment with a copy are repeated, so only those without
    one are reported, and their place is known. Groups of more than ``group_bytes`` are cut by the first of ``cuts``,
    and what is then still too large by the next. Groups of fewer than ``least_copies`` segments hold no repeated window.
    """
    spark = segments.sparkSession
    one = F.first(F.struct("text_hash", "start", "lead", "piece")).alias("one")
    different = segments.groupBy("key", "part").agg(F.sum("copies").alias("copies"), one)
    different.select("key", "part", "one.text_hash", "one.start", "one.lead", "copies", "one.piece").write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")
    sizes = segments.groupBy("key").agg(F.sum(F.length("piece")).alias("bytes"), F.sum("copies").alias("n"), F.min("copies").alias("least"))
    sizes.where("least = 1").select("key", "bytes", "n").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shared = groups.where(F.col("n") >= least_copies)
    small, large = shared.where(F.col("bytes") <= group_bytes), shared.where(F.col("bytes") > group_bytes)
    tasks = max(1, -(-(small.agg(F.sum("bytes")).first()[0] or 0) // group_bytes))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(rows["piece"].tolist(), length)
        single = [(t, runs(~f) + start) for t, start, copies, f in zip(rows["text_hash"], rows["start"], rows["copies"], found, strict=True) if copies == 1]
        spans = np.concatenate([s for _, s in single] or [np.zeros((0, 2), np.int64)])
        hashes = np.repeat(np.array([t for t, _ in single], np.int64), [len(s) for _, s in single])
        return pd.DataFrame({"text_hash": hashes, "first": spans[:, 0], "stop": spans[:, 1]})

    out = segments.join(small.select("key"), "key", "left_semi").select(
        F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"), "text_hash", "start", "copies", "piece"
    ).groupBy("task").applyInPandas(search, "text_hash long, first int, stop int")
    if least_copies > 1:
        alone = segments.join(groups.where(F.col("n") < least_copies).select("key"), "key", "left_semi")
        out = out.unionByName(alone.select("text_hash", F.col("start").alias("first"), (F.col("start") + F.length("piece") - length + 1).alias("stop")))
    if cuts and not large.isEmpty():
        finer = cuts[0](segments.join(large.select("key"), "key", "left_semi"), length)
        out = out.unionByName(search_groups(finer, length, f"{folder}/finer", group_bytes, cuts[1:]))
    return out


def marked_windows(body: np.ndarray, places: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first window, end, whether the anchor is at one of ``places``, at which) of each run of windows with the same anchor, block by block."""
    for first, at, _ in anchors(body, length):
        stop = np.append(first[1:], min(first[0] + BLOCK, len(body) - length + 1))
        mark = np.minimum(np.searchsorted(places, at), len(places) - 1)
        yield first, stop, places[mark] == at, mark


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, group_bytes: int = 1 << 20) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    n_spans counts the maximal runs of removed bytes; ``kept`` has the remaining bytes, joined: they are
    binary, since a repeated string can begin or end inside a character. Null texts count
    as empty; every row is a text of its own, so a repeated row of ``length`` bytes or more loses everything.
    Texts are told apart by 64-bit hashes.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    spark = docs.sparkSession
    folder = scratch_dir(spark, "repeats")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counted = b.groupby("text_hash").agg(text=("text", "first"), copies=("text", "size"))
            found = []
            for r in counted.itertuples():
                last = -1
                for _, at, keys in anchors(as_bytes(r.text), length):
                    # Windows on both sides of a block's border can have the same anchor, which counts once.
                    fresh = at > last
                    found.append((r.Index, r.copies, at[fresh], keys[fresh]))
                    last = at[-1]
            if found:
                hashes, copies, at, keys = zip(*found)
                sizes = [len(x) for x in at]
                yield pd.DataFrame({
                    "text_hash": np.repeat(hashes, sizes), "at": np.concatenate(at), "key": np.concatenate(keys), "copies": np.repeat(copies, sizes)
                })

    long_texts = rows.where(F.octet_length("text") >= length)
    named = long_texts.select("text_hash", "text").mapInPandas(find_anchors, "text_hash long, at long, key long, copies long")
    named.groupBy("text_hash", "at", "key").agg(F.sum("copies").alias("copies")).write.parquet(f"{folder}/anchors")
    named = spark.read.parquet(f"{folder}/anchors")
    # Sums of two parts of the hashes stand for the texts that an anchor occurs in: 24 bits each, so that they don't overflow.
    halves = (F.sum(F.shiftrightunsigned("text_hash", 40)).alias("high"), F.sum(F.col("text_hash").bitwiseAND(0xFFFFFF)).alias("low"))
    again = named.groupBy("key").agg(F.sum("copies").alias("n"), *halves).where("n > 1").select("key", F.xxhash64("high", "low").alias("group"))
    marks = F.sort_array(F.collect_list(F.struct("at", "group")))
    marked = named.join(again, "key").groupBy("text_hash").agg(marks.alias("marks"), F.max("copies").alias("copies"))
    marked = marked.select("text_hash", "copies", F.col("marks.at").alias("places"), F.col("marks.group").alias("groups"))
    marked.write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")
    long_texts.select("text_hash", "text").join(marked.select("text_hash"), "text_hash", "left_semi").dropDuplicates(["text_hash"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "part", "text_hash", "start", "lead", "copies", "piece"]
        for b in batches:
            rows, size = [], 0
            for r in b.itertuples():
                whole = r.text.encode("utf-8", "surrogatepass")
                for first, stop, marked_here, mark in marked_windows(as_bytes(r.text), r.places, length):
                    group = r.groups[mark]
                    joined = marked_here[1:] & marked_here[:-1] & (group[1:] == group[:-1])
                    begins = np.flatnonzero(marked_here & ~np.append(False, joined))
                    ends = np.flatnonzero(marked_here & ~np.append(joined, False))
                    for s, e, key in zip(first[begins], stop[ends], group[begins], strict=True):
                        piece = whole[s : e + length - 1]
                        rows.append((key, short_hash(piece), r.text_hash, s, 0, r.copies, piece))
                        size += len(piece)
                if size > BLOCK:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    segments = texts.join(marked, "text_hash").mapInPandas(cut, SEGMENT)
    single = search_groups(segments, length, folder, group_bytes, (cut_at_anchors, *(partial(cut_finer, width=w) for w in (48, 6, 1))), least_copies=1)
    single = single.groupBy("text_hash").agg(F.collect_list("first").alias("first"), F.collect_list("stop").alias("stop"))

    @F.pandas_udf("struct<removed:long,spans:long,kept:binary>")
    def remove(bodies: pd.Series, places: pd.Series, firsts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for text, marks, single_first, single_stop in zip(bodies, places, firsts, stops, strict=True):
            whole = as_bytes(text)
            edges = np.zeros(len(whole) - length + 2, np.int32)
            for first, stop, marked_here, _ in marked_windows(whole, marks, length):
                edges[first[marked_here]] += 1
                edges[stop[marked_here]] -= 1
            if single_first is not None:
                edges[single_first] -= 1
                edges[single_stop] += 1
            repeated = runs(np.cumsum(edges)[:-1] > 0)
            gone = np.zeros(len(whole) + 1, np.int32)
            gone[repeated[:, 0]] += 1
            gone[repeated[:, 1] + length - 1] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            out.append((int(gone.sum()), len(runs(gone)), whole[~gone].tobytes()))
        return pd.DataFrame(out, columns=["removed", "spans", "kept"])

    left = texts.join(marked.select("text_hash", "places"), "text_hash").join(single, "text_hash", "left")
    left = left.select("text_hash", remove("text", "places", "first", "stop").alias("r")).select("text_hash", "r.*")
    left.where("removed > 0").write.parquet(f"{folder}/shortened")
    shortened = spark.read.parquet(f"{folder}/shortened")
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    plain = rows.select("doc_id", "text_hash", F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("whole"))
    return plain.join(shortened, "text_hash", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"), F.coalesce("spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept", "whole").alias("kept"),
    )
