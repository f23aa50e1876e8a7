"""The tokens of two vocabularies over the same text, lined up by the bytes they cover.

A text is coded twice. Where a token of each vocabulary ends at the same byte, both lists are
cut: what lies between two cuts is a group, most often of one token and one other. Tokens of
a group are linked if their bytes overlap. How many documents of the corpus hold a link says
how usual it is, which helps to carry embeddings or labels from one vocabulary to the other.

Counts are looked up for blocks of documents, not for each: a block asks once for each pair of
ids that it has, so the most usual pair comes up as often as there are blocks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from fraudlens.session import scratch_dir

#: How the byte-level vocabulary cuts a text into words before it joins their bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents, and different pairs at most before the last of them, in a block.
BLOCK_DOCS, BLOCK_PAIRS = 2000, 400_000

#: Texts that are coded together.
TOGETHER = 100


def byte_ranks(model: str) -> dict[bytes, int]:
    """The id of each token's bytes, from a byte-level BPE model as JSON; control tokens are left out.

    Such a model writes each byte as one printable character: itself where it is one in Latin-1, else the next from 256 on.
    """
    told = json.loads(model)
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(own))
    raw = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}
    control = {t["content"] for t in told["added_tokens"]}
    return {bytes(map(raw.__getitem__, t)): i for t, i in told["model"]["vocab"].items() if t not in control}


def piece_bytes(sp: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece; control pieces have none."""
    piece = lambda i: b"" if sp.is_control(i) or sp.is_unknown(i) else sp.id_to_piece(i).replace("▁", " ").encode()
    return [bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i) else piece(i) for i in range(sp.vocab_size())]


def digits(ids: int) -> np.ndarray:
    """The decimal digits of 0 to ids - 1 as bytes, after as many zero bytes as it takes, and room for a separator."""
    names = np.array([str(i).rjust(len(str(ids))) + " " for i in range(ids)], bytes)
    table = names.view(np.uint8).reshape(ids, -1)
    return np.where(table == 32, 0, table).astype(np.uint8)


class Aligner:
    """Codes texts with both vocabularies and lines their tokens up."""

    def __init__(self, byte_model: str, piece_model: bytes):
        ranks = byte_ranks(byte_model)
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = piece_bytes(self.b)
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.size_b = np.array(list(map(len, self.bytes_b)))
        self.digits_a, self.digits_b = [np.pad(d, ((0, 0), (6 - (d.shape[1] - 1), 0))) for d in (digits(len(self.size_a)), digits(len(self.size_b)))]

    def align(self, text: str, b: list[int]) -> tuple[int, int, int, bytes, np.ndarray] | None:
        """Tokens of both, groups, the groups as text, and the links as a * 2^32 + b; None if b doesn't give the text back.

        The byte-level tokens always do.
        """
        text = " " + text
        if b"".join(map(self.bytes_b.__getitem__, b)) != text.encode():
            return None
        a, b = np.array(self.a.encode_ordinary(text)), np.array(b)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        index_a, index_b = dict(zip(ends_a.tolist(), count(1))), dict(zip(ends_b.tolist(), count(1)))
        cuts = sorted(index_a.keys() & index_b.keys())
        stop = np.stack([np.fromiter(map(index.__getitem__, cuts), np.int64, len(cuts)) for index in (index_a, index_b)])
        start = np.concatenate([np.zeros((2, 1), np.int64), stop[:, :-1]], axis=1)
        return len(a), len(b), len(cuts), self.write(a, b, start, stop), self.link(a, b, ends_a, ends_b, start, stop)

    def write(self, a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray) -> bytes:
        """The ids of each group, as in ``7,8|5;9|6,4``."""
        rows = np.empty((len(a) + len(b), self.digits_a.shape[1]), np.uint8)
        at_a = np.arange(len(a)) + np.repeat(start[1], stop[0] - start[0])
        at_b = np.arange(len(b)) + np.repeat(stop[0], stop[1] - start[1])
        rows[at_a], rows[at_b] = self.digits_a[a], self.digits_b[b]
        rows[:, -1] = ord(",")
        rows[at_a[stop[0] - 1], -1], rows[at_b[stop[1] - 1], -1] = ord("|"), ord(";")
        return rows[rows > 0][:-1].tobytes()

    def link(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The pairs of tokens with common bytes: all pairs of a group with one token on a side, else those that meet."""
        n = stop - start
        links = np.where(n.min(axis=0) == 1, n.max(axis=0), 0)
        k = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        i, j = np.repeat(start, links, axis=1) + k * np.repeat(n > 1, links, axis=1)
        # Groups with more tokens on both sides: every end there closes one overlap.
        p, q = (np.flatnonzero(np.repeat(links == 0, size)) for size in n)
        ends = np.union1d(ends_a[p], ends_b[q])
        p, q = p[np.searchsorted(ends_a[p], ends)], q[np.searchsorted(ends_b[q], ends)]
        return np.concatenate([a[i] << 32 | b[j], a[p] << 32 | b[q]])

    def align_all(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, bytes, np.ndarray]]:
        """``align`` for some texts; without tokens where there is no text or a vocabulary can't give it back."""
        coded = iter(self.b.encode([t for t in texts if t], num_threads=1))
        for t in texts:
            yield t and self.align(t, next(coded)) or (0, 0, 0, b"", np.zeros(0, np.int64))


def align_texts(docs: DataFrame, byte_model: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """Add n_a, n_b (tokens), n_groups, n_links, groups, pairs and times to every row of ``docs``.

    ``byte_model``: a byte-level BPE model as JSON, which codes the text after a space; ``piece_model``: a serialised
    SentencePiece model, which puts that space itself. ``groups`` lists the ids of both, as in ``7,8|5;9|6,4``.
    ``pairs`` holds the different linked ids as a * 2^32 + b, ``times`` how many links each stands for. A text that
    is null or empty, or that a vocabulary can't give back byte by byte, has no tokens. Columns of these names are
    replaced.
    """
    new = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
           ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
    names = [n for n, _ in new]
    given = docs.drop(*names)
    own = given.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_model, piece_model)
        for whole in batches:
            for at in range(0, len(whole), TOGETHER):
                b = whole.slice(at, TOGETHER)
                rows = []
                for n_a, n_b, n_groups, groups, links in aligner.align_all(b.column(own.index(text)).to_pylist()):
                    pairs, times = np.unique(links, return_counts=True)
                    rows.append((n_a, n_b, n_groups, len(links), groups, pairs, times.astype(np.int32)))
                columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), new)]
                yield pa.RecordBatch.from_arrays(b.columns + columns, names=own + names)

    schema = StructType(list(given.schema))
    for name, kind in zip(names, [LongType()] * 4 + [StringType(), ArrayType(LongType()), ArrayType(IntegerType())]):
        schema = schema.add(name, kind)
    return given.mapInArrow(run, schema)


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of a block and, in ``pairs``, places in the block's own list of pairs.

    That list is a row of its own: without ``times``, and with the documents that hold each pair in ``_held``.
    """
    others = [c for c in rows.columns if c not in ("pairs", "times")]
    schema = StructType([*rows.schema, StructField("_block", LongType()), StructField("_held", ArrayType(IntegerType()))])

    def block(number: int, docs: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ends = docs["pairs"].map(len).cumsum()
        pairs, places, held = np.unique(np.concatenate(list(docs["pairs"])), return_inverse=True, return_counts=True)
        yield docs.assign(pairs=pd.Series(np.split(places, ends[:-1]), docs.index, object), _block=number, _held=None)
        summary = {"pairs": [pairs], "times": [None], "_block": [number], "_held": [held]}
        yield pd.DataFrame({**{c: [None] for c in others}, **summary})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for b in batches:
            size = b["pairs"].map(len).cumsum()
            part = np.maximum(np.arange(len(b)) // BLOCK_DOCS, size // BLOCK_PAIRS)
            for _, docs in b.groupby(np.maximum.accumulate(part)):
                for out in block(next(numbers), docs):
                    yield out[[f.name for f in schema]]

    return rows.mapInPandas(run, schema)


def rate_links(rows: DataFrame) -> DataFrame:
    """Replace pairs and times by count_sum and n_best, the sum of all links' counts and the number of links that are their first id's most usual.

    A link's count is the number of rows whose ``pairs`` have it. ``rows`` are those of ``align_texts``, with any
    other columns; ties are all most usual.
    """
    spark = rows.sparkSession
    folder = scratch_dir(spark, "links")
    in_blocks(rows).write.parquet(folder)
    stored = spark.read.parquet(folder)
    asked = stored.where("_held is not null").select("_block", F.posexplode(F.arrays_zip("pairs", "_held")).alias("place", "p"))
    asked = asked.select("_block", "place", F.col("p.pairs").alias("pair"), F.col("p._held").alias("held"))
    counts = asked.groupBy("pair").agg(F.sum("held").alias("n"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    rated = counts.withColumn("a", F.shiftright("pair", 32)).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.join(rated, "pair").select("_block", "place", "n", "best")
    docs = spark.read.parquet(folder).where("_held is null").drop("_held")
    kept = [f for f in docs.schema if f.name not in ("pairs", "times", "_block")]
    schema = StructType(kept + [StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def add_up(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("place")
        n, best = found["n"].to_numpy(np.int64), found["best"].to_numpy(bool)
        sums = [(int(t[best[p]].sum()), int((t * n[p]).sum())) for p, t in zip(docs["pairs"], docs["times"])]
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return docs[[f.name for f in kept]].assign(n_best=n_best, count_sum=count_sum)

    return docs.groupBy("_block").cogroup(answers.groupBy("_block")).applyInPandas(add_up, schema)
