"""How far the wording of the sources of one language lies apart, and by which terms.

Terms are runs of letters. A source gives each term of its language a smoothed share, in
billionths; the divergence of two sources is a symmetric chi-square sum of their shares over
all terms. A share depends on the term's count alone, so two sources need only know how many
terms have each pair of counts: each source keeps a set of term numbers per count, as bits,
and one AND with a count of the ones gives the cell of a pair of counts. The terms that a
source lacks are those in none of its sets.

Terms are dealt into blocks of about the same frequency, so that the sets of a block stay few.
All figures are whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import scratch_dir

#: Lower-cases A-Z, keeps a-z and all bytes of other characters, and makes the rest spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Different terms that a task counts before it hands them over.
COUNTED = 400_000

#: Terms in a block: many where a term is rare and has few different counts, else one word of bits.
RARE_BLOCK, BLOCK, RARE = 4096, 64, 64

#: Sources of a language that one task compares with as many others.
SOURCES = 64

UNIT = 1_000_000_000


def count_terms(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, counted per task; a group may have several rows for a term."""
    fields = [("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())]

    def hand_over(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (of, by), (n, held) in counts.items():
            columns = [[of] * len(n), [by] * len(n), list(n), list(n.values()), [held[t] for t in n]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=pa.schema(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = {}, 0
        for b in batches:
            for of, by, t in zip(*(c.to_pylist() for c in b.columns)):
                n, held = counts.setdefault((of, by), (Counter(), Counter()))
                terms = t.translate(PLAIN).split()
                size -= len(n)
                n.update(terms)
                held.update(set(terms))
                size += len(n)
                if size > COUNTED:
                    yield from hand_over(counts)
                    counts, size = {}, 0
        yield from hand_over(counts)

    given = docs.select(*(F.coalesce(F.col(c), F.lit("")) for c in (lang, source)), F.coalesce(F.col(text).cast("binary"), F.lit(b"")))
    rows = given.toDF("lang", "source", "text").mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return rows.withColumn("term", F.col("term").cast("string"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1."""
    least = F.greatest(total + 2 * terms, F.lit(1))
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(UNIT), least.cast("decimal(20,0)")) + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What one term adds to a divergence, from its two shares."""
    return (p - q) * (p - q) // (p + q)


def compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """(lang, a, b, value): the part that the terms of one block have in the divergence of each pair of sources a < b.

    ``rows``: for each source, its share for a count and the bits of one word of the terms with it. The share
    for terms that a source lacks comes with no bits. Sources of the tile ``tile_a`` meet those of ``tile_b``.
    """
    size, tile_a, tile_b = (int(rows[c].iloc[0]) for c in ("size", "tile_a", "tile_b"))
    rows = rows.sort_values(["place", "level"])
    place, level = rows["place"].to_numpy(), rows["level"].to_numpy()
    new = np.append(True, (place[1:] != place[:-1]) | (level[1:] != level[:-1]))
    sets = np.zeros((int(new.sum()), size // 64 + 1), np.uint64)
    sets[np.cumsum(new) - 1, rows["word"]] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    place, own, p = place[new], rows["own"].to_numpy()[new], rows["share"].to_numpy(np.int64)[new]
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    every = np.packbits(np.arange(sets.shape[1] * 64) < size, bitorder="little").view(np.uint64)
    sets[starts] = every & ~np.bitwise_or.reduceat(sets, starts)
    stops, names, own = np.append(starts[1:], len(place)), place[starts], own[starts]
    pairs = [np.zeros((3, 0), np.int64)]
    for k, name in enumerate(names):
        others = np.flatnonzero((names > name) & (own == tile_b))
        if own[k] != tile_a or not len(others):
            continue
        lo, hi = starts[others[0]], stops[others[-1]]
        cells = np.zeros((stops[k] - starts[k], hi - lo), np.int64)
        for w in range(sets.shape[1]):
            cells += np.bitwise_count(sets[starts[k] : stops[k], None, w] & sets[None, lo:hi, w])
        i, j = np.nonzero(cells)
        value = np.zeros(len(names), np.int64)
        np.add.at(value, np.searchsorted(names, place[lo + j]), cells[i, j] * distance(p[starts[k] + i], p[lo + j]))
        pairs.append(np.stack([np.full(len(others), name), names[others], value[others]]))
    a, b, value = np.concatenate(pairs, axis=1)
    return pd.DataFrame({"lang": np.full(len(a), rows["lang"].iloc[0], object), "a": a, "b": b, "value": value})


def term_blocks(counts: DataFrame) -> DataFrame:
    """(lang, term, band, slice, id, size): each kept term's block, its number there, and the block's terms."""
    terms = counts.where("first").select("lang", "term", F.floor(F.log2("total")).cast("int").alias("band"))
    room = F.when(F.col("band") < np.log2(RARE), RARE_BLOCK).otherwise(BLOCK)
    bands = terms.groupBy("lang", "band").agg(F.ceil(F.count("*") / room).alias("slices"))
    block = ("lang", "band", "slice")
    dealt = terms.join(bands, ["lang", "band"]).withColumn("slice", F.pmod(F.xxhash64("term"), "slices")).drop("slices")
    numbered = dealt.withColumn("id", F.row_number().over(Window.partitionBy(*block).orderBy("term")) - 1)
    return numbered.withColumn("size", F.count("*").over(Window.partitionBy(*block)))


def pair_values(counts: DataFrame, groups: DataFrame, together: int) -> DataFrame:
    """(lang, source, item, value) for each source and each other one of its language."""
    spark, block = counts.sparkSession, ("lang", "band", "slice")
    folder = scratch_dir(spark, "term-blocks")
    term_blocks(counts).write.parquet(folder)
    terms = spark.read.parquet(folder)
    word = F.floor(F.col("id") / 64).cast("int").alias("word")
    bits = F.expr("bit_or(shiftleft(1L, cast(id % 64 as int)))").alias("bits")
    sets = counts.join(terms, ["lang", "term"]).groupBy(*block, "source", F.col("n").alias("level"), "size", word).agg(bits)
    blocks = terms.select(*block, "size").distinct()
    # A language without kept terms has one empty block, so that its pairs are there with a value of 0.
    empty = groups.where("terms = 0").select("lang", F.lit(-1).alias("band"), F.lit(0).cast("long").alias("slice"), F.lit(0).cast("long").alias("size")).distinct()
    lacking = blocks.unionByName(empty).join(groups.select("lang", "source"), "lang").withColumns({
        "level": F.lit(0).cast("long"), "word": F.lit(0), "bits": F.lit(0).cast("long"),
    })
    rows = sets.unionByName(lacking).join(groups, ["lang", "source"]).withColumn("share", share(F.col("level"), F.col("of_source"), F.col("terms")))
    tile = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("sources") - 1) / together)))
    tiles = rows.withColumn("own", F.floor(F.col("place") / together)).withColumn("tile", tile)
    tiles = tiles.withColumns({"tile_a": F.least("own", "tile"), "tile_b": F.greatest("own", "tile")}).select(
        *block, "tile_a", "tile_b", "size", "place", "own", "level", "word", "bits", "share"
    )
    parts = tiles.groupBy(*block, "tile_a", "tile_b")
    found = parts.applyInPandas(compare_sources, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = found.unionByName(found.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = groups.select("lang", F.col("place").alias("a"), "source")
    return both.join(names, ["lang", "a"]).join(names.toDF("lang", "b", "item"), ["lang", "b"]).select("lang", "source", "item", "value")


def term_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each term that a source uses more than its language does."""
    whole = groups.groupBy("lang").agg(F.sum("of_source").alias("of_lang"))
    rows = counts.join(groups, ["lang", "source"]).join(whole, "lang").withColumns({
        "p": share(F.col("n"), F.col("of_source"), F.col("terms")), "q": share(F.col("total"), F.col("of_lang"), F.col("terms")),
    })
    return rows.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def audit_sources(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 10, top_terms: int = 10,
    together: int = SOURCES,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs``.

    Part ``pair``: the divergence from each other source of the language. Part ``term``: the ``top_terms`` terms
    that set the source apart most from its language. Ranks count from 1 by falling value, ties by item. Terms
    in fewer than ``least_docs`` documents of a language are left out. A task compares ``together`` sources with as many. A null language, source or text counts as
    an empty one. A language without such terms has pairs of value 0; one with a single source has no pairs.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "terms")
    # Tasks hand over counts, not words, so the rows of the most frequent term are as many as tasks and sources.
    by_term = count_terms(docs, lang, source, text).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    all_of = Window.partitionBy("lang", "term")
    kept = by_term.withColumns({"total": F.sum("n").over(all_of), "held": F.sum("docs").over(all_of), "first": F.col("source") == F.min("source").over(all_of)})
    kept.where(F.col("held") >= least_docs).drop("docs", "held").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    given = docs.select(*(F.coalesce(F.col(c), F.lit("")) for c in (lang, source))).toDF("lang", "source").distinct()
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("of_source"))
    terms = counts.groupBy("lang").agg(F.count_if("first").alias("terms"))
    in_lang = Window.partitionBy("lang")
    groups = given.join(own, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0, ["of_source", "terms"]).withColumns({
        "place": (F.row_number().over(in_lang.orderBy("source")) - 1).cast("long"), "sources": F.count("*").over(in_lang),
    })
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pair_values(counts, groups, together).withColumn("rank", rank)
    top = term_values(counts, groups).withColumn("rank", rank).where(F.col("rank") <= top_terms)
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.select(*columns("pair")).unionByName(top.select(*columns("term")))
