"""Rules that reject low-quality documents, and lines repeated across a host's documents.

Words are runs of characters other than the space and the controls from tab to
return. ``document_counts`` measures each text by itself. ``repeated_lines``
hashes every normalised line (trimmed, lower-cased, white space as one space,
digits as 0) and counts, for each host, the different texts that hold it; exact
copies of a text count once, since they say nothing about a line. Lines in too many
texts are removed, and a document that keeps too little of its text is rejected. The
limit is a number of texts, the same for every host: a footer on twenty pages is one,
however many other pages there are. A host with few pages has a lower limit, half of them.

Everything is a DataFrame expression. A text is never exploded into words: its
windows are sorted inside one array. Lines are counted with partial sums, so a
line on every page of a host that holds a third of all rows costs one row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import scratch_dir

SPACE = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeat_words(windows: Column) -> Column:
    """Words inside a three-word window that occurs twice or more, from a sorted array of (hash, place)."""
    after = F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1)))
    pairs = F.filter(
        F.zip_with(windows, after, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda p: p.isNotNull(),
    )
    starts = F.array_distinct(F.flatten(pairs))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long) and base_failed.

    Columns of these names are replaced. A null text counts as an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("_words")
    windows = F.zip_with(
        F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b)),
        F.slice(words, 3, F.greatest(F.size(words), F.lit(1))),
        lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)),
    )
    placed = F.filter(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))), lambda x: x["h"].isNotNull())
    counted = (
        docs.withColumn("_words", split_words(F.col(text)))
        .withColumn("_lines", lines)
        .withColumn("_windows", F.sort_array(placed))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.regexp_replace(body, SPACE, "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeat_words(F.col("_windows")).cast("long"),
        })
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).drop("_words", "_lines", "_windows")


def normalised(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"\s+", " "), r"\d", "0")


def text_lines(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """One row for each line with a word of each different text of a host: hashes of host, text and line, place, words."""
    words = F.size(F.split(F.regexp_replace("line", r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""), SPACE))
    rows = docs.select(
        F.xxhash64(host).alias("host"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("place", "line")
    ).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    return rows.select("host", "text_hash", "place", F.xxhash64(normalised(F.col("line"))).alias("line"), words.alias("words")).distinct()


def repeated_lines(lines: DataFrame, least_texts: int = 20, small_share: float = 0.5) -> DataFrame:
    """(host, line) of lines in ``least_texts`` different texts of a host or more, whatever its size.

    Lines in fewer texts count too if these are three or more, and more than ``small_share`` of the host's.
    """
    held = lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
    hosts = lines.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("all_texts"))
    return (
        held.where(F.col("texts") >= min(3, least_texts))
        .join(hosts, "host")
        .where((F.col("texts") >= least_texts) | (F.col("texts") > small_share * F.col("all_texts")))
        .select("host", "line")
    )


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", least_left: float = 0.3,
          least_texts: int = 20, small_share: float = 0.5) -> DataFrame:
    """The counts of every document, base_failed, removed_words and ``kept``.

    removed_words counts the words in lines that its host repeats too often. ``kept`` is false if the document
    fails by itself, or if less than ``least_left`` of its words stay without those lines. A null host is a
    host of its own; repeated rows get the same verdict.
    """
    folder = scratch_dir(docs.sparkSession, "lines")
    text_lines(docs, text, host).write.parquet(folder)
    lines = docs.sparkSession.read.parquet(folder)
    common = repeated_lines(lines, least_texts, small_share)
    removed = lines.join(common, ["host", "line"], "left_semi").groupBy("host", "text_hash").agg(F.sum("words").alias("removed_words"))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(host).alias("host"), F.xxhash64(text).alias("text_hash"))
    counted = document_counts(own).drop("text").join(removed, ["host", "text_hash"], "left").drop("host", "text_hash")
    counted = counted.withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    left = F.col("n_words") - F.col("removed_words")
    return counted.withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words")))
