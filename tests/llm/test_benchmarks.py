import os
import random
import re

import pytest

from fraudlens.llm.benchmarks import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, size=10):
    windows = {}
    for r in items:
        w = words(r.text)
        n = min(size, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(r.item_id)
    sizes = {len(w) for w in windows}
    for t in texts:
        w, hit, found = words(t), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        yield t, len(w), len(hit), sorted(str(i) for i in found if i is not None)


def check(docs, items, **options):
    rows = find_passages(docs, items, **options).select("text", "n_words", "n_hit", "items").collect()
    key = lambda r: (str(r[0]), r[1:])
    want = expected([r.text for r in docs.select("text").collect()], items.collect())
    assert sorted(map(tuple, rows), key=key) == sorted(want, key=key)
    return rows


@pytest.fixture(scope="module")
def items(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet")).select("item_id", "text")


def test_documents(documents, items):
    rows = check(documents, items)
    assert 0 < sum(r.n_hit > 0 for r in rows) < len(rows)


def test_slices_of_a_large_benchmark_find_the_same(documents, items):
    check(documents, items, most_bytes=2000)


def test_overlaps_short_items_and_odd_rows(spark, odd_documents, no_documents):
    """Made-up texts of few different words, so that windows overlap and items share them."""
    random.seed(5)
    text = lambda n: "".join(random.choice(("Ab", "c", "é1", "dd")) + random.choice((" ", ", ", "\n", "--")) for _ in range(n))
    items = spark.createDataFrame(
        [(k % 20, text(random.choice((0, 3, 10, 11, 40)))) for k in range(30)] + [(None, text(12)), (7, None), (8, "one two three four"), (9, "a" * 5000)],
        "item_id long, text string",
    )
    docs = spark.createDataFrame([(text(random.randint(0, 60)),) for _ in range(200)], "text string")
    check(docs, items)
    check(docs, items, most_bytes=100)
    check(odd_documents, items)
    check(docs, items.where("false"))
    assert find_passages(no_documents, items).count() == 0


def test_a_long_item_is_found_whole(spark):
    """A made-up item longer than one piece."""
    long = " ".join(f"w{k}" for k in range(9000))
    docs = spark.createDataFrame([(long,), ("x " + " ".join(f"w{k}" for k in range(4090, 4110)) + " y",)], "text string")
    items = spark.createDataFrame([(1, long)], "item_id long, text string")
    assert sorted(r.n_hit for r in check(docs, items)) == [20, 9000]


def test_removal(spark):
    item = "one two three four five six seven eight nine ten eleven"
    long = " ".join(["other"] * 30)
    rows = [(1, f"Éa, {item.upper()}! {long}", "a"), (2, item, "b"), (3, long, "c"), (4, None, "d"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    left = remove_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in left] == [(1, f"Éa, ! {long}", "a"), (3, long, "c"), (4, None, "d"), (5, "", None)]
