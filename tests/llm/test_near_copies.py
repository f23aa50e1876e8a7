import random
import re
import tracemalloc

import numpy as np

from fraudlens.llm.near_copies import near_copy_groups, shared_shingles
from fraudlens.session import small_batches


def expected(rows):
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root(i)] = min(least.get(root(i), r.doc_id), r.doc_id)
    return sorted((str(r.doc_id), len(s), str(least.get(root(i)))) for i, (r, s) in enumerate(zip(rows, sets)))


def check(docs):
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_copy_groups(docs).collect())
    assert got == expected(docs.select("doc_id", "text").collect())
    return got


def test_documents(documents):
    got = check(documents)
    assert len({c for _, _, c in got}) < len(got)


def test_chains_of_edited_texts_of_every_size(spark):
    """Made-up texts: each is an earlier one with a few words changed, around the limit."""
    random.seed(11)
    word = lambda: random.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()) + str(random.randint(0, 30))
    texts = [[word() for _ in range(random.choice((3, 5, 6, 7, 8, 9, 12, 20, 40, 70, 150, 400)))] for _ in range(60)]
    for _ in range(300):
        t = list(random.choice(texts))
        for _ in range(random.choice((0, 1, 1, 2, 1 + len(t) // 40))):
            t[random.choice((0, -1, random.randrange(len(t))))] = word()
        texts.append(t + [word()] * random.choice((0, 0, 1)))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    check(docs)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert near_copy_groups(no_documents).count() == 0


def test_counting_shingles_takes_less_memory_than_the_sets():
    numbers = np.random.default_rng(5)
    sets = [np.unique(numbers.integers(0, 1 << 64, 5000, np.uint64)) for _ in range(400)]
    sets += [s[::2] for s in sets[:50]] + [sets[0][:10]]
    tracemalloc.start()
    counts = {int(h): int(k) for found, n in shared_shingles(sets) for h, k in zip(found[:5], n[:5])}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts and peak < sum(s.nbytes for s in sets) / 2
    found, n = np.unique(np.concatenate(sets), return_counts=True)
    whole = [(f.tolist(), k.tolist()) for f, k in shared_shingles(sets)]
    assert [h for f, _ in whole for h in f] == found[n > 1].tolist()
    assert [k for _, c in whole for k in c] == n[n > 1].tolist()


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('long text ', 1000) AS text")
    sizes = lambda batches: (b.assign(n=len(b))[["n"]][:1] for b in batches)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with small_batches(spark):
        largest = texts.mapInPandas(sizes, "n long").agg({"n": "max"}).first()[0]
    assert largest < 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
