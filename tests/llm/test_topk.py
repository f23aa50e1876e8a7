import math
import os
import random

from fraudlens.llm.topk import top_products


def expected(rows, queries, k=5):
    usable = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    for i, q in usable:
        if i in queries:
            found = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i)[:k]
            yield from ((i, n + 1, j, -s) for n, (s, j) in enumerate(found))


def test_vectors_in_many_slices(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    got = top_products(table, table.where("vec_id % 50 = 0"), slice_rows=70, query_rows=4)
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, set(range(0, 500, 50))))


def test_ties_lengths_and_unusable_vectors(spark):
    random.seed(2)
    rows = [(k, [random.choice((-1.0, 0.0, 0.5, 3.0)) * (1 + k % 5) for _ in range(3)]) for k in range(300)]
    rows += [(1001, None), (1002, []), (1003, [1.0, None, 2.0]), (1004, [float("nan")] * 3), (1005, [float("inf"), 0.0, 0.0]), (1006, [0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got = top_products(table, table.where("vec_id % 3 = 0"), slice_rows=40, query_rows=30)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, set(range(0, 1010, 3))))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_products(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_products(table, table.where("false")).count() == 0
    assert top_products(table.where("false"), table).count() == 0
