import random
import re

from pyspark.sql import functions as F

from fraudlens.llm import private


def plain_search(text):
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m[0])]


def test_patterns_match_a_plain_search(documents):
    """Random strings of the characters that the patterns use, made up for the test."""
    random.seed(4)
    texts = ["".join(random.choices("a@.-+ 0129()é", weights=(3, 2, 4, 1, 1, 1, 6, 6, 6, 6, 1, 1, 1), k=60)) for _ in range(3000)]
    texts += [r.text for r in documents.collect()]
    for t in texts:
        assert private.find_patterns(t) == plain_search(t)


def test_repetitions_are_added_and_pattern_finds_stay(spark, documents):
    """Numbers invented for the test: one phone number, first in full, later without its plus sign."""
    model = private.fit(documents)
    text = "call +1 (521) 555-6210 now. " + "plain words " * 30 + "again 1 (521) 555-6210 please. In 2024 we sold 1200 units."
    docs = spark.createDataFrame([(text,), (None,), ("",), ("order 12 of 30",)], "text string")
    rows = docs.select("text", private.find_spans(model, F.coalesce("text", F.lit(""))).alias("p")).collect()
    spans = [[(s.kind, rows[0].text[s.start : s.end]) for s in r.p.spans] for r in rows[:1]]
    assert spans == [[("phone", "+1 (521) 555-6210"), ("phone", "1 (521) 555-6210")]]
    assert [len(r.p.spans) for r in rows[1:]] == [0, 0, 0]
    masked = docs.limit(1).select(private.mask(F.col("text"), private.find_spans(model, F.col("text"))["spans"]).alias("m")).first().m
    assert masked.startswith("call <phone> now. plain") and "again <phone> please. In 2024" in masked


def test_odd_rows(odd_documents, no_documents):
    model = private.fit(no_documents)
    assert odd_documents.select(private.find_spans(model, F.coalesce("text", F.lit("")))).count() == odd_documents.count()
    private.fit(odd_documents)
