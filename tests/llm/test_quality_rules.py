import re
from collections import Counter

from fraudlens.llm.quality_rules import document_counts, judge


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + d for i, w in enumerate(windows) if often[w] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_counts(documents, odd_documents, spark):
    more = spark.createDataFrame([("a b c a b c d e\nx\n x\nx\n\n",), ("a a a a",), ("a b a b a b",)], "text string")
    for docs in (documents.select("text"), odd_documents.select("text"), more):
        for r in document_counts(docs).collect():
            assert tuple(r)[1:] == expected(r.text)


def test_lines_that_a_host_repeats_are_removed(spark):
    """Made-up pages: a long footer on every page of one host, and the same footer on one page of another."""
    footer = " ".join(f"footer{k}" for k in range(200))
    body = lambda k, n: " ".join("ab"[k >> b & 1] * 3 for b in range(9)) + "".join(f" w{i}" for i in range(n - 9))
    rows = [(k, f"{body(k, 60)}\n{footer.upper() if k % 2 else footer}", "a") for k in range(40)]
    rows += [(k, f"{body(k, 300)}\n{footer}", "a") for k in range(40, 50)] + [(100, f"{body(100, 60)}\n{footer}", "b")]
    rows += [(200 + k, body(7, 90), "a") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: (r.removed_words, r.kept) for r in judge(docs).collect()}
    assert all(kept[k] == (200, False) for k in range(40))
    assert all(kept[k] == (200, True) for k in range(40, 50))
    assert kept[100] == (0, True)
    assert all(kept[200 + k] == (0, True) for k in range(30))


def test_common_lines_go_whatever_the_size_of_the_host(spark):
    """Made-up pages: a footer on 1% of a large host, on every page of a small one, and on two pages of a third."""
    footer = " ".join(f"footer{k}" for k in range(200))
    name = lambda k: "".join("abcdefghij"[int(c)] for c in str(k))  # digits don't tell lines apart
    page = lambda k, footed: " ".join(name(k) + name(i) for i in range(60)) + f"\n{footer}" * footed
    rows = [(k, page(k, k < 30), "large") for k in range(3000)]
    rows += [(5000 + k, page(5000 + k, True), "small") for k in range(8)]
    rows += [(6000 + k, page(6000 + k, k < 2), "other") for k in range(8)]
    found = {r.doc_id: r.removed_words for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {k for k, n in found.items() if n} == {*range(30), *range(5000, 5008)} and set(found.values()) == {0, 200}


def test_odd_rows(odd_documents, no_documents):
    assert judge(odd_documents).count() == odd_documents.count()
    assert judge(no_documents).count() == 0
