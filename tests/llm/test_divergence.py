import random
import re
from collections import Counter, defaultdict

from fraudlens.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least_docs, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in c.items() if n >= least_docs] for lang, c in held.items()}
    whole = defaultdict(Counter)
    for (lang, _), c in counts.items():
        whole[lang].update(c)
    shares = lambda c, terms: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in terms) + 2 * len(terms)) for t in terms}
    f = lambda p, q: (p - q) ** 2 // (p + q)
    p = {g: shares(c, kept[g[0]]) for g, c in counts.items()}
    for (lang, source), mine in p.items():
        q = shares(whole[lang], kept[lang])
        pairs = [(o, sum(f(mine[t], his[t]) for t in mine)) for (l, o), his in p.items() if l == lang and o != source]
        terms = [(t, f(mine[t], q[t])) for t in mine if counts[lang, source][t] and mine[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            order = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
            yield from ((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(order))


def check(docs, least_docs=10, top=10, **options):
    got = sorted(map(tuple, audit_sources(docs, least_docs=least_docs, top_terms=top, **options).collect()))
    assert got == sorted(expected(docs.select("text", "lang", "source").collect(), least_docs, top))
    return got


def test_documents(documents):
    assert len(check(documents)) > 500


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    check(odd_documents, 1)
    assert audit_sources(no_documents).count() == 0


def test_many_sources_and_counts(spark):
    """Made-up texts of terms from very frequent to rare; the sources fill several tiles, and terms several blocks."""
    random.seed(3)
    term = lambda: "é" + "abcdefghij"[int(random.paretovariate(0.7)) % 10] * min(40, int(random.paretovariate(0.5)))
    rows = [(" ".join(term() for _ in range(random.choice((0, 5, 200)))), random.choice(("x", None)), f"s{random.randint(0, 10)}") for _ in range(400)]
    rows.append(("only here", "y", None))
    check(spark.createDataFrame(rows, "text string, lang string, source string"), 2, 3, together=4)
