"""Personal data in texts: patterns first, then a skip-chain conditional random field.

The patterns find e-mail addresses, IPv4 addresses, card numbers (Luhn) and
international phone numbers. People write the same number in other ways too:
a phone number without its plus sign, a card number in odd groups. The random
field labels every number-like mention of a text together. Its nodes are the
mentions; neighbours in the text are linked, and so is each mention with the
next one whose last eight digits agree, however far away. Loopy belief
propagation passes labels along both kinds of links, so that one certain
mention settles its repetitions.

The patterns' finds are fixed labels and always stay; the field only adds spans.
Its weights are learned by pseudo-likelihood from what the patterns find in a
bounded sample of texts (``sample_texts``), from features that leave out the plus
sign and the check digit which the patterns rely on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
MENTION = re.compile(r"(?<![\w.])\(?[0-9](?:[ ().-]{0,3}[0-9]){6,18}(?!\w)")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Search from each @ outwards: the same finds as a search from the left, in linear time."""
    done = at = 0
    while (at := text.find("@", max(at, done))) >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := HOST.match(text, at)):
            done = host.end()
            yield start, done
        at += 1


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern finds, in the order of kinds, then of the text."""
    found = [(0, *x) for x in find_emails(text)] if "@" in text else []
    if DIGITS.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            if 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return found


def mentions(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The pattern finds that hold a number, and other number-like mentions apart from them, in text order."""
    nodes = [x for x in found if x[0]]
    taken = sorted((s, e) for _, s, e in found)
    k, reach = 0, 0
    for m in MENTION.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if reach <= m.start():
            nodes.append((NONE, *m.span()))
    return sorted(nodes, key=lambda x: x[1:])


def describe(mention: str) -> list[int]:
    """Features: how many digits, how many groups, which separators."""
    groups = DIGITS.findall(mention)
    n = sum(map(len, groups))
    return [min(n, 20), 21 + min(len(groups), 7), *(29 + k for k, c in enumerate(" -.(") if c in mention)]


FEATURES = 33


def links(text: str, nodes: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbours within 100 characters, and of successive mentions with the same last eight digits."""
    near = [(i - 1, i) for i in range(1, len(nodes)) if nodes[i][1] - nodes[i - 1][2] <= 100]
    skip, last = [], {}
    for i, (_, s, e) in enumerate(nodes):
        tail = "".join(DIGITS.findall(text[s:e]))[-8:]
        if tail in last:
            skip.append((last[tail], i))
        last[tail] = i
    return near, skip


@dataclass(frozen=True)
class FieldModel:
    own: np.ndarray  # features x labels
    near: np.ndarray  # bonus of each label if a neighbour shares it
    skip: np.ndarray  # bonus of each label if a repetition shares it


def evidence(text: str) -> Iterator[tuple[list[int], list[int], int]]:
    """For each mention its features, the links to each label (neighbours, then repetitions), and its label."""
    nodes = mentions(text, find_patterns(text))
    around = np.zeros((len(nodes), 2, NONE + 1), int)
    for kind, pairs in enumerate(links(text, nodes)):
        for a, b in pairs:
            around[a, kind, nodes[b][0]] += 1
            around[b, kind, nodes[a][0]] += 1
    for (label, s, e), near in zip(nodes, around, strict=True):
        yield describe(text[s:e]), near.ravel().tolist(), label


def fit(docs: DataFrame, text: str = "text", sample_texts: int = 20_000, steps: int = 400) -> FieldModel:
    """Learn from the mentions in about ``sample_texts`` texts with a digit, picked by a hash of the text."""
    rows = docs.where(F.col(text).rlike("[0-9]{2}")).select(F.col(text).alias("text"))
    share = min(1.0, sample_texts / max(1, rows.count()))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([x for t in b["text"] for x in evidence(t)], columns=["own", "around", "label"])

    counted = rows.where(place < share).mapInPandas(gather, "own array<int>, around array<int>, label int")
    seen = counted.groupBy("own", "around", "label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "own", "around", "label").limit(50_000).toPandas()
    own, tied = np.zeros((FEATURES, NONE + 1)), np.zeros((2, NONE + 1))
    if len(seen):
        x = np.zeros((len(seen), FEATURES))
        for k, f in enumerate(seen["own"]):
            x[k, f] = 1
        near = np.stack(seen["around"]).reshape(-1, 2, NONE + 1).astype(float)
        y, n = seen["label"].to_numpy(), seen["n"].to_numpy() / seen["n"].sum()
        for _ in range(steps):
            z = x @ own + np.einsum("nkl,kl->nl", near, tied)
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(y)), y] -= 1
            p *= n[:, None]
            own -= 2.0 * (x.T @ p + 1e-5 * own)
            tied = np.maximum(0, tied - 1.0 * (np.einsum("nkl,nl->kl", near, p) + 1e-4 * tied))
    return FieldModel(own, tied[0], tied[1])


def beliefs(model: FieldModel, text: str, nodes: list[tuple[int, int, int]], rounds: int = 30) -> np.ndarray:
    """The chance of each label at each mention, by loopy belief propagation; pattern finds are certain."""
    own = np.array([model.own[describe(text[s:e])].sum(0) for _, s, e in nodes])
    for k, (label, _, _) in enumerate(nodes):
        if label != NONE:
            own[k] = np.where(np.arange(NONE + 1) == label, 0.0, -50.0)
    near, skip = links(text, nodes)
    pairs = np.array(near + skip, int).reshape(-1, 2)
    bonus = np.exp(np.concatenate((np.tile(model.near, (len(near), 1)), np.tile(model.skip, (len(skip), 1))))) - 1
    source, target = np.concatenate((pairs, pairs[:, ::-1])).T
    bonus = np.concatenate((bonus, bonus))
    back = np.roll(np.arange(len(source)), len(pairs))
    sent = np.zeros((len(source), NONE + 1))
    for _ in range(rounds):
        held = own.copy()
        np.add.at(held, target, sent)
        out = held[source] - sent[back]
        out = np.exp(out - out.max(1, keepdims=True))
        new = np.log(out.sum(1, keepdims=True) + bonus * out)
        new -= new.max(1, keepdims=True)
        if np.abs(new - sent).max(initial=0) < 1e-4:
            break
        sent = 0.5 * (sent + new)
    held = own.copy()
    np.add.at(held, target, sent)
    p = np.exp(held - held.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def find_added(model: FieldModel, text: str, found: list[tuple[int, int, int]], least: float) -> list[tuple[int, int, int]]:
    nodes = mentions(text, found)
    if all(x[0] != NONE for x in nodes):
        return []
    p = beliefs(model, text, nodes)
    best = p[:, :NONE].argmax(1)
    return [(int(best[k]), s, e) for k, (label, s, e) in enumerate(nodes) if label == NONE and p[k, best[k]] >= least]


def find_spans(model: FieldModel, text: Column, least: float = 0.9) -> Column:
    """Struct of ``base`` and ``spans``, arrays of (kind, start, end) in characters, end exclusive.

    Both are ordered by kind (email, ip, card, phone), then start. ``base`` has the patterns' finds,
    ``spans`` these and the mentions that the field gives a kind with a chance of ``least`` or more. Null
    and empty texts have none.
    """

    @F.pandas_udf(f"struct<base:{SPANS},spans:{SPANS}>")
    def apply(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]
        rows = []
        for t in texts:
            base = find_patterns(t) if t else []
            added = find_added(model, t, base, least) if t else []
            rows.append((named(base), named(sorted(base + added) if added else base)))
        return pd.DataFrame(rows, columns=["base", "spans"])

    return apply(text)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one, named for the first."""
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    folded = F.aggregate(by_place, state, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["kept"]).otherwise(F.concat(a["kept"], F.array(
            F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">"))
        ))).alias("kept"),
    ), lambda a: F.concat(F.array_join(a["kept"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, folded).otherwise(text)
