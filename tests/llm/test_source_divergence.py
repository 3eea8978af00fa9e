"""Source divergences against sums over every term of every pair of sources."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ragspark.llm import source_divergence
from ragspark.llm.source_divergence import divergences

SCHEMA = "lang string, source string, text string, term string, n int"


def _distance(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def every_term(rows: list[tuple], least_docs: int, top: int) -> list[tuple]:
    out = []
    rows = [tuple(v or "" for v in row[:3]) for row in rows]
    for lang in {r[0] for r in rows}:
        docs, counts = Counter(), {r[1]: Counter() for r in rows if r[0] == lang}
        for _, source, text in (r for r in rows if r[0] == lang):
            words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
            counts[source].update(words)
            docs.update(set(words))
        kept = [t for t, n in docs.items() if n >= least_docs]

        def shares(count: Counter) -> dict:
            return {t: 1 + 10**9 * (count[t] + 2) // (sum(count[t] for t in kept) + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for source in counts:
            pairs = [(-sum(_distance(p[source][t], p[o][t]) for t in kept), o.encode()) for o in counts if o != source]
            terms = [(-_distance(p[source][t], q[t]), t.encode()) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("terms, rows", [(4096, 512), (7, 2)])
def test_all_pairs_and_terms(spark, monkeypatch, terms, rows):
    monkeypatch.setattr(source_divergence, "TERMS", terms)
    monkeypatch.setattr(source_divergence, "ROWS", rows)
    draw, words = random.Random(5), ["The", "the", "été", "Été", "x1y", "naïve", "a_b", "ß", "日本", "İ", *(f"w{chr(97 + i)}" for i in range(20))]
    docs = [(draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", "é", "", None]), " ".join(draw.choices(words, k=draw.randrange(12))), "x", 1)
            for _ in range(250)]
    docs += [("en", "a", None, "x", 1), ("xx", "only", "", "x", 1), ("yy", "b", "one", "x", 1), ("yy", "a", "two " * 30_000, "x", 1), *docs[:20]]
    got = divergences(spark.createDataFrame(docs, SCHEMA), 5, 3)
    assert sorted(map(tuple, got.collect())) == every_term(docs, 5, 3)


def test_no_documents(spark):
    assert divergences(spark.createDataFrame([], SCHEMA)).collect() == []
