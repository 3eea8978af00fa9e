"""Grouping similar documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ragspark.llm import shingle_join
from ragspark.llm.shingle_join import group_similar
from ragspark.llm.signature_tree import similar_links

SCHEMA = "doc_id long, text string, component_id string"


def brute(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {d: d for d in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(sets[d]), find(d)) for d in sets}


def invented_documents(seed: int) -> list[tuple]:
    """Made-up texts: families of edited copies, short texts, and texts that share a passage."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \t\n", "one", "One", "one two", "one  two\n", "É é", "é é"]
    for family in range(14):
        base = rng.choices(words, k=rng.choice([4, 12, 30, 120, 400]))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append((" " if family % 2 else "\n").join(copy))
        texts.append(" ".join(rng.choices(words, k=60) + passage))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize(("size", "percent", "part"), [(3, 90, 4_000_000), (5, 80, 4_000_000), (3, 90, 700)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent, part):
    monkeypatch.setattr(shingle_join, "PART", part)
    rows = invented_documents(size + part)
    got = group_similar(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, size, percent)
    assert len(got) == len(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e", None), (1, "a b c d e", None), (None, "a b c d e", None), (2, None, None), (None, None, None)]
    got = group_similar(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 0, 0), (0, 3, 1), (1, 3, 1), (1, 3, 1), (2, 0, 2)]
    assert group_similar(spark.createDataFrame([], SCHEMA), 3, 90).count() == 0


def test_tree_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 1 << 63, rng.integers(1, 300), np.uint64)
        for _ in range(6):
            sets.append(np.unique(np.where(rng.random(len(base)) < 0.04, rng.integers(0, 1 << 63, len(base), np.uint64), base)))
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if 100 * (c := len(np.intersect1d(sets[a], sets[b]))) >= 90 * (len(sets[a]) + len(sets[b]) - c)]

    def classes(links):
        root = list(range(len(sets)))
        for a, b in links:
            x, y = root[a], root[b]
            root = [x if r == y else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == k) for k in set(root)}

    links = similar_links(sets, 90)
    assert set(map(tuple, map(sorted, links))) <= set(pairs)
    assert classes(links) == classes(pairs)
