"""Exact copies against plain dictionaries, with and without a history."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from ragspark.llm import exact_copies as module
from ragspark.llm.exact_copies import build_slots, digests, exact_copies, find_slots, index_digests, resolve_copies

SCHEMA = "doc_id long, text string, digest string"
TEXTS = [None, "", " \t", "a b", "ab", "a  b", "a b", "É", "E", "x" * 9000, *(f"t {i % 40}" for i in range(300)), *["same text"] * 200]


def expected(rows: list[tuple]) -> set:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups[digest].append((-len(text or ""), doc_id))
    return {(i, min(g)[1], len(g), i == min(g)[1], d) for d, g in groups.items() for _, i in g}


@pytest.mark.parametrize("limit", [200_000, 20])
def test_groups_equal_a_dictionary(spark, monkeypatch, limit):
    monkeypatch.setattr(module, "PART", limit)
    monkeypatch.setattr(module, "BUCKET", limit)
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(TEXTS)]
    got = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)


def test_new_texts_group_apart_from_known_ones(spark):
    known = spark.createDataFrame([(1, "old text", ""), (2, "old  text", "")], SCHEMA)
    new = spark.createDataFrame([(3, "oldtext", ""), (4, "new", ""), (5, "n ew", ""), (None, None, None)], SCHEMA)
    got = resolve_copies(digests(new), *index_digests(digests(known))).collect()
    assert {r[:4] for r in got} == {(3, 2, 2, False), (4, 5, 2, False), (5, 5, 2, True), (None, None, 1, True)}


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 20_000])
def test_slots_are_minimal_and_perfect(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, (n, 4), np.uint64)
    sizes, bits, slots = build_slots(keys)
    assert sorted(slots.tolist()) == list(range(n))
    assert (find_slots(keys, sizes, bits) == slots).all()
