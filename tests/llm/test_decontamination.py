"""Planted test items, whole and edited, and alignment against a plain table."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ragspark.llm import decontamination
from ragspark.llm.decontamination import align, find_leaks

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def plain_score(a: list, b: list) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_a_plain_table():
    rng = np.random.default_rng(3)
    pairs = [(rng.integers(2, 8, rng.integers(1, 30)), rng.integers(2, 8, rng.integers(1, 50))) for _ in range(80)]
    best, _ = align([a.astype(np.uint64) for a, _ in pairs], [b.astype(np.uint64) for _, b in pairs])
    assert best.tolist() == [plain_score(a.tolist(), b.tolist()) for a, b in pairs]


@pytest.mark.parametrize("items_at_a_time", [2000, 7])
def test_planted_items_are_found_and_clean_texts_left_alone(spark, monkeypatch, items_at_a_time):
    monkeypatch.setattr(decontamination, "ITEMS", items_at_a_time)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfghjk" for b in ("an", "or", "et", "is", "um", "al")]
    items = [rng.choices(words, k=rng.randint(15, 60)) for _ in range(20)]
    docs, planted = [(900, None, "x"), (901, "", "x"), (902, "two words", "x")], {}
    for d in range(120):
        text = rng.choices(words, k=rng.randint(5, 400))
        if d % 3 == 0:  # made-up leak: an item whose words are cut, changed or upper-cased
            i, at = d % len(items), rng.randrange(len(text))
            copy = [w.upper() if d % 2 else w for w in items[i]]
            for _ in range(len(copy) // 12 if d % 4 else 0):
                copy[rng.randrange(len(copy))] = "edited"
            text[at:at] = copy
            planted[d] = (i, at, at + len(copy))
        docs.append((d, " ".join(text), "x"))
    rows = [(i, " ".join(x), "y") for i, x in enumerate(items)] + [(50, None, ""), (51, "", ""), (52, "two words", "")]
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(rows, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(d, i) for d, (i, _, _) in planted.items()}
    for r in got:
        _, first, end = planted[r.doc_id]
        assert 0.5 <= r.score <= 1 and abs(r.first_word - first) <= 6 and abs(r.end_word - end) <= 6


@pytest.mark.parametrize("every", [4, 5, 6])
def test_evenly_edited_copies_are_found(spark, every):
    rng = random.Random(every)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.randint(15, 60))] for _ in range(40)]
    docs = []
    for i, item in enumerate(items):  # made-up leak: every few words one is replaced
        copy = [f"new{j}" if j % every == every - 1 else w for j, w in enumerate(item)]
        docs.append((i, " ".join(["before"] * 30 + copy + ["after"] * 30), "x"))
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, " ".join(x), "") for i, x in enumerate(items)], ITEMS))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i) for i in range(40)}


def test_capitals_of_every_script_match(spark):
    items = ["été à la forêt où l'élève était", "mañana él pidió más café también", "die große Straße führt über Köln",
             "ο λόγος της ζωής είναι ωραίος", "это очень длинный русский текст"]
    docs = [(i, f"x y {t.upper()} z", "") for i, t in enumerate(items)]
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, t, "") for i, t in enumerate(items)], ITEMS))
    assert sorted((r.doc_id, r.item_id, r.score, r.first_word) for r in got.collect()) == [(i, i, 1.0, 2) for i in range(5)]


@pytest.mark.parametrize("pairs_at_a_time", [1 << 21, 50])
def test_every_place_that_reaches_the_score_is_found(spark, monkeypatch, pairs_at_a_time):
    monkeypatch.setattr(decontamination, "PAIRS", pairs_at_a_time)
    rng = random.Random(8)
    items = [rng.choices("abcdef", k=rng.randint(3, 14)) for _ in range(12)]
    docs = [rng.choices("abcdefghijklmnop", k=rng.randint(0, 150)) for _ in range(60)]
    got = find_leaks(spark.createDataFrame([(d, " ".join(x), "") for d, x in enumerate(docs)], DOCS),
                     spark.createDataFrame([(i, " ".join(x), "") for i, x in enumerate(items)], ITEMS)).collect()
    scores = {(d, i): plain_score(item, doc) / len(item) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.score for r in got} == {k: s for k, s in scores.items() if s >= 0.5}


def test_empty_tables(spark):
    one, none = spark.createDataFrame([(1, "a b c d", "")], DOCS), spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a b c d", "")], ITEMS)
    assert find_leaks(none, items).count() == 0
    assert find_leaks(one, items.limit(0)).count() == 0
    assert find_leaks(one.unionAll(one), items).count() == 2
