"""Removed passages against a brute-force look-up of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from ragspark.llm.repeated_passages import remove_repeats


def brute(rows: list[tuple], size: int) -> Counter:
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    seen = Counter(tuple(w[k:k + size]) for _, w in texts for k in range(len(w) - size + 1))
    out = []
    for i, w in texts:
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(k, k + size)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("size", [35, 4, 7])
def test_kept_words_equal_brute_force(spark, size):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(50)] + ["É", "é", "x y"]
    passages = [rng.choices(words, k=rng.choice([size - 1, size, size + 1, 3 * size])) for _ in range(8)]
    # Made-up texts: passages at any offset, one that overlaps itself, edited copies, repeated and odd rows.
    texts = [None, "", " \n", "one", " ".join(["la"] * (size + 3)), " ".join(["lo"] * size)]
    for _ in range(60):
        parts = [rng.choices(words, k=rng.randrange(30)) + rng.choice([[], *passages]) for _ in range(rng.randrange(1, 5))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    edited = rng.choices(words, k=90)
    for i in (20, 45, 60):
        texts.append(" ".join(edited[:i] + ["edit"] + edited[i + 1:]))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[10], rows[10], (None, texts[12], None), (None, None, None), (3, texts[20] + " z", "y")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, key string"), size).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == brute(rows, size)
    assert all(r.text is None or hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_many_megabytes_of_text(spark):
    words = [f"{i}-" * 6000 for i in range(200)]
    rows = [(i, " ".join(words[15 * i:15 * i + 45] if i % 3 else words[5 * i:5 * i + 20])) for i in range(12)] * 2 + [(99, "alone")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 7).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == brute(rows, 7)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), 35).count() == 0
