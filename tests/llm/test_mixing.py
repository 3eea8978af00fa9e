"""Mixed sources against targets worked out step by step."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from ragspark.llm.mixing import mix_sources, mixed_words

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full


def invented(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    sources = ["b", "a", "É", "Z", None, "c", "hot"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(sources[:6]) if i % 3 else "hot", "x") for i in range(3000)]
    return rows + [(4000, None, "a", None), (4001, "", "none", None)]


def test_sources_come_near_their_targets(spark):
    rows = invented(1)
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixed_words(df, (5, 2, 1), 1.5, 2.0).collect()
    assert sorted(got) == sorted(mixed_words(df.repartition(7), (5, 2, 1), 1.5, 2.0).collect())
    sizes, source = defaultdict(int), {}
    for doc_id, text, name, _ in rows:
        sizes[name] += len((text or "").split())
        source[doc_id] = name
    targets, taken = plain_targets(sizes), Counter()
    assert len(got) == len(rows)
    for r in got:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and abs(r.target - targets[name]) < 1e-6 * (1 + r.target)
        assert r.taken <= 2 * r.size
        taken[name] += r.taken
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 80


def test_mixed_rows_keep_their_columns_and_fill_even_shards(spark):
    df = spark.createDataFrame(invented(2), SCHEMA)
    mixed = mix_sources(df, (5, 2, 1), 1.5, 2.0).collect()
    told = mixed_words(df, (5, 2, 1), 1.5, 2.0).collect()
    words = {r.doc_id: r.taken for r in told}
    seen, shards = Counter(), defaultdict(list)
    for r in mixed:
        shards[r.doc_id].append(r.mix_shard)
        seen[r.doc_id] += len((r.text or "").split())
    assert all(seen[d] == n for d, n in words.items())
    assert all(r.shards == sorted(shards[r.doc_id]) for r in told)
    shards = Counter(r.mix_shard for r in mixed)
    assert len(shards) == 16 and max(shards.values()) < 1.5 * min(shards.values())
    assert all(r.size in ("x", None) for r in mixed)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixed_words(empty, (5, 2, 1), 1.5, 2.0).count() == 0 and mix_sources(empty, (1,), 1.0, 2.0).count() == 0
