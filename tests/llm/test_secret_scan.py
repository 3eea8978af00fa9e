"""Secret spans against Python's regular expressions; every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from ragspark.llm.secret_scan import KINDS, find_secrets, samples_from, train

SCHEMA = "doc_id long, text string, spans string"


def invented(seed: int = 4) -> list[tuple]:
    rng = random.Random(seed)
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = [None, "", "token", "api_key=short", "PASSWORD : 'abc.def-1' é passwd=abcdef", "Secret=secret=secret=1",
             "tokentoken = x token=", "AKIA" + "Q" * 15, "AKIA" + "Q" * 16 + "AKIA", "x" * 4000, "password=" + "a1" * 2000]
    for _ in range(300):
        words = [pick("aeiounrstl", rng.randint(1, 22)) for _ in range(30)] + ["éß🙂"]
        words += [f"{rng.choice(['token', 'Api_Key', 'secret'])}{rng.choice(['=', ': ', ' = '])}\"{pick('0123456789abcdef', 40)}\"",
                  "AKIA" + pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16), pick("0123456789abcdef", rng.randint(20, 40))][:rng.randint(0, 3)]
        rng.shuffle(words)
        texts.append(rng.choice([" ", "\n"]).join(words))
    return [(i, t, "x") for i, t in enumerate(texts)]


def expected(text: str | None) -> tuple:
    spans = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(KINDS)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    joined = ",".join(f"{KINDS[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
    return *(sum(k == i for _, k, _ in spans) for i in range(3)), hashlib.sha256(joined.encode()).hexdigest(), joined


def test_spans_equal_regular_expressions(spark):
    rows = invented()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in find_secrets(df, train(samples_from(df))).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        *base, joined = expected(text)
        assert list(got[doc_id])[1:5] == base
        assert [s for s in got[doc_id].spans.split(",") if s and not s.startswith("random")] == [s for s in joined.split(",") if s]


def test_random_strings_are_told_from_words(spark):
    df = spark.createDataFrame(invented(), SCHEMA)
    weights = train(samples_from(df))
    rng = random.Random(9)
    rows = [(i, "see " + "".join(rng.choices("0123456789abcdef", k=22)) + " here", "") for i in range(100)]
    rows += [(i, "see " + "".join(rng.choices("aeiounrstl", k=24)) + "_" + "".join(rng.choices("aeiounrstl", k=6)), "") for i in range(100, 200)]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, SCHEMA), weights).collect()}
    assert sum(got[i].n_random for i in range(100)) >= 95
    assert sum(got[i].n_random for i in range(100, 200)) <= 5
    assert got[0].spans == "random:4:26"


def test_random_letters_alone_are_told_from_words(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    key = lambda n: "".join(rng.choices(letters, k=n))
    word = lambda: "".join(rng.choices(["inter", "nation", "al", "ment", "con", "sti", "tu", "tion", "able", "over", "ress"], k=8))
    samples = [(i, f"{word()} token={key(40)} {word()}", "") for i in range(500)]
    weights = train(samples_from(spark.createDataFrame(samples, SCHEMA)))
    rows = [(i, f"see {key(24)} here", "") for i in range(100)] + [(i, f"see {key(24).capitalize()} here", "") for i in range(100, 200)]
    rows += [(i, f"see {word()} here", "") for i in range(200, 300)]
    got = {r.doc_id: r.n_random for r in find_secrets(spark.createDataFrame(rows, SCHEMA), weights).collect()}
    assert sum(got[i] for i in range(100)) >= 95 and sum(got[i] for i in range(100, 200)) >= 95
    assert sum(got[i] for i in range(200, 300)) == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_secrets(empty, train(samples_from(empty))).count() == 0
