"""Surrogates keep format, distinctness and reference; all personal data here is made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ragspark.llm.surrogates import GIVEN_NAMES, clashes, replace_entities, surrogate

SCHEMA = "doc_id long, text string, n_entities string"


def shape(text: str) -> str:
    text = re.sub(r"\d", "9", text)
    return "".join("a" if c.islower() else "A" if c.isupper() else c for c in text)


def test_entities_are_replaced_and_the_rest_stays(spark):
    texts = {
        1: ("Write to ab.42@mail8.example.com, now", r"Write to [a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com, now", 1),
        2: ("from 42.144.35.254 and 42.144.35.254.", r"from (\d+\.\d+\.\d+\.\d+) and \1\.", 2),
        3: ("+1 (456) 555-2186 or 9807915762804490!!", r"\+1 \(\d{3}\) \d{3}-\d{4} or \d{16}!!", 2),
        4: ("Dear Mrs. Anna Kovalik, dear Herr Brandt", r"Dear Mrs\. [A-Z][a-z]+ [A-Z][a-z]{6}, dear Herr [A-Z][a-z]{5}", 2),
        5: ("Version 2.0. of 1999, call 555-1234", r"Version 2\.0\. of 1999, call 555-1234", 0),
        6: ("Ольга said", r"[А-Я][а-я]+ said", 1), 7: ("", "", 0), 8: ("x" * 20000, "x{20000}", 0),
    }
    df = spark.createDataFrame([(i, t, "x") for i, (t, _, _) in texts.items()] + [(9, None, None), (None, "a@b.cd", "")], SCHEMA)
    got = {r.doc_id: r for r in replace_entities(df, "key").collect()}
    assert len(got) == 10 and got[9].text is None and got[None].text != "a@b.cd"
    for i, (text, pattern, n) in texts.items():
        assert re.fullmatch(pattern, got[i].text) and got[i].n_entities == n
        assert (got[i].text == text) == (n == 0)
    women = {w for k, names in GIVEN_NAMES.items() if "women" in k for w in names}
    assert got[4].text.split()[2] in women - {"Anna"} and got[6].text.split()[0] in women - {"Ольга"}
    other = {r.doc_id: r.text for r in replace_entities(df, "other key").collect()}
    assert other[3] != got[3].text and other[5] == got[5].text


def test_national_phone_and_identity_numbers_are_replaced(spark):
    numbers = ["(743) 555-3824", "743-555-3824", "743.555.3824", "1-743-555-3824", "7435553824", "8 (495) 555-38-24", "01 23 45 67 89",
               "01.23.45.67.89", "030 12345678", "0171/1234567", "020 7946 0958", "044 555 38 24", "0049 171 555 3824", "612 345 678",
               "912 34 56 78", "210 5553824", "123-45-6789", "123-456-789 01", "123.456.789-09", "1 85 05 78 006 084 36", "3782 822463 10005",
               "12345678Z", "X1234567L", "AB 12 34 56 C", "ABCDEF85T10A562S", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "12345678901"]
    plain = ["on 01-02-2024 10:30", "2024-01-02 10:30:00", "in 1999-2004 (2004) 112", "costs 1,234,567.89 or 12 345 678", "pi is 3.14159265358",
             "room 12-345", "0.123456789", "pages 100-200, 300-400", "ISO 8601 and RFC 2822"]
    rows = [(i, f"see {t}, now", "") for i, t in enumerate(numbers + plain)]
    got = {r.doc_id: r for r in replace_entities(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    for i, text, _ in rows:
        assert shape(got[i].text) == shape(text)
        assert (got[i].n_entities, got[i].text != text) == ((1, True) if i < len(numbers) else (0, False)), text
    for i, number in enumerate(numbers):
        assert sum(a == b for a, b in zip(got[i].text[4:], number) if a.isdigit()) < sum(c.isdigit() for c in number) / 2, number


def test_surrogates_are_distinct_over_whole_formats(spark):
    rng = random.Random(1)
    every = [f"{a}{b}@x.io" for a in "abcdefghijklmnopqrstuvwxyz" for b in range(10)]
    every += [f"10.0.{rng.randrange(256)}.{i % 256}" for i in range(3000)] + [f"{i:012d}" for i in range(3000)]
    rows = [(e,) for e in dict.fromkeys(every)]
    got = spark.createDataFrame(rows, "e string").select("e", surrogate(F.col("e"), "k").alias("s")).collect()
    assert len({r.s for r in got}) == len(rows)
    assert all(shape(r.e) == shape(r.s) for r in got if r.e.count(".") < 3)
    docs = spark.createDataFrame([(1, " ".join(every), "")], SCHEMA)
    assert clashes(docs, "k").count() == 0


def test_empty_table(spark):
    assert replace_entities(spark.createDataFrame([], SCHEMA), "k").count() == 0
