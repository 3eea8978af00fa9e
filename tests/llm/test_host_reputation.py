"""Url parts, rules and shrunken host reputations."""

from __future__ import annotations

from ragspark.llm.host_reputation import judge_pages
from ragspark.llm.queries import LONG_SUFFIXES

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
PAGES, LABELS = "page_id long, url string, host string", "page_id long, bad int, url string"


def test_parts_and_rules(spark):
    urls = {
        "http://A.example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://www.example.com/de/?a=://b/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://example.net?q=/en/": ("example.net", "", None, "allow"),
        "http://É.org#/fr/": ("É.org", "", None, "allow"),
        "no scheme/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    got = judge_pages(spark.createDataFrame(rows, PAGES), spark.createDataFrame([], LABELS), RULES).collect()
    assert {r.page_id: tuple(r)[1:5] for r in got} == dict(enumerate(urls.values()))


def test_few_labels_are_shrunk_and_many_decide(spark):
    pages, labels = [], []

    def add(host: str, good: int, bad: int, unlabelled: int = 0):
        for i in range(good + bad + unlabelled):
            pages.append((len(pages), f"http://{host}/{i}", ""))
            if i < good + bad:
                labels.append((len(pages) - 1, int(i < bad), ""))

    for i in range(30):
        add(f"h{i}.fine.com", 20, 1, 3)
    add("one.fine.com", 0, 1)
    add("worst.bad.io", 2, 60, 5)
    got = judge_pages(spark.createDataFrame(pages + [pages[0], (None, None, None)], PAGES),
                      spark.createDataFrame(labels + [labels[0], (None, 1, "")], LABELS), []).collect()
    assert len(got) == len(pages) + 2
    by_host = {r.host: r for r in got}
    assert {r.host for r in got if r.verdict == "block"} == {"worst.bad.io"}
    assert 0.03 < by_host["one.fine.com"].bad_share < 0.5
    assert by_host["worst.bad.io"].bad_share > 0.8


def test_hosts_under_a_long_suffix_learn_from_their_own_domain(spark):
    hosts = [(f"www.{d}.co.uk", int(d == "bad"), 40) for d in ("bad", "b", "c", "d", "e")] + [("shop.bad.co.uk", None, 1), ("shop.b.co.uk", None, 1)]
    rows = [(h, bad) for h, bad, n in hosts for _ in range(n)]
    pages = spark.createDataFrame([(i, f"http://{h}/", "") for i, (h, _) in enumerate(rows)], PAGES)
    labels = spark.createDataFrame([(i, bad, "") for i, (_, bad) in enumerate(rows) if bad is not None], LABELS)
    share = {r.host: r.bad_share for r in judge_pages(pages, labels, [], long_suffixes=LONG_SUFFIXES).collect()}
    assert share["shop.bad.co.uk"] > 0.5 > 0.1 > share["shop.b.co.uk"]


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], PAGES), spark.createDataFrame([], LABELS), RULES).count() == 0
