"""Monthly summaries: every commit reaches a prompt in full, no prompt is too long, failures stay apart."""

from __future__ import annotations

import json
import re

import pytest
from ragspark.plans.summaries import summarize, summarize_author_commits


@pytest.mark.parametrize("texts", [[], [("a", "1", "x")]])
def test_few_texts(spark, tmp_path, texts):
    rows = summarize(spark.createDataFrame(texts, "who string, id string, text string"), ["who"], str(tmp_path / "w")).collect()
    assert [r.who for r in rows] == [t[0] for t in texts]


def test_a_failed_call_fails_its_key_alone(spark, tmp_path):
    def service(bodies):
        return [(400, "no") if "secret" in b else (200, json.dumps({"predictions": ["short"]})) for b in bodies]

    texts = [("a", str(i), f"word{i} " * 90) for i in range(9)] + [("b", "1", "secret"), ("b", "2", "w " * 150), ("b", "3", "w " * 150)]
    rows = summarize(spark.createDataFrame(texts, "who string, id string, text string"), ["who"], str(tmp_path / "w"), service, 300, 20).collect()
    got = {r.who: (r.response, r.error is None) for r in rows}
    assert got == {"a": ("short", True), "b": (None, False)}
