"""Commit rendering and hygiene jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest


def test_blank_message_placeholder(spark):
    from ragspark.operators.commits import render_messages

    # Made-up commit rows: a white-space-only message, all nulls, and quotes in names.
    rows = spark.createDataFrame(
        [("h1", "A <a@x>", "\t \r\n　", None), (None, None, None, []), ("h'3", "B", "msg", ["it's", "b"])],
        "commit_hash string, author string, message string, files_changed array<string>",
    ).withColumn("date", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    out = {r.commit_hash: r for r in render_messages(rows).collect()}
    assert out["h1"].text == "Commit h1 by A <a@x> with no message."
    assert out[None].text == "Commit N/A by N/A with no message."
    assert out[None].metadata["files_changed"] == "[]"
    assert out["h'3"].metadata["files_changed"] == "[\"it's\", 'b']"
    assert out["h'3"].metadata["date"] == ""
