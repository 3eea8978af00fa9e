"""Comparing a Spark result with rows computed another way (DuckDB SQL or Python)."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ["commit_log_a", "commit_log_b", "commit_log_c", "export_files", "text_files", "questions",
          "embed_calls", "completion_calls", "chunk_store", "query_vectors", "collections", "documents",
          "benchmark", "embeddings", "conversations", "events"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        row = []
        for v in r:
            if isinstance(v, list) and v and isinstance(v[0], tuple) and not hasattr(v[0], "asDict"):
                v = dict(v)
            row.append(v)
        out.append(tuple(row))
    return out


def same_rows(left: list[tuple], right: list[tuple], places: int = 6) -> tuple[bool, str]:
    a = Counter(tuple(norm(v, places) for v in r) for r in left)
    b = Counter(tuple(norm(v, places) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only left {only_a!r}; only right {only_b!r}"


def assert_matches_sql(df, data_dir: str, sql: str, places: int = 6) -> None:
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    ok, why = same_rows(spark_rows(df), expected, places)
    assert ok, why
