"""People behind commit signatures, against a plain union of shared names and emails."""

from __future__ import annotations

import re

import duckdb
import pytest

from ragspark.functions.text import WHITE_SPACE_PY
from ragspark.plans.people import same_people, unify_authors


def _people(signatures):
    """Person of each signature, by merging groups that share a name or an email."""
    groups = {}
    for s in signatures:
        joined = {s}.union(*(groups[o] for o in groups if (s[0] and o[0] == s[0]) or (s[1] and o[1] == s[1])))
        groups.update((o, joined) for o in joined)
    return {s: min((e for _, e in g if e), key=str.encode, default=None) or min((n for n, _ in g), key=str.encode) for s, g in groups.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unify_authors(spark, request, folder):
    data_dir, commits = request.getfixturevalue(folder), {}
    rows = duckdb.sql(f"SELECT author_name, author_email, commit_hash FROM '{data_dir}/commit_log_a.parquet'").fetchall()
    for author, commit in duckdb.sql(f"SELECT author, commit FROM '{data_dir}/commit_log_b.parquet' UNION ALL SELECT author, commit_hash FROM '{data_dir}/commit_log_c.parquet'").fetchall():
        author = (author or "").strip(WHITE_SPACE_PY)
        signed = re.fullmatch(r"(.*)<([^<]*)>", author, re.S)
        rows.append((*(signed.groups() if signed else (author, "")), commit))
    for name, email, commit in rows:
        email = re.sub("[A-Z]", lambda m: m[0].lower(), (email or "").strip(WHITE_SPACE_PY))
        signature = (name or "").strip(WHITE_SPACE_PY), email
        if any(signature):
            commits.setdefault(signature, set()).update({commit} - {None, ""})
    people = _people(commits)
    got = {(r.name, r.email): (r.person, r.commits) for r in unify_authors(spark, data_dir).collect()}
    assert got == {s: (people[s], len(c)) for s, c in commits.items()}


def test_long_chains(spark, tmp_path):
    # Made up for the test: each name shares an email with the next.
    chain = [(f"n{i // 2}", f"e{(i + 1) // 2:02}") for i in range(60)] + [("alone", ""), ("", "mail only")]
    got = same_people(spark.createDataFrame(chain, "name string, email string"), str(tmp_path)).collect()
    assert {(r.name, r.email): r.person for r in got} == _people(chain)
