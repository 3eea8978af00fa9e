"""Physical plans: partial top-k before the shuffle, pushed filters, pruned reads, no pair explosion."""

from __future__ import annotations

import contextlib
import io

import pytest

from ragspark.plans import collections, retrieval, sources


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(retrieval.retrieve_top_k(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_collection_name_reaches_the_scan(spark, sf001):
    plan = plan_of(collections.load_collection(spark, sf001, "commits_main"))
    assert "EqualTo(collection,commits_main)" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_of(sources.to_questions(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("session_id" not in s and "channel" not in s for s in schemas)
    search = plan_of(retrieval.retrieve_top_k(spark, sf001))
    assert all("metadata" not in line for line in search.splitlines() if "ReadSchema" in line)


@pytest.mark.parametrize("job", [retrieval.retrieve_top_k, retrieval.hit_counts, collections.add_to_collection,
                                 collections.validate_collection, sources.assign_ids])
def test_no_pairwise_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
