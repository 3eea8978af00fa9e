"""Collection operators: entry state, compaction, validation and counts.

A collection's stored rows arrive in batches. A row is valid when its vector
has exactly the collection's dimension, is all finite and not all zero.
Every operator here is a keyed aggregation (partial aggregation before the
shuffle, so hot keys cost one row per task) or a join against the small
settings table, which the planner broadcasts from its file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.functions.text import is_blank
from ragspark.functions.vectors import is_valid_vector, vector_problem

STATE_COLUMNS = ["collection", "chunk_id", "doc_id", "chunk_no", "text", "embedding", "metadata", "batch_id"]


def with_settings(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Attach each row's collection ``dimension`` and ``metric``."""
    return rows.join(settings.select("collection", "dimension", "metric"), "collection", "left")


def valid_rows(rows: DataFrame, settings: DataFrame) -> DataFrame:
    s = with_settings(rows, settings)
    return s.filter(is_valid_vector(F.col("embedding"), F.col("dimension"))).drop("dimension", "metric")


def batch_order(rows: DataFrame) -> DataFrame:
    """``(collection, batch_id, batch_start)``: batches apply by earliest ``added_at``, then id."""
    return rows.groupBy("collection", "batch_id").agg(F.min("added_at").alias("batch_start"))


def _keyed_output(win: DataFrame, cols: list[str]) -> DataFrame:
    """The grouping keys as themselves (so filters on them reach the scan) and the rest from ``_w``."""
    keys = {"collection", "chunk_id"}
    return win.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in cols])


def collection_state(rows: DataFrame, settings: DataFrame, columns: list[str] | None = None,
                     only: DataFrame | None = None) -> DataFrame:
    """Entries as batches apply in order: the first valid row of an id wins.

    Within the winning batch the smallest text (UTF-8 byte order) wins; exact
    repeated rows act as one, and applying a batch twice changes nothing.
    ``columns`` (default all state columns) limits what is carried through
    the shuffle, so a search does not move metadata it never reads. ``only``
    restricts the result to the keys it lists (hits, typically), so fetching
    the text of a few entries shuffles only their rows.
    """
    cols = columns or STATE_COLUMNS
    candidates = rows
    if only is not None:
        # Only these (collection, chunk_id) keys are resolved; batch order still comes from every row.
        candidates = rows.join(only.select("collection", "chunk_id").distinct(), ["collection", "chunk_id"], "left_semi")
    valid = valid_rows(candidates, settings).join(batch_order(rows), ["collection", "batch_id"])
    order = F.struct("batch_start", "batch_id", "text", "embedding", "chunk_no", "doc_id")
    value = F.struct(*[F.col(c) for c in cols if c not in ("collection", "chunk_id")])
    win = valid.groupBy("collection", "chunk_id").agg(F.min_by(value, order).alias("_w"))
    return _keyed_output(win, cols)


def latest_state(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Compaction: each id keeps its valid row of the latest ``added_at``, then batch, then smallest text.

    The kept row's ``added_at`` is returned with it, so the result can be stored again.
    """
    valid = valid_rows(rows, settings)
    order = F.struct((-F.unix_micros(F.col("added_at").cast("timestamp"))).alias("a"), (-F.col("batch_id")).alias("b"),
                     F.col("text"), F.col("embedding"), F.col("chunk_no"), F.col("doc_id"))
    cols = STATE_COLUMNS + ["added_at"]
    value = F.struct(*[F.col(c) for c in cols if c not in ("collection", "chunk_id")])
    win = valid.groupBy("collection", "chunk_id").agg(F.min_by(value, order).alias("_w"))
    return _keyed_output(win, cols)


def new_rows(batch: DataFrame, state: DataFrame, settings: DataFrame) -> DataFrame:
    """Rows of one new batch to append: valid, one per id (smallest text), id not yet stored."""
    valid = valid_rows(batch, settings)
    order = F.struct("text", "embedding", "chunk_no", "doc_id")
    cols = STATE_COLUMNS + ["added_at"]
    best = valid.groupBy("collection", "chunk_id").agg(F.min_by(F.struct(*cols), order).alias("_w"))
    best = best.select(*[F.col(f"_w.{c}").alias(c) for c in cols])
    return best.join(state.select("collection", "chunk_id"), ["collection", "chunk_id"], "left_anti")


def metadata_key(metadata: F.Column) -> F.Column:
    """A comparable form of a map column (maps cannot be grouped or compared)."""
    return F.array_sort(F.map_entries(metadata))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Distinct stored rows, comparing metadata as sorted entries."""
    keyed = rows.withColumn("_meta", metadata_key(F.col("metadata")))
    cols = [c for c in rows.columns if c != "metadata"] + ["_meta"]
    return keyed.groupBy(*cols).agg(F.first("metadata").alias("metadata")).drop("_meta")


def problems(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per distinct stored row with a problem, the first that applies."""
    distinct = distinct_rows(rows)
    content = F.struct("text", "embedding")
    conflicts = distinct.groupBy("collection", "chunk_id").agg(
        (F.min(content) != F.max(content)).alias("conflicting"))
    checked = with_settings(distinct, settings).join(conflicts, ["collection", "chunk_id"], "left")
    problem = F.coalesce(
        vector_problem(F.col("embedding"), F.col("dimension")),
        F.when(F.col("conflicting"), F.lit("conflicting id")),
        F.when(is_blank(F.col("text")), F.lit("empty text")),
    )
    return checked.select("collection", "chunk_id", "batch_id", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def counts(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Per listed collection: distinct ids, distinct documents and stored rows (0 when none)."""
    per = rows.groupBy("collection").agg(
        F.count_distinct("chunk_id").alias("entries"),
        F.count_distinct("doc_id").alias("documents"),
        F.count("*").alias("rows"))
    out = settings.select("collection").join(per, "collection", "left")
    return out.select("collection", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ("entries", "documents", "rows")])


def batch_report(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Per stored batch: rows, invalid rows, ids it added and valid ids it skipped."""
    checked = with_settings(rows, settings).withColumn(
        "_valid", is_valid_vector(F.col("embedding"), F.col("dimension")))
    per_batch = checked.groupBy("collection", "batch_id").agg(
        F.count("*").alias("rows"), F.sum(F.when(~F.col("_valid"), 1).otherwise(0)).alias("invalid"))
    state = collection_state(rows, settings).select("collection", "chunk_id", F.col("batch_id").alias("_win"))
    ids = checked.filter("_valid").select("collection", "batch_id", "chunk_id").distinct()
    flagged = ids.join(state, ["collection", "chunk_id"])
    tally = flagged.groupBy("collection", "batch_id").agg(
        F.sum(F.when(F.col("_win") == F.col("batch_id"), 1).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("_win") != F.col("batch_id"), 1).otherwise(0)).alias("skipped"))
    out = per_batch.join(tally, ["collection", "batch_id"], "left")
    return out.select("collection", "batch_id", F.col("rows").cast("long"), F.col("invalid").cast("long"),
                      F.coalesce("added", F.lit(0)).cast("long").alias("added"),
                      F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"))
