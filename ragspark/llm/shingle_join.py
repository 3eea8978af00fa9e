"""Documents that share most of their word shingles, grouped by signature-tree joins.

Documents with equal shingle sets are one node. Nodes that agree on a band of
min-hashes fall into one cell; within each cell a signature tree finds the
similar pairs, which are checked exactly. Bands are chosen so that a pair at the
threshold is missed once in more than a billion. A cell with more shingles than a
task should hold is dealt out as pairs of its parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.llm.signature_tree import similar_links
from ragspark.llm.tables import components, written
from ragspark.llm.words import mix, shingle_sets, small_batches, word_hashes
from ragspark.session import share_package

ROWS = 4  # min-hashes in a band
MISSED = 1e-9  # chance at most that a pair at the threshold agrees on no band
PART = 2_000_000  # shingles of a cell that one task compares with themselves


def _bands(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def _band_keys(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 2048):
        np.minimum(least, (values[at:at + 2048, None] * factors).min(0), out=least)
    rows = mix(least).reshape(-1, ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys ^ rows[:, i])
    return keys


def _marks(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: doc_id, number of shingles, fingerprint of the set (null if empty) and its band keys."""
    factors = mix(np.arange(1, _bands(percent) * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values, offsets = shingle_sets(*word_hashes(batch.column(1), lower=True), size)
            sets = [values[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            prints = [int(mix(mix(s).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None for s in sets]
            keys = [_band_keys(s, factors).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(prints, pa.int64()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *keys]))],
                names=["doc_id", "n_shingles", "print", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, print long, bands array<long>")


def _links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar texts of each group (cell, i, j); parts i and j of a cell meet in one group."""

    def compare(table: pa.Table) -> pa.Table:
        sets = []
        for batch in small_batches(table.select(["text"]).to_batches(), 0):
            values, offsets = shingle_sets(*word_hashes(batch.column(0), lower=True), size)
            sets += [values[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        halves = table["i"][0] != table["j"][0]
        found = similar_links(sets, percent, table["part"].to_numpy() == table["i"].to_numpy() if halves else None)
        ids = table["id"].to_numpy()
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return texts.groupBy("cell", "i", "j").applyInArrow(compare, "a long, b long")


def group_similar(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Texts are split at white space with A-Z lower-cased. Two documents link when
    their sets of distinct ``size``-word shingles have
    100 * intersection >= percent * union; ``component_id`` is the smallest doc_id
    that links lead to. A text of fewer words has one shingle, its whole sequence.
    Null texts and texts without words have none and stay alone. Rows that repeat a
    doc_id count as one document; a row without one joins the component of its equals,
    if there is any. Other columns are ignored.
    """
    share_package(docs.sparkSession)
    marks = written(_marks(docs, size, percent), "shingle-marks")
    firsts = marks.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("id"))
    members = written(marks.select("doc_id", "n_shingles", "print").join(firsts, "print", "left")
                      .select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")), "shingle-members")

    # Nodes that agree on a band: each is joined to the smallest of them.
    nodes = marks.where("print is not null").join(firsts.withColumnRenamed("id", "doc_id"), ["print", "doc_id"])
    keys = written(nodes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id")).distinct(), "shingle-bands")
    shared = keys.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    agree = keys.join(shared, "band").where("id > least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    cells = components(agree)
    cells = cells.unionAll(cells.select(F.col("component").alias("id"), "component").distinct())

    # Cells with more shingles than a task should hold meet part by part.
    cells = cells.join(members.groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
    parts = cells.groupBy("component").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"))
    cells = cells.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    cells = written(cells.select(F.col("component").alias("cell"), "id", "part", F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")), "shingle-cells")
    # The cells grow with the documents, so their ids are never broadcast.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(cells.hint("merge"), "id").select(
        "id", "text", "cell", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    groups = components(written(_links(texts, size, percent), "shingle-links"))
    return members.join(groups, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
