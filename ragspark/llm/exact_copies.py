"""Exact copies found through a minimal perfect hash of all known texts' digests.

Known digests are dealt into buckets. Each bucket has a minimal perfect hash: a
few levels of bits give every digest a slot of its own, and slots hold the full
digest and the row that stays. A look-up costs no search; comparing the full
digest in the slot tells known texts from new ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.llm.tables import written
from ragspark.llm.words import SPACE, mix
from ragspark.session import share_package

BUCKET = 50_000  # digests per bucket, on average
PART = 200_000  # rows looked up by one task at a time
INDEX = "bucket int, sizes array<long>, bits binary, digests binary, keep_ids array<long>, counts array<long>"


def digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, length in code points, and SHA-256 of the text without white space (null is empty)."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.length(text).alias("length"),
                       F.unhex(F.sha2(F.regexp_replace(text, f"{SPACE}+", ""), 256)).alias("digest"))


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the row with the longest text, then the smallest doc_id, and the number of rows."""
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("order")))
    return rows.groupBy("digest").agg((-best["order"]).alias("keep_id"), F.count("*").alias("group_size"))


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests, as rows of four 64-bit words, fall among the ``size`` bits of a level."""
    return (mix(keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def build_slots(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, their bits on end, and the slot (0 to n - 1) of each distinct digest."""
    left, sizes, bits, where, first = np.arange(len(keys)), [], [], np.zeros(len(keys), np.int64), 0
    level = 0
    while len(left):
        size = 2 * len(left) + 1
        at = _place(keys[left], level, size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        where[left[placed]] = first + at[placed]
        sizes.append(size)
        bits.append(alone)
        left, first, level = left[~placed], first + size, level + 1
    bits = np.concatenate([np.zeros(0, bool), *bits])
    return sizes, bits, (np.cumsum(bits) - 1)[where] if len(keys) else where


def find_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot that each digest would have; digests that aren't known get any slot, or -1."""
    rank, slots, first = np.cumsum(bits) - 1, np.full(len(keys), -1, np.int64), 0
    left = np.arange(len(keys))
    for level, size in enumerate(sizes):
        at = first + _place(keys[left], level, size)
        found = bits[at]
        slots[left[found]] = rank[at[found]]
        left, first = left[~found], first + size
    return slots


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def index_digests(history: DataFrame) -> tuple[DataFrame, int]:
    """The written index of ``history`` (a table as ``digests`` gives it), a row per bucket, and its bucket count."""
    share_package(history.sparkSession)
    known = written(_winners(history), "known-digests")
    buckets = known.count() // BUCKET + 1

    def build(table: pa.Table) -> pa.Table:
        keys = _words(table["digest"])
        sizes, bits, slots = build_slots(keys)
        order = np.argsort(slots)
        return pa.table({"bucket": pa.array([table["bucket"][0].as_py()], pa.int32()), "sizes": [sizes],
                         "bits": [np.packbits(bits).tobytes()], "digests": [keys[order].tobytes()],
                         "keep_ids": [table["keep_id"].take(order).to_pylist()],
                         "counts": [table["group_size"].take(order).to_pylist()]})

    built = known.select("digest", "keep_id", "group_size", _bucket(buckets)).groupBy("bucket").applyInArrow(build, INDEX)
    return written(built, "digest-index"), buckets


def resolve_copies(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """For each of ``rows`` (as ``digests`` gives them) the row that stays of its group.

    Texts that the index knows get its winner and group size. The others group
    among themselves by the same rule. Columns: doc_id, keep_id, group_size, kept,
    text_sha256. Rows without a doc_id lose ties; rows that repeat a doc_id are
    kept or dropped together.
    """
    rows = rows.withColumn("bucket", _bucket(buckets))
    # A bucket with many rows is dealt out; each of its parts gets the bucket's index.
    parts = rows.groupBy("bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    rows = rows.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("doc_id", "length"), "parts").cast("int"))
    index = index.join(parts.toDF("bucket", "n"), "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        known, ids, counts = np.zeros(len(left), bool), pa.nulls(len(left), pa.int64()), pa.nulls(len(left), pa.int64())
        if len(left) and len(right):
            slots_of = {n: right[n][0].as_py() for n in ("sizes", "bits", "digests", "keep_ids", "counts")}
            keys, held = _words(left["digest"]), np.frombuffer(slots_of["digests"], "<u8").reshape(-1, 4)
            bits = np.unpackbits(np.frombuffer(slots_of["bits"], np.uint8), count=sum(slots_of["sizes"])).astype(bool)
            slots = find_slots(keys, slots_of["sizes"], bits)
            known = (slots >= 0) & (held[slots] == keys).all(1)
            at = pa.array(slots, mask=~known)
            ids, counts = (pa.array(slots_of[n], pa.int64()).take(at) for n in ("keep_ids", "counts"))
        return pa.table({"doc_id": left["doc_id"], "length": left["length"], "digest": left["digest"],
                         "known": pa.array(known), "keep_id": ids, "group_size": counts})

    found = written(rows.groupBy("bucket", "part").cogroup(index.groupBy("bucket", "part")).applyInArrow(
        look_up, "doc_id long, length int, digest binary, known boolean, keep_id long, group_size long"), "digest-hits")
    new = found.where("not known").select("doc_id", "length", "digest")
    new = new.join(_winners(new), "digest")
    columns = ["doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.isnull("keep_id")).alias("kept"),
               F.lower(F.hex("digest")).alias("text_sha256")]
    return found.where("known").select(*columns).unionAll(new.select(*columns))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) whose texts are equal but for white space.

    Of each group the longest original text stays, then the smallest doc_id. Null
    counts as empty. Other columns are ignored.
    """
    rows = written(digests(docs), "digests")
    return resolve_copies(rows, *index_digests(rows))
