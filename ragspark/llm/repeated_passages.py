"""Removal of passages that occur more than once in a collection of texts.

A passage of ``size`` words covers at least one aligned block of ``block`` =
(size + 1) // 2 words, whatever its position. So the non-overlapping blocks of
all texts serve as anchors, and every rolling window of that length probes them.
Hits are then extended to maximal repeats: each ``size``-word window around a hit
is kept if the same words start elsewhere too, and its words go. Windows travel
as packed hashes, one row per slice of texts and bucket of hashes; texts travel
compressed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.llm.tables import written
from ragspark.llm.words import small_batches, text_bytes, window_hashes, word_hashes
from ragspark.session import share_package

PACKED = "bucket int, hashes binary, at binary, keys binary, ends binary"
SLICE = 1 << 24  # bytes of text whose windows are packed together


def _pack(values: np.ndarray) -> bytes:
    """Ascending numbers as byte planes of their steps; high planes are zeros, which shuffles compress away."""
    steps = np.diff(values, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def _rows(hashes: np.ndarray, at: np.ndarray, keys: np.ndarray, ends: np.ndarray, buckets: int, width: str) -> pa.RecordBatch:
    """Windows that start at words ``at`` of texts with ``keys``, whose words end at ``ends``, by bucket."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    names, first = np.unique(bucket[order], return_index=True)
    out = {"bucket": [], "hashes": [], "at": [], "keys": [], "ends": []}
    for name, part in zip(names.tolist(), np.split(order, first[1:])) if len(order) else ():
        used = np.unique(np.searchsorted(ends, at[part], "right"))
        out["bucket"].append(name)
        out["hashes"].append(hashes[part].astype(width).tobytes())
        out["at"].append(_pack(at[part]))
        out["keys"].append(keys[used].tobytes())
        out["ends"].append(_pack(np.stack([np.where(used, ends[used - 1], 0), ends[used]], 1).ravel()))
    return pa.RecordBatch.from_pydict(out, pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in list(out)[1:])]))


def _repeated(width: str, anchors: int, shards: int):
    """Per bucket: where windows with equal hashes start, by shard of texts; with ``anchors`` one of them must be an aligned block."""

    def find(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(x, width) for x in table["hashes"].to_pylist()])
        order = np.argsort(hashes)
        same = np.zeros(len(hashes) + 1, bool)
        same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
        more = order[same[1:] | same[:-1]]
        run = np.cumsum(~same[:-1])[same[1:] | same[:-1]]
        del hashes, order, same
        row, word, key = [], [], []
        sizes = [len(x) // np.dtype(width).itemsize for x in table["hashes"].to_pylist()]
        first = np.cumsum([0, *sizes])
        back = np.argsort(more)
        more, run = more[back], run[back]
        for i, (at, keys, ends) in enumerate(zip(*(table[n].to_pylist() for n in ("at", "keys", "ends")))):
            mine = more[slice(*np.searchsorted(more, first[i:i + 2]))] - first[i]
            bounds = _unpack(ends)
            start = _unpack(at)[mine]
            owner = np.searchsorted(bounds[1::2], start, "right")
            word.append(start - bounds[::2][owner])
            key.append(np.frombuffer(keys, np.int64)[owner])
        word = np.concatenate([np.zeros(0, np.int64), *word])
        key = np.concatenate([np.zeros(0, np.int64), *key])
        if anchors:
            hit = np.zeros(int(run.max(initial=0)) + 1, bool)
            hit[run[word % anchors == 0]] = True
            word, key = word[hit[run]], key[hit[run]]
        order = np.lexsort((word, key))
        word, key = word[order].astype("<u4"), key[order]
        shard = key % shards
        order = np.argsort(shard, kind="stable")
        names, starts = np.unique(shard[order], return_index=True)
        parts = np.split(order, starts[1:])[:len(names)]
        return pa.table({"shard": names, "keys": pa.array([key[p].tobytes() for p in parts], pa.binary()),
                         "words": pa.array([word[p].tobytes() for p in parts], pa.binary())})

    return find


def _gather(table: pa.Table) -> pa.Table:
    """One row per text of a shard with all places found in it."""
    key, word = (np.frombuffer(b"".join(table[n].to_pylist()), t) for n, t in (("keys", np.int64), ("words", "<u4")))
    order = np.argsort(key, kind="stable")
    keys, starts = np.unique(key[order], return_index=True)
    return pa.table({"key": keys, "found": pa.array([w.tobytes() for w in np.split(word[order], starts[1:])][:len(keys)], pa.binary())})


def _by_text(packed: DataFrame, width: str, shards: int, anchors: int = 0) -> DataFrame:
    found = packed.groupBy("bucket").applyInArrow(_repeated(width, anchors, shards), "shard long, keys binary, words binary")
    return found.groupBy("shard").applyInArrow(_gather, "key long, found binary")


def _starts(found: bytes | None) -> np.ndarray:
    return np.frombuffer(found or b"", "<u4").astype(np.int64)


def _covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``size`` words from ``starts``."""
    change = np.zeros(n + size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:n] > 0


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, offsets = text_bytes(batch.column(1))
        texts = [zlib.compress(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), batch.column(2)], names=["key", "text", "doc_id"])


def _with_texts(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The same rows in slices, each with its texts: some ``size`` bytes of them, or one text if it is longer."""
    for batch in batches:
        first, held, texts = 0, 0, []
        for last, data in enumerate(batch.column(1), 1):
            texts.append(zlib.decompress(data.as_buffer()))
            held += len(texts[-1])
            if held >= size or last == len(batch):
                yield batch.slice(first, last - first), texts
                first, held, texts = last, 0, []


def remove_repeats(docs: DataFrame, size: int) -> DataFrame:
    """Texts without the words of passages that repeat.

    Takes doc_id and text; gives one row per row: doc_id, n_words, n_removed,
    kept_sha256 (of the kept words joined by one space) and text (those words; null
    where nothing was removed). Words are split at white space and compared as they
    are. Every word goes that lies in a window of ``size`` words whose words also
    start anywhere else, be it in the same text. All occurrences go. Null and empty
    texts have no words; repeated rows are repeated passages; doc_id may be null or
    repeat. Other columns are ignored.
    """
    spark = docs.sparkSession
    share_package(spark)
    block, buckets = (size + 1) // 2, int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", "doc_id")

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=SLICE):
            words, offsets = word_hashes(batch.column(1))
            hashes = window_hashes(words, block)
            ends = offsets[1:]
            at = np.arange(len(hashes))
            at = at[at + block <= ends[np.searchsorted(ends, at, "right")]] if len(at) else at
            yield _rows(hashes[at], at, batch.column(0).to_numpy(), ends, buckets, "<u4")

    hits = _by_text(docs.select("key", "text").mapInArrow(probes, PACKED), "<u4", buckets, block)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words and checksum of each text; of those with hits also the text and the hits."""
        for batch, texts in _with_texts(batches):
            words, found = [t.split() for t in texts], batch.column(3)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([len(w) for w in words], pa.int64()),
                pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words]),
                pa.array([t if f else None for t, f in zip(batch.column(1).to_pylist(), found.is_valid().to_pylist())], pa.binary()), found],
                names=["key", "doc_id", "n_words", "sha256", "text", "found"])

    texts = docs.mapInArrow(_compressed, "key long, text binary, doc_id long")
    texts = written(texts.join(hits, "key", "left").select("key", "text", "doc_id", "found").mapInArrow(
        summaries, "key long, doc_id long, n_words long, sha256 string, text binary, found binary"), "passage-hits")
    near = texts.where("found is not null")

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _with_texts(batches):
            words, offsets = word_hashes(pa.array(texts, pa.large_string()))
            hashes, at = window_hashes(words, size), []
            for first, end, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column(2).to_pylist()):
                starts = _starts(found)
                around = np.flatnonzero(_covered(starts, size - block + 1, end - first + size)) - (size - block)
                at.append(first + around[(around >= 0) & (around + size <= end - first)])
            at = np.concatenate([np.zeros(0, np.int64), *at])
            yield _rows(hashes[at], at, batch.column(0).to_numpy(), offsets[1:], buckets, "<u8")

    repeats = _by_text(near.select("key", "text", "found").mapInArrow(extended, PACKED), "<u8", buckets)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _with_texts(batches):
            out = {"doc_id": batch.column(2).to_pylist(), "n_words": [], "n_removed": [], "kept_sha256": [], "text": []}
            for text, found in zip(texts, batch.column(3).to_pylist()):
                words = text.split()
                gone = _covered(_starts(found), size, len(words))
                left = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                out["n_words"].append(len(words))
                out["n_removed"].append(int(gone.sum()))
                out["kept_sha256"].append(hashlib.sha256(left).hexdigest())
                out["text"].append(left.decode() if found else None)
            yield pa.RecordBatch.from_pydict(out, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), (
                "n_removed", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())]))

    found = near.select("key", "text", "doc_id").join(repeats, "key", "left").select("key", "text", "doc_id", "found")
    return texts.where("found is null").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("sha256").alias("kept_sha256"),
        F.lit(None).cast("string").alias("text")).unionAll(found.mapInArrow(
            kept, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"))
