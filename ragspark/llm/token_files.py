"""Texts as token ids in compressed files that can be decoded in parallel.

``write_token_files`` encodes texts in ascending order of their ids and writes
one file per range of ids. A file is Parquet; each of its rows is a segment of
some four million token ids: the frequency table that its blocks share, the
documents with their lengths, and independently coded blocks. Spark commits each
file when its task has ended, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragspark.llm.rans import Decoder, encode, frequency_table
from ragspark.llm.words import text_bytes
from ragspark.session import share_package

SEGMENT = 1 << 22
BLOCK = 1 << 20
MEMO = 800_000  # distinct words kept by a Python worker
MARKS = b".,;:!?*#%&$"
# Byte-level tokenizers write each byte as one character: as itself where that is visible, else as the next one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_UNSEEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_LETTERS = "".join(chr(b if b in _VISIBLE else 256 + _UNSEEN.index(b)) for b in range(256))

FILE_SCHEMA = ("shard int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
               "symbols binary, freqs binary, "
               "blocks array<struct<n: int, lanes: int, states: binary, words: binary, crc32: long>>")
_ARROW = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("freqs", pa.binary()),
    ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("lanes", pa.int32()), ("states", pa.binary()),
                                   ("words", pa.binary()), ("crc32", pa.int64())])))])


class WordEncoder(dict):
    """Token ids of texts by a tokenizer that lower-cases and drops white space.

    Such a tokenizer never joins characters across white space, so a text's ids
    are those of its words on end. Each distinct word is encoded once and kept, with
    its ids as little-endian unsigned 32-bit integers, as are words without the marks
    that end them. Words of small Latin, Greek or Cyrillic letters alone go straight
    to a byte-level tokenizer's model, as nothing in them needs normalizing or splitting.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.direct = all(self._model_ids(w) == self._full_ids(w) for w in ("words", "größe", "λόγος", "слово"))

    def _full_ids(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [token.id for token in self.model.tokenize(letters)]

    def __missing__(self, word: bytes) -> bytes:
        special = b"<|" in word  # special tokens are matched as they are written
        low = word if special else word.lower()
        core = low.rstrip(MARKS)
        if core != word and not special and core[-1:].isalnum():
            ids = self[core] + (self[low[len(core):]] if len(core) < len(low) else b"")
        else:
            text = low.decode()
            plain = self.direct and text.isalpha() and (text.isascii() or (
                max(text) < "\u0530" and text == text.lower() and unicodedata.is_normalized("NFC", text)))
            ids = array("I", self._model_ids(text) if plain else self._full_ids(text)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        if len(self) > MEMO:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)


def _segment(shard: int, first: int, docs: list, parts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    symbols, freqs = frequency_table(ids)
    blocks = [encode(ids[at:at + BLOCK], symbols, freqs) for at in range(0, len(ids), BLOCK)]
    return pa.RecordBatch.from_pylist([{
        "shard": shard, "first": first, "n_tokens": len(ids), "doc_ids": docs, "lengths": [len(p) for p in parts],
        "symbols": symbols.astype("<u4").tobytes(), "freqs": freqs.astype("<u4").tobytes(), "blocks": blocks}], _ARROW)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to new files under ``path``.

    ``tokenizer`` is a file of the tokenizers library whose tokenizer drops white
    space; workers read it, so it has the same path on every machine. ``end_id``
    ends each document. A null or empty text has that id alone; repeated ids stay
    as they are, null ids come first. Other columns are ignored. No documents
    give files without segments.
    """
    share_package(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, encoder, end = TaskContext.get().partitionId(), word_encoder(tokenizer), np.array([end_id], np.uint32)
        first, size, ids, parts = 0, 0, [], []
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for doc_id, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                ids.append(doc_id)
                parts.append(np.concatenate([encoder.encode(data[a:b].tobytes()), end]))
                size += len(parts[-1])
                if size >= SEGMENT:
                    yield _segment(shard, first, ids, parts)
                    first, size, ids, parts = first + size, 0, [], []
        if ids:
            yield _segment(shard, first, ids, parts)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, FILE_SCHEMA).write.mode("errorifexists").parquet(path))


def segment_ids(segment: dict) -> np.ndarray:
    """All token ids of one segment, given as a row's dictionary."""
    decoder = Decoder(np.frombuffer(segment["symbols"], "<u4"), np.frombuffer(segment["freqs"], "<u4"))
    return np.concatenate([np.zeros(0, np.uint32), *(decoder.decode(b) for b in segment["blocks"])])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the
    end id, ``ids_crc32`` is the checksum of the decoded ids as little-endian
    unsigned 32-bit integers.
    """
    share_package(spark)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    schema = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), *([("ids", pa.list_(pa.int64()))] if with_ids else [])])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = segment_ids(row), np.cumsum(row["lengths"])
                each = [ids[b - n:b] for b, n in zip(ends, row["lengths"])]
                columns = [pa.array([row["shard"]] * len(each), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["first"] + ends - row["lengths"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                           pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in each], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    # One row per file: its number of ids, and those of all files before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ddl = "shard int, doc_id long, offset long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    out = files.mapInArrow(documents, ddl).join(F.broadcast(totals), "shard")
    return out.select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32",
                      *(["ids"] if with_ids else []))
