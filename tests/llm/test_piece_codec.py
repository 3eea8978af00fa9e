"""Piece ids: the same as the sentencepiece library's, and exact round trips."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ragspark.llm.piece_codec import RUNS, PieceDecoder, PieceEncoder, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["  ", " ", "▁", "a", "e", "the", "ing", "é", "́", "\n", "\t", "\x00", "ﬁ", "23", "__", ".", ",", "->", "日本", "語", "🙂", "İ", "हि", "न्",
         "isArray", "http", "://", "===", "\r\n", "﻿", "　", "</s>", "<0x0A>"]


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(MODEL)


@pytest.mark.parametrize("way", [None, *RUNS])
def test_ids_are_those_of_the_library(encoder, way):
    import re

    runs, draw = encoder.runs, random.Random(3)
    encoder.runs = re.compile(way) if way else runs
    encoder.run_ids.clear()
    pieces = list(encoder.scores)
    for parts in PARTS, pieces:
        for _ in range(1500):
            text = "".join(draw.choices(parts, k=draw.randrange(9)))
            assert encoder.encode(text).tolist() == encoder.model.encode(text), text
    encoder.runs = runs


def test_long_runs_without_spaces(encoder):
    for text in ("ab" * 50_000 + " " * 30_000, "1" * 20_000, "é🙂" * 9000):
        assert encoder.encode(text).tolist() == encoder.model.encode(text)


def test_texts_of_any_ids_are_those_of_the_library():
    decoder, draw = PieceDecoder(MODEL), random.Random(4)
    size = decoder.model.get_piece_size()
    for most in 259, 300, size:  # mostly single bytes, many spaces, all pieces
        rows = [[draw.randrange(most) for _ in range(draw.randrange(5))] for _ in range(300)] + [None]
        for part in rows, *([row] for row in rows):
            expected = [decoder.model.decode(row) if row else "" for row in part]
            assert decoder.decode(pa.array(part, pa.list_(pa.int32()))).to_pylist() == expected


def test_tables_round_trip(spark):
    texts = [None, "", " ", "a  b\n", "x" * 40_000, "▁", "naïve 日本語 🙂", "same", "same"]
    rows = [(i if i % 4 else None, t, "clash") for i, t in enumerate(texts)] + [(8, "same", "clash")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    expected = sorted(((i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _ in rows), key=str)
    assert sorted(map(tuple, decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()), key=str) == expected
    assert decode_pieces(encode_pieces(docs.limit(0), MODEL), MODEL).collect() == []
