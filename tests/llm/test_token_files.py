"""Token files: exact round trips, and the same ids as encoding each whole text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ragspark.llm import token_files
from ragspark.llm.rans import Decoder, encode, frequency_table
from ragspark.llm.tables import new_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", " \n", "It's THE end, isn't it?!", "a b c\x1cd", "été ÉTÉ***", "<|endoftext|> x<|ENDOFTEXT|>", "ΑΣ. ΑΣ",
         "naïve--word... #2 # ##", "日本語 텍스트 🙂🙂", "x" * 5000, " ".join(f"w{i}," for i in range(3000)), "'s 'S don't.", "İstanbul ǅ"]


@pytest.mark.parametrize("segment", [1 << 22, 500])
def test_files_hold_the_ids_of_whole_texts(spark, monkeypatch, segment):
    monkeypatch.setattr(token_files, "SEGMENT", segment)
    monkeypatch.setattr(token_files, "BLOCK", segment // 4)
    rows = [(i * 3 % 28, t, "x") for i, t in enumerate(TEXTS * 2)]
    path = new_path(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string"), path, TOKENIZER, 2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(i for i, _, _ in rows)
    whole, texts, at = Tokenizer.from_file(TOKENIZER), {i: t for i, t, _ in rows}, 0
    for r in got:
        ids = [*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.ids, r.n_tokens, r.start) == (ids, len(ids), at)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    for rows, ids in ([(1, "a"), (1, "a"), (None, "b")], [None, 1, 1]), ([], []):
        path = new_path(spark, "tokens")
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, TOKENIZER, 2)
        got = sorted(token_files.read_token_files(spark, path, with_ids=False).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in got] == ids


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 300_000])
def test_blocks_round_trip_and_damage_is_found(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype(np.uint32)
    symbols, freqs = frequency_table(ids)
    block = encode(ids, symbols, freqs)
    assert (Decoder(symbols, freqs).decode(block) == ids).all()
    if n > 1000:
        damaged = bytearray(block["words"])
        damaged[100] ^= 1
        with pytest.raises(ValueError, match="checksum"):
            Decoder(symbols, freqs).decode(block | {"words": bytes(damaged)})
