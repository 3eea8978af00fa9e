"""SentencePiece ids of texts, found by backtracking instead of merging, and texts from ids.

A merge-type (BPE) model joins the pair of neighbours with the best score, again
and again. Its result is the only way to cut a text into pieces such that every two
neighbours, merged anew from their characters, come out as the same two pieces. So
the encoder takes the longest piece at each place, checks it against the one before,
and goes back to a shorter one where nothing fits. A place from which the rest can't
be cut is remembered and never tried again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ragspark.llm.words import small_batches
from ragspark.session import share_package

SPACE = "▁"  # stands for a space in pieces
MEMO = 500_000  # distinct runs, and checked pairs, kept by a Python worker

# Ways to cut a text before encoding, finest first. A way is exact if no piece reaches over a cut:
# between (Latin, Greek or Cyrillic) letters and other characters and before spaces; before spaces alone; nowhere.
_LETTER = "[A-Za-zÀ-ɏͰ-ӿ]"
RUNS = (f"{SPACE}*{_LETTER}+|{SPACE}*[^{_LETTER[1:-1]}{SPACE}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", r"[\s\S]+")


class Memo(dict):
    """Values of a function by its argument, forgotten when they become too many."""

    def __init__(self, function, most: int = MEMO):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PieceEncoder:
    """Encodes texts for a merge-type model with byte pieces, and keeps the ids of each distinct run of characters."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        single = [i for i in ids if model.is_byte(i)]
        if len(single) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        plain = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in plain.items()}
        # Ids as little-endian 32-bit integers, those of a character that the model lacks by its bytes.
        self.ids = Memo(lambda char: np.array([single[b] for b in char.encode()], "<i4").tobytes(), len(plain) + MEMO)
        self.ids.update((piece, np.int32(i).astype("<i4").tobytes()) for piece, i in plain.items())
        # The longest shorter piece that a piece begins with; a single character always counts as one.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in plain), piece[:1])
                        for piece in plain if len(piece) > 1}
        self.fits = Memo(self._fits)
        self.runs = next(run for run in map(re.compile, RUNS) if all(map(run.fullmatch, plain)))
        self.run_ids = Memo(lambda run: b"".join(map(self.ids.__getitem__, self.cut(run))))
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in plain:
            self.matcher.add_word(piece)
        self.matcher.make_automaton()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, merged pair by pair: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether the second piece may follow the first, or may come first itself if that is empty."""
        return self.merged("".join(pair)) == [piece for piece in pair if piece]

    def cut(self, run: str) -> list[str]:
        """The pieces of ``run``; characters that the model lacks stand alone."""
        longest = array("l", [1]) * len(run)
        for last, length in self.matcher.iter(run):  # in order of their ends, so the longest at a place comes last
            longest[last - length + 1] = length
        fits, shorter, size = self.fits, self.shorter, len(run)
        pieces, failed, at, before = [], bytearray(size + 1), 0, ""
        piece = run[:longest[0]]
        while at < size:
            end = at + len(piece)
            if not failed[end] and fits[before, piece]:
                pieces.append(piece)
                at, before = end, piece
                piece = run[at:at + longest[at]] if at < size else ""
            elif piece in shorter:
                piece = shorter[piece]
            else:  # nothing fits here: go back to the piece before, which then has to be shorter
                failed[at] = 1
                piece = pieces.pop()
                at, before = at - len(piece), pieces[-1] if pieces else ""
        return pieces

    def encode(self, text: str) -> np.ndarray:
        runs = self.runs.findall(self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.run_ids.__getitem__, runs)), "<i4")


class PieceDecoder:
    """Joins the texts of pieces for many rows at once; the library decodes what isn't plain."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        texts = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else None
                 if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        # A space that begins the first piece is the one that encoding puts before every text. So first pieces have texts of their own.
        prefixed = model.decode(model.encode("a")) == "a" and model.id_to_piece(model.encode("a"))[0][:1] == SPACE
        firsts = [t[1:] if t and prefixed and t[:1] == b" " and not model.is_byte(i) else t for i, t in zip(ids, texts)]
        self.texts = pa.array(texts + firsts, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """A text for each list; null and empty lists have an empty one."""
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        flat, size = ids.flatten().to_numpy().astype(np.int64), len(self.texts) // 2
        if len(flat) and not 0 <= flat.min() <= flat.max() < size:
            raise ValueError("the model lacks some of the ids")
        flat[ends[:-1][np.diff(ends) > 0]] += size
        joined = pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), self.texts.take(pa.array(flat))), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that make no character
            texts = pa.nulls(len(ids), pa.string())
        if texts.null_count:
            texts = pa.array([self.model.decode(i.as_py()) if t is None else t for i, t in zip(ids, texts.to_pylist())], pa.string())
        return texts


@lru_cache(maxsize=1)
def piece_decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process, so that later tasks find the runs of earlier ones."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """The piece ids of each text of ``docs`` (doc_id, text): doc_id, ids.

    ``model`` is the path, the same on every machine, of a merge-type SentencePiece
    model with byte pieces and without symbols of a user's own. The ids are those of
    the sentencepiece library, without begin or end ids. A null or empty text has
    none. Repeated and null doc_ids stay as they are; other columns are ignored.
    """
    share_package(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in small_batches(batches):
            parts = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts]))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids.cast(arrow.field("ids").type)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` (doc_id, ids) with the text that the ids stand for: doc_id, ids, text.

    Null ids give an empty text; an id that ``model`` lacks stops the job.
    """
    share_package(rows.sparkSession)
    schema = T.StructType([rows.schema["doc_id"], rows.schema["ids"], T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_decoder(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, decoder.decode(part.column(1))], schema=arrow)

    return rows.select("doc_id", "ids").mapInArrow(run, schema)
