"""Benchmark passages inside documents, found by common word pairs and scored by local alignment.

An alignment with few edits keeps many of a test item's two-word sequences, close
together. Wherever a document holds enough of them, Smith-Waterman alignment
compares the words around them with the item; no other place can reach the score
asked for, so edited copies are found however their edits lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.llm.words import small_batches, window_hashes, word_hashes
from ragspark.session import share_package

SEED = 2  # words in a seed
LEAST = 3  # words of an item that can match
ITEMS = 2000  # test items compared at a time; they travel with the tasks
CELLS = 1 << 21  # alignment cells computed at a time
PAIRS = 1 << 21  # seeds of items in documents examined at a time
PROBE = np.uint64((1 << 20) - 1)


def _caseless_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, alike in capitals and small letters of any script, and the offsets of each text's words."""
    return word_hashes(pa.array([t and t.casefold() for t in texts.to_pylist()], pa.large_string()))


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each pair: its score and the text word where it ends.

    A match counts 1, a mismatch or a gap -1.
    """
    rows, width = max(map(len, items)), max(map(len, texts))
    a, b = np.zeros((len(items), rows), np.uint64), np.ones((len(items), width), np.uint64)
    for i, (x, y) in enumerate(zip(items, texts)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    last, step = np.zeros((len(items), width + 1), np.int32), np.arange(width + 1, dtype=np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for i in range(rows):
        now = np.maximum(last - 1, 0)
        np.maximum(now[:, 1:], last[:, :-1] + np.where(b == a[:, i:i + 1], 1, -1), out=now[:, 1:])
        last = np.maximum.accumulate(now + step, axis=1) - step  # gaps in the item
        at = last.argmax(1)
        top = last[np.arange(len(items)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def _parts(at: np.ndarray, n: np.ndarray, reach: int) -> Iterator[slice]:
    """Slices of the seeds found at words ``at`` that stand for some PAIRS of ``n`` each and overlap by ``reach`` words."""
    total, first = np.cumsum(n), 0
    while first < len(at):
        last = max(int(np.searchsorted(total, total[first] + PAIRS)), int(np.searchsorted(at, at[first] + 2 * reach)))
        yield slice(first, last)
        first = int(np.searchsorted(at, at[last] - reach)) if last < len(at) else last


def _windows(at: np.ndarray, pair: np.ndarray, need: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where documents hold ``need`` seeds of an item within ``reach`` words: a seed's index, first and last word.

    ``pair`` numbers the document and item of each seed. All alignments with so many
    seeds, and no longer than ``reach``, lie within one of the windows.
    """
    order = np.argsort(pair, kind="stable")
    end = np.arange(len(order)) + need[order] - 1
    start = np.flatnonzero(end < len(order))
    a, b = order[start], order[end[start]]
    near = (pair[a] == pair[b]) & (at[b] - at[a] + SEED <= reach[a])
    a, b = a[near], b[near]
    first, last = at[b] + SEED - reach[a], at[a] + reach[a]
    # Windows that start close together become one of at most four times the reach.
    place = first // (2 * reach[a])
    new = np.flatnonzero(np.diff(pair[a], prepend=-1) | np.diff(place, prepend=0))
    return a[new], first[new], last[np.append(new[1:], len(a))[:len(new)] - 1]


def _seeds(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct seeds of each item, in order of their hashes, and their items."""
    grams = [np.unique(window_hashes(x, SEED)) for x in items]
    gram, item = np.concatenate(grams), np.repeat(np.arange(len(items)), [len(g) for g in grams])
    order = np.argsort(gram, kind="stable")
    return gram[order], item[order]


class _Lookup:
    """Positions of given hashes within long arrays; a small bitmap turns most others away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(int(PROBE) + 1, bool)
        self.maybe[self.hashes & PROBE] = True

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.maybe[windows & PROBE])
        rank = np.searchsorted(self.hashes, windows[at])
        hit = self.hashes[np.minimum(rank, len(self.hashes) - 1)] == windows[at] if len(self.hashes) else np.zeros(len(at), bool)
        return at[hit], rank[hit]


def _compare(docs: DataFrame, ids: list[int], items: list[np.ndarray], threshold: float) -> DataFrame:
    gram, item = _seeds(items)
    seeds, lengths = _Lookup(gram), np.array([len(x) for x in items])
    first, last = np.searchsorted(gram, seeds.hashes), np.searchsorted(gram, seeds.hashes, "right")
    # m matches and e edits score m - e and leave at most e + 1 runs of matches, so at least m - e - 1 seeds;
    # they take at most m + e words of the text.
    need = np.maximum(np.ceil(threshold * lengths).astype(np.int64) - 1, 1)
    reach = np.ceil((2 - threshold) * lengths).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, offsets = _caseless_words(batch.column(1))
            at, seed = seeds.find(window_hashes(words, SEED))
            n, spans = last[seed] - first[seed], []
            for part in _parts(at, n, int(reach.max())):
                many = n[part]
                mine = item[np.repeat(first[seed[part]] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
                place = np.repeat(at[part], many)
                doc = np.searchsorted(offsets, place, "right") - 1
                found_at, a, b = _windows(place, doc * len(items) + mine, need[mine], reach[mine])
                doc, mine = doc[found_at], mine[found_at]
                spans += zip(doc.tolist(), mine.tolist(), (np.maximum(a, offsets[doc]) - offsets[doc]).tolist(),
                             (np.minimum(b, offsets[doc + 1]) - offsets[doc]).tolist())
            spans.sort(key=lambda s: lengths[s[1]])
            found: dict[tuple, tuple] = {}
            while spans:
                size = int(lengths[spans[-1][1]])
                part = spans[-max(1, CELLS // (size * 6 + 16) // 8):]
                del spans[-len(part):]
                texts = [words[offsets[d] + a:offsets[d] + b] for d, _, a, b in part]
                best, end = align([items[i] for _, i, _, _ in part], texts)
                good = np.flatnonzero(best >= threshold * lengths[[i for _, i, _, _ in part]])
                if len(good):
                    back = align([items[part[g][1]][::-1] for g in good], [texts[g][:end[g]][::-1] for g in good])[1]
                    for g, n in zip(good.tolist(), back.tolist()):
                        d, i, a, _ = part[g]
                        row = (best[g] / lengths[i], a + int(end[g]) - n, a + int(end[g]))
                        found[d, i] = max(found.get((d, i), row), row)
            rows = sorted(found.items())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([d for (d, _), _ in rows], pa.int64())), pa.array([ids[i] for (_, i), _ in rows], pa.int64()),
                pa.array([r[0] for _, r in rows], pa.float64()), pa.array([r[1] for _, r in rows], pa.int64()),
                pa.array([r[2] for _, r in rows], pa.int64())], names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return docs.mapInArrow(score, "doc_id long, item_id long, score double, first_word long, end_word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Test items of ``benchmark`` (item_id, text) that ``docs`` (doc_id, text) hold, whole or edited.

    One row per document row and item: doc_id, item_id, score, first_word, end_word
    (exclusive). The score is the alignment's, 1 for each word that matches and -1
    for each that differs, is missing or is added, divided by the item's words; rows
    from ``threshold`` on are returned. Words are split at white space and compared
    without regard to case, in every script. Items of fewer than three words and null
    or empty texts never match, nor do places without two words in a row in common.
    Items are compared in blocks, however many there are. Repeated rows are compared
    one by one; other columns are ignored.
    """
    share_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks, out = benchmark.count() // ITEMS + 1, None
    for block in range(blocks):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        words, offsets = _caseless_words(pa.array([r.text for r in mine], pa.string()))
        items = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        used = [i for i, x in enumerate(items) if len(x) >= LEAST]
        found = _compare(docs, [mine[i].item_id for i in used], [items[i] for i in used], threshold) if used else docs.limit(0).selectExpr(
            "doc_id", "0L item_id", "0D score", "0L first_word", "0L end_word")
        out = found if out is None else out.unionAll(found)
    return out
