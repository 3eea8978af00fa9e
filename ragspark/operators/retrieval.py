"""Exact similarity search: score question vectors against stored entries.

Questions and entries of a group are dealt into blocks of bounded size, and a
task gets one block of each, so neither side passes through one place and no
task grows with the tables. There, single-precision matrix products rule out
all entries that can't be among a question's ``k`` nearest, however their
rounding falls; the few others are scored exactly, in double precision. Spark
then ranks each question's candidates, ``k`` per block of entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ragspark.functions.vectors import is_scorable_query, norm
from ragspark.operators.storage import materialize
from ragspark.session import run_dir, share_package

LARGER_IS_NEARER = {"cosine": True, "ip": True, "l2": False}
QUESTIONS_AT_ONCE, ENTRIES_AT_ONCE = 256, 2048  # scored by one matrix product
RUN = 64                       # entries of which only the highest product is looked at first
CANDIDATES = 1 << 21           # kept by a task before they are scored exactly
PAIRS = 1 << 22                # worth a task of its own
ALL_PAIRS = 1 << 19            # returned by a task at once
ROWS_AT_ONCE = 1 << 14         # vectors held in double precision
MAX_TASKS = 1000
MAX_BROADCAST_BYTES = 32 << 20  # vectors in a block of questions, and in one of entries
SCORE_DECIMALS = 12            # scores equal to 12 places count as ties


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of ``column``, all of one length, in the precision that they are stored in."""
    parts = [part.flatten().to_numpy(zero_copy_only=False) for part in column.chunks]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).reshape(len(column), -1)


def _doubles(rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """``rows`` in double precision, a part at a time, so that a block never takes that room as a whole."""
    for at in range(0, len(rows), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        yield part, rows[part].astype(np.float64)


def _pair_scores(Q: np.ndarray, E: np.ndarray, qi: np.ndarray, ei: np.ndarray, metric: str) -> np.ndarray:
    """Scores of the pairs of rows ``qi`` and ``ei``."""
    out = np.empty(len(qi))
    for at in range(0, len(qi), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        q, e = Q[qi[part]].astype(np.float64), E[ei[part]].astype(np.float64)
        if metric == "cosine":
            lengths = np.sqrt(np.einsum("ij,ij->i", q, q)) * np.sqrt(np.einsum("ij,ij->i", e, e))
        elif metric == "l2":
            q = e = e - q
        out[part] = np.einsum("ij,ij->i", q, e)
        if metric == "cosine":
            out[part] /= lengths
    return out


def _bounds(Q: np.ndarray, E: np.ndarray, metric: str, decimals: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single-precision matrices whose products order each question's entries, nearest highest, and by how much that order may be wrong."""
    centre = sum((x.sum(axis=0) for _, x in _doubles(E)), np.zeros(E.shape[1])) / len(E) if metric == "l2" else None

    def placed(rows: np.ndarray, asked: bool) -> tuple[np.ndarray, np.ndarray, float]:
        """``rows`` as factors of the products, scaled to lengths of at most 1, with these lengths and the scale."""
        def factors(x: np.ndarray) -> np.ndarray:
            if metric == "cosine":
                return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
            if metric == "l2":  # |q - e|^2 = |q|^2 - (2 q e - |e|^2), from a centre that keeps the numbers small
                x = x - centre
                return np.c_[2 * x, np.ones(len(x))] if asked else np.c_[x, -np.einsum("ij,ij->i", x, x)]
            return x

        lengths = np.concatenate([np.sqrt(np.einsum("ij,ij->i", f, f)) for f in (factors(x) for _, x in _doubles(rows))])
        scale = max(lengths.max(), 1e-150)
        out = np.empty((len(rows), rows.shape[1] + (metric == "l2")), dtype=np.float32)
        for part, x in _doubles(rows):
            out[part] = factors(x) / scale
        return out, lengths / scale, scale

    (Qs, lengths, q_scale), (Es, _, e_scale) = placed(Q, True), placed(E, False)
    wrong = 2 * (Qs.shape[1] + 8) * 2.0 ** -24 * lengths + 10.0 ** -decimals / q_scale / e_scale
    return Qs, Es, wrong.astype(np.float32)


def _first_copies(E: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` rows of every distinct vector: later copies lose each tie against them."""
    same = np.unique(np.ascontiguousarray(E).view(np.dtype((np.void, E.shape[1] * E.itemsize))).ravel(), return_inverse=True)[1].ravel()
    order = np.argsort(same, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(same[order]) > 0])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return np.sort(order[place < k])


def _best(Q, E, qi, ei, metric: str, k: int, decimals: int):
    """Of the pairs ``qi`` and ``ei``, each question's ``k`` nearest with their scores; ties go to earlier entries."""
    score = np.round(_pair_scores(Q, E, qi, ei, metric), decimals)
    ok = np.isfinite(score)
    qi, ei, score = qi[ok], ei[ok], score[ok]
    order = np.lexsort((ei, -score if LARGER_IS_NEARER[metric] else score, qi))
    qi, ei, score = qi[order], ei[order], score[order]
    starts = np.flatnonzero(np.r_[True, np.diff(qi) > 0]) if len(qi) else np.zeros(0, int)
    keep = np.arange(len(qi)) - np.repeat(starts, np.diff(np.r_[starts, len(qi)])) < k
    return qi[keep], ei[keep], score[keep]


def _nearest_pairs(Q, E, metric: str, k: int, decimals: int, cells: np.ndarray | None, probes: np.ndarray | None):
    """Each question's ``k`` nearest entries, of its probed cells if there are cells."""
    Qs, Es, wrong = _bounds(Q, E, metric, decimals)
    if cells is None:
        parts = [(None, slice(at, at + ENTRIES_AT_ONCE)) for at in range(0, len(E), ENTRIES_AT_ONCE)]
    else:
        by_cell = np.argsort(cells, kind="stable")
        parts = [(cells[rows[0]], rows[at:at + ENTRIES_AT_ONCE])
                 for rows in np.split(by_cell, np.flatnonzero(np.diff(cells[by_cell])) + 1) for at in range(0, len(rows), ENTRIES_AT_ONCE)]
    parts = [(cell, np.arange(len(E))[rows], Es[rows]) for cell, rows in parts]
    out, room = [], np.empty(QUESTIONS_AT_ONCE * ENTRIES_AT_ONCE, dtype=np.float32)
    for at in range(0, len(Q), QUESTIONS_AT_ONCE):
        asked, slack = Qs[at:at + QUESTIONS_AT_ONCE], wrong[at:at + QUESTIONS_AT_ONCE]
        top = np.full((len(asked), k), -np.inf, dtype=np.float32)  # the k highest products so far, the least first
        found, size = [], 0
        for cell, rows, entries in parts:
            who = None if cell is None else np.flatnonzero(probes[at:at + QUESTIONS_AT_ONCE, cell >> 3] >> (7 - (cell & 7)) & 1)
            who = np.arange(len(asked)) if who is None else who
            if not len(who):
                continue
            near = np.matmul(asked if len(who) == len(asked) else asked[who], entries.T, out=room[:len(who) * len(rows)].reshape(len(who), -1))
            # The highest products of a few runs of entries are those of different entries, so the k-th highest so far bounds a
            # question's k nearest, and only runs that reach it are looked at more closely.
            run = max(1, min(RUN, near.shape[1] // (4 * k)))
            highest = np.maximum.reduceat(near, np.arange(0, near.shape[1], run), axis=1)
            top[who] = np.partition(np.concatenate([top[who], highest], axis=1), -k, axis=1)[:, -k:]
            least = top[who, 0] - slack[who]
            q, first = np.divmod(np.flatnonzero(highest >= least[:, None]), highest.shape[1])
            if not len(q):
                continue
            e = first[:, None] * run + np.arange(run)
            product = near[q[:, None], np.minimum(e, near.shape[1] - 1)]
            chosen = np.flatnonzero((product >= least[q][:, None]) & (e < near.shape[1]))
            q, e = q[chosen // run], e.ravel()[chosen]
            found.append((who[q], rows[e], product.ravel()[chosen]))
            size += len(q)
            if size > CANDIDATES:
                q, e, product = (np.concatenate(x) for x in zip(*found))
                q, e, _ = _best(Q[at:at + QUESTIONS_AT_ONCE], E, q, e, metric, k, decimals)
                found, size = [(q, e, np.full(len(q), np.inf, dtype=np.float32))], len(q)
        if found:
            q, e, product = (np.concatenate(x) for x in zip(*found))
            left = product >= top[q, 0] - slack[q]
            q, e, score = _best(Q[at:at + QUESTIONS_AT_ONCE], E, q[left], e[left], metric, k, decimals)
            out.append((q + at, e, score))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _block_scorer(entry_cols: list[str], order_cols: list[str], k: int | None, decimals: int, schema: pa.Schema):
    """Scores a block of questions against one of entries: every pair, or the ``k`` nearest of each question."""
    def score(questions: pa.Table, entries: pa.Table) -> pa.Table:
        if not questions.num_rows or not entries.num_rows:
            return schema.empty_table()
        metric = questions["metric"][0].as_py()
        if metric not in LARGER_IS_NEARER:
            raise ValueError(f"unknown metric {metric!r}")
        Q = _matrix(questions["embedding"])
        entries = entries.filter(pc.equal(pc.list_value_length(entries["embedding"]), Q.shape[1]))
        if order_cols and entries.num_rows:
            entries = entries.take(pc.sort_indices(entries, [(c, "ascending") for c in order_cols], null_placement="at_start"))
        E = _matrix(entries["embedding"]) if entries.num_rows else np.zeros((0, Q.shape[1]))
        entries = entries.drop_columns(["embedding"])
        usable = np.flatnonzero(np.isfinite(E).all(axis=1) & ((metric != "cosine") | (E != 0).any(axis=1)))
        if k:
            usable = usable[_first_copies(E[usable], k)] if len(usable) else usable
        if not len(usable):
            return schema.empty_table()
        E = E if len(usable) == len(E) else E[usable]
        if k:
            cells = entries["_cell"].to_numpy()[usable] if "_cell" in entries.column_names else None
            probes = None if cells is None else np.stack([np.frombuffer(p, np.uint8) for p in questions["_probes"].to_pylist()])
            qi, ei, scores = _nearest_pairs(Q, E, metric, k, decimals, cells, probes)
        else:
            qi, ei = (x.ravel() for x in np.indices((len(Q), len(E))))
            scores = np.round(_pair_scores(Q, E, qi, ei, metric), decimals)
            ok = np.isfinite(scores)
            qi, ei, scores = qi[ok], ei[ok], scores[ok]
        kept = entries.select(entry_cols).take(pa.array(usable[ei]))
        return pa.table([questions["_qid"].take(pa.array(qi)), *kept.columns, pa.array(scores),
                         pa.array(-scores if LARGER_IS_NEARER[metric] else scores)], schema.names).cast(schema)

    return score


def _prepare_queries(queries: DataFrame, query_key: str, group_col: str | None) -> DataFrame:
    ok = is_scorable_query(F.col("embedding"), F.col("dimension"))
    ok = ok & F.when(F.col("metric") == "cosine", norm(F.col("embedding")) > 0).otherwise(F.lit(True))
    more = ["_probes"] if "_probes" in queries.columns else []
    return queries.filter(ok).select(F.col(query_key).alias("_qid"), (F.col(group_col) if group_col else F.lit(0)).alias("_group"),
                                     "metric", "embedding", *more)


def _search(queries: DataFrame, entries: DataFrame, k: int | None, query_key: str, group_col: str | None,
            entry_cols: list[str], order_cols: list[str], decimals: int, block_bytes: int) -> DataFrame:
    spark = entries.sparkSession
    share_package(spark)
    work = run_dir(spark, "search")
    asked = materialize(_prepare_queries(queries, query_key, group_col), f"{work}/questions")
    more = [c for c in ("_cell", "_together") if c in entries.columns]
    stored = materialize(entries.select((F.col(group_col) if group_col else F.lit(0)).alias("_group"), *entry_cols, "embedding", *more),
                         f"{work}/entries")
    out_schema = T.StructType([T.StructField("_qid", asked.schema["_qid"].dataType)] + [stored.schema[c] for c in entry_cols] + [
        T.StructField("score", T.DoubleType()), T.StructField("_primary", T.DoubleType())])

    # How many blocks of questions and of entries each group has.
    groups = asked.groupBy("_group").agg(F.count("*").alias("q"), F.max(F.size("embedding")).alias("d")).join(
        stored.groupBy("_group").agg(F.count("*").alias("e")), "_group")
    room = F.greatest(F.lit(1), F.floor(F.lit(block_bytes) / (4 * F.greatest(F.col("d"), F.lit(1)))))
    if k is None:
        room = F.least(room, F.lit(int(ALL_PAIRS ** 0.5)))
    pairs = groups.agg(F.sum(F.col("q").cast("double") * F.col("e"))).first()[0] or 0.0
    share = max(PAIRS, pairs / (4 * spark.sparkContext.defaultParallelism))
    # Blocks with about as many questions as entries need the fewest copies of either, and give the fewest candidates.
    groups = groups.withColumn("_qs", F.greatest(F.ceil(F.col("q") / room), F.round(F.col("q") / share ** 0.5).cast("long"))).withColumn("_es", F.greatest(
        F.ceil(F.col("e") / room), F.ceil(F.col("q").cast("double") * F.col("e") / F.col("_qs") / share))).select("_group", "_qs", "_es")
    groups = materialize(groups, f"{work}/groups")
    tasks = min(MAX_TASKS, groups.agg(F.sum(F.col("_qs") * F.col("_es"))).first()[0] or 1)

    def dealt(rows: DataFrame, own: str, other: str, keys: list[str]) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        placed = rows.join(groups, "_group").withColumn(own, F.pmod(F.xxhash64(*keys), F.col(own)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).repartition(tasks, "_group", "_qs", "_es")

    blocks = ["_group", "_qs", "_es"]
    place = ["_together"] if "_together" in more else order_cols or entry_cols
    found = dealt(asked, "_qs", "_es", ["_qid"]).groupBy(*blocks).cogroup(dealt(stored, "_es", "_qs", place).groupBy(*blocks))
    scorer = _block_scorer(entry_cols, order_cols, k, decimals, to_arrow_schema(out_schema))
    return found.applyInArrow(scorer, out_schema).withColumnRenamed("_qid", query_key)


def nearest(queries: DataFrame, entries: DataFrame, k: int = 3, query_key: str = "query_id",
            group_col: str | None = "collection", entry_cols: list[str] | None = None,
            order_cols: list[str] | None = None, decimals: int = SCORE_DECIMALS,
            max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """The ``k`` nearest entries per question, ranked from 1.

    ``queries`` needs ``query_key``, ``group_col`` (when given), ``metric``,
    ``dimension`` and ``embedding``; a question only meets entries of its own
    group. ``entries`` needs ``group_col``, ``entry_cols`` and ``embedding``.
    Nearest means highest score for cosine and ip, lowest for l2; scores
    rounded to ``decimals`` places, ties broken by ``order_cols`` ascending.
    Questions that cannot be scored, and groups without entries, give no rows.
    A task gets up to ``max_broadcast_bytes`` of question vectors, and as much of entries.

    Where entries have a cell number ``_cell``, questions only meet those of the cells whose
    bits are set in their ``_probes``; entries alike in ``_together`` then share a block.
    """
    order_cols = order_cols or ["chunk_id"]
    entry_cols = list(dict.fromkeys((entry_cols or []) + order_cols))
    cands = _search(queries, entries, k, query_key, group_col, entry_cols, order_cols, decimals, max_broadcast_bytes)
    w = Window.partitionBy(query_key).orderBy(F.col("_primary"), *[F.col(c) for c in order_cols])
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.drop("_primary").withColumn("rank", F.col("rank").cast("int"))


def score_all(queries: DataFrame, entries: DataFrame, query_key: str = "query_id",
              group_col: str | None = "collection", entry_cols: list[str] | None = None,
              decimals: int = SCORE_DECIMALS, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Every (question, entry) score within a group; the same arithmetic as ``nearest``."""
    pairs = _search(queries, entries, None, query_key, group_col, entry_cols or ["chunk_id"], [], decimals, max_broadcast_bytes)
    return pairs.drop("_primary")
