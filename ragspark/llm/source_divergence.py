"""How far the words of a language's sources lie apart, and which words set a source apart.

A group is one source in one language. For each language the counts of its terms by
group form a matrix with few entries. It is dealt into tiles of some terms; each tile
becomes a quadtree, whose nodes are the quadrants that hold an entry. Two groups are
compared by walking down the tree in both rows at once. A quadrant that is empty in
both rows isn't entered: each of its terms adds the same amount, known from the sizes of the
groups alone. All arithmetic is in whole numbers, so results don't depend on the tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragspark.llm.tables import written
from ragspark.llm.words import small_batches
from ragspark.session import share_package

NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # terms are runs of all other characters: ASCII letters and what isn't ASCII
UNIT = 1_000_000_000  # of shares
TERMS = 4096  # in a tile, on average
ROWS = 512  # groups in a tile; a power of two
PAIRS = 1 << 20  # pairs of nodes looked at together


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each lower-cased (A-Z) term occurs in each group, and in how many documents: lang, source, term, n, docs."""
    share_package(docs.sparkSession)
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 1 << 24):
            words = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), NO_TERM)
            found = pa.table({"row": pc.list_parent_indices(words), "term": pc.list_flatten(words)})
            found = found.filter(pc.not_equal(found["term"], "")).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
            groups = {name: batch.column(name).take(found["row"].combine_chunks()) for name in names[:2]}
            found = pa.table(groups | {"term": found["term"], "n": found["count_all"]}).group_by(names[:3], use_threads=False)
            yield from found.aggregate([("n", "sum"), ("n", "count")]).rename_columns(names).to_batches()

    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")]
    found = docs.select(*text).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy(*names[:3]).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, all_terms: str) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``all_terms``, in billionths and at least 1."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * ({n} + 2)) div cast({all_terms} + 2 * kept as decimal(20, 0))")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def quadtree(rows: np.ndarray, columns: np.ndarray, levels: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The tree over a square matrix of 2**levels rows with entries at ``rows``, ``columns``.

    Each level, from the root down, gives every non-empty quadrant's four parts (upper
    left, upper right, lower left, lower right) by their numbers in the next level, or -1
    where a part is empty. One more quadrant at the end, which -1 finds, is empty
    itself. Also returns the entries in the order in which the last level numbers them.
    """
    codes = np.zeros(len(rows), np.int64)
    for bit in range(levels):
        codes |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
    order = np.argsort(codes)
    nodes, tree = codes[order], []
    for _ in range(levels):
        above, inside = np.unique(nodes >> 2, return_inverse=True)
        parts = np.full((len(above) + 1, 4), -1, np.int64)
        parts[inside, nodes & 3] = np.arange(len(nodes))
        tree.append(parts)
        nodes = above
    return tree[::-1], order


def row_distances(tree: list[np.ndarray], shares: np.ndarray, empty: np.ndarray, across: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For rows i < j, the sum of distances over columns with an entry in either, and the number of those columns.

    ``shares`` are those of the tree's entries, ``empty`` has each row's share of a term
    that it lacks. With ``across``, only rows i below and j from that number on are compared.
    """
    size, levels = len(empty), len(tree)
    sums, terms = np.zeros(size * size, np.int64), np.zeros(size * size, np.int64)
    root = np.zeros(1, np.int64) - (len(shares) == 0)
    waiting = [(0, root, root, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b, i, j = waiting.pop()
        if len(a) > PAIRS:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half], i[:half], j[:half]), (level, a[half:], b[half:], i[half:], j[half:])]
        elif level == levels:
            p, q = (np.where(node < 0, empty[row], shares[node]) for node, row in ((a, i), (b, j)))
            at = i * size + j
            # Whole numbers below 2**53 are exact as floats.
            sums += np.bincount(at, (p - q) ** 2 // (p + q), size * size).astype(np.int64)
            terms += np.bincount(at, minlength=size * size)
        else:
            rows, parts = 1 << levels - level - 1, tree[level]  # rows in a part
            found = []
            for lower_a, lower_b, right in np.ndindex(2, 2, 2):
                x, y, k, m = parts[a, 2 * lower_a + right], parts[b, 2 * lower_b + right], 2 * i + lower_a, 2 * j + lower_b
                keep = ((x >= 0) | (y >= 0)) & ((k < m) | (k == m) & (rows > 1)) & (m * rows < size)
                if across:
                    keep &= (k * rows < across) & ((m + 1) * rows > across)
                found.append([v[keep] for v in (x, y, k, m)])
            joined = [np.concatenate(v) for v in zip(*found)]
            if len(joined[0]):
                waiting.append((level + 1, *joined))
    return sums.reshape(size, size), terms.reshape(size, size)


def _compare(table: pa.Table) -> pa.Table:
    """Distances between the groups of one tile; rows without a term introduce the groups."""
    is_group = pc.is_null(table["term"])
    groups, cells = table.filter(is_group).sort_by("number"), table.filter(pc.invert(is_group))
    numbers = groups["number"].to_numpy()
    across = int(np.searchsorted(groups["block"].to_numpy(), table["high"][0].as_py())) if table["low"][0] != table["high"][0] else 0
    codes = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy() if len(cells) else np.zeros(0, np.int64)
    # Terms of many groups come first, so that rare ones leave large empty quadrants.
    place = np.empty(codes.max(initial=-1) + 1, np.int64)
    place[np.argsort(-np.bincount(codes, minlength=len(place)), kind="stable")] = np.arange(len(place))
    levels = max(len(place), len(numbers), 2).bit_length()
    tree, order = quadtree(np.searchsorted(numbers, cells["number"].to_numpy()), place[codes], levels)
    empty = groups["share"].to_numpy()
    sums, terms = row_distances(tree, cells["share"].to_numpy()[order], empty, across)
    a, b = np.triu_indices(len(numbers), 1)
    if across:
        a, b = (x[(a < across) & (b >= across)] for x in (a, b))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(a)), "source": groups["source"].take(a), "item": groups["source"].take(b),
                     "value": sums[a, b], "terms": terms[a, b], "kept": groups["kept"].take(a),
                     "rest": (empty[a] - empty[b]) ** 2 // (empty[a] + empty[b])})


def divergences(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and each source's ``top`` telling terms.

    Terms in at least ``least_docs`` documents of a language count. ``docs`` has lang,
    source and text, null as ''; other columns are ignored. Columns: lang, source, part,
    item, value, rank. In part 'pair' the item is another source of the language, in
    part 'term' a term that the source uses more than the language as a whole. Rank 1
    has the greatest value; ties go to the item that sorts first.
    """
    counts = written(count_terms(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    cells = written(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("n").alias("lang_terms"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("terms"))
    groups = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    groups = groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = written(groups.withColumn("number", number), "term-groups")

    cells = cells.join(groups, ["lang", "source"])
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                         _share("n", "terms").alias("p"), _share("in_lang", "lang_terms").alias("q")).where("p > q")
    terms = terms.withColumn("value", _distance("p", "q")).withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)

    tiles = (F.col("kept") / TERMS).cast("int") + 1
    tile = F.pmod(F.xxhash64("term"), tiles).cast("int")
    share = F.when(F.col("kept") > 0, _share("n", "terms")).otherwise(1)  # without kept terms nothing is compared
    columns = ["lang", "source", "number", "kept", "tile", "term", share.alias("share")]
    every = groups.withColumn("term", F.lit(None).cast("string")).withColumn("n", F.lit(0)).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), tiles - 1)))
    dealt = cells.withColumn("tile", tile).select(*columns).unionAll(every.select(*columns))
    # A tile holds two blocks of groups at most; with more blocks, each meets every other in a tile of its own.
    blocks = groups.groupBy("lang").agg(F.floor(F.max("number") / ROWS).alias("blocks"))
    block = F.floor(F.col("number") / ROWS)
    dealt = dealt.join(blocks, "lang").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "blocks"))).select(
        *columns[:-1], "share", block.alias("block"), F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"))
    pairs = dealt.groupBy("lang", "tile", "low", "high").applyInArrow(
        _compare, "lang string, source string, item string, value long, terms long, kept long, rest long")
    pairs = pairs.groupBy("lang", "source", "item").agg(
        (F.sum("value") + (F.max("kept") - F.sum("terms")) * F.max("rest")).alias("value"))
    pairs = pairs.unionAll(pairs.select("lang", F.col("item"), F.col("source"), "value"))
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(by_value))
    out = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(*out).unionAll(terms.select(*out))
