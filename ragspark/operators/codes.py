"""Vectors as short codes: product quantisation (Jégou et al., 2011) with one byte for every two dimensions.

A vector is cut into parts of two dimensions (the last may have three). Each part of each
collection has a codebook of up to 256 centres, fitted on a sample; a code names the
nearest centre of each part. Codebooks have a fixed size, so they can go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.session import share_package

SAMPLE = 20_000  # vectors of a collection that its codebooks are fitted on, about
CENTRES = 256
ROUNDS = 12


def fit_centres(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Up to 256 centres of distinct ``points``: all of them if they are few, else by weighted k-means."""
    if len(points) <= CENTRES:
        return points
    # The most frequent points and an even choice of the others are the first centres.
    order = np.argsort(-weights, kind="stable")
    often, rest = order[:CENTRES // 4], np.sort(order[CENTRES // 4:])
    centres = points[np.concatenate([often, rest[np.linspace(0, len(rest) - 1, CENTRES - len(often)).astype(int)]])]
    for _ in range(ROUNDS):
        nearest = _nearest(points, centres)
        total = np.bincount(nearest, weights, CENTRES)
        for d in range(points.shape[1]):
            means = np.bincount(nearest, weights * points[:, d], CENTRES) / np.maximum(total, 1e-300)
            centres[:, d] = np.where(total > 0, means, centres[:, d])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def fit_codebooks(vectors: DataFrame) -> DataFrame:
    """Codebooks of ``vectors`` (collection, chunk_id, embedding): collection, part, centres.

    All vectors of a collection have the same length and are finite.
    """
    share_package(vectors.sparkSession)
    sizes = vectors.groupBy("collection").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("chunk_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = vectors.join(sizes, "collection").filter(chance * F.col("n") < SAMPLE)
    parts = F.greatest(F.floor(F.size("embedding") / 2), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.slice("embedding", 2 * i + 1, F.when(i == parts - 1, 3).otherwise(2)))
    points = sample.select("collection", F.posexplode(cut).alias("part", "point")).groupBy("collection", "part", "point").agg(F.count("*").alias("n"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("point", key=lambda column: column.map(tuple))
        centres = fit_centres(np.array(pdf["point"].tolist(), np.float64), pdf["n"].to_numpy(float))
        return pd.DataFrame({"collection": pdf["collection"].iloc[:1].tolist(), "part": pdf["part"].iloc[:1].tolist(),
                             "centres": [centres.astype(np.float32).tolist()]})

    return points.groupBy("collection", "part").applyInPandas(fit, "collection string, part int, centres array<array<float>>")


def _books(codebooks: DataFrame) -> dict[str, list[np.ndarray]]:
    """Centres by collection and part; 256 for each part at most, however large the collections."""
    books: dict[str, list[np.ndarray]] = {}
    for row in codebooks.orderBy("collection", "part").collect():
        books.setdefault(row.collection, []).append(np.array(row.centres, np.float32))
    return books


def encode_vectors(vectors: DataFrame, codebooks: DataFrame) -> DataFrame:
    """collection, chunk_id, code of each of ``vectors`` (collection, chunk_id, embedding)."""
    books = vectors.sparkSession.sparkContext.broadcast(_books(codebooks))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            codes = np.empty(len(pdf), object)
            for name, rows in pdf.groupby("collection").indices.items():
                data, at, columns = np.stack(pdf["embedding"].iloc[rows].to_numpy()), 0, []
                for centres in books.value[name]:
                    columns.append(_nearest(data[:, at:at + centres.shape[1]], centres))
                    at += centres.shape[1]
                codes[rows] = [row.tobytes() for row in np.stack(columns, 1).astype(np.uint8)]
            yield pd.DataFrame({"collection": pdf["collection"], "chunk_id": pdf["chunk_id"], "code": codes})

    return vectors.select("collection", "chunk_id", "embedding").mapInPandas(run, "collection string, chunk_id string, code binary")


def decode_vectors(codes: DataFrame, codebooks: DataFrame) -> DataFrame:
    """``codes`` (collection, chunk_id, code) with the vectors that they stand for: and decoded."""
    books = codes.sparkSession.sparkContext.broadcast(_books(codebooks))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            decoded = np.empty(len(pdf), object)
            for name, rows in pdf.groupby("collection").indices.items():
                data = np.frombuffer(b"".join(pdf["code"].iloc[rows]), np.uint8).reshape(len(rows), -1)
                decoded[rows] = list(np.concatenate([centres[column] for centres, column in zip(books.value[name], data.T)], axis=1))
            yield pdf.assign(decoded=decoded)

    return codes.select("collection", "chunk_id", "code").mapInPandas(run, "collection string, chunk_id string, code binary, decoded array<float>")
