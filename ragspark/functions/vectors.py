"""Column expressions that check and describe embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("cosine", "l2", "ip")


def all_finite(vec: Column) -> Column:
    """Every element is non-null and neither NaN nor infinite."""
    return F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def any_nonzero(vec: Column) -> Column:
    return F.exists(vec, lambda x: x != F.lit(0.0))


def vector_problem(vec: Column, dim: Column | int) -> Column:
    """First problem of a stored vector against its collection's dimension, or null."""
    dim = F.lit(dim) if isinstance(dim, int) else dim
    return (
        F.when(vec.isNull() | (F.size(vec) == 0), F.lit("empty vector"))
        .when(F.size(vec) != dim, F.lit("wrong dimension"))
        .when(~all_finite(vec), F.lit("non-finite"))
        .when(~any_nonzero(vec), F.lit("zero vector"))
    )


def embedding_failure(vec: Column, dim: int) -> Column:
    """Why an embedder's answer can't be stored, or null. Texts without tokens rightly have zero vectors."""
    problem = vector_problem(vec, dim)
    return F.when(problem != "zero vector", problem)


def is_valid_vector(vec: Column, dim: Column | int) -> Column:
    """A vector a collection accepts: the right length, all finite, not all zero."""
    return F.coalesce(vector_problem(vec, dim).isNull(), F.lit(False))


def is_scorable_query(vec: Column, dim: Column | int) -> Column:
    """A query vector that can be scored: present, of the dimension, all finite."""
    dim = F.lit(dim) if isinstance(dim, int) else dim
    return F.coalesce(vec.isNotNull() & (F.size(vec) == dim) & all_finite(vec), F.lit(False))


def norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
