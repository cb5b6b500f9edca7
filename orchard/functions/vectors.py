"""Vector arithmetic on array columns, inside generated code."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def norm(vector: Column, p: float = 2.0) -> Column:
    """The p-norm; the largest absolute entry for infinite p."""
    if math.isinf(p):
        return F.array_max(F.transform(vector, F.abs)).cast("double")
    return F.pow(_sum(F.transform(vector, lambda c: F.pow(F.abs(c), F.lit(p)))), F.lit(1 / p))


def normalised(vector: Column, p: float = 2.0) -> Column:
    """The vector scaled to a p-norm of 1; null if all entries are 0."""
    length = norm(vector, p)
    return F.element_at(F.transform(F.array(F.when(length > 0, length)), lambda n: F.when(
        n.isNotNull(), F.transform(vector, lambda c: c / n))), 1)


def dot(a: Column, b: Column) -> Column:
    """The sum of products of two vectors of one length."""
    return _sum(F.zip_with(a, b, lambda x, y: x * y))


def weighted(vector: Column, weights: Sequence[float]) -> Column:
    """Each entry times the weight of its place."""
    return F.zip_with(vector, F.array(*map(F.lit, map(float, weights))), lambda c, w: c * w)


def polynomial(vector: Column, width: int, degree: int = 2) -> Column:
    """All products of one to ``degree`` entries of a vector of ``width`` entries, by degree and then by place."""
    terms = itertools.chain.from_iterable(
        itertools.combinations_with_replacement(range(width), d) for d in range(1, degree + 1))
    return F.array(*(math.prod((F.get(vector, F.lit(i)) for i in term), start=F.lit(1.0)) for term in terms))
