"""Whitening against NumPy and exact fractions, on made-up vectors."""

import random
from fractions import Fraction

import numpy as np
import pytest

from orchard.llm.whitening import LARGEST, fit_whitening, identity_error, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    vectors = [[rng.gauss(3, 1), rng.gauss(0, 2), 0.0, 0.25, 0.0] for _ in range(150)]
    for v in vectors:
        v[2] = v[0] - v[1] + rng.gauss(0, 0.3)
        v[4] = rng.choice([-1e5, 1e5])
    odd = [None, [], [None] * 5, [1.0, float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], [2.0 * LARGEST] * 5]
    return [(i, v, "clash") for i, v in enumerate([*vectors, *odd, *vectors[:9]])]


def test_whitening(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = fit_whitening(table, most=3)
    fit = [(i, np.float32(v)) for i, v, _ in rows if v and len(v) == 5 and None not in v
           and np.isfinite(v).all() and max(v) <= LARGEST]
    numbers = np.array([np.floor(64 * v.astype(float)).astype(int) + 1_000_000 for _, v in fit])
    n, sums = len(fit), numbers.sum(0)
    assert (model.count, list(model.sums)) == (159, sums.tolist())

    values, vectors = np.linalg.eigh(np.cov(numbers.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-9)
    assert np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    assert identity_error(table, model) < 1e-6
    expected = (numbers - numbers.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])

    got = {r.vec_id: r for r in whiten(table, model).collect()}
    assert sorted(got) == [i for i, _ in fit]
    white = np.array([got[i].whitened for i, _ in fit])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-5)
    assert [int(got[i].deviation) for i, _ in fit] == [
        sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in numbers]


def test_covariances_are_exact(spark):
    """Two nearly parallel dimensions, far from zero: floating-point sums of squares would lose their difference."""
    vectors = [[4e6 + i % 7, 4e6 + i % 7 + (i % 2) / 64] for i in range(50)]
    model = fit_whitening(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA.replace("float", "double")))
    x = [[Fraction(int(64 * c)) for c in v] for v in vectors]
    mean = [sum(c) / 50 for c in zip(*x)]
    trace = sum((v[i] - mean[i]) ** 2 for v in x for i in (0, 1)) / 50
    assert model.total_variance == pytest.approx(float(trace), rel=1e-14)


def test_tables_without_components(spark, tmp_path):
    for name, vectors in {"empty": [], "one": [[1.0, 2.0]], "same": [[1.0, 2.0]] * 4, "null": [None]}.items():
        table = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
        table.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitened_components(spark, f"{tmp_path}/{name}").collect() == []
