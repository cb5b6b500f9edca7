"""Whitening of embeddings from exact covariances.

Entries are rounded to whole numbers, so their statistics are exact, whatever the number of tasks and the order of their
sums. The squares of every dimension and of every sum of two dimensions are added up, after centring; since
(a + b)² - a² - b² = 2ab, these variances give all covariances. Their eigenvectors turn the embeddings into uncorrelated
components of variance one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.tables import read_table

#: Vectors with an entry beyond this are left out like those with one that isn't finite; squares must fit 64 bits.
LARGEST = 1 << 22

#: An entry c becomes the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000


@dataclass(frozen=True)
class Whitening:
    """Fitted statistics: the vectors' number and sums, and the components with their variances, largest first."""
    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        """The whole number next to each dimension's mean."""
        return np.array([(2 * s + self.count) // (2 * self.count) for s in self.sums], np.int64)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite and none beyond ``LARGEST``."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= LARGEST), F.lit(False))), F.lit(False))


def added_up(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``terms``, which adds up a matrix of them. A task sends one row for each entry."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(whole_numbers(batch.column(0))) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            values = [Decimal(v) for v in total.tolist()] if kind == "decimal(38,0)" else total
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()),
                 pa.array(values, pa.float64() if kind == "double" else pa.decimal128(38, 0))], ["at", "value"])

    rows = vectors.mapInArrow(work, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] if kind == "double" else int(r["value"]) for r in sorted(rows)],
                    float if kind == "double" else object)


def squares(centred: np.ndarray) -> np.ndarray:
    """Exact sums of squares of each dimension, then of each sum of two, in the order of ``numpy.triu_indices``."""
    width = centred.shape[1]
    rows = max(1, min(4096, (1 << 62) // (4 * int(np.abs(centred).max()) ** 2 + 1)))  # so that no sum leaves 64 bits
    total = np.zeros(width * (width + 1) // 2, object)
    for start in range(0, len(centred), rows):
        block = np.ascontiguousarray(centred[start:start + rows].T)
        total += np.concatenate([(block ** 2).sum(1)] + [((block[i] + block[i + 1:]) ** 2).sum(1) for i in range(width - 1)])
    return total


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = 32) -> Whitening | None:
    """Statistics of the usable vectors of ``column`` and at most ``most`` components; None if there are no vectors.

    Vectors of another length than most are left out. Components without variance are, too: a constant table has none.
    Only as many numbers as there are pairs of dimensions reach the driver.
    """
    lengths = vectors.where(usable(F.col(column))).groupBy(F.size(column).alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if commonest is None:
        return None
    width, count = commonest["length"], commonest["count"]
    vectors = vectors.where(usable(F.col(column)) & (F.size(column) == width)).select(column)
    sums = added_up(vectors, lambda x: x.sum(0).astype(object), "decimal(38,0)")
    centre = Whitening(count, tuple(sums), np.empty(0), np.empty(0), 0.0).centre
    found = added_up(vectors, lambda x: squares(x - centre), "decimal(38,0)")
    single, pairs = found[:width], iter(found[width:])
    rest = sums - count * centre.astype(object)  # what centring on whole numbers left over, times the count
    covariance = np.empty((width, width))
    for i in range(width):
        covariance[i, i] = (count * single[i] - rest[i] ** 2) / count ** 2
        for j in range(i + 1, width):
            product = (next(pairs) - single[i] - single[j]) // 2
            covariance[i, j] = covariance[j, i] = (count * product - rest[i] * rest[j]) / count ** 2
    variances, components = np.linalg.eigh(covariance)
    chosen = [i for i in range(width)[::-1] if variances[i] > 1e-12 * variances[-1]][:most]
    return Whitening(count, tuple(sums), components[:, chosen], variances[chosen], float(np.trace(covariance)))


def projected(numbers: np.ndarray, model: Whitening) -> np.ndarray:
    """The whitened vectors."""
    rest = np.array([(s - model.count * int(c)) / model.count for s, c in zip(model.sums, model.centre)])
    return (numbers - model.centre - rest) @ (model.components / np.sqrt(model.variances))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest deviation of the whitened vectors' measured covariances from the identity."""
    size = len(model.variances)
    vectors = vectors.where(usable(F.col(column)) & (F.size(column) == len(model.sums))).select(column)

    def moments(numbers: np.ndarray) -> np.ndarray:
        white = projected(numbers, model)
        return np.r_[white.sum(0), (white.T @ white).ravel()]

    found = added_up(vectors, moments, "double") / model.count
    return float(np.abs(found[size:].reshape(size, size) - np.outer(found[:size], found[:size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with their ``whitened`` vector and their ``deviation``.

    The deviation is the squared distance from the mean in whole numbers, times the squared number of fitted vectors.
    Columns of the two names are replaced. Other columns stay, repeated rows too.
    """
    count, centre = model.count, model.centre
    rest = np.array([s - count * int(c) for s, c in zip(model.sums, centre)], np.int64)
    constant = sum(int(r) ** 2 for r in rest)

    @F.arrow_udf("array<double>")
    def white(values: pa.Array) -> pa.Array:
        found = projected(whole_numbers(values), model)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))

    @F.arrow_udf("decimal(38,0)")
    def deviation(values: pa.Array) -> pa.Array:
        centred = whole_numbers(values) - centre
        pairs = zip((centred ** 2).sum(1).tolist(), (centred @ rest).tolist())
        return pa.array([Decimal(count * count * a - 2 * count * b + constant) for a, b in pairs], pa.decimal128(38, 0))

    right = vectors.where(usable(F.col(column)) & (F.size(column) == len(model.sums)))
    return right.withColumns({"whitened": white(column), "deviation": deviation(column)})


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each vector of the embeddings table and each of its 32 largest components."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    error = identity_error(vectors, model)
    return (whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened",
                    F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))
