"""Pairwise Pearson and Spearman correlation between items measured on shared subjects.

Input is one value per (item, subject). Each subject's values are gathered
(a subject holds at most one value per item, so at most ``items`` values), and
the item pairs it has in common are formed with higher-order functions inside
that one row; every pair is then reduced with mergeable aggregates. The item
set must be small enough for its pairs to be an output, which an all-versus-all
correlation is by definition.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from orchard.operators.positions import positions_within_groups
from orchard.session import checkpoint_root


def shared_pairs(values: DataFrame, item: str, subject: str, value: str) -> DataFrame:
    """(item_a, item_b, subject, va, vb) for every subject holding both items, item_a < item_b."""
    per_subject = values.groupBy(subject).agg(
        F.array_sort(F.collect_list(F.struct(F.col(item).alias("i"), F.col(value).alias("v")))).alias("xs"))
    pairs = F.flatten(F.transform("xs", lambda x: F.transform(
        F.filter("xs", lambda y: y["i"] > x["i"]),
        lambda y: F.struct(x["i"].alias("a"), y["i"].alias("b"), x["v"].alias("va"), y["v"].alias("vb")))))
    return per_subject.select(subject, F.explode(pairs).alias("p")).select(
        F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"), subject,
        F.col("p.va").alias("va"), F.col("p.vb").alias("vb"))


def correlation_aggregates(x: str, y: str) -> list:
    """Mergeable aggregates from which :func:`correlation_from` builds Pearson's r."""
    return [F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cxy"),
            F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy")]


def correlation_from(n: str = "n"):
    """Pearson's r from the aggregates; null below two rows or when a side is constant."""
    ok = (F.col(n) >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def pearson_pairs(values: DataFrame, item: str, subject: str, value: str) -> DataFrame:
    """(item_a, item_b, n, r) over shared subjects."""
    pairs = shared_pairs(values, item, subject, value)
    grouped = pairs.groupBy("item_a", "item_b").agg(*correlation_aggregates("va", "vb"))
    return grouped.select("item_a", "item_b", "n", correlation_from().alias("r"))


def _average_ranks(pairs: DataFrame, side: str) -> DataFrame:
    """Average rank (from 1, ties sharing the mean) of ``side`` within each item pair."""
    ranked = positions_within_groups(pairs.select("item_a", "item_b", "subj", side),
                                     ["item_a", "item_b"], F.col(side), ["subj"], pos_col="_p", size_col="_n")
    ties = ranked.groupBy("item_a", "item_b", side).agg(
        ((F.min("_p") + F.max("_p")) / 2 + 1).alias(f"rank_{side}"))
    return ranked.join(ties, ["item_a", "item_b", side]).select("item_a", "item_b", "subj", f"rank_{side}")


def spearman_pairs(values: DataFrame, item: str, subject: str, value: str) -> DataFrame:
    """(item_a, item_b, n, rho): Pearson correlation of average ranks over shared subjects."""
    pairs = shared_pairs(values, item, subject, value).withColumnRenamed(subject, "subj")
    # Both rank passes and the final join read the pairs: materialise them once.
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    ranks = _average_ranks(pairs, "va").join(_average_ranks(pairs, "vb"), ["item_a", "item_b", "subj"])
    grouped = ranks.groupBy("item_a", "item_b").agg(*correlation_aggregates("rank_va", "rank_vb"))
    return grouped.select("item_a", "item_b", "n", correlation_from().alias("rho"))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 ≤ x ≤ 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(r: float | None, n: int | None) -> float | None:
    """Two-sided p of t = r·sqrt((n − 2)/(1 − r²)) with n − 2 degrees of freedom."""
    if r is None or n is None or n < 3 or (isinstance(r, float) and math.isnan(r)):
        return None
    if abs(r) >= 1.0:
        return 0.0
    dof = n - 2.0
    t = r * math.sqrt(dof / (1.0 - r * r))
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@pandas_udf(DoubleType())
def pearson_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`t_two_sided_p` over the aggregated pairs."""
    return pd.Series([t_two_sided_p(None if pd.isna(rv) else float(rv), None if pd.isna(nv) else int(nv))
                      for rv, nv in zip(r, n)], dtype="float64")
