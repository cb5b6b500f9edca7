"""Running values inside groups of any size.

A window over a group sends all its rows to one task. Here a group is cut into pieces along its order, such as the hours
of a time column. Each piece is worked on alone, and what the earlier pieces amount to is added from one small row each.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(rows: DataFrame, groups: Sequence[str], order: Sequence[str], piece: Column, value: Column, name: str,
             whole: Callable[[Column], Column], both: Callable[[Column, Column], Column]) -> DataFrame:
    rows = rows.withColumns({"_piece": piece, "_value": value})
    inside = Window.partitionBy(*groups, "_piece").orderBy(*order)
    earlier = Window.partitionBy(*groups).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, "_piece"]
    totals = rows.groupBy(*keys).agg(whole(F.col("_value")).alias("_total"))
    before = totals.select(*(F.col(k).alias(f"_of_{k}") for k in keys), whole(F.col("_total")).over(earlier).alias("_before"))
    same = functools.reduce(operator.and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    local = rows.withColumn("_local", whole(F.col("_value")).over(inside))
    return (local.join(before, same).withColumn(name, both(F.col("_before"), F.col("_local")))
            .drop("_piece", "_value", "_local", "_before", *(f"_of_{k}" for k in keys)))


def running_sum(rows: DataFrame, groups: Sequence[str], order: Sequence[str], piece: Column, value: Column,
                name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each row of its group; null before the first value.

    ``piece`` must never fall as ``order`` rises. Rows equal in ``order`` share their result; nulls come first.
    """
    return _running(rows, groups, order, piece, value, name, F.sum,
                    lambda a, b: F.coalesce(a + b, a, b))


def running_max(rows: DataFrame, groups: Sequence[str], order: Sequence[str], piece: Column, value: Column,
                name: str) -> DataFrame:
    """``rows`` with the greatest ``value`` up to and including each row of its group; rules as in ``running_sum``."""
    return _running(rows, groups, order, piece, value, name, F.max, F.greatest)


def last_known(rows: DataFrame, groups: Sequence[str], order: Sequence[str], piece: Column, value: str,
               name: str) -> DataFrame:
    """``rows`` with the latest ``value`` that isn't null, up to and including each row of its group.

    Of values equal in ``order`` the greatest counts. Rules as in ``running_sum``.
    """
    known = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_known")))
    return running_max(rows, groups, order, piece, known, name).withColumn(name, F.col(name)["_known"])


def previous(rows: DataFrame, groups: Sequence[str], order: Sequence[str], piece: Column, value: str, name: str) -> DataFrame:
    """``rows`` with the ``value`` of the row just before in its group, null for the first; rules as in ``running_sum``.

    ``order`` must tell all rows of a group apart.
    """
    keys = [*groups, "_piece"]
    rows = rows.withColumn("_piece", piece)
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    local = rows.withColumns({"_first": first, name: F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))})
    ends = rows.groupBy(*keys).agg(F.max(F.struct(*order, F.col(value).alias("_value")))["_value"].alias("_end"))
    before = ends.select(*(F.col(k).alias(f"_of_{k}") for k in keys),
                         F.lag("_end").over(Window.partitionBy(*groups).orderBy("_piece")).alias("_before"))
    same = functools.reduce(operator.and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    return (local.join(before, same).withColumn(name, F.when(F.col("_first"), F.col("_before")).otherwise(F.col(name)))
            .drop("_piece", "_first", "_before", *(f"_of_{k}" for k in keys)))
