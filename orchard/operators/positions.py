"""Exact positions, percentiles and tiles inside groups of any size.

A window partitioned by the group sends every row of a group to one task, and Spark's exact ``percentile`` keeps a group's
values in memory. Here rows are spread over tasks by ranges of (group, sort value) and numbered there. A large group
covers several ranges, a small one shares its range with others, and each range's count tells where the next one goes on.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.running import running_sum
from orchard.session import written

_GROUP = "_grp"
_SORT = "_sv"
_ROW = "_row"


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` and written once, with ``_row``: numbers that rise with the order, with gaps.

    The bits from 33 on number the ranges. Their count follows the session's shuffle settings unless ``ranges`` is given.
    """
    spread = df.repartitionByRange(*order) if ranges is None else df.repartitionByRange(ranges, *order)
    return written(df.sparkSession, spread.sortWithinPartitions(*order).withColumn(_ROW, F.monotonically_increasing_id()),
                   "ranges")


def joined(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """A join in which null keys meet each other."""
    named = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    match = functools.reduce(operator.and_, (F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys))
    return left.join(named, match, how).drop(*(f"_r_{k}" for k in keys))


def positions_within_groups(df: DataFrame, group_cols: Sequence[str], sort_value: Column,
                            tiebreak: Sequence[str] = (), pos_col: str = "pos",
                            size_col: str = "group_size", ranges: int | None = None) -> DataFrame:
    """Add ``pos_col``, the 0-based position of each row within its group.

    Rows are ordered by ``sort_value`` (numeric, date or timestamp; ascending,
    nulls first) and then by ``tiebreak``. Pass tie-break columns that make the
    order total whenever positions of tied rows matter. ``size_col`` gets the
    group's row count.
    """
    groups = list(group_cols) or [_GROUP]
    base = (df if group_cols else df.withColumn(_GROUP, F.lit(0))).withColumn(_SORT, sort_value)
    rows = in_ranges(base, [F.col(c).asc_nulls_first() for c in (*groups, _SORT, *tiebreak)], ranges).withColumn(
        "_range", F.shiftright(_ROW, 33))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*groups, "_range").agg(F.min(_ROW).alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        *groups, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias(size_col))
    out = joined(rows.drop(size_col), parts, [*groups, "_range"]).withColumn(pos_col, F.col(_ROW) + F.col("_shift"))
    columns = [c for c in df.columns if c not in (pos_col, size_col)]
    return out.select(*columns, pos_col, size_col)


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      fractions: Mapping[str, float], count_col: str | None = None,
                      ranges: int | None = None) -> DataFrame:
    """One row per group with each named percentile of ``value_col``.

    Percentile p is the value at position p·(n − 1) of the sorted non-null
    values, interpolated linearly between the two closest positions (the
    definition of Spark's ``percentile`` and DuckDB's ``quantile_cont``).
    Rows are counted by value first, so only different values are sorted.
    """
    groups = list(group_cols) or [_GROUP]
    values = df.select(*(group_cols or [F.lit(0).alias(_GROUP)]), F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    rows = in_ranges(counts, [F.col(c).asc_nulls_first() for c in (*groups, "_v")], ranges)
    upto = running_sum(rows, groups, ["_v"], F.shiftright(_ROW, 33), F.col("_c"), "_upto")
    sizes = rows.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    placed = joined(upto, sizes, groups)

    def value_at(position: Column) -> Column:
        """The value whose rows cover a position."""
        return F.max(F.when((position < F.col("_upto")) & (position >= F.col("_upto") - F.col("_c")), F.col("_v")))

    aggregates = [F.first("_n").alias("_n")]
    for name, f in fractions.items():
        exact = F.lit(f) * (F.col("_n") - 1)
        aggregates += [value_at(F.floor(exact)).alias(f"_{name}_lo"), value_at(F.ceil(exact)).alias(f"_{name}_hi")]
    found = placed.groupBy(*groups).agg(*aggregates)
    columns = [F.col(c) for c in group_cols]
    for name, f in fractions.items():
        exact, low, high = F.lit(f) * (F.col("_n") - 1), F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        columns.append((low + (exact - F.floor(exact)) * (high - low)).alias(name))
    if count_col:
        columns.append(F.col("_n").alias(count_col))
    return found.select(*columns)


def tile_of_position(pos: Column, size: Column, tiles: int) -> Column:
    """1-based tile of a 0-based position when ``size`` rows are cut into ``tiles``
    groups whose sizes differ by at most one, larger groups first (SQL ``ntile``)."""
    small = F.floor(size / tiles)
    extra = size % tiles
    big_rows = extra * (small + 1)
    return F.when(pos < big_rows, F.floor(pos / (small + 1)) + 1).otherwise(
        extra + F.floor((pos - big_rows) / small) + 1).cast("int")
