"""Approximate distinct counts that are exact for small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_counts(df: DataFrame, group_cols: Sequence[str], value: Column | str,
                           out_col: str, rsd: float = 0.02,
                           exact_below: int = 1_000) -> DataFrame:
    """Distinct non-null values per group from a HyperLogLog++ sketch; 0 for a group of nulls.

    Sketches are merged map-side, so no value list crosses the shuffle. Groups
    whose estimate is under ``exact_below`` are then counted exactly over their
    own rows only: there a sketch's rounding is visible, while such groups hold
    few distinct values by construction.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    rows = df.select(*group_cols, value_col.alias("_value"))
    estimate = rows.groupBy(*group_cols).agg(
        F.approx_count_distinct("_value", rsd).alias("_estimate"))
    small = estimate.where(F.col("_estimate") < exact_below).select(*group_cols)
    exact = (rows.join(small, list(group_cols), "left_semi")
             .groupBy(*group_cols).agg(F.count_distinct("_value").alias("_exact")))
    return (estimate.join(exact, list(group_cols), "left")
            .select(*group_cols,
                    F.coalesce("_exact", "_estimate").cast("long").alias(out_col)))
