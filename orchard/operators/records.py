"""Reshaping records, and grouping two tables together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_structs(df: DataFrame) -> DataFrame:
    """``df`` with the fields of its struct columns as columns PARENT_CHILD, one level deep.

    A name that is taken already gets a number, as in a_b_2; an empty struct leaves no column. Null structs give nulls.
    """
    columns: list[Column] = []
    taken = {f.name.lower() for f in df.schema if not isinstance(f.dataType, StructType)}
    for field in df.schema:
        whole = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, StructType):
            columns.append(whole)
            continue
        for child in field.dataType.names:
            name, number = f"{field.name}_{child}", 1
            while (name if number == 1 else f"{name}_{number}").lower() in taken:
                number += 1
            name = name if number == 1 else f"{name}_{number}"
            taken.add(name.lower())
            columns.append(whole.getField(child).alias(name))
    return df.select(*columns)


def cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregates over the rows of two tables that share a key, for keys of either side; null keys form one group.

    Rows are the structs ``left`` and ``right``, of which one is null: ``count("left")``, ``sum("right.price")``. Both
    tables are summed up before one shuffle; no join follows, so no key's rows are multiplied or brought together.
    """
    sides = [df.select(*keys, F.struct("*").alias(name)) for df, name in ((left, "left"), (right, "right"))]
    return sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(*aggregates)


def keyword_flags(df: DataFrame, column: str, words: Sequence[str]) -> DataFrame:
    """``df`` with a column is_WORD for every word: whether the text has it anywhere, in any case; false for null."""
    return df.withColumns({f"is_{w}": F.coalesce(F.contains(F.lower(column), F.lit(w.lower())), F.lit(False)) for w in words})


def count_failures(rows: DataFrame, checks: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """Columns check, rows_checked and rows_failed for every named condition, counted in one pass over ``rows``.

    ``weight`` tells how many rows one stands for. The counts are an aggregate's, so repeated tasks don't count twice.
    """
    one = F.lit(1) if weight is None else weight
    totals = rows.agg(F.coalesce(F.sum(one), F.lit(0)).alias("_all"), *(
        F.coalesce(F.sum(F.when(failed, one)), F.lit(0)).alias(name) for name, failed in checks.items()))
    return totals.select(F.explode(F.array(*(F.struct(
        F.lit(name).alias("check"), F.col("_all").cast("long").alias("rows_checked"),
        F.col(name).cast("long").alias("rows_failed")) for name in checks))).alias("c")).select("c.*")
