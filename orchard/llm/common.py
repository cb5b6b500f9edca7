"""Helpers shared by the text operators: word rules, value binding and materialised intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import work_path

#: Words are runs of anything but ASCII white space; ``bytes.split()`` in Python follows the same rule.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column that a lambda refers to is evaluated again for each array element; a lambda
    variable is not. Without this, window expressions over long texts turn quadratic.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text as an array; null gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null gives 0."""
    return F.size(words_of(text)).cast("long")


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that losing executors costs no recomputation."""
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ranked(spark: SparkSession, df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with column ``name``: each row's 0-based place in the order of ``order``.

    Rows are spread over tasks by ranges of the order and numbered there; each range then starts after the rows of
    those before it. No task sees the whole table, as it would in a window without partitions.
    """
    spread = materialise(spark, df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order)
    return (spread.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.row_number().over(within) - 1).drop("_range", "_start"))


def map_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             most_characters: int = 1 << 22) -> DataFrame:
    """``df`` with each partition's rows passed through ``work`` as one stream of tuples, in order.

    Rows go back in batches of at most 5,000 rows and about ``most_characters`` characters, so neither side is held whole.
    """
    kinds = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def batches(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

        found, size = [], 0
        for row in work(row for b in arrived for row in zip(*(c.to_pylist() for c in b.columns))):
            found.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if len(found) == 5_000 or size > most_characters:
                yield batch(found)
                found, size = [], 0
        if found:
            yield batch(found)

    return df.mapInArrow(batches, schema)
