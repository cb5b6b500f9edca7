"""Text files with their line numbers, read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Columns line_no (from 1) and value of a text file, or of a folder whose files follow each other by name.

    Files are read in blocks. A line's number is its place in its block plus the lines of all blocks before it, so only
    the blocks' line counts are put in order, never the lines.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines")).select(
        "file", "block", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("earlier"))
    return lines.join(blocks, ["file", "block"]).select((F.col("earlier") + F.col("id") - F.col("first") + 1).alias("line_no"),
                                                        "value")


def zip_lines(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns line_no, left and right of two numbered tables; an error if one is longer."""
    sizes = [df.agg(F.count(F.lit(1))).first()[0] for df in (left, right)]
    if sizes[0] != sizes[1]:
        raise ValueError(f"the files have {sizes[0]} and {sizes[1]} lines and can't be paired")
    return left.withColumnRenamed("value", "left").join(right.withColumnRenamed("value", "right"), "line_no")
