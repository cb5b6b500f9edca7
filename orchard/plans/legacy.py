"""Import of an old order export: keys in one file, dates in another, line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.numbered_lines import numbered_lines, zip_lines


def repaired_date(text: Column, pivot: int = 21) -> Column:
    """The date of DAY/MONTH/YEAR; years below ``pivot`` are 20xx and others below 100 are 19xx. Null if no such day exists."""
    day, month, year = (F.get(F.split(text, "/"), i).try_cast("int") for i in range(3))
    year = F.when(year < pivot, year + 2000).when(year < 100, year + 1900).otherwise(year)
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")


def import_orders(spark: SparkSession, keys: str, dates: str, pivot: int = 21) -> DataFrame:
    """Orders of the two files: line_no, order_key and the repaired order_date."""
    return zip_lines(numbered_lines(spark, keys), numbered_lines(spark, dates)).select(
        "line_no", F.col("left").try_cast("long").alias("order_key"), repaired_date(F.col("right"), pivot).alias("order_date"))
