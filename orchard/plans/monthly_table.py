"""An order table in the catalog, with one partition a month, over files that outlive it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.retail import month_text

#: Columns of the table's files; the month is the name of their folder.
COLUMNS = "order_id bigint, order_date timestamp, order_customer_id bigint, order_status string"


def with_month(orders: DataFrame) -> DataFrame:
    """Orders in the table's layout, with order_month last."""
    return orders.select("order_id", F.col("order_date").cast("timestamp").alias("order_date"), "order_customer_id",
                         "order_status", month_text("order_date").alias("order_month"))


def write_months(orders: DataFrame, folder: str) -> None:
    """Write orders as one folder a month. A large month is split over several tasks and files."""
    with_month(orders).hint("rebalance", "order_month").write.partitionBy("order_month").parquet(folder)


def adopt_folder(spark: SparkSession, table: str, folder: str) -> None:
    """Lay a table over the month folders in ``folder``. Their files stay where they are, also after the table is dropped."""
    spark.sql(f"CREATE TABLE {table} ({COLUMNS}, order_month string) USING parquet "
              "PARTITIONED BY (order_month) LOCATION :folder", args={"folder": folder})
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def insert_month(table: str, orders: DataFrame, month: str) -> None:
    """Add one month's orders to its partition, named in the statement; other months in ``orders`` are left out."""
    rows = with_month(orders).where(F.col("order_month") == month).drop("order_month")
    orders.sparkSession.sql(f"INSERT INTO {table} PARTITION (order_month = '{month}') SELECT * FROM {{rows}}", rows=rows)


def insert_orders(table: str, orders: DataFrame) -> None:
    """Add orders to the partitions that their dates name."""
    with_month(orders).hint("rebalance", "order_month").write.insertInto(table)


def partition_report(spark: SparkSession, table: str, cutoff: str) -> DataFrame:
    """Orders and dates of every partition that the table lists; ``adopted`` marks months before ``cutoff``."""
    listed = spark.sql(f"SHOW PARTITIONS {table}").select(
        F.regexp_extract("partition", "order_month=(.*)", 1).alias("listed_month"))
    found = spark.table(table).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    return listed.join(found, F.col("listed_month") == F.col("order_month"), "left").select(
        F.col("listed_month").alias("order_month"), (F.col("listed_month") < cutoff).alias("adopted"),
        F.coalesce("orders", F.lit(0)).alias("orders"), "first_date", "last_date")
