"""Faulty rows in the shop tables, counted by kind."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.retail import STATUS_CODES, money, status_code
from orchard.operators.records import count_failures
from orchard.tables import read_table


def repeated(rows: DataFrame, name: str) -> DataFrame:
    """How many rows repeat an earlier one in all columns."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("different")).select(
        F.lit(name).alias("check"), F.coalesce("n", F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce(F.col("n") - F.col("different"), F.lit(0)).cast("long").alias("rows_failed"))


def known(table: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct ids of a table, to join on."""
    return table.select(F.col(key).alias(name)).distinct()


def shop_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and rows at fault for every check, also where nothing fails.

    Lines and orders are summed up by the id they refer to before that id is looked up, so popular products cost one row.
    """
    read = functools.partial(read_table, spark, data_dir)
    orders, lines = read("shop_orders").dropDuplicates(["order_id"]), read("order_lines").dropDuplicates(["order_item_id"])
    products, one = read("products").distinct(), F.lit(1)
    missing = lambda found: F.col(found).isNull()
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))

    status = F.coalesce(~status_code("order_status").isin(*STATUS_CODES), F.lit(True))
    by_customer = orders.groupBy("order_customer_id").agg(F.count(one).alias("n"), count(status).alias("bad_status")).join(
        known(read("shop_customers"), "customer_id", "known"), F.col("order_customer_id") == F.col("known"), "left")
    no_customer = F.col("order_customer_id").isNull()

    expected = F.col("order_item_quantity") * money("order_item_product_price")
    by_product = lines.join(known(orders, "order_id", "order"), F.col("order_item_order_id") == F.col("order"), "left").groupBy(
        "order_item_product_id").agg(
        F.count(one).alias("n"), count(missing("order")).alias("no_order"), count(F.col("order_item_quantity") < 1).alias("few"),
        count(money("order_item_subtotal") != expected).alias("wrong")).join(
        known(products, "product_id", "known"), F.col("order_item_product_id") == F.col("known"), "left")

    def summed(rows: DataFrame, parts: dict[str, Column]) -> DataFrame:
        """One row for each check, from sums of ``n`` and of the faults counted before."""
        totals = rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *(
            F.coalesce(F.sum(c), F.lit(0)).alias(k) for k, c in parts.items()))
        return totals.select(F.explode(F.array(*(F.struct(
            F.lit(k).alias("check"), F.col("n").alias("rows_checked"), F.col(k).alias("rows_failed")) for k in parts)))
            .alias("c")).select("c.*")

    found = [
        repeated(read("shop_orders"), "repeated_order"), repeated(read("order_lines"), "repeated_line"),
        summed(by_customer, {"no_customer": F.when(no_customer, F.col("n")),
                             "unknown_customer": F.when(~no_customer & missing("known"), F.col("n")),
                             "unknown_status": F.col("bad_status")}),
        summed(by_product, {"unknown_order": F.col("no_order"), "unknown_product": F.when(missing("known"), F.col("n")),
                            "bad_quantity": F.col("few"), "wrong_subtotal": F.col("wrong")}),
        count_failures(products.join(known(read("categories"), "category_id", "known"),
                                     F.col("product_category_id") == F.col("known"), "left"),
                       {"unknown_category": missing("known"), "no_price": F.col("product_price").isNull()}),
    ]
    return functools.reduce(DataFrame.unionByName, found)


SHOP_DATA_CHECKS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines), p AS (SELECT DISTINCT * FROM products),
c AS (
  SELECT 'repeated_order' AS "check", (SELECT count(*) FROM shop_orders) AS n, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o) AS bad
  UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM l)
  UNION ALL SELECT 'no_customer', count(*), count(*) FILTER (order_customer_id IS NULL) FROM o
  UNION ALL SELECT 'unknown_customer', count(*), count(*) FILTER (order_customer_id NOT IN (SELECT customer_id FROM shop_customers)) FROM o
  UNION ALL SELECT 'unknown_status', count(*), count(*) FILTER (order_status IS NULL OR upper(trim(order_status)) NOT IN (
""" + ", ".join(f"'{c}'" for c in STATUS_CODES) + """)) FROM o
  UNION ALL SELECT 'unknown_order', count(*), count(*) FILTER (order_item_order_id NOT IN (SELECT order_id FROM o)) FROM l
  UNION ALL SELECT 'unknown_product', count(*), count(*) FILTER (order_item_product_id NOT IN (SELECT product_id FROM p)) FROM l
  UNION ALL SELECT 'bad_quantity', count(*), count(*) FILTER (order_item_quantity < 1) FROM l
  UNION ALL SELECT 'wrong_subtotal', count(*), count(*) FILTER (CAST(order_item_subtotal AS DECIMAL(18,2))
      <> order_item_quantity * CAST(order_item_product_price AS DECIMAL(18,2))) FROM l
  UNION ALL SELECT 'unknown_category', count(*), count(*) FILTER (product_category_id NOT IN (SELECT category_id FROM categories)) FROM p
  UNION ALL SELECT 'no_price', count(*), count(*) FILTER (product_price IS NULL) FROM p)
SELECT "check", n AS rows_checked, bad AS rows_failed FROM c
"""
