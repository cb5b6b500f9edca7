"""Reports with one row for each customer or user, drawn from several tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.retail import is_finished, money_sum
from orchard.functions.text import strip_spaces
from orchard.operators.records import cogroup, flatten_structs
from orchard.plans.retail import distinct_lines, distinct_orders, lines_with_orders
from orchard.tables import read_table


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, address, first and latest order and lifetime spend of every customer, as one flat record."""
    orders = distinct_orders(spark, data_dir)
    spent = lines_with_orders(orders.where(is_finished("order_status")).select("order_id"),
                              distinct_lines(spark, data_dir, ["order_item_subtotal"]))
    totals = spent.groupBy("order_id").agg(money_sum("order_item_subtotal").alias("total"))
    order = F.struct(F.col("order_date").cast("timestamp").alias("date"), F.col("order_id").alias("id"),
                     F.col("order_status").alias("status"))
    by_customer = orders.join(totals, "order_id", "left").groupBy("order_customer_id").agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("total"))
    customers = read_table(spark, data_dir, "shop_customers").distinct()
    shown = lambda part: F.struct(f"{part}.id", f"{part}.date", f"{part}.status")
    records = customers.join(by_customer, F.col("customer_id") == F.col("order_customer_id"), "left").select(
        "customer_id", F.concat_ws(" ", strip_spaces("customer_fname"), strip_spaces("customer_lname")).alias("name"),
        F.struct(*(F.col(f"customer_{part}").alias(part) for part in ("street", "city", "state", "zipcode"))).alias("address"),
        shown("first").alias("first_order"), shown("last").alias("last_order"),
        F.struct(F.coalesce("orders", F.lit(0)).alias("orders"),
                 F.coalesce("total", F.lit(0)).cast("decimal(38,2)").alias("total")).alias("spend"))
    return flatten_structs(records)


CUSTOMER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT order_customer_id AS id, count(*) AS n, min((order_date, order_id, order_status)) AS a,
             max((order_date, order_id, order_status)) AS b FROM o GROUP BY ALL),
m AS (SELECT order_customer_id AS id, sum(CAST(order_item_subtotal AS DECIMAL(18,2))) AS total
      FROM l JOIN o ON order_item_order_id = order_id WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED') GROUP BY ALL)
SELECT customer_id, trim(customer_fname) || ' ' || trim(customer_lname) AS name, customer_street AS address_street,
       customer_city AS address_city, customer_state AS address_state, customer_zipcode AS address_zipcode,
       a[2] AS first_order_id, a[1] AS first_order_date, a[3] AS first_order_status,
       b[2] AS last_order_id, b[1] AS last_order_date, b[3] AS last_order_status,
       coalesce(n, 0) AS spend_orders, CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS spend_total
FROM (SELECT DISTINCT * FROM shop_customers) LEFT JOIN s ON s.id = customer_id LEFT JOIN m ON m.id = customer_id
"""


def customer_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and site events of everyone who has either, side by side; records without an id share one row."""
    orders = read_table(spark, data_dir, "orders").distinct().select(F.col("o_custkey").alias("customer"), "o_totalprice")
    events = read_table(spark, data_dir, "events").distinct().select(F.col("user_id").alias("customer"), "ts", "event_type")
    return cogroup(orders, events, ["customer"], F.count("left").alias("orders"), F.max("left.o_totalprice").alias("largest_order"),
                   F.count("right").alias("events"), F.max("right.ts").cast("timestamp").alias("last_event"))


CUSTOMER_TOUCHPOINTS_SQL = """
WITH o AS (SELECT o_custkey AS c, count(*) AS n, max(o_totalprice) AS most FROM (SELECT DISTINCT * FROM orders) GROUP BY 1),
e AS (SELECT user_id AS c, count(*) AS n, max(ts) AS latest FROM (SELECT DISTINCT * FROM events) GROUP BY 1)
SELECT coalesce(o.c, e.c) AS customer, coalesce(o.n, 0) AS orders, most AS largest_order, coalesce(e.n, 0) AS events,
       latest AS last_event
FROM o FULL JOIN e ON o.c IS NOT DISTINCT FROM e.c
"""


def listed_user_events(spark: SparkSession, data_dir: str, users: str, event_type: str = "purchase") -> DataFrame:
    """Events of one type for each user listed in the text file ``users`` (one id a line), with their rank.

    Ranks come from the number of users with each count, a far smaller table than the users. Write the result with
    ``save_as``.
    """
    listed = spark.read.text(users).select(F.trim("value").try_cast("long").alias("user_id")).distinct()
    events = read_table(spark, data_dir, "events").distinct().where(F.col("event_type") == event_type)
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events")).join(listed, "user_id", "left_semi")
    busier = Window.orderBy(F.desc("events")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("events").agg(F.count(F.lit(1)).alias("users")).select(
        "events", (F.coalesce(F.sum("users").over(busier), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks, "events").select("rank", "user_id", "events")


def save_as(result: DataFrame, path: str, format: str = "csv") -> None:
    """Write a report to a new folder in any format that Spark writes; CSV gets a header."""
    result.write.format(format).options(**({"header": "true"} if format == "csv" else {})).save(path)
