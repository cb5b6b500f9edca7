"""Retail shop reports over shop_orders, order_lines, products, categories and shop_customers.

Conventions shared by every job here:
  * exact copies are removed once: orders are equal when their order_id is,
    lines when their order_item_id is, so de-duplicating on those ids equals
    ``distinct()``; lines are de-duplicated while being hash-partitioned on
    their order id, which the join to orders then reuses;
  * a status is compared after trimming and upper-casing;
  * money is summed exactly as ``decimal(18,2)`` values (half-up) into
    ``decimal(38,2)`` totals.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.retail import (FINISHED_STATUSES, MONEY, MONEY_TOTAL, STATUS_CODES,
                                      is_finished, money, money_sum, month_bounds, month_text,
                                      status_code, status_or_none)
from orchard.operators.dedup import distinct_copies
from orchard.operators.positions import exact_percentiles, positions_within_groups, tile_of_position
from orchard.operators.sketches import approx_distinct_counts
from orchard.session import checkpoint_root
from orchard.tables import read_table

ORDER_COLS = ["order_id", "order_date", "order_customer_id", "order_status"]
LINE_COLS = ["order_item_id", "order_item_order_id", "order_item_product_id",
             "order_item_quantity", "order_item_subtotal", "order_item_product_price"]


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """shop_orders with copies removed (copies share their order_id)."""
    return read_table(spark, data_dir, "shop_orders").select(*ORDER_COLS).dropDuplicates(["order_id"])


def distinct_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """order_lines with copies removed, hash-partitioned on order_item_order_id."""
    cols = columns or LINE_COLS
    needed = list(dict.fromkeys(["order_item_id", "order_item_order_id", *cols]))
    lines = read_table(spark, data_dir, "order_lines").select(*needed)
    return distinct_copies(lines, ["order_item_id"], cluster_by=["order_item_order_id"])


def lines_with_orders(orders: DataFrame, lines: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to their orders on the order id."""
    return lines.join(orders, lines["order_item_order_id"] == orders["order_id"], how)


def finished_lines(spark: SparkSession, data_dir: str, line_cols: list[str] | None = None,
                   order_filter=None) -> DataFrame:
    """Distinct lines of distinct COMPLETE or CLOSED orders, with the order columns."""
    orders = read_table(spark, data_dir, "shop_orders").select(*ORDER_COLS).where(is_finished("order_status"))
    if order_filter is not None:
        orders = orders.where(order_filter)
    orders = orders.dropDuplicates(["order_id"])
    return lines_with_orders(orders, distinct_lines(spark, data_dir, line_cols))


def _in_month(month: str):
    start, end = month_bounds(month)
    return (F.col("order_date") >= start) & (F.col("order_date") < end)


# --------------------------------------------------------------------------------------
# Flagship report


def daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order date and product over COMPLETE and CLOSED orders.

    Plan: orders are filtered and de-duplicated on order_id; lines are
    de-duplicated inside their hash partitioning on the order id, so the join
    adds no exchange; the (date, product) sum is combined map-side before the
    only other shuffle, which keeps the hot product cheap.
    """
    lines = finished_lines(spark, data_dir, ["order_item_product_id", "order_item_subtotal"])
    return (lines.groupBy(F.to_date("order_date").alias("order_date"), "order_item_product_id")
            .agg(money_sum("order_item_subtotal").alias("product_revenue")))


DAILY_PRODUCT_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(o.order_date AS DATE) AS order_date, l.order_item_product_id,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS product_revenue
FROM l JOIN o ON l.order_item_order_id = o.order_id
WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED')
GROUP BY 1, 2
"""

# --------------------------------------------------------------------------------------
# Customer reports for one calendar month


def customer_month_order_count(spark: SparkSession, data_dir: str, month: str = "2024-01") -> DataFrame:
    """Orders each known customer placed in ``month`` (any status)."""
    orders = (read_table(spark, data_dir, "shop_orders").select("order_id", "order_date", "order_customer_id")
              .where(_in_month(month) & F.col("order_customer_id").isNotNull()))
    counts = orders.groupBy("order_customer_id").agg(
        F.count_distinct("order_id").alias("customer_order_count"))
    customers = read_table(spark, data_dir, "shop_customers").select(
        "customer_id", "customer_fname", "customer_lname")
    return customers.join(counts, customers["customer_id"] == counts["order_customer_id"]).select(
        "customer_id", "customer_fname", "customer_lname", "customer_order_count")


CUSTOMER_MONTH_ORDER_COUNT_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname,
       COUNT(DISTINCT o.order_id) AS customer_order_count
FROM shop_customers c JOIN shop_orders o ON o.order_customer_id = c.customer_id
WHERE o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2024-02-01'
GROUP BY ALL
"""


def dormant_customers(spark: SparkSession, data_dir: str, month: str = "2024-01") -> DataFrame:
    """Customers without any order in ``month``: an anti join, which keeps null keys out of the match."""
    orders = (read_table(spark, data_dir, "shop_orders").select("order_date", "order_customer_id")
              .where(_in_month(month) & F.col("order_customer_id").isNotNull()))
    customers = read_table(spark, data_dir, "shop_customers")
    return customers.join(orders, customers["customer_id"] == orders["order_customer_id"], "left_anti")


DORMANT_CUSTOMERS_SQL = """
SELECT c.* FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_customer_id = c.customer_id
                  AND o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2024-02-01')
"""


def customer_month_revenue(spark: SparkSession, data_dir: str, month: str = "2024-01") -> DataFrame:
    """Finished-order revenue of every customer in ``month``, 0.00 when none."""
    lines = finished_lines(spark, data_dir, ["order_item_subtotal"], order_filter=_in_month(month))
    revenue = lines.groupBy("order_customer_id").agg(money_sum("order_item_subtotal").alias("rev"))
    customers = read_table(spark, data_dir, "shop_customers").select(
        "customer_id", "customer_fname", "customer_lname")
    return (customers.join(revenue, customers["customer_id"] == revenue["order_customer_id"], "left")
            .select("customer_id", "customer_fname", "customer_lname",
                    F.coalesce("rev", F.lit(0).cast(MONEY_TOTAL)).alias("customer_revenue")))


CUSTOMER_MONTH_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
rev AS (
  SELECT o.order_customer_id, SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS rev
  FROM l JOIN o ON l.order_item_order_id = o.order_id
  WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED')
    AND o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2024-02-01'
  GROUP BY 1)
SELECT c.customer_id, c.customer_fname, c.customer_lname,
       CAST(COALESCE(rev.rev, 0) AS DECIMAL(38,2)) AS customer_revenue
FROM shop_customers c LEFT JOIN rev ON rev.order_customer_id = c.customer_id
"""


def category_month_revenue(spark: SparkSession, data_dir: str, month: str = "2024-01") -> DataFrame:
    """Finished-order revenue per category in ``month``; every category listed, 0.00 when none."""
    per_category = _product_revenue(spark, data_dir, _in_month(month)).groupBy("product_category_id").agg(
        F.sum("product_revenue").cast(MONEY_TOTAL).alias("rev"))
    categories = read_table(spark, data_dir, "categories")
    return (categories.join(per_category, categories["category_id"] == per_category["product_category_id"], "left")
            .select("category_id", "category_department_id", "category_name",
                    F.coalesce("rev", F.lit(0).cast(MONEY_TOTAL)).alias("category_revenue")))


CATEGORY_MONTH_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
rev AS (
  SELECT p.product_category_id, SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS rev
  FROM l JOIN o ON l.order_item_order_id = o.order_id
  JOIN products p ON p.product_id = l.order_item_product_id
  WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED')
    AND o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2024-02-01'
  GROUP BY 1)
SELECT c.category_id, c.category_department_id, c.category_name,
       CAST(COALESCE(rev.rev, 0) AS DECIMAL(38,2)) AS category_revenue
FROM categories c LEFT JOIN rev ON rev.product_category_id = c.category_id
"""


def department_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per department; departments without products get 0."""
    categories = read_table(spark, data_dir, "categories").select("category_id", "category_department_id")
    products = read_table(spark, data_dir, "products").select("product_id", "product_category_id")
    counted = (products.join(categories, products["product_category_id"] == categories["category_id"])
               .groupBy("category_department_id").agg(F.count(F.lit(1)).alias("n")))
    departments = categories.select("category_department_id").distinct()
    return departments.join(counted, "category_department_id", "left").select(
        "category_department_id", F.coalesce("n", F.lit(0)).cast("long").alias("product_count"))


DEPARTMENT_PRODUCT_COUNT_SQL = """
SELECT d.category_department_id, CAST(COUNT(p.product_id) AS BIGINT) AS product_count
FROM (SELECT DISTINCT category_department_id FROM categories) d
LEFT JOIN categories c ON c.category_department_id = d.category_department_id
LEFT JOIN products p ON p.product_category_id = c.category_id
GROUP BY 1
"""

# --------------------------------------------------------------------------------------
# Chained common table expressions


CTE_TOP_PRODUCTS_SPARK_SQL = """
WITH qualifying AS (
  SELECT o.order_customer_id AS customer_id,
         date_format(o.order_date, 'yyyy-MM') AS order_month,
         l.order_item_product_id AS product_id,
         CAST(l.order_item_subtotal AS DECIMAL(18,2)) AS subtotal
  FROM {lines} l JOIN {orders} o ON l.order_item_order_id = o.order_id
  WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED') AND o.order_customer_id IS NOT NULL),
monthly AS (
  SELECT customer_id, order_month, product_id, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS product_revenue
  FROM qualifying GROUP BY customer_id, order_month, product_id),
big_customers AS (
  SELECT customer_id FROM monthly GROUP BY customer_id HAVING SUM(product_revenue) >= {floor}),
ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.customer_id, m.order_month
                                 ORDER BY m.product_revenue DESC, m.product_id) AS product_rank
  FROM monthly m LEFT SEMI JOIN big_customers b ON m.customer_id = b.customer_id)
SELECT customer_id, order_month, CAST(product_rank AS INT) AS product_rank, product_id, product_revenue
FROM ranked WHERE product_rank <= 3
"""


def cte_top_products(spark: SparkSession, data_dir: str, floor: str = "1000.00") -> DataFrame:
    """Top three products per customer and month for customers whose finished revenue reaches ``floor``.

    Written as chained common table expressions. The customer total is summed
    from the (customer, month, product) totals rather than from the lines, so
    the lines are aggregated once.
    """
    floor_literal = f"CAST({float(floor):.2f} AS DECIMAL(38,2))"
    return spark.sql(CTE_TOP_PRODUCTS_SPARK_SQL.replace("{floor}", floor_literal),
                     lines=distinct_lines(spark, data_dir, ["order_item_product_id", "order_item_subtotal"]),
                     orders=distinct_orders(spark, data_dir))


CTE_TOP_PRODUCTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
qualifying AS (
  SELECT o.order_customer_id AS customer_id, strftime(o.order_date, '%Y-%m') AS order_month,
         l.order_item_product_id AS product_id, CAST(l.order_item_subtotal AS DECIMAL(18,2)) AS subtotal
  FROM l JOIN o ON l.order_item_order_id = o.order_id
  WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED') AND o.order_customer_id IS NOT NULL),
big AS (SELECT customer_id FROM qualifying GROUP BY 1 HAVING SUM(subtotal) >= 1000.00),
monthly AS (
  SELECT q.customer_id, order_month, product_id, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS product_revenue
  FROM qualifying q WHERE q.customer_id IN (SELECT customer_id FROM big) GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, order_month
                               ORDER BY product_revenue DESC, product_id) AS product_rank FROM monthly)
SELECT customer_id, order_month, CAST(product_rank AS INTEGER) AS product_rank, product_id, product_revenue
FROM ranked WHERE product_rank <= 3
"""

# --------------------------------------------------------------------------------------
# Weekly, per-customer and promotion reports


def weekly_order_summary(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Orders, quantity and value per customer state and ISO week of ``year``.

    Lines are first summed per order (the join already partitions them by the
    order id, so this needs no exchange), then per state and week.
    """
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    orders = (read_table(spark, data_dir, "shop_orders").select("order_id", "order_date", "order_customer_id")
              .where((F.col("order_date") >= start) & (F.col("order_date") < end)
                     & F.col("order_customer_id").isNotNull())
              .dropDuplicates(["order_id"]))
    lines = distinct_lines(spark, data_dir, ["order_item_quantity", "order_item_subtotal"])
    per_order = (lines_with_orders(orders, lines)
                 .groupBy("order_id", "order_date", "order_customer_id")
                 .agg(F.sum("order_item_quantity").alias("qty"), F.sum(money("order_item_subtotal")).alias("value")))
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_state")
    return (per_order.join(customers, per_order["order_customer_id"] == customers["customer_id"])
            .groupBy("customer_state", F.weekofyear("order_date").alias("week_number"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("qty").cast("long").alias("total_quantity"),
                 F.sum("value").cast(MONEY_TOTAL).alias("order_value")))


WEEKLY_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT c.customer_state, CAST(weekofyear(o.order_date) AS INTEGER) AS week_number,
       COUNT(DISTINCT o.order_id) AS order_count, CAST(SUM(l.order_item_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS order_value
FROM l JOIN o ON l.order_item_order_id = o.order_id
JOIN shop_customers c ON c.customer_id = o.order_customer_id
WHERE o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2025-01-01'
GROUP BY 1, 2
"""


def unit_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: price extremes, quantity, exact value and quantity-weighted mean price."""
    orders = (read_table(spark, data_dir, "shop_orders").select("order_id", "order_customer_id")
              .where(F.col("order_customer_id").isNotNull()).dropDuplicates(["order_id"]))
    lines = distinct_lines(spark, data_dir, ["order_item_quantity", "order_item_subtotal", "order_item_product_price"])
    priced = F.col("order_item_product_price").isNotNull()
    weighted_qty = F.sum(F.when(priced, F.col("order_item_quantity")))
    weighted_sum = F.sum(F.when(priced, F.col("order_item_quantity") * F.col("order_item_product_price")))
    return (lines_with_orders(orders, lines).groupBy("order_customer_id").agg(
        F.min("order_item_product_price").alias("min_price"),
        F.max("order_item_product_price").alias("max_price"),
        F.sum("order_item_quantity").cast("long").alias("total_quantity"),
        money_sum("order_item_subtotal").alias("total_value"),
        F.when(weighted_qty != 0, weighted_sum / weighted_qty).alias("weighted_mean_price")))


UNIT_PRICE_STATS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT o.order_customer_id, MIN(l.order_item_product_price) AS min_price, MAX(l.order_item_product_price) AS max_price,
       CAST(SUM(l.order_item_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_value,
       CASE WHEN SUM(l.order_item_quantity) FILTER (WHERE l.order_item_product_price IS NOT NULL) <> 0
            THEN SUM(l.order_item_quantity * l.order_item_product_price)
                 / SUM(l.order_item_quantity) FILTER (WHERE l.order_item_product_price IS NOT NULL) END
         AS weighted_mean_price
FROM l JOIN o ON l.order_item_order_id = o.order_id
WHERE o.order_customer_id IS NOT NULL
GROUP BY 1
"""

# Promotions applied by promotion_rules: the discounted product, its minimum
# quantity (exclusive) and factor; the product that earns a gift, its minimum
# quantity (exclusive) and the gift product.
DISCOUNT_PRODUCT, DISCOUNT_MIN_QTY, DISCOUNT_FACTOR = 25, 1, "0.95"
GIFT_TRIGGER_PRODUCT, GIFT_MIN_QTY, GIFT_PRODUCT = 81, 4, 70


def promotion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 5% discount and a free-gift line to order lines in one pass.

    Each line becomes an array of one or two rows that is exploded, so the
    added gift lines need no union and no second scan.
    """
    lines = read_table(spark, data_dir, "order_lines").select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
        "order_item_subtotal").dropDuplicates(["order_item_id"])
    subtotal = money("order_item_subtotal")
    discounted = F.when(
        (F.col("order_item_product_id") == DISCOUNT_PRODUCT) & (F.col("order_item_quantity") > DISCOUNT_MIN_QTY),
        F.round(subtotal * F.lit(DISCOUNT_FACTOR).cast("decimal(3,2)"), 2)).otherwise(subtotal).cast(MONEY)
    original = F.struct(F.lit(False).alias("is_added"),
                        F.col("order_item_product_id").alias("product"),
                        F.col("order_item_quantity").alias("quantity"),
                        discounted.alias("subtotal"))
    gift = F.struct(F.lit(True).alias("is_added"), F.lit(GIFT_PRODUCT).cast("long").alias("product"),
                    F.lit(1).alias("quantity"), F.lit(0).cast(MONEY).alias("subtotal"))
    earns_gift = (F.col("order_item_product_id") == GIFT_TRIGGER_PRODUCT) & (F.col("order_item_quantity") > GIFT_MIN_QTY)
    rows = F.when(earns_gift, F.array(original, gift)).otherwise(F.array(original))
    return (lines.select("order_item_id", "order_item_order_id", F.explode(rows).alias("r"))
            .select("order_item_id", F.col("r.is_added").alias("is_added"), "order_item_order_id",
                    F.col("r.product").alias("order_item_product_id"),
                    F.col("r.quantity").alias("order_item_quantity"),
                    F.col("r.subtotal").alias("order_item_subtotal")))


PROMOTION_RULES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_item_id, FALSE AS is_added, order_item_order_id, order_item_product_id, order_item_quantity,
       CAST(CASE WHEN order_item_product_id = 25 AND order_item_quantity > 1
                 THEN round(CAST(order_item_subtotal AS DECIMAL(18,2)) * CAST(0.95 AS DECIMAL(3,2)), 2)
                 ELSE CAST(order_item_subtotal AS DECIMAL(18,2)) END AS DECIMAL(18,2)) AS order_item_subtotal
FROM l
UNION ALL
SELECT order_item_id, TRUE, order_item_order_id, CAST(70 AS BIGINT), 1, CAST(0 AS DECIMAL(18,2))
FROM l WHERE order_item_product_id = 81 AND order_item_quantity > 4
"""

# --------------------------------------------------------------------------------------
# Multi-level aggregates


def _product_revenue(spark: SparkSession, data_dir: str, order_filter=None) -> DataFrame:
    """Finished revenue of each known product with its category. The sums come first, so a best seller joins as one row."""
    lines = finished_lines(spark, data_dir, ["order_item_product_id", "order_item_subtotal"], order_filter=order_filter)
    sums = lines.groupBy("order_item_product_id").agg(money_sum("order_item_subtotal").alias("product_revenue"))
    products = read_table(spark, data_dir, "products").select("product_id", "product_category_id")
    return sums.join(products, sums["order_item_product_id"] == products["product_id"]).drop("order_item_product_id")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished revenue by department, category and product with subtotals and a grand total (ROLLUP)."""
    categories = read_table(spark, data_dir, "categories").select("category_id", "category_department_id")
    base = _product_revenue(spark, data_dir)
    base = base.join(categories, base["product_category_id"] == categories["category_id"])
    return (base.rollup("category_department_id", "category_id", "product_id")
            .agg(F.sum("product_revenue").cast(MONEY_TOTAL).alias("revenue"),
                 (F.grouping("category_department_id") + F.grouping("category_id")
                  + F.grouping("product_id")).cast("int").alias("level"))
            .select("category_department_id", "category_id", "product_id", "level", "revenue"))


REVENUE_ROLLUP_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT c.category_department_id, c.category_id, p.product_id,
       CAST(GROUPING(c.category_department_id) + GROUPING(c.category_id) + GROUPING(p.product_id) AS INTEGER) AS level,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM l JOIN o ON l.order_item_order_id = o.order_id
JOIN products p ON p.product_id = l.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED')
GROUP BY ROLLUP (c.category_department_id, c.category_id, p.product_id)
"""


def state_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts and revenue for every (state, status) combination with all subtotals (CUBE).

    Lines are summed per order first, on the join's own partitioning, so the
    cube expands one row per order instead of one per line.
    """
    orders = distinct_orders(spark, data_dir)
    lines = distinct_lines(spark, data_dir, ["order_item_subtotal"])
    per_order = (lines_with_orders(orders, lines)
                 .groupBy("order_id", "order_customer_id", "order_status")
                 .agg(F.sum(money("order_item_subtotal")).alias("value")))
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_state")
    base = (per_order.join(customers, per_order["order_customer_id"] == customers["customer_id"])
            .select("customer_state", status_or_none("order_status").alias("status"), "order_id", "value"))
    return (base.cube("customer_state", "status")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.sum("value").cast(MONEY_TOTAL).alias("revenue"))
            .select("customer_state", "status", "grouping_level", "order_count", "revenue"))


STATE_STATUS_CUBE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
base AS (
  SELECT c.customer_state, COALESCE(upper(trim(o.order_status)), 'NONE') AS status, o.order_id,
         CAST(l.order_item_subtotal AS DECIMAL(18,2)) AS subtotal
  FROM l JOIN o ON l.order_item_order_id = o.order_id JOIN shop_customers c ON c.customer_id = o.order_customer_id)
SELECT customer_state, status, CAST(GROUPING(customer_state) * 2 + GROUPING(status) AS INTEGER) AS grouping_level,
       COUNT(DISTINCT order_id) AS order_count, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue
FROM base GROUP BY CUBE (customer_state, status)
"""


def status_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per month with one count column per status code.

    The pivot is written as conditional counts in one aggregation: the code
    list is fixed, so no extra job is needed to discover pivot values.
    """
    orders = distinct_orders(spark, data_dir).select(
        month_text("order_date").alias("order_month"), status_code("order_status").alias("s"))
    counts = [F.count_if(F.col("s") == code).alias(code.lower()) for code in STATUS_CODES]
    other = F.count_if(F.col("s").isNull() | ~F.col("s").isin(*STATUS_CODES)).alias("other_count")
    return orders.groupBy("order_month").agg(*counts, other)


STATUS_MONTH_PIVOT_SQL = """
WITH o AS (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS order_month,
                           upper(trim(order_status)) AS s FROM shop_orders)
SELECT order_month,
""" + ",\n".join(f"  COUNT(*) FILTER (WHERE s = '{c}') AS {c.lower()}" for c in STATUS_CODES) + """,
  COUNT(*) FILTER (WHERE s IS NULL OR s NOT IN (""" + ", ".join(f"'{c}'" for c in STATUS_CODES) + """)) AS other_count
FROM o GROUP BY 1
"""

# --------------------------------------------------------------------------------------
# Daily series


def daily_finished_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar date with finished-order revenue."""
    lines = finished_lines(spark, data_dir, ["order_item_subtotal"])
    return lines.groupBy(F.to_date("order_date").alias("order_date")).agg(
        money_sum("order_item_subtotal").alias("daily_revenue"))


def running_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a running total that restarts each year.

    The window runs over the daily totals (one row per date), partitioned by year.
    """
    daily = daily_finished_revenue(spark, data_dir)
    year_to_date = (Window.partitionBy(F.year("order_date")).orderBy("order_date")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("order_date", "daily_revenue",
                        F.sum("daily_revenue").over(year_to_date).cast(MONEY_TOTAL).alias("running_revenue"))


_DAILY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
daily AS (
  SELECT CAST(o.order_date AS DATE) AS order_date,
         CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS daily_revenue
  FROM l JOIN o ON l.order_item_order_id = o.order_id
  WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED') GROUP BY 1)
"""

RUNNING_DAILY_REVENUE_SQL = _DAILY_SQL + """
SELECT order_date, daily_revenue,
       CAST(SUM(daily_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM daily
"""


def moving_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row trailing mean of daily revenue.

    The frame crosses years, so the window has no partition key; it runs over
    the daily totals, whose size is the number of calendar days, not the data.
    """
    daily = daily_finished_revenue(spark, data_dir)
    last_seven = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return daily.select("order_date", "daily_revenue",
                        F.avg(F.col("daily_revenue").cast("double")).over(last_seven).alias("moving_avg"))


MOVING_AVG_REVENUE_SQL = _DAILY_SQL + """
SELECT order_date, daily_revenue,
       AVG(CAST(daily_revenue AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM daily
"""


def top_products_per_category(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Best-selling products per category by finished revenue, ties kept (rank, not row number)."""
    revenue = _product_revenue(spark, data_dir).select("product_category_id", "product_id", "product_revenue")
    by_revenue = Window.partitionBy("product_category_id").orderBy(F.col("product_revenue").desc())
    return (revenue.withColumn("product_rank", F.rank().over(by_revenue).cast("int"))
            .where(F.col("product_rank") <= top))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
rev AS (
  SELECT p.product_category_id, p.product_id,
         CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS product_revenue
  FROM l JOIN o ON l.order_item_order_id = o.order_id JOIN products p ON p.product_id = l.order_item_product_id
  WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED') GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY product_category_id ORDER BY product_revenue DESC) AS INTEGER)
                  AS product_rank FROM rev)
SELECT * FROM ranked WHERE product_rank <= 3
"""

# --------------------------------------------------------------------------------------
# Order values, percentiles and tiles


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every distinct order that has lines, with its normalised status (NONE when null)."""
    orders = distinct_orders(spark, data_dir)
    lines = distinct_lines(spark, data_dir, ["order_item_subtotal"])
    return (lines_with_orders(orders, lines)
            .groupBy("order_id", "order_status")
            .agg(F.sum(money("order_item_subtotal")).cast("double").alias("order_value"))
            .select("order_id", status_or_none("order_status").alias("status"), "order_value"))


def order_value_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of order value per status, without a single-task group."""
    pct = exact_percentiles(order_values(spark, data_dir), ["status"], "order_value",
                            {"median_value": 0.5, "p90_value": 0.9}, count_col="order_count")
    return pct.select("status", "order_count", "median_value", "p90_value")


_ORDER_VALUES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
vals AS (
  SELECT o.order_id, COALESCE(upper(trim(o.order_status)), 'NONE') AS status,
         CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS order_value
  FROM l JOIN o ON l.order_item_order_id = o.order_id GROUP BY o.order_id, o.order_status)
"""

ORDER_VALUE_MEDIAN_SQL = _ORDER_VALUES_SQL + """
SELECT status, COUNT(*) AS order_count, quantile_cont(order_value, 0.5) AS median_value,
       quantile_cont(order_value, 0.9) AS p90_value
FROM vals GROUP BY 1
"""


def order_value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of order value from a mergeable quantile sketch.

    The sketch returns values seen in the data, with rank error at most
    n / ``accuracy``.
    """
    qs = [round(i / 10, 1) for i in range(1, 10)]
    sketch = order_values(spark, data_dir).agg(
        F.percentile_approx("order_value", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return sketch.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("double").alias("value"))


def top_decile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose value is strictly above the exact 90th percentile of all order values."""
    # Per-order values are materialised once (a reliable checkpoint): the percentile and the filter both read them,
    # instead of joining the lines to the orders twice.
    checkpoint_root(spark)
    values = order_values(spark, data_dir).checkpoint(eager=True)
    p90 = exact_percentiles(values, [], "order_value", {"p90": 0.9}).first()
    if p90 is None or p90["p90"] is None:
        return values.where(F.lit(False)).select("order_id", "order_value")
    return values.where(F.col("order_value") > F.lit(p90["p90"])).select("order_id", "order_value")


TOP_DECILE_ORDERS_SQL = _ORDER_VALUES_SQL + """
SELECT order_id, order_value FROM vals
WHERE order_value > (SELECT quantile_cont(order_value, 0.9) FROM vals)
"""


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++, exact for small months)."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        month_text("order_date").alias("order_month"), "order_customer_id")
    return approx_distinct_counts(orders, ["order_month"], "order_customer_id", "approx_customers")


def customer_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue quartile of each ordering customer (1 = highest), as SQL ``ntile(4)``.

    A global ``ntile`` window would sort every customer in one task; instead
    each customer's exact position comes from range-split ranking.
    """
    lines = finished_lines(spark, data_dir, ["order_item_subtotal"],
                           order_filter=F.col("order_customer_id").isNotNull())
    revenue = lines.groupBy("order_customer_id").agg(money_sum("order_item_subtotal").alias("revenue"))
    ranked = positions_within_groups(revenue, [], -F.col("revenue"), ["order_customer_id"])
    return ranked.select("order_customer_id", "revenue",
                         tile_of_position(F.col("pos"), F.col("group_size"), 4).alias("quartile"))


CUSTOMER_REVENUE_QUARTILES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
rev AS (
  SELECT o.order_customer_id, CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
  FROM l JOIN o ON l.order_item_order_id = o.order_id
  WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED') AND o.order_customer_id IS NOT NULL GROUP BY 1)
SELECT order_customer_id, revenue,
       CAST(ntile(4) OVER (ORDER BY revenue DESC, order_customer_id) AS INTEGER) AS quartile
FROM rev
"""


def status_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses indexed by frequency (0 = most common), ties by name, for categorical encoding.

    The window runs over the per-status counts, one row per distinct status.
    """
    counts = (distinct_orders(spark, data_dir).groupBy(status_or_none("order_status").alias("status"))
              .agg(F.count(F.lit(1)).alias("orders")))
    order = Window.orderBy(F.col("orders").desc(), F.col("status"))
    return counts.withColumn("status_index", (F.row_number().over(order) - 1).cast("int"))


STATUS_FREQUENCY_INDEX_SQL = """
WITH s AS (SELECT COALESCE(upper(trim(order_status)), 'NONE') AS status, COUNT(*) AS orders
           FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1)
SELECT status, orders, CAST(row_number() OVER (ORDER BY orders DESC, status) - 1 AS INTEGER) AS status_index FROM s
"""

# --------------------------------------------------------------------------------------
# Coverage, joins and row numbering


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product id across products and lines: unused products and orphan ids included.

    ``count_distinct`` on the line id both removes copies and spreads the hot
    product over many tasks in its first phase.
    """
    counts = (read_table(spark, data_dir, "order_lines").select("order_item_id", "order_item_product_id")
              .groupBy(F.col("order_item_product_id").alias("product_id"))
              .agg(F.count_distinct("order_item_id").alias("n")))
    products = read_table(spark, data_dir, "products").select("product_id", F.lit(True).alias("known"))
    return products.join(counts, "product_id", "full").select(
        "product_id", F.coalesce("known", F.lit(False)).alias("in_products"),
        F.coalesce("n", F.lit(0)).cast("long").alias("line_count"))


DIMENSION_COVERAGE_SQL = """
WITH c AS (SELECT order_item_product_id AS product_id, COUNT(DISTINCT order_item_id) AS n
           FROM order_lines GROUP BY 1)
SELECT COALESCE(p.product_id, c.product_id) AS product_id, p.product_id IS NOT NULL AS in_products,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS line_count
FROM products p FULL OUTER JOIN c ON p.product_id = c.product_id
"""


def order_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each customer's previous order.

    Each order gets its exact position within its customer (hot customers are
    range-split); the previous order is then an equi-join on position − 1
    rather than a ``lag`` window holding a whole customer in one task.
    """
    orders = (distinct_orders(spark, data_dir).where(F.col("order_customer_id").isNotNull())
              .select("order_id", "order_customer_id", "order_date"))
    ranked = positions_within_groups(orders, ["order_customer_id"], F.col("order_date"), ["order_id"])
    prev = ranked.select(F.col("order_customer_id").alias("c"), (F.col("pos") + 1).alias("next_pos"),
                         F.col("order_id").alias("prev_order_id"), F.col("order_date").alias("prev_date"))
    joined = ranked.join(prev, (ranked["order_customer_id"] == prev["c"]) & (ranked["pos"] == prev["next_pos"]), "left")
    return joined.select("order_id", "order_customer_id", "prev_order_id",
                         F.datediff(F.to_date("order_date"), F.to_date("prev_date")).cast("int").alias("days_since_prev"))


ORDER_GAP_DAYS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_customer_id IS NOT NULL),
w AS (SELECT order_id, order_customer_id, order_date,
             lag(order_id) OVER (PARTITION BY order_customer_id ORDER BY order_date, order_id) AS prev_order_id,
             lag(order_date) OVER (PARTITION BY order_customer_id ORDER BY order_date, order_id) AS prev_date FROM o)
SELECT order_id, order_customer_id, prev_order_id,
       CAST(date_diff('day', CAST(prev_date AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS days_since_prev
FROM w
"""


def order_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based row numbers of all orders by date then id, without a one-task global window."""
    orders = distinct_orders(spark, data_dir).select("order_id", "order_date")
    ranked = positions_within_groups(orders, [], F.col("order_date"), ["order_id"], pos_col="row_no")
    return ranked.select("order_id", F.col("order_date").cast("timestamp").alias("order_date"), "row_no")


ORDER_ROW_NUMBERS_SQL = """
SELECT order_id, order_date, row_number() OVER (ORDER BY order_date, order_id) - 1 AS row_no
FROM (SELECT DISTINCT order_id, order_date FROM shop_orders)
"""

# Sampling fractions of stratified_order_sample per normalised status; statuses
# not listed are never sampled.
SAMPLE_FRACTIONS = {code: (0.1 if code in FINISHED_STATUSES else 0.5) for code in STATUS_CODES}


def stratified_order_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Keep each order with its status's fraction, decided by a seeded hash of the order id.

    Unlike ``sampleBy`` the choice does not depend on partitioning or task
    retries, so the same seed always returns the same orders.
    """
    orders = distinct_orders(spark, data_dir).select("order_id", status_code("order_status").alias("status"))
    fraction = F.create_map(*[x for code, f in SAMPLE_FRACTIONS.items() for x in (F.lit(code), F.lit(f))])
    draw = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return orders.where(F.col("status").isNotNull() & (draw < F.coalesce(fraction[F.col("status")], F.lit(0.0))))

# --------------------------------------------------------------------------------------
# Statistics on orders and lines


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of quantity × list price as a prediction of the line subtotal, from one aggregation."""
    lines = (read_table(spark, data_dir, "order_lines").select("order_item_id", "order_item_quantity",
                                                              "order_item_subtotal", "order_item_product_price")
             .dropDuplicates(["order_item_id"]).where(F.col("order_item_product_price").isNotNull())
             .select((F.col("order_item_quantity") * F.col("order_item_product_price")).alias("p"),
                     F.col("order_item_subtotal").alias("a")))
    s = lines.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("p") - F.col("a")) ** 2).alias("sse"),
                  F.sum(F.abs(F.col("p") - F.col("a"))).alias("sae"), F.sum("a").alias("sa"),
                  F.sum(F.col("a") ** 2).alias("saa"), F.sum("p").alias("sp"), F.sum(F.col("p") ** 2).alias("spp"))
    mean_a = F.col("sa") / F.col("n")
    sst = F.col("saa") - F.col("n") * mean_a * mean_a
    ssreg = F.col("spp") - 2 * mean_a * F.col("sp") + F.col("n") * mean_a * mean_a
    return s.select((F.col("sse") / F.col("n")).alias("mse"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                    (F.col("sae") / F.col("n")).alias("mae"),
                    F.when(sst != 0, 1 - F.col("sse") / sst).alias("r2"),
                    (ssreg / F.col("n")).alias("explained_variance"))


REGRESSION_METRICS_SQL = """
WITH l AS (SELECT order_item_quantity * order_item_product_price AS p, order_item_subtotal AS a
           FROM (SELECT DISTINCT * FROM order_lines) WHERE order_item_product_price IS NOT NULL),
m AS (SELECT AVG(a) AS ma FROM l)
SELECT AVG((p - a) * (p - a)) AS mse, sqrt(AVG((p - a) * (p - a))) AS rmse, AVG(abs(p - a)) AS mae,
       1 - SUM((a - p) * (a - p)) / SUM((a - ma) * (a - ma)) AS r2,
       SUM((p - ma) * (p - ma)) / COUNT(*) AS explained_variance
FROM l, m
"""


def order_line_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of subtotal on quantity and unit price (normal equations, one pass)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    lines = (read_table(spark, data_dir, "order_lines").select("order_item_id", "order_item_quantity",
                                                              "order_item_subtotal", "order_item_product_price")
             .dropDuplicates(["order_item_id"]).where(F.col("order_item_product_price").isNotNull()))
    assembled = VectorAssembler(inputCols=["order_item_quantity", "order_item_product_price"],
                                outputCol="features").transform(lines)
    model = LinearRegression(featuresCol="features", labelCol="order_item_subtotal", solver="normal",
                             regParam=0.0, standardization=False).fit(assembled)
    r2 = float(model.summary.r2)
    rows = [("intercept", float(model.intercept), r2), ("quantity", float(model.coefficients[0]), r2),
            ("price", float(model.coefficients[1]), r2)]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")

# --------------------------------------------------------------------------------------
# Join strategies


def salted_product_join(spark: SparkSession, data_dir: str, rows_per_task: int = 1_000_000, hot_share: float = 0.01,
                        hot_min_rows: int = 1_000) -> DataFrame:
    """Inner join of lines to products where one product carries a tenth of the lines.

    Products holding at least ``hot_share`` of the lines are split over sub-keys of
    about ``rows_per_task`` lines (only their product rows are replicated), so no
    single task receives the hot product's lines.
    """
    from orchard.operators.joins import salted_join

    lines = read_table(spark, data_dir, "order_lines").select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_subtotal")
    products = read_table(spark, data_dir, "products").select("product_id", "product_name", "product_category_id")
    joined = salted_join(lines, products, "order_item_product_id", "product_id", rows_per_task,
                         share=hot_share, min_rows=hot_min_rows)
    return joined.select("order_item_id", "order_item_product_id", "order_item_subtotal", "product_name",
                         "product_category_id")


SALTED_PRODUCT_JOIN_SQL = """
SELECT l.order_item_id, l.order_item_product_id, l.order_item_subtotal, p.product_name, p.product_category_id
FROM order_lines l JOIN products p ON l.order_item_product_id = p.product_id
"""


def null_key_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of every order row to its customer; null customer ids skip the shuffle."""
    from orchard.operators.joins import null_bypass_left_join

    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "order_customer_id", "order_status")
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_state", "customer_city")
    joined = null_bypass_left_join(orders, customers, "order_customer_id", "customer_id")
    return joined.select("order_id", "order_customer_id", "order_status", "customer_state", "customer_city")


NULL_KEY_ORDER_JOIN_SQL = """
SELECT o.order_id, o.order_customer_id, o.order_status, c.customer_state, c.customer_city
FROM shop_orders o LEFT JOIN shop_customers c ON o.order_customer_id = c.customer_id
"""


def price_band_join(lines: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach the band whose inclusive [low, high] holds each line's unit price; null when none.

    ``bands`` has columns band, low, high. Every line is kept once.
    """
    from orchard.operators.joins import range_lookup

    points = lines.select("order_item_id", "order_item_product_price")
    return range_lookup(points, "order_item_product_price", bands, "low", "high").select(
        "order_item_id", "order_item_product_price", "band")

# --------------------------------------------------------------------------------------
# Documents, labels and bins


def _xml_escape(c):
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def order_xml_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its lines, sorted by line id, as one escaped XML document.

    Lines are gathered per order on the join's partitioning; an order's lines
    are few, so the collected list is small.
    """
    orders = distinct_orders(spark, data_dir)
    lines = distinct_lines(spark, data_dir, ["order_item_product_id", "order_item_quantity", "order_item_subtotal"])
    line_xml = F.concat(
        F.lit('<line id="'), _xml_escape(F.col("order_item_id").cast("string")),
        F.lit('" product="'), _xml_escape(F.col("order_item_product_id").cast("string")),
        F.lit('" quantity="'), _xml_escape(F.col("order_item_quantity").cast("string")),
        F.lit('" subtotal="'), money("order_item_subtotal").cast("string"), F.lit('"/>'))
    grouped = (lines_with_orders(orders, lines)
               .groupBy("order_id", "order_date", "order_status")
               .agg(F.array_sort(F.collect_list(F.struct("order_item_id", line_xml.alias("x")))).alias("ls")))
    status_attr = F.when(F.col("order_status").isNull(), F.lit("")).otherwise(
        F.concat(F.lit(' status="'), _xml_escape(F.col("order_status")), F.lit('"')))
    xml = F.concat(F.lit('<order id="'), F.col("order_id").cast("string"),
                   F.lit('" date="'), F.date_format("order_date", "yyyy-MM-dd"), F.lit('"'), status_attr, F.lit(">"),
                   F.array_join(F.transform("ls", lambda e: e["x"]), ""), F.lit("</order>"))
    return grouped.select("order_id", xml.alias("xml"))


def _duck_escape(expr: str) -> str:
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("''", "&apos;")):
        expr = f"replace({expr}, '{raw}', '{entity}')"
    return expr


ORDER_XML_DOCUMENTS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT o.order_id,
  '<order id="' || o.order_id || '" date="' || strftime(o.order_date, '%Y-%m-%d') || '"' ||
  CASE WHEN o.order_status IS NULL THEN '' ELSE ' status="' || {_duck_escape('o.order_status')} || '"' END || '>' ||
  string_agg('<line id="' || l.order_item_id || '" product="' || l.order_item_product_id || '" quantity="' ||
             l.order_item_quantity || '" subtotal="' || CAST(CAST(l.order_item_subtotal AS DECIMAL(18,2)) AS VARCHAR)
             || '"/>', '' ORDER BY l.order_item_id) || '</order>' AS xml
FROM l JOIN o ON l.order_item_order_id = o.order_id
GROUP BY o.order_id, o.order_date, o.order_status
"""

# Keyword rules of product_name_labels, tried in this order; the first rule with a
# matching word wins. A word matches a keyword itself or the keyword plus "s".
PRODUCT_LABEL_RULES = [
    ("footwear", ["boot", "sneaker", "sock"]),
    ("apparel", ["jacket", "vest", "cap", "glove"]),
    ("camping", ["tent", "stove", "lamp", "rope", "mat", "chair"]),
    ("water", ["kayak", "paddle"]),
    ("sports", ["ball", "racket", "net", "board"]),
]
OTHER_LABEL = "other"


def _word_pattern(words: list[str]) -> str:
    return r"(^|[^\p{L}])(" + "|".join(words) + r")s?([^\p{L}]|$)"


def product_name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product by the first keyword rule matching a word of its lower-cased name.

    The rules become one chained CASE expression, evaluated inside generated code.
    """
    products = read_table(spark, data_dir, "products").select("product_id", "product_name")
    name = F.lower(F.col("product_name"))
    label = F.lit(OTHER_LABEL)
    for rule_label, words in reversed(PRODUCT_LABEL_RULES):
        label = F.when(name.rlike(_word_pattern(words)), F.lit(rule_label)).otherwise(label)
    return products.select("product_id", label.alias("label"))


PRODUCT_NAME_LABELS_SQL = ("SELECT product_id, CASE "
                           + " ".join(f"WHEN regexp_matches(lower(product_name), '{_word_pattern(w)}') THEN '{lab}'"
                                      for lab, w in PRODUCT_LABEL_RULES)
                           + f" ELSE '{OTHER_LABEL}' END AS label FROM products")


def price_rescale_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices rescaled to 0–100 within their category; the per-category range is a grouped aggregate joined back."""
    products = (read_table(spark, data_dir, "products")
                .select("product_id", "product_category_id", "product_price")
                .where(F.col("product_price").isNotNull()))
    ranges = products.groupBy("product_category_id").agg(F.min("product_price").alias("lo"),
                                                         F.max("product_price").alias("hi"))
    scaled = F.when(F.col("hi") != F.col("lo"),
                    100 * (F.col("product_price") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return products.join(ranges, "product_category_id").select(
        "product_id", "product_category_id", "product_price", scaled.alias("scaled"))


PRICE_RESCALE_BY_CATEGORY_SQL = """
WITH p AS (SELECT product_id, product_category_id, product_price,
                  MIN(product_price) OVER (PARTITION BY product_category_id) AS lo,
                  MAX(product_price) OVER (PARTITION BY product_category_id) AS hi
           FROM products WHERE product_price IS NOT NULL)
SELECT product_id, product_category_id, product_price,
       CASE WHEN hi <> lo THEN 100 * (product_price - lo) / (hi - lo) END AS scaled FROM p
"""

# Edges of product_price_bins: bin i holds prices in [edge i, edge i + 1).
PRICE_BIN_EDGES = [0.0, 10.0, 50.0, 100.0, 500.0, float("inf")]


def bin_of(value, edges: list[float]):
    """0-based bin of ``value`` for half-open bins between sorted ``edges``; null outside or for null."""
    inner = F.array(*[F.lit(e) for e in edges[1:-1]])
    inside = (value >= F.lit(edges[0])) & (value < F.lit(edges[-1]))
    return F.when(inside, F.size(F.filter(inner, lambda e: e <= value))).cast("int")


def product_price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price bin by fixed edges."""
    products = read_table(spark, data_dir, "products").select("product_id", "product_price")
    return products.select("product_id", "product_price", bin_of(F.col("product_price"), PRICE_BIN_EDGES).alias("bin"))


PRODUCT_PRICE_BINS_SQL = """
SELECT product_id, product_price,
       CAST(CASE WHEN product_price >= 0 AND product_price < 10 THEN 0 WHEN product_price >= 10 AND product_price < 50 THEN 1
            WHEN product_price >= 50 AND product_price < 100 THEN 2 WHEN product_price >= 100 AND product_price < 500 THEN 3
            WHEN product_price >= 500 AND product_price < 'inf'::DOUBLE THEN 4 END AS INTEGER) AS bin
FROM products
"""


def status_state_chisq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence between order status and customer state.

    Spark's ``ChiSquareTest`` builds the contingency table from (state, status)
    counts, so only the table's cells reach the driver.
    """
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.stat import ChiSquareTest

    orders = distinct_orders(spark, data_dir).select("order_customer_id", status_or_none("order_status").alias("status"))
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_state")
    pairs = orders.join(customers, orders["order_customer_id"] == customers["customer_id"]).select("status", "customer_state")
    indexed = StringIndexer(inputCols=["status", "customer_state"], outputCols=["label", "state_index"]).fit(pairs).transform(pairs)
    features = VectorAssembler(inputCols=["state_index"], outputCol="features").transform(indexed)
    test = ChiSquareTest.test(features, "features", "label", flatten=True)
    return test.select(F.col("statistic").cast("double").alias("statistic"),
                       F.col("degreesOfFreedom").cast("int").alias("dof"),
                       F.col("pValue").cast("double").alias("p_value"))
