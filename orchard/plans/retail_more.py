"""More shop reports: SQL subqueries, grouping sets, frequent items, set operations, lookups, date parts, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.retail import MONEY_TOTAL, money, month_text, status_code
from orchard.plans.retail import distinct_lines, distinct_orders, lines_with_orders
from orchard.session import work_path
from orchard.tables import read_table

BIG_SPENDERS_SPARK_SQL = """
WITH totals AS (
  SELECT o.order_customer_id AS customer_id, CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total
  FROM {lines} l JOIN {orders} o ON l.order_item_order_id = o.order_id
  WHERE o.order_customer_id IS NOT NULL GROUP BY o.order_customer_id)
SELECT c.customer_id, c.customer_state, t.total
FROM {customers} c JOIN totals t ON t.customer_id = c.customer_id
WHERE t.total > (SELECT AVG(total) FROM totals)
  AND EXISTS (SELECT 1 FROM {canceled} o WHERE o.order_customer_id = c.customer_id
              AND upper(trim(o.order_status)) = 'CANCELED')
  AND c.customer_state IN (SELECT customer_state FROM {states} GROUP BY customer_state HAVING COUNT(*) >= 10)
"""


def big_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers spending more than the average customer, with a canceled order, in a state of at least ten customers.

    Written with a scalar subquery, a correlated EXISTS and an IN subquery;
    Spark decorrelates them into joins. Each table reference gets its own
    read, so the references never share attributes.
    """
    return spark.sql(BIG_SPENDERS_SPARK_SQL,
                     lines=distinct_lines(spark, data_dir, ["order_item_subtotal"]),
                     orders=distinct_orders(spark, data_dir),
                     canceled=read_table(spark, data_dir, "shop_orders"),
                     customers=read_table(spark, data_dir, "shop_customers"),
                     states=read_table(spark, data_dir, "shop_customers"))


BIG_SPENDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
totals AS (SELECT o.order_customer_id AS customer_id, CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total
           FROM l JOIN o ON l.order_item_order_id = o.order_id WHERE o.order_customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.customer_state, t.total FROM shop_customers c JOIN totals t ON t.customer_id = c.customer_id
WHERE t.total > (SELECT AVG(total) FROM totals)
  AND EXISTS (SELECT 1 FROM o WHERE o.order_customer_id = c.customer_id AND upper(trim(o.order_status)) = 'CANCELED')
  AND c.customer_state IN (SELECT customer_state FROM shop_customers GROUP BY 1 HAVING COUNT(*) >= 10)
"""


def order_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders counted by (state, month), by state and by month in one GROUPING SETS aggregation."""
    orders = distinct_orders(spark, data_dir)
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_state")
    base = orders.join(customers, orders["order_customer_id"] == customers["customer_id"]).select(
        "customer_state", month_text("order_date").alias("order_month"))
    return spark.sql("""
        SELECT customer_state, order_month, CAST(grouping_id() AS INT) AS grouping_level, COUNT(*) AS orders
        FROM {base} GROUP BY GROUPING SETS ((customer_state, order_month), (customer_state), (order_month))""",
                     base=base)


ORDER_GROUPING_SETS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
b AS (SELECT c.customer_state, strftime(o.order_date, '%Y-%m') AS order_month FROM o JOIN shop_customers c ON c.customer_id = o.order_customer_id)
SELECT customer_state, order_month, CAST(GROUPING(customer_state) * 2 + GROUPING(order_month) AS INTEGER) AS grouping_level,
       COUNT(*) AS orders
FROM b GROUP BY GROUPING SETS ((customer_state, order_month), (customer_state), (order_month))
"""


def frequent_products(spark: SparkSession, data_dir: str, support: float = 0.02) -> DataFrame:
    """Products on at least ``support`` of the distinct lines.

    ``freqItems`` proposes candidates in one pass (it may include false
    positives, never misses); they are then counted exactly. At most
    1 / ``support`` candidates exist, so they are broadcast.
    """
    lines = read_table(spark, data_dir, "order_lines").select("order_item_id", "order_item_product_id") \
        .dropDuplicates(["order_item_id"]).persist()
    candidates = lines.stat.freqItems(["order_item_product_id"], support).first()[0]
    n = lines.count()
    cand = spark.createDataFrame([(int(c),) for c in candidates if c is not None], "order_item_product_id bigint")
    counts = (lines.join(F.broadcast(cand), "order_item_product_id", "left_semi")
              .groupBy(F.col("order_item_product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("lines")))
    return counts.where(F.col("lines") >= F.lit(support * n)).select(
        "product_id", "lines", (F.col("lines") / F.lit(float(n))).alias("share"))


FREQUENT_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), n AS (SELECT COUNT(*) AS n FROM l),
c AS (SELECT order_item_product_id AS product_id, COUNT(*) AS lines FROM l GROUP BY 1)
SELECT product_id, lines, lines / n.n AS share FROM c, n WHERE lines >= 0.02 * n.n
"""


def _customers_in_year(orders: DataFrame, year: int) -> DataFrame:
    return orders.where(F.year("order_date") == year).where(F.col("order_customer_id").isNotNull()).select(
        F.col("order_customer_id").alias("customer_id"))


def customer_year_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ordering in both years (INTERSECT), only in 2023 (EXCEPT) and only in 2024."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_date", "order_customer_id")
    y23, y24 = _customers_in_year(orders, 2023), _customers_in_year(orders, 2024)
    both = y23.intersect(y24).withColumn("segment", F.lit("both_years"))
    lost = y23.subtract(y24).withColumn("segment", F.lit("only_2023"))
    new = y24.subtract(y23).withColumn("segment", F.lit("only_2024"))
    return both.unionByName(lost).unionByName(new)


CUSTOMER_YEAR_OVERLAP_SQL = """
WITH a AS (SELECT order_customer_id AS customer_id FROM shop_orders WHERE year(order_date) = 2023 AND order_customer_id IS NOT NULL),
b AS (SELECT order_customer_id AS customer_id FROM shop_orders WHERE year(order_date) = 2024 AND order_customer_id IS NOT NULL)
SELECT customer_id, 'both_years' AS segment FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT customer_id, 'only_2023' FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT customer_id, 'only_2024' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def product_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product with its category name; the category id as text when the category is unknown (lookup with fallback)."""
    products = read_table(spark, data_dir, "products").select("product_id", "product_category_id")
    categories = read_table(spark, data_dir, "categories").select("category_id", "category_name")
    joined = products.join(categories, products["product_category_id"] == categories["category_id"], "left")
    return joined.select("product_id", F.coalesce(F.trim("category_name"),
                                                  F.col("product_category_id").cast("string")).alias("category"))


PRODUCT_CATEGORY_NAMES_SQL = """
SELECT p.product_id, COALESCE(trim(c.category_name, ' '), CAST(p.product_category_id AS VARCHAR)) AS category
FROM products p LEFT JOIN categories c ON c.category_id = p.product_category_id
"""


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each distinct order: parts, month end, days to it, quarter start and epoch seconds."""
    orders = distinct_orders(spark, data_dir).select("order_id", F.col("order_date").cast("timestamp").alias("ts"))
    d = F.to_date("ts")
    return orders.select(
        "order_id", F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.weekofyear(d).alias("iso_week"), F.dayofweek(d).alias("day_of_week"), F.last_day(d).alias("month_end"),
        F.datediff(F.last_day(d), d).alias("days_to_month_end"), F.trunc(d, "quarter").alias("quarter_start"),
        F.unix_seconds("ts").alias("epoch_seconds"), F.date_format("ts", "yyyy-MM-dd HH:mm").alias("minute_text"))


ORDER_CALENDAR_SQL = """
SELECT order_id, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, CAST(weekofyear(order_date) AS INTEGER) AS iso_week,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week, last_day(CAST(order_date AS DATE)) AS month_end,
       CAST(date_diff('day', CAST(order_date AS DATE), last_day(CAST(order_date AS DATE))) AS INTEGER) AS days_to_month_end,
       CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start, CAST(floor(epoch(order_date)) AS BIGINT) AS epoch_seconds,
       strftime(order_date, '%Y-%m-%d %H:%M') AS minute_text
FROM (SELECT DISTINCT * FROM shop_orders)
"""


def compact_orders(spark: SparkSession, data_dir: str, rows_per_file: int = 5_000_000,
                   target: str | None = None) -> DataFrame:
    """Rewrite distinct orders as files of about ``rows_per_file`` rows, each one date range sorted by date; list them.

    Range partitioning plus sorting within partitions gives each file a narrow
    min/max date, so date filters skip whole files. Returns one row per file
    with its rows and date range, read back from the written data.
    """
    target = target or work_path(spark, "compact_orders")
    orders = distinct_orders(spark, data_dir)
    files = -(-max(1, read_table(spark, data_dir, "shop_orders").count()) // rows_per_file)  # counted from file footers
    (orders.repartitionByRange(files, "order_date", "order_id").sortWithinPartitions("order_date", "order_id")
     .write.mode("errorifexists").parquet(target))
    back = spark.read.parquet(target).withColumn("file", F.input_file_name())
    return back.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("first_date"),
                                    F.max("order_date").alias("last_date"))


def order_value_by_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per normalised status code and month (the per-order values summed on the join's partitioning)."""
    orders = distinct_orders(spark, data_dir)
    lines = distinct_lines(spark, data_dir, ["order_item_subtotal"])
    joined = lines_with_orders(orders, lines)
    return joined.groupBy(status_code("order_status").alias("status"), month_text("order_date").alias("order_month")) \
        .agg(F.sum(money("order_item_subtotal")).cast(MONEY_TOTAL).alias("revenue"))


ORDER_VALUE_BY_STATUS_CODE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT upper(trim(o.order_status)) AS status, strftime(o.order_date, '%Y-%m') AS order_month,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM l JOIN o ON l.order_item_order_id = o.order_id GROUP BY 1, 2
"""


def approx_line_totals(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimated number, total and mean of line subtotals from a seeded hash sample, with 95% intervals.

    The sample is chosen by a hash of the line id, so it does not depend on
    partitioning; count and total are scaled by 1 / ``fraction``.
    """
    lines = read_table(spark, data_dir, "order_lines").select("order_item_id", "order_item_subtotal") \
        .dropDuplicates(["order_item_id"])
    draw = F.pmod(F.xxhash64("order_item_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    s = lines.where(draw < fraction).agg(F.count(F.lit(1)).alias("n"), F.sum("order_item_subtotal").alias("t"),
                                         F.avg("order_item_subtotal").alias("m"),
                                         F.stddev_samp("order_item_subtotal").alias("sd"))
    z = 1.96
    n, t, m, sd = F.col("n"), F.col("t"), F.col("m"), F.coalesce(F.col("sd"), F.lit(0.0))
    count_half = z * F.sqrt(n * (1 - fraction)) / fraction
    sum_half = z * F.sqrt(n * (1 - fraction) * (sd * sd + m * m)) / fraction
    mean_half = z * sd / F.sqrt(n)
    return s.select(F.explode(F.array(
        F.struct(F.lit("count").alias("measure"), (n / fraction).alias("estimate"), count_half.alias("half_width")),
        F.struct(F.lit("sum").alias("measure"), (t / fraction).alias("estimate"), sum_half.alias("half_width")),
        F.struct(F.lit("mean").alias("measure"), m.alias("estimate"), mean_half.alias("half_width")))).alias("e")) \
        .select("e.measure", "e.estimate", (F.col("e.estimate") - F.col("e.half_width")).alias("low"),
                (F.col("e.estimate") + F.col("e.half_width")).alias("high"))


def status_state_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table of normalised order status against customer state (one column per state)."""
    orders = distinct_orders(spark, data_dir).select(
        "order_customer_id", F.coalesce(status_code("order_status"), F.lit("NONE")).alias("status"))
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_state")
    pairs = orders.join(customers, orders["order_customer_id"] == customers["customer_id"])
    return pairs.stat.crosstab("status", "customer_state")
