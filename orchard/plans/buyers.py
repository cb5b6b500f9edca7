"""Who buys what, and who comes back: baskets, cohorts, the risk of losing a customer, and orders without personal data."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.joins import null_bypass_left_join, salted_join
from orchard.plans.retail import distinct_lines, distinct_orders
from orchard.session import work_path, written
from orchard.tables import read_table

#: Spark setting with the secret behind customer tokens. Spark hides settings of such a name in its logs.
SECRET_SETTING = "spark.orchard.token.secret"


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Support, confidence and lift of every two products that share at least ``min_orders`` orders, both ways round.

    Products in fewer orders are left out before pairs are formed, and equal baskets are paired once.
    """
    lines = read_table(spark, data_dir, "order_lines")
    sold = written(spark, lines.select(F.col("order_item_order_id").alias("order_id"),
                                       F.col("order_item_product_id").alias("product_id")).distinct(), "sold_products")
    orders = sold.select("order_id").distinct().count()
    frequent = sold.groupBy(F.col("product_id").alias("product")).agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders)
    baskets = (salted_join(sold, frequent, "product_id", "product").groupBy("order_id")
               .agg(F.array_sort(F.collect_list(F.struct("product", "orders"))).alias("items"))
               .where(F.size("items") > 1).groupBy("items").agg(F.count(F.lit(1)).alias("times")))
    first = baskets.select("times", "items", F.posexplode("items").alias("at", "a"))
    pairs = first.select("times", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    together = pairs.groupBy("a", "b").agg(F.sum("times").alias("together")).where(F.col("together") >= min_orders)

    def row(a: str, b: str) -> Column:
        confidence = F.col("together") / F.col(f"{a}.orders")
        return F.struct(F.col(f"{a}.product").alias("product_a"), F.col(f"{b}.product").alias("product_b"),
                        F.col("together").alias("orders_together"), (F.col("together") / F.lit(orders)).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.col(f"{b}.orders") / F.lit(orders))).alias("lift"))

    return together.select(F.inline(F.array(row("a", "b"), row("b", "a"))))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_lines),
n AS (SELECT p, count(*) AS c FROM b GROUP BY 1), t AS (SELECT count(DISTINCT o) AS t FROM b),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS c FROM b x JOIN b y ON x.o = y.o AND x.p <> y.p GROUP BY ALL HAVING count(*) >= 5)
SELECT a AS product_a, pairs.b AS product_b, pairs.c AS orders_together, pairs.c / t AS support, pairs.c / na.c AS confidence,
       pairs.c / na.c / (nb.c / t) AS lift
FROM pairs JOIN n na ON na.p = a JOIN n nb ON nb.p = pairs.b CROSS JOIN t
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the customers who first ordered in the same month, the share that ordered in each month since.

    A customer is reduced to the set of its months, so neither copies nor busy customers cost anything more.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    customers = (read_table(spark, data_dir, "shop_orders").where("order_customer_id IS NOT NULL")
                 .groupBy("order_customer_id").agg(F.collect_set(month).alias("months")))
    first = F.array_min("months")
    active = (customers.select(first.alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_no")).agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_no") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "month_no", "active_customers", "cohort_size", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT order_customer_id AS c, date_trunc('month', order_date) AS m FROM shop_orders WHERE order_customer_id IS NOT NULL),
f AS (SELECT c, min(m) AS cohort FROM o GROUP BY 1), s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS month_no,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM o JOIN f USING (c) JOIN s USING (cohort) GROUP BY cohort, m, cohort_size
"""


def customer_token(secret: str):
    """A function from customer ids, as text, to their HMAC-SHA-256 under ``secret`` in lower-case hexadecimal digits.

    The secret travels inside the function. As a column it would show in query plans, which Spark logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def customer_token(ids: pd.Series) -> pd.Series:
        tokens = {i: hmac.digest(key, i.encode(), "sha256").hex() for i in ids.dropna().unique()}
        return pd.Series([tokens.get(i) for i in ids], dtype=object)

    return customer_token


def pseudonymous_orders(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Orders with a token in place of the customer, and the customer's state; a customer keeps its token.

    Without ``secret`` the one in the setting ``spark.orchard.token.secret`` counts. Anyone who knows the secret can find
    the customer behind a token, so set one before sharing the result: the default is public.
    """
    secret = secret if secret is not None else spark.conf.get(SECRET_SETTING, "change-me")
    states = read_table(spark, data_dir, "shop_customers").select("customer_id", "customer_state").distinct()
    orders = null_bypass_left_join(distinct_orders(spark, data_dir), states, "order_customer_id", "customer_id")
    token = customer_token(secret)(F.col("order_customer_id").cast("string"))
    return orders.select("order_id", F.col("order_date").cast("timestamp").alias("order_date"), token.alias("customer_token"),
                         "customer_state", "order_status")


#: What the churn model knows of a customer.
HISTORY = ("orders", "recent_orders", "idle_days", "known_days", "spent")


def customer_history(orders: DataFrame, lines: DataFrame, cutoff: str) -> DataFrame:
    """What each customer did before ``cutoff`` (the columns in HISTORY), and whether it has ordered since (churned)."""
    end = F.lit(cutoff).cast("timestamp")
    earlier = F.col("order_date") < end
    totals = lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(F.sum("order_item_subtotal").alias("total"))
    days = lambda time: F.log1p((F.unix_seconds(end) - F.unix_seconds(time.cast("timestamp"))) / 86400)
    when = F.when(earlier, F.col("order_date"))
    known = orders.where("order_customer_id IS NOT NULL").join(totals, "order_id", "left")
    return known.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.log1p(F.count(when)).alias("orders"),
        F.log1p(F.count_if(earlier & (F.col("order_date") >= end - F.expr("INTERVAL 90 DAYS")))).alias("recent_orders"),
        days(F.max(when)).alias("idle_days"), days(F.min(when)).alias("known_days"),
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(earlier, F.col("total"))), F.lit(0.0)), F.lit(0.0))).alias("spent"),
        (F.max("order_date") < end).alias("churned")).where("idle_days IS NOT NULL")


def fit_churn_model(history: DataFrame, model_path: str) -> None:
    """Learn from customers with a known end how likely one is to stop ordering, and save the model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    steps = [VectorAssembler(inputCols=list(HISTORY), outputCol="features"), LogisticRegression(regParam=0.01)]
    Pipeline(stages=steps).fit(history.withColumn("label", F.col("churned").cast("double"))).write().save(model_path)


def churn_risk(history: DataFrame, model_path: str) -> DataFrame:
    """``history`` with each customer's ``risk`` of ordering no more, by a saved model."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    scored = PipelineModel.load(model_path).transform(history)
    return scored.select(*history.columns, vector_to_array("probability")[1].alias("risk"))


def customer_churn(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00", model_path: str | None = None) -> DataFrame:
    """Risk of ordering nothing from ``cutoff`` on, for the customers whose id is divisible by 5; the others teach the model."""
    path = model_path or work_path(spark, "churn_model")
    history = written(spark, customer_history(
        distinct_orders(spark, data_dir), distinct_lines(spark, data_dir, ["order_item_subtotal"]), cutoff), "customer_history")
    fit_churn_model(history.where("customer_id % 5 <> 0"), path)
    return churn_risk(history.where("customer_id % 5 = 0"), path).select("customer_id", "churned", "risk")
