"""How sales develop over the months."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.records import keyword_flags
from orchard.plans.retail import daily_product_revenue, finished_lines
from orchard.session import checkpoint_root
from orchard.tables import read_table


def monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold in finished orders by product_id and month, a month being a number that grows by one."""
    sold = finished_lines(spark, data_dir, ["order_item_product_id", "order_item_quantity"])
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    units = sold.groupBy(F.col("order_item_product_id").alias("product_id"), month.alias("month")).agg(
        F.sum("order_item_quantity").alias("units"))
    checkpoint_root(spark)
    return units.checkpoint()  # its users first need the latest month


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line over each product's monthly units, from its first sale on, and next month's forecast.

    Months without sales add nothing to the sums of units, and the sums of month numbers follow from the number of
    months, so no missing month is filled in.
    """
    units = monthly_units(spark, data_dir)
    last = units.agg(F.max("month")).first()[0] or 0
    sums = units.groupBy("product_id").agg(
        F.min("month").alias("first"), F.sum("units").alias("total"), F.sum(F.col("units") * F.col("month")).alias("moment"))
    n, total = F.lit(last + 1) - F.col("first"), F.col("total").cast("double")
    moment = F.col("moment") - F.col("first") * F.col("total")  # with months counted from 0
    slope = F.when(n > 1, (12 * moment - 6 * (n - 1) * total) / (n * (n * n - 1.0)))
    first_month = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return sums.select("product_id", first_month.alias("first_month"), n.cast("int").alias("months"),
                       F.col("total").alias("total_units"), slope.alias("slope"),
                       (total / n + F.coalesce(slope, F.lit(0.0)) * (n + 1) / 2).alias("forecast"))


_UNITS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT * FROM shop_orders),
u AS (SELECT order_item_product_id AS product_id, year(order_date) * 12 + month(order_date) - 1 AS month,
             sum(order_item_quantity) AS units
      FROM l JOIN o ON order_item_order_id = order_id WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED') GROUP BY ALL),
f AS (SELECT product_id, min(month) AS first FROM u GROUP BY ALL),
s AS (SELECT f.product_id, first, m.month - first AS x, coalesce(units, 0) AS y
      FROM f JOIN (SELECT unnest(range(min(month), max(month) + 1)) AS month FROM u) m ON m.month >= first
      LEFT JOIN u ON u.product_id = f.product_id AND u.month = m.month)
"""

PRODUCT_SALES_TREND_SQL = _UNITS_SQL + """
SELECT product_id, format('{:04d}-{:02d}', first // 12, first % 12 + 1) AS first_month, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(y) AS BIGINT) AS total_units, CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, x) + regr_slope(y, x) * count(*) ELSE sum(y) END AS forecast
FROM s GROUP BY product_id, first
"""


def product_median_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median of the slopes between any two months of each product, which single odd months hardly move.

    A product has at most one row for each month, so its group stays small however much it sells.
    """
    units = monthly_units(spark, data_dir)
    last = units.agg(F.max("month")).first()[0] or 0

    def trend(group: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros(last - group["month"].min() + 1)
        y[group["month"] - group["month"].min()] = group["units"]
        a, b = np.triu_indices(len(y), 1)
        slope = float(np.median((y[b] - y[a]) / (b - a))) if len(y) > 1 else None
        return pd.DataFrame({"product_id": group["product_id"].iloc[:1], "months": len(y), "median_slope": slope})

    return units.groupBy("product_id").applyInPandas(trend, "product_id long, months int, median_slope double")


PRODUCT_MEDIAN_TREND_SQL = _UNITS_SQL + """
SELECT a.product_id, CAST(max(a.x) + 1 AS INTEGER) AS months, median((b.y - a.y) / (b.x - a.x)) AS median_slope
FROM s a LEFT JOIN s b ON a.product_id = b.product_id AND a.x < b.x GROUP BY ALL
"""


def gini(amount: Column | str) -> Column:
    """Gini coefficient of a group's amounts: 0 if all are equal, near 1 if one holds everything. Nulls are left out."""

    @F.pandas_udf("double")
    def coefficient(values: pd.Series) -> float:
        x = np.sort(values.dropna().astype(float).to_numpy())
        if not len(x) or x.sum() == 0:
            return 0.0
        return float(2 * (np.arange(1, len(x) + 1) * x).sum() / (len(x) * x.sum()) - (len(x) + 1) / len(x))

    return coefficient(amount)


def revenue_evenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly each month's revenue falls on its days: at most 31 values reach the aggregate."""
    daily = daily_product_revenue(spark, data_dir).groupBy(F.col("order_date").alias("day")).agg(
        F.sum("product_revenue").alias("revenue"))
    return daily.groupBy(F.date_format("day", "yyyy-MM").alias("order_month")).agg(gini("revenue").alias("gini"))


def part_colour_sales(spark: SparkSession, data_dir: str,
                      colours: tuple[str, ...] = ("black", "white", "red", "green", "blue")) -> DataFrame:
    """Parts with each colour word in their names, and the units sold of them. Units are summed by part before the join."""
    sold = read_table(spark, data_dir, "lineitem").distinct().groupBy("l_partkey").agg(F.sum("l_quantity").alias("units"))
    parts = keyword_flags(read_table(spark, data_dir, "part").distinct(), "p_name", colours)
    found = parts.join(sold, F.col("p_partkey") == F.col("l_partkey"), "left").agg(*(
        F.struct(F.count_if(F.col(f"is_{c}")).alias("parts"),
                 F.coalesce(F.sum(F.when(F.col(f"is_{c}"), F.col("units"))), F.lit(0)).cast("double").alias("units")).alias(c)
        for c in colours))
    return found.select(F.explode(F.array(*(F.struct(F.lit(c).alias("colour"), f"{c}.parts", f"{c}.units") for c in colours)))
                        .alias("r")).select("r.*")


PART_COLOUR_SALES_SQL = """
SELECT colour, count(DISTINCT p_partkey) AS parts, CAST(coalesce(sum(l_quantity), 0) AS DOUBLE) AS units
FROM (SELECT unnest(['black', 'white', 'red', 'green', 'blue']) AS colour)
LEFT JOIN (SELECT DISTINCT * FROM part) p ON contains(lower(p_name), colour)
LEFT JOIN (SELECT DISTINCT * FROM lineitem) l ON l_partkey = p_partkey GROUP BY ALL
"""
