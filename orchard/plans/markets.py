"""Stock-order jobs that follow prices and holdings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.retail import money
from orchard.operators.running import running_max, running_sum
from orchard.plans.trades import _ORDERS_SQL, trade_orders


def symbol_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's deepest fall from the highest price so far, with the peak and the low.

    Times and ids are negated inside the compared structs, so of equal prices or falls the earliest order wins.
    """
    priced = trade_orders(spark, data_dir).where("price > 0").select("symbol", "order_time", "order_id", "price")
    when = F.struct((-F.unix_micros("order_time")).alias("time"), (-F.col("order_id")).alias("id"))
    peaks = running_max(priced, ["symbol"], ["order_time", "order_id"], F.date_trunc("hour", "order_time"),
                        F.struct("price", when.alias("when")), "peak")
    fall = F.struct((1 - F.col("price") / F.col("peak.price")).alias("fall"), when.alias("when"), "price", "peak")
    return peaks.groupBy("symbol").agg(F.max(fall).alias("low")).select(
        "symbol", F.col("low.fall").alias("drawdown"),
        F.timestamp_micros(-F.col("low.peak.when.time")).alias("peak_time"), F.col("low.peak.price").alias("peak_price"),
        F.timestamp_micros(-F.col("low.when.time")).alias("low_time"), F.col("low.price").alias("low_price"))


SYMBOL_DRAWDOWN_SQL = _ORDERS_SQL + """
, peaks AS (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY order_time, order_id) AS peak FROM o WHERE price > 0),
falls AS (SELECT *, 1 - price / peak AS fall FROM peaks),
l AS (SELECT symbol, max(fall) AS drawdown, arg_min(order_time, (-fall, order_time, order_id)) AS low_time,
             arg_min(order_id, (-fall, order_time, order_id)) AS low_id,
             arg_min(price, (-fall, order_time, order_id)) AS low_price,
             arg_min(peak, (-fall, order_time, order_id)) AS peak_price FROM falls GROUP BY symbol)
SELECT l.symbol, drawdown, min(o.order_time) AS peak_time, peak_price, low_time, low_price
FROM l JOIN o ON o.symbol = l.symbol AND o.price = l.peak_price AND (o.order_time, o.order_id) <= (low_time, low_id)
GROUP BY ALL
"""


def realised_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of each client and symbol when the nth unit sold is paired with the nth unit bought.

    The pairs are the first units of either side, as many as the smaller side has. So no pair has to be formed: the
    profit is what those units were sold for less what they were bought for.
    """
    keys = ["client_id", "symbol"]
    orders = trade_orders(spark, data_dir).select(*keys, "is_buy", "order_time", "order_id", "price",
                                                  F.col("amount").cast("long").alias("amount"))
    lined = running_sum(orders, [*keys, "is_buy"], ["order_time", "order_id"], F.to_date("order_time"),
                        F.col("amount"), "upto")
    totals = orders.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_buy"), F.col("amount")).otherwise(0)).alias("bought"),
        F.sum(F.when(F.col("is_buy"), 0).otherwise(F.col("amount"))).alias("sold"))
    closed = F.least("bought", "sold")
    units = F.greatest(F.lit(0), F.least("amount", closed - F.col("upto") + F.col("amount")))
    value = money("price") * units.cast("decimal(18,0)") * F.when(F.col("is_buy"), -1).otherwise(1)
    return lined.join(totals, keys).groupBy(*keys).agg(
        F.first(closed).alias("closed_units"), F.sum(value).cast("decimal(38,2)").alias("profit"),
        F.first(F.col("bought") - F.col("sold")).alias("open_units"))


REALISED_PROFIT_SQL = _ORDERS_SQL + """
, u AS (SELECT client_id, symbol, is_buy, price, unnest(range(amount)) AS unit, order_time, order_id FROM o),
n AS (SELECT *, row_number() OVER (PARTITION BY client_id, symbol, is_buy ORDER BY order_time, order_id, unit) AS nth FROM u),
pairs AS (SELECT b.client_id, b.symbol, CAST(s.price AS DECIMAL(18,2)) - CAST(b.price AS DECIMAL(18,2)) AS gain
          FROM n b JOIN n s ON b.is_buy AND NOT s.is_buy AND b.client_id = s.client_id AND b.symbol = s.symbol AND b.nth = s.nth),
g AS (SELECT client_id, symbol, count(*) AS closed, sum(gain) AS gain FROM pairs GROUP BY ALL)
SELECT o.client_id, o.symbol, coalesce(any_value(closed), 0) AS closed_units,
       CAST(coalesce(any_value(gain), 0) AS DECIMAL(38,2)) AS profit,
       CAST(sum(CASE WHEN is_buy THEN amount ELSE -amount END) AS BIGINT) AS open_units
FROM o LEFT JOIN g ON g.client_id = o.client_id AND g.symbol = o.symbol GROUP BY 1, 2
"""


def watchlist_moves(bars: DataFrame, lists: DataFrame, move: float = 0.05) -> DataFrame:
    """Daily bars that rose or fell by at least ``move``, for every client whose list has the symbol.

    ``bars`` has symbol, trade_date, open_price and close_price; ``lists`` has client_id and an array of distinct symbols.
    The lists are exploded, so that the symbols meet in an ordinary join instead of a search through every list.
    """
    changes = bars.where("open_price <> 0").select(
        "symbol", "trade_date", (F.col("close_price") / F.col("open_price") - 1).alias("change"))
    watched = lists.select("client_id", F.explode("symbols").alias("symbol"))
    return (watched.join(changes.where(F.abs("change") >= move), "symbol")
            .select("client_id", "symbol", "trade_date", "change"))
