"""Stock-order batch jobs over the valid, de-duplicated orders of the trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.positions import positions_within_groups
from orchard.sources.trades import orders
from orchard.tables import read_table


def trade_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated orders (earliest received copy of each order id)."""
    return orders(read_table(spark, data_dir, "trade_orders"))


_ORDERS_SQL = r"""
WITH p AS (SELECT received_at, line, string_split(line, ',') AS f FROM trade_orders),
v AS (SELECT received_at, line, TRY_CAST(f[2] AS BIGINT) AS order_id, CAST(try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS order_time,
             TRY_CAST(f[3] AS BIGINT) AS client_id, f[4] AS symbol, TRY_CAST(f[5] AS INTEGER) AS amount,
             TRY_CAST(f[6] AS DOUBLE) AS price, f[7] = 'B' AS is_buy
      FROM p WHERE len(f) = 7 AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND regexp_full_match(f[2], '\d+') AND regexp_full_match(f[3], '\d+') AND length(f[4]) > 0
        AND regexp_full_match(f[5], '\d+') AND regexp_full_match(f[6], '\d+(\.\d+)?') AND f[7] IN ('B', 'S')),
o AS (SELECT order_id, arg_min(order_time, (received_at, line)) AS order_time, arg_min(client_id, (received_at, line)) AS client_id,
             arg_min(symbol, (received_at, line)) AS symbol, arg_min(amount, (received_at, line)) AS amount,
             arg_min(price, (received_at, line)) AS price, arg_min(is_buy, (received_at, line)) AS is_buy,
             MIN(received_at) AS received_at
      FROM v GROUP BY order_id)
"""

TRADE_PARSE_SQL = _ORDERS_SQL + "SELECT * FROM o"


def symbol_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, volume, trade count and time of the first high per symbol and UTC day.

    One aggregation: open and close are the min and max of (time, id) structs,
    the peak the min over (−price, time, id).
    """
    o = trade_orders(spark, data_dir)
    bars = o.groupBy("symbol", F.to_date("order_time").alias("trade_date")).agg(
        F.min(F.struct("order_time", "order_id", "price")).alias("first"),
        F.max(F.struct("order_time", "order_id", "price")).alias("last"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.sum("amount").cast("long").alias("volume"), F.count(F.lit(1)).alias("trades"),
        F.min(F.struct((-F.col("price")).alias("p"), "order_time", "order_id")).alias("peak"))
    return bars.select("symbol", "trade_date", F.col("first.price").alias("open_price"), "high_price", "low_price",
                       F.col("last.price").alias("close_price"), "volume", "trades",
                       F.col("peak.order_time").alias("peak_time"))


SYMBOL_DAILY_BARS_SQL = _ORDERS_SQL + """
SELECT symbol, CAST(order_time AS DATE) AS trade_date, arg_min(price, (order_time, order_id)) AS open_price,
       MAX(price) AS high_price, MIN(price) AS low_price, arg_max(price, (order_time, order_id)) AS close_price,
       CAST(SUM(amount) AS BIGINT) AS volume, COUNT(*) AS trades, arg_min(order_time, (-price, order_time, order_id)) AS peak_time
FROM o GROUP BY 1, 2
"""


def previous_trade_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, the price of the symbol's previous order by (order_time, order_id): an as-of lookup.

    Orders get exact positions within their symbol (the hot symbol is range-split),
    and the previous order is an equi-join on position − 1.
    """
    o = trade_orders(spark, data_dir).select("order_id", "symbol", "price", "order_time")
    ranked = positions_within_groups(o, ["symbol"], F.col("order_time"), ["order_id"])
    prev = ranked.select(F.col("symbol").alias("s"), (F.col("pos") + 1).alias("p"),
                         F.col("order_id").alias("prev_order_id"), F.col("price").alias("prev_price"))
    joined = ranked.join(prev, (ranked["symbol"] == prev["s"]) & (ranked["pos"] == prev["p"]), "left")
    return joined.select("order_id", "symbol", "price", "prev_order_id", "prev_price",
                         (F.col("price") - F.col("prev_price")).alias("price_change"))


PREVIOUS_TRADE_PRICE_SQL = _ORDERS_SQL + """
, w AS (SELECT order_id, symbol, price, lag(order_id) OVER (PARTITION BY symbol ORDER BY order_time, order_id) AS prev_order_id,
               lag(price) OVER (PARTITION BY symbol ORDER BY order_time, order_id) AS prev_price FROM o)
SELECT order_id, symbol, price, prev_order_id, prev_price, price - prev_price AS price_change FROM w
"""


def trade_amount_last_minute(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Amount and count of the symbol's orders in [t − 60 s, t] for each order at time t.

    Per-second totals are computed first; each order then sums the seconds of
    its symbol within the minute through a bucketed range join, so no window
    holds a whole symbol.
    """
    o = trade_orders(spark, data_dir).select("order_id", "symbol", "order_time", "amount")
    per_second = (o.groupBy("symbol", F.col("order_time").alias("sec"))
                  .agg(F.sum("amount").alias("a"), F.count(F.lit(1)).alias("c")))
    bucket = F.floor(F.unix_seconds(F.col("sec")) / seconds)
    right = per_second.select("symbol", "sec", "a", "c", bucket.alias("b"))
    left = o.withColumn("b", F.explode(F.array(F.floor(F.unix_seconds("order_time") / seconds),
                                               F.floor(F.unix_seconds("order_time") / seconds) - 1)))
    cond = ((left["symbol"] == right["symbol"]) & (left["b"] == right["b"]) & (right["sec"] <= left["order_time"])
            & (right["sec"] >= left["order_time"] - F.expr(f"INTERVAL {seconds} SECONDS")))
    joined = left.join(right, cond)
    return (joined.groupBy("order_id", left["symbol"], "order_time")
            .agg(F.sum("a").cast("long").alias("minute_amount"), F.sum("c").cast("long").alias("minute_orders"))
            .select("order_id", "symbol", "order_time", "minute_amount", "minute_orders"))


TRADE_AMOUNT_LAST_MINUTE_SQL = _ORDERS_SQL + """
SELECT a.order_id, a.symbol, a.order_time, CAST(SUM(b.amount) AS BIGINT) AS minute_amount, COUNT(*) AS minute_orders
FROM o a JOIN o b ON a.symbol = b.symbol AND b.order_time <= a.order_time AND b.order_time >= a.order_time - INTERVAL 60 SECOND
GROUP BY 1, 2, 3
"""


def symbol_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moments per symbol and the covariance and correlation of amount with price (mergeable aggregates)."""
    o = trade_orders(spark, data_dir).select("symbol", "price", F.col("amount").cast("double").alias("amount"))
    s = o.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"), F.var_samp("price").alias("var_samp"),
        F.var_pop("price").alias("var_pop"), F.skewness("price").alias("_skew"), F.kurtosis("price").alias("_kurt"),
        F.covar_samp("amount", "price").alias("covar_samp"), F.covar_pop("amount", "price").alias("_cov"),
        F.var_pop("amount").alias("_va"))
    ok = F.col("var_pop") > 0
    corr_ok = ok & (F.col("_va") > 0) & (F.col("n") >= 2)
    return s.select("symbol", "n", "mean_price", "var_samp", "var_pop",
                    F.when(ok, F.col("_skew")).alias("skewness"), F.when(ok, F.col("_kurt")).alias("kurtosis"),
                    "covar_samp", F.when(corr_ok, F.col("_cov") / F.sqrt(F.col("var_pop") * F.col("_va"))).alias("corr"))


SYMBOL_PRICE_STATS_SQL = _ORDERS_SQL + """
, m AS (SELECT symbol, AVG(price) AS mu FROM o GROUP BY 1),
c AS (SELECT o.symbol, COUNT(*) AS n, AVG(price - mu) AS z, AVG((price - mu) ^ 2) AS m2, AVG((price - mu) ^ 3) AS m3,
             AVG((price - mu) ^ 4) AS m4 FROM o JOIN m USING (symbol) GROUP BY 1)
SELECT o.symbol, COUNT(*) AS n, AVG(price) AS mean_price, var_samp(price) AS var_samp, var_pop(price) AS var_pop,
       CASE WHEN any_value(c.m2) > 0 THEN any_value(c.m3) / pow(any_value(c.m2), 1.5) END AS skewness,
       CASE WHEN any_value(c.m2) > 0 THEN any_value(c.m4) / pow(any_value(c.m2), 2) - 3 END AS kurtosis,
       covar_samp(amount, price) AS covar_samp,
       CASE WHEN COUNT(*) >= 2 AND var_pop(price) > 0 AND var_pop(amount) > 0 THEN corr(amount, price) END AS corr
FROM o JOIN c USING (symbol) GROUP BY o.symbol
"""


def symbol_price_series(spark: SparkSession, data_dir: str, level: float = 100.0) -> DataFrame:
    """Per symbol over its daily bars: the day of the highest price, the share of days closing above ``level``,
    the correlation of daily high with volume, the highest close and the mean close."""
    bars = symbol_daily_bars(spark, data_dir)
    s = bars.groupBy("symbol").agg(
        F.min(F.struct((-F.col("high_price")).alias("h"), "trade_date")).alias("peak"),
        F.avg(F.when(F.col("close_price") > level, 1.0).otherwise(0.0)).alias("share_days_above"),
        F.covar_pop("high_price", F.col("volume").cast("double")).alias("_c"), F.var_pop("high_price").alias("_vh"),
        F.var_pop(F.col("volume").cast("double")).alias("_vv"), F.max("close_price").alias("max_close"),
        F.avg("close_price").alias("mean_close"), F.count(F.lit(1)).alias("days"))
    corr = F.when((F.col("_vh") > 0) & (F.col("_vv") > 0), F.col("_c") / F.sqrt(F.col("_vh") * F.col("_vv")))
    return s.select("symbol", "days", F.col("peak.trade_date").alias("peak_day"), "share_days_above",
                    corr.alias("high_volume_corr"), "max_close", "mean_close")


SYMBOL_PRICE_SERIES_SQL = SYMBOL_DAILY_BARS_SQL.replace("SELECT symbol, CAST(order_time AS DATE) AS trade_date", ", bars AS (SELECT symbol, CAST(order_time AS DATE) AS trade_date", 1).rstrip() + """)
SELECT symbol, COUNT(*) AS days, arg_min(trade_date, (-high_price, trade_date)) AS peak_day,
       AVG(CASE WHEN close_price > 100.0 THEN 1.0 ELSE 0.0 END) AS share_days_above,
       CASE WHEN var_pop(high_price) > 0 AND var_pop(volume) > 0 THEN corr(high_price, volume) END AS high_volume_corr,
       MAX(close_price) AS max_close, AVG(close_price) AS mean_close
FROM bars GROUP BY 1
"""

# Layouts of the order time accepted by the lenient parser, tried in order.
LENIENT_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss"]


def parse_money_text(text) -> F.Column:
    """Money written with currency signs, thousands separators or spaces, as decimal(18,4); null if unreadable."""
    cleaned = F.regexp_replace(F.trim(text), r"[^0-9.\-]", "")
    return F.when(cleaned.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), cleaned).try_cast("decimal(18,4)")


def trade_lenient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade line that a lenient reading can type: fields trimmed, either date layout, money text
    cleaned; ``strict`` tells whether the line is also valid as written."""
    from orchard.sources.trades import parse_orders

    raw = read_table(spark, data_dir, "trade_orders")
    strict = parse_orders(raw).select("received_at", "line", F.col("valid").alias("strict"))
    fields = F.split(F.trim("line"), ",", -1)

    def field(i: int):
        return F.trim(F.get(fields, i))

    order_time = F.coalesce(*[F.try_to_timestamp(field(0), F.lit(fmt)) for fmt in LENIENT_TIME_FORMATS])
    typed = strict.select(
        "received_at", "line", "strict", order_time.alias("order_time"), field(1).try_cast("long").alias("order_id"),
        field(2).try_cast("long").alias("client_id"), field(3).alias("symbol"),
        field(4).try_cast("int").alias("amount"), parse_money_text(field(5)).alias("price"),
        F.upper(field(6)).alias("side"))
    ok = (F.size(fields) == 7) & F.col("order_time").isNotNull() & F.col("order_id").isNotNull() \
        & F.col("client_id").isNotNull() & (F.length("symbol") > 0) & F.col("amount").isNotNull() \
        & F.col("price").isNotNull() & F.col("side").isin("B", "S")
    return typed.where(ok).select("received_at", "order_id", "order_time", "client_id", "symbol", "amount", "price",
                                  "side", "strict")
