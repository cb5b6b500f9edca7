"""Parsing raw stock-order lines: time,order_id,client_id,symbol,amount,price,B|S."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field patterns of a valid order line, in field order.
TIME_FIELD = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DIGITS = r"^\d+$"
DECIMAL = r"^\d+(\.\d+)?$"
SIDES = ("B", "S")
ORDER_COLUMNS = ["order_id", "order_time", "client_id", "symbol", "amount", "price", "is_buy", "received_at"]


def parse_orders(raw: DataFrame) -> DataFrame:
    """Raw rows with typed fields and ``valid`` (exactly seven well-formed comma-separated fields)."""
    f = F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1)

    def field(i: int):
        return F.get(f, i)
    valid = ((F.size(f) == 7) & field(0).rlike(TIME_FIELD) & field(1).rlike(DIGITS) & field(2).rlike(DIGITS)
             & (F.length(field(3)) > 0) & field(4).rlike(DIGITS) & field(5).rlike(DECIMAL)
             & field(6).isin(*SIDES))
    order_time = F.try_to_timestamp(field(0), F.lit("yyyy-MM-dd HH:mm:ss"))
    typed = raw.select(
        F.col("received_at").cast("timestamp").alias("received_at"), "line",
        field(1).try_cast("long").alias("order_id"), order_time.alias("order_time"),
        field(2).try_cast("long").alias("client_id"), field(3).alias("symbol"),
        field(4).try_cast("int").alias("amount"), field(5).try_cast("double").alias("price"),
        (field(6) == "B").alias("is_buy"), F.coalesce(valid, F.lit(False)).alias("_v"))
    ok = (F.col("_v") & F.col("order_id").isNotNull() & F.col("client_id").isNotNull()
          & F.col("amount").isNotNull() & F.col("order_time").isNotNull())
    return typed.withColumn("valid", ok).drop("_v")


def earliest_orders(parsed: DataFrame) -> DataFrame:
    """One row per valid order id: its earliest received copy (ties by line)."""
    valid = parsed.where("valid")
    first = valid.groupBy("order_id").agg(F.min(F.struct("received_at", "line", *[
        c for c in ORDER_COLUMNS if c not in ("order_id", "received_at")])).alias("f"))
    return first.select("order_id", *[F.col(f"f.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"]) \
        .select(*ORDER_COLUMNS)


def orders(raw: DataFrame) -> DataFrame:
    """Valid, de-duplicated orders of a raw trade table."""
    return earliest_orders(parse_orders(raw))
