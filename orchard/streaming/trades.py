"""Streaming stock-order jobs over a folder of JSON-lines text files (received_at, line) in arrival order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orchard.session import written
from orchard.sources.trades import ORDER_COLUMNS, parse_orders
from orchard.streaming.runner import files_per_batch, landed, latest_per_key, run_available

RAW_SCHEMA = "received_at timestamp, line string"
# Arrival times in the JSON records keep microseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ORDER_SCHEMA = ("order_id bigint, order_time timestamp, client_id bigint, symbol string, amount int, "
                "price double, is_buy boolean, received_at timestamp")


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed order lines (valid or not) from text files of JSON records, read as a stream."""
    text = spark.readStream.option("maxFilesPerTrigger", files_per_batch(spark, source_dir)).text(source_dir)
    records = text.select(F.from_json("value", RAW_SCHEMA, {"timestampFormat": JSON_TIME_FORMAT}).alias("r")).select("r.*")
    return parse_orders(records)


def unique_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders without resent copies, however late those come: the state remembers every order id.

    Copies of an order differ only in arrival time, so which copy survives does
    not change amounts, prices or order times.
    """
    valid = raw_orders(spark, source_dir).where("valid").select(*ORDER_COLUMNS)
    return valid.dropDuplicates(["order_id"])


def trade_parse(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Typed orders, one per order id with its earliest received copy; invalid lines quarantined.

    The earliest copy is kept by a streaming minimum per (order id, arrival day);
    copies from several days are resolved when the result is read.
    """
    parsed = raw_orders(spark, source_dir)
    payload = [c for c in ORDER_COLUMNS if c not in ("order_id", "received_at")]
    first = (parsed.where("valid")
             .groupBy("order_id", F.window("received_at", "1 day").alias("day"))
             .agg(F.min(F.struct("received_at", "line", *payload)).alias("f"))
             .select("order_id", F.col("day.start").alias("day"), "f"))
    run_available(first, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    bad = parsed.where(~F.col("valid")).select("received_at", "line")
    run_available(bad, f"{work_dir}/quarantine", f"{work_dir}/quarantine_checkpoint", source_dir=source_dir)

    rows = landed(spark, f"{work_dir}/out", "order_id bigint, day timestamp, f struct<received_at: timestamp, "
                                            "line: string, order_time: timestamp, client_id: bigint, symbol: string, "
                                            "amount: int, price: double, is_buy: boolean>")
    per_day = latest_per_key(rows, ["order_id", "day"])
    best = per_day.groupBy("order_id").agg(F.min("f").alias("f"))
    return best.select("order_id", *[F.col(f"f.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"]).select(*ORDER_COLUMNS)


def trade_side_counts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Buy and sell orders per five-second arrival window, each order counted once at its earliest copy.

    The stream's state keeps the earliest copy of every order id, and each micro-batch writes the orders whose earliest
    copy is new or has changed. No batch reads what earlier ones wrote; the windows are counted when the result is read.
    """
    first = (raw_orders(spark, source_dir).where("valid").groupBy("order_id")
             .agg(F.min(F.struct("received_at", "line", "is_buy")).alias("f"))
             .select("order_id", "f.received_at", "f.is_buy"))
    run_available(first, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "order_id bigint, received_at timestamp, is_buy boolean")
    return latest_per_key(rows, ["order_id"]).groupBy(
        F.window("received_at", "5 seconds").start.alias("batch_start"),
        F.when(F.col("is_buy"), "B").otherwise("S").alias("side")).agg(F.count(F.lit(1)).alias("orders"))


def top_clients_by_value(spark: SparkSession, source_dir: str, work_dir: str, top: int = 5) -> DataFrame:
    """Leaderboard of the clients with the highest running order value (running totals kept as stream state)."""
    orders = unique_orders(spark, source_dir)
    totals = orders.groupBy("client_id").agg(F.sum(F.col("amount") * F.col("price")).alias("total_value"))
    run_available(totals, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    final = latest_per_key(landed(spark, f"{work_dir}/out", "client_id bigint, total_value double"), ["client_id"])
    best = final.orderBy(F.col("total_value").desc(), F.col("client_id")).limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.col("total_value").desc(), F.col("client_id"))).cast("int")
                       .alias("rank"), "client_id", "total_value")


def trending_symbols(spark: SparkSession, source_dir: str, work_dir: str, top: int = 5) -> DataFrame:
    """The most traded symbols by amount in each hour of order time, late orders included."""
    orders = unique_orders(spark, source_dir)
    hourly = (orders.groupBy(F.window("order_time", "1 hour").start.alias("hour_start"), "symbol")
              .agg(F.sum("amount").cast("long").alias("amount")))
    run_available(hourly, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    final = latest_per_key(landed(spark, f"{work_dir}/out", "hour_start timestamp, symbol string, amount bigint"),
                           ["hour_start", "symbol"])
    ranked = final.withColumn("rank", F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.col("amount").desc(), F.col("symbol"))).cast("int"))
    return ranked.where(F.col("rank") <= top).select("hour_start", "rank", "symbol", "amount")


def orders_to_threshold(threshold: float):
    """A state function that keeps each client's orders up to the one whose running value reaches ``threshold``.

    No later order can change that, as values are never negative, so the state holds few orders of a client however many
    it places. An alert comes out whenever the orders that led to it have changed.
    """
    columns = ["order_time", "order_id", "value"]

    def follow(key: tuple[int], arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A batch brings most clients a few orders, for which plain tuples take far less time than data frames.
        kept = list(zip(*state.get)) if state.exists else []
        before = [order_id for _, order_id, _ in kept]
        running = 0.0
        for orders in arrived:
            known = {order[1]: order for order in kept}
            for order in zip(*(orders[c].tolist() for c in columns)):
                known.setdefault(order[1], order)
            kept, running = [], 0.0
            for order in sorted(known.values()):
                if running >= threshold:
                    break
                kept.append(order)
                running += order[2]
        state.update(tuple([order[i] for order in kept] for i in range(len(columns))))
        if running >= threshold and [order_id for _, order_id, _ in kept] != before:
            yield pd.DataFrame({"client_id": [key[0]], "order_id": [kept[-1][1]], "order_time": [kept[-1][0]],
                                "running_value": [running]})

    return follow


def client_value_alerts(spark: SparkSession, source_dir: str, work_dir: str, threshold: float = 100_000.0) -> DataFrame:
    """One alert per client at the first order (by order time, then id) where its running value reaches ``threshold``.

    An order arriving late moves the alert to the right order; the latest alert per client is the result. Resent orders are
    found among those in the state, or come after the alert and don't matter.
    """
    orders = raw_orders(spark, source_dir).where("valid").select(
        "client_id", F.unix_micros("order_time").alias("order_time"), "order_id", (F.col("amount") * F.col("price")).alias("value"))
    alerts = orders.groupBy("client_id").applyInPandasWithState(
        orders_to_threshold(threshold), "client_id long, order_id long, order_time long, running_value double",
        "order_time array<long>, order_id array<long>, value array<double>", "update", GroupStateTimeout.NoTimeout)
    run_available(alerts.withColumn("order_time", F.timestamp_micros("order_time")), f"{work_dir}/out",
                  f"{work_dir}/checkpoint", mode="update")
    rows = landed(spark, f"{work_dir}/out", "client_id bigint, order_id bigint, order_time timestamp, running_value double")
    return latest_per_key(rows, ["client_id"]).select("client_id", "order_id", "order_time", "running_value")


def trade_vs_client_history(spark: SparkSession, source_dir: str, work_dir: str, history: DataFrame,
                            cutoff: str = "2024-06-06 00:00:00") -> DataFrame:
    """Each streamed order (order time from ``cutoff`` on) against its client's historical mean order value.

    ``history`` holds the static orders; their per-client mean is worked out once, not
    again in every batch, and joined to the stream (a stream-static left join).
    """
    cut = F.lit(cutoff).cast("timestamp")
    means = written(spark, history.where(F.col("order_time") < cut).groupBy("client_id")
                    .agg(F.avg(F.col("amount") * F.col("price")).alias("history_mean")), "client_means")
    live = unique_orders(spark, source_dir).where(F.col("order_time") >= cut)
    joined = live.join(means, "client_id", "left").select(
        "order_id", "client_id", (F.col("amount") * F.col("price")).alias("order_value"), "history_mean")
    out = joined.withColumn("ratio", F.when(F.col("history_mean") != 0, F.col("order_value") / F.col("history_mean")))
    run_available(out, f"{work_dir}/out", f"{work_dir}/checkpoint", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "order_id bigint, client_id bigint, order_value double, "
                                            "history_mean double, ratio double")
    return rows.drop("batch").dropDuplicates(["order_id"])
