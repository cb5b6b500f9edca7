"""Streaming web log metrics: per-second counts, sliding ad-click windows and active sessions.

The source is a folder of Parquet files (received_at, line) arriving in
arrival order. Exact copies are removed with a watermark on the arrival time,
which is part of the de-duplication key, so that state is dropped once the
watermark passes. Counts keyed by request time are kept as streaming state in
update mode; late lines therefore still reach their window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.weblog import REQUEST_COLUMNS, ad_category, parse_requests
from orchard.streaming.runner import files_per_batch, landed, latest_per_key, run_available

RAW_SCHEMA = "received_at timestamp, line string"


def request_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None,
                   drop_copies: bool = True) -> DataFrame:
    """Well-formed requests from a folder of raw log files, read as a stream.

    Exact copies (same arrival time and line) are removed, however late they come;
    ``drop_copies`` may be off when a later step makes copies harmless.
    """
    raw = (spark.readStream.schema(RAW_SCHEMA)
           .option("maxFilesPerTrigger", files_per_trigger or files_per_batch(spark, source_dir)).parquet(source_dir))
    if drop_copies:
        raw = raw.dropDuplicates(["received_at", "line"])
    return parse_requests(raw).where("well_formed").select(*REQUEST_COLUMNS)


def _metric_names():
    category = ad_category("url")
    empty = F.array().cast("array<string>")
    return F.concat(F.array(F.lit("REQ")),
                    F.when(F.col("status").between(400, 599), F.array(F.lit("ERR"))).otherwise(empty),
                    F.when(category.isNotNull(), F.array(F.concat(F.lit("AD#"), category))).otherwise(empty))


def web_log_metrics(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Requests, 4xx/5xx errors and ad clicks per category, per whole second of request time."""
    req = request_stream(spark, source_dir)
    per_second = (req.select(F.date_trunc("second", "request_time").alias("second"),
                             F.explode(_metric_names()).alias("metric"))
                  .groupBy("second", "metric").agg(F.count(F.lit(1)).alias("value")))
    run_available(per_second, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "second timestamp, metric string, value bigint")
    return latest_per_key(rows, ["second", "metric"]).select("second", "metric", "value")


def ad_clicks_sliding(spark: SparkSession, source_dir: str, work_dir: str,
                      width: str = "60 seconds", slide: str = "30 seconds") -> DataFrame:
    """Ad clicks per category in sliding event-time windows (every click falls in two windows)."""
    req = request_stream(spark, source_dir)
    clicks = (req.select("request_time", ad_category("url").alias("category")).where(F.col("category").isNotNull())
              .groupBy(F.window("request_time", width, slide).alias("w"), "category")
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category", "clicks"))
    run_available(clicks, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "window_start timestamp, window_end timestamp, category string, clicks bigint")
    return latest_per_key(rows, ["window_start", "category"]).select("window_start", "window_end", "category", "clicks")


def active_sessions(spark: SparkSession, source_dir: str, work_dir: str, timeout: int = 120) -> DataFrame:
    """Sessions with a request in [t − timeout, t] at every whole minute t of the request-time range.

    Each request marks its session active at the whole minutes in
    [request, request + timeout], and its own minute as one with a request. These marks are
    de-duplicated and counted per minute in streaming state, whenever a request arrives. The
    minutes with a request bound the zero-filled range, so the log is read once.
    """
    req = request_stream(spark, source_dir, drop_copies=False)
    r = F.unix_seconds("request_time")
    first = F.ceil(r / 60) * 60
    last = F.floor((r + timeout) / 60) * 60
    active = F.when(first <= last, F.sequence(first, last, F.lit(60))).otherwise(F.array().cast("array<bigint>"))
    own = F.struct((F.floor(r / 60) * 60).alias("m"), F.lit(None).cast("string").alias("session_id"),
                   F.lit(False).alias("active"))
    marks = req.select(F.explode(F.concat(F.array(own), F.transform(active, lambda m: F.struct(
        m.alias("m"), F.col("session_id").alias("session_id"), F.lit(True).alias("active"))))).alias("k")).select("k.*")
    counts = (marks.select(F.timestamp_seconds("m").alias("minute"), "session_id", "active")
              .dropDuplicates(["minute", "session_id", "active"])
              .groupBy("minute").agg(F.count_if("active").alias("active_sessions"),
                                     F.bool_or(~F.col("active")).alias("requested")))
    run_available(counts, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)

    final = latest_per_key(landed(spark, f"{work_dir}/out", "minute timestamp, active_sessions bigint, requested boolean"),
                           ["minute"])
    minutes = final.where("requested").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return minutes.join(final, "minute", "left").select(
        "minute", F.coalesce("active_sessions", F.lit(0)).cast("long").alias("active_sessions"))


def ip_sessions(spark: SparkSession, source_dir: str, work_dir: str, gap: str = "5 minutes",
                files_per_trigger: int | None = None) -> DataFrame:
    """Sessions per client IP, closed by more than ``gap`` without a request.

    Late requests of any age count, and one that falls between two sessions joins them. The open and closed sessions
    stay in streaming state, and the last batch holds the result.
    """
    req = request_stream(spark, source_dir, files_per_trigger)
    sessions = (req.groupBy("ip", F.session_window("request_time", gap).alias("span"))
                .agg(F.count(F.lit(1)).alias("requests"))
                .select("ip", F.col("span.start").alias("session_start"), F.col("span.end").alias("session_end"), "requests"))
    run_available(sessions, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="complete", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "ip string, session_start timestamp, session_end timestamp, requests bigint")
    latest = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == F.lit(latest)).drop("batch")
