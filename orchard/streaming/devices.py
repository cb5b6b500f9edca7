"""Streaming jobs over phone sensor readings arriving as Parquet files in arrival order.

Event time is ``creation_time`` (epoch nanoseconds) truncated to microseconds.
Window counts and de-duplication use Spark's built-in state. The current activity
of each user is kept in ``applyInPandasWithState``: the last run of equal
activities and the reading just before it, as nothing older can change the run.
Groups of readings and sessions shift when a late reading comes between earlier
ones, so these jobs land the readings as they arrive and cut them up when the
stream has caught up. No reading is too late for any of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from orchard.operators.running import previous, running_max, running_sum
from orchard.streaming.runner import files_per_batch, landed, latest_per_key, run_available

READING_SCHEMA = ("arrival_time bigint, creation_time bigint, device string, reading_index bigint, model string, "
                  "user_name string, gt string, x double, y double, z double")
READING_COLUMNS = ["arrival_time", "creation_time", "device", "reading_index", "model", "user_name", "gt", "x", "y", "z"]


def reading_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings with an ``event_time`` column."""
    raw = (spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", files_per_batch(spark, source_dir))
           .parquet(source_dir))
    return raw.withColumn("event_time", F.timestamp_micros(F.expr("creation_time DIV 1000")))


def unique_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reading per (device, reading_index); copies are equal rows, so any survivor is the same.

    The state remembers every reading's key, and a copy is recognised however late it comes.
    """
    return reading_stream(spark, source_dir).dropDuplicates(["device", "reading_index"])


def landed_readings(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """All readings that have arrived, once each. The stream keeps no state; copies are dropped when the files are read."""
    run_available(reading_stream(spark, source_dir), f"{work_dir}/readings", f"{work_dir}/checkpoint", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/readings", f"{READING_SCHEMA}, event_time timestamp")
    return rows.dropDuplicates(["device", "reading_index"])


def device_dedup(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """One reading per (user_name, creation_time): the earliest arriving, ties by device then reading_index.

    A streaming minimum per key in update mode, open to readings of any age.
    """
    rest = ["arrival_time", "device", "reading_index", "model", "gt", "x", "y", "z"]
    first = (reading_stream(spark, source_dir).groupBy("user_name", "creation_time", "event_time")
             .agg(F.min(F.struct(*rest)).alias("r")).select("user_name", "creation_time", "r"))
    run_available(first, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "user_name string, creation_time bigint, r struct<arrival_time: bigint, "
                                            "device: string, reading_index: bigint, model: string, gt: string, "
                                            "x: double, y: double, z: double>")
    final = latest_per_key(rows, ["user_name", "creation_time"])
    return final.select(*[F.col(f"r.{c}").alias(c) if c not in ("user_name", "creation_time") else F.col(c)
                          for c in READING_COLUMNS])


def _window_counts(spark: SparkSession, source_dir: str, work_dir: str, width: str, slide: str | None,
                   key: str, mode: str = "update") -> DataFrame:
    readings = unique_readings(spark, source_dir)
    window = F.window("event_time", width, slide) if slide else F.window("event_time", width)
    counts = (readings.groupBy(window.alias("w"), key).agg(F.count(F.lit(1)).alias("readings"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "readings"))
    run_available(counts, f"{work_dir}/out", f"{work_dir}/checkpoint", mode=mode, source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", f"window_start timestamp, window_end timestamp, {key} string, readings bigint")
    if mode == "append":
        return rows.drop("batch")
    return latest_per_key(rows, ["window_start", key]).select("window_start", "window_end", key, "readings")


def device_tumbling_counts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Readings per user in ten-minute event-time windows, late readings included."""
    return _window_counts(spark, source_dir, work_dir, "10 minutes", None, "user_name")


def device_sliding_counts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Readings per activity in ten-minute windows sliding every five minutes (null activity is its own group)."""
    return _window_counts(spark, source_dir, work_dir, "10 minutes", "5 minutes", "gt")


def device_watermark_counts(spark: SparkSession, source_dir: str, work_dir: str, delay: str = "2 minutes") -> DataFrame:
    """Ten-minute window counts per user in append mode with a short watermark.

    A window is emitted once, when the watermark passes its end; its state is
    then dropped, and readings arriving after that are discarded as late.
    """
    counts = (reading_stream(spark, source_dir).withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["device", "reading_index"])
              .groupBy(F.window("event_time", "10 minutes").alias("w"), "user_name")
              .agg(F.count(F.lit(1)).alias("readings"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_name", "readings"))
    run_available(counts, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="append", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "window_start timestamp, window_end timestamp, user_name string, readings bigint")
    return rows.drop("batch")

# --------------------------------------------------------------------------------------
# Sequence-dependent state


def _stack(frames: list[pd.DataFrame]) -> pd.DataFrame:
    """Concatenate, skipping empty frames (an empty frame has no column types to contribute)."""
    full = [f for f in frames if len(f)]
    return pd.concat(full, ignore_index=True) if full else frames[-1].iloc[0:0]


def _ts(ns: pd.Series) -> pd.Series:
    return pd.to_datetime(ns // 1000, unit="us")


def _activity_runs(key, batches, state):
    """Last run of equal activities per user; state = boundary reading + readings of the current run."""
    cols = ["creation_time", "device", "reading_index", "gt"]
    new = pd.concat([b[cols] for b in batches], ignore_index=True)
    new = new[new["gt"].notna()]
    boundary = None
    run = pd.DataFrame(columns=cols)
    if state.exists:
        b_ct, b_dev, b_idx, has_b, run_gt, cts, devs, idxs = state.get
        boundary = (b_ct, b_dev, b_idx) if has_b else None
        run = pd.DataFrame({"creation_time": list(cts), "device": list(devs), "reading_index": list(idxs),
                            "gt": [run_gt] * len(cts)})
    if boundary is not None:
        keys = list(zip(new["creation_time"], new["device"], new["reading_index"]))
        new = new[[k > boundary for k in keys]]
    cand = (_stack([run, new]).drop_duplicates(["device", "reading_index"])
            .sort_values(["creation_time", "device", "reading_index"], kind="mergesort"))
    if cand.empty:
        return
    last_gt = cand["gt"].iloc[-1]
    other = cand[cand["gt"] != last_gt]
    if len(other):
        o = other.iloc[-1]
        boundary = (int(o["creation_time"]), o["device"], int(o["reading_index"]))
        keys = list(zip(cand["creation_time"], cand["device"], cand["reading_index"]))
        cand = cand[[k > boundary for k in keys]]
    state.update((int(boundary[0]) if boundary else 0, boundary[1] if boundary else "", int(boundary[2]) if boundary else 0,
                  boundary is not None, last_gt, [int(v) for v in cand["creation_time"]], list(cand["device"]),
                  [int(v) for v in cand["reading_index"]]))
    yield pd.DataFrame({"user_name": [key[0]], "activity": [last_gt],
                        "activity_start": _ts(pd.Series([cand["creation_time"].min()])),
                        "activity_end": _ts(pd.Series([cand["creation_time"].max()])),
                        "readings": [len(cand)]})


def device_activity_state(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Each user's current activity: the last run of equal activities in event-time order."""
    readings = reading_stream(spark, source_dir).select("user_name", "creation_time", "device", "reading_index", "gt")
    runs = readings.groupBy("user_name").applyInPandasWithState(
        _activity_runs,
        "user_name string, activity string, activity_start timestamp, activity_end timestamp, readings bigint",
        "b_ct bigint, b_dev string, b_idx bigint, has_b boolean, run_gt string, cts array<bigint>, "
        "devs array<string>, idxs array<bigint>", "update", GroupStateTimeout.NoTimeout)
    run_available(runs, f"{work_dir}/out", f"{work_dir}/checkpoint", mode="update", source_dir=source_dir)
    rows = landed(spark, f"{work_dir}/out", "user_name string, activity string, activity_start timestamp, "
                                            "activity_end timestamp, readings bigint")
    return latest_per_key(rows, ["user_name"]).select("user_name", "activity", "activity_start", "activity_end", "readings")


def hour(creation_time: str) -> Column:
    """The piece in which a busy device's or user's readings are worked on."""
    return F.expr(f"{creation_time} DIV {3_600_000_000_000}")


def device_count_window_means(spark: SparkSession, source_dir: str, work_dir: str, size: int = 500) -> DataFrame:
    """Mean x, y and z of each full group of ``size`` consecutive readings per device (event-time order)."""
    readings = landed_readings(spark, source_dir, work_dir).select("device", "creation_time", "reading_index", "x", "y", "z")
    placed = running_sum(readings, ["device"], ["creation_time", "reading_index"], hour("creation_time"),
                         F.lit(1).cast("long"), "place")
    return placed.groupBy("device", (F.floor((F.col("place") - 1) / size) + 1).alias("group_no")).agg(
        F.min("creation_time").alias("first_time"), F.max("creation_time").alias("last_time"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.avg("z").alias("mean_z"),
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") == size).drop("_n")


def device_timeout_sessions(spark: SparkSession, source_dir: str, work_dir: str, idle_ns: int = 5_000_000_000,
                            most: int = 1000) -> DataFrame:
    """User sessions that close after five idle seconds or a thousand readings, in event-time order.

    A stretch without an idle gap is cut after every ``most`` readings, so a session starts wherever a reading's distance
    from the start of its stretch is a multiple of that.
    """
    rows = landed_readings(spark, source_dir, work_dir).select(
        "user_name", "creation_time", "device", "reading_index", "gt", "x", "event_time")
    user, order, piece = ["user_name"], ["creation_time", "device", "reading_index"], hour("creation_time")
    rows = previous(rows, user, order, piece, "creation_time", "before")
    rows = running_sum(rows, user, order, piece, F.lit(1).cast("long"), "place")
    idle = F.col("before").isNull() | (F.col("creation_time") - F.col("before") > idle_ns)
    rows = running_max(rows, user, order, piece, F.when(idle, F.col("place")), "start")
    first = ((F.col("place") - F.col("start")) % most == 0).cast("long")
    rows = running_sum(rows, user, order, piece, first, "session_no")
    return rows.groupBy("user_name", "session_no").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("readings"), F.array_sort(F.collect_set("gt")).alias("activities"), F.avg("x").alias("mean_x"))


def score_readings(spark: SparkSession, source_dir: str, work_dir: str, model_path: str) -> DataFrame:
    """Score streamed held-out readings (reading_index divisible by 5) with a saved activity pipeline."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    readings = unique_readings(spark, source_dir).where(
        F.col("gt").isNotNull() & (F.col("reading_index") % 5 == 0)).select("device", "reading_index", "gt", "x", "y", "z")
    scored = model.transform(readings).select("device", "reading_index", "gt", F.col("predicted_gt").alias("prediction"))
    run_available(scored, f"{work_dir}/out", f"{work_dir}/checkpoint", source_dir=source_dir)
    return landed(spark, f"{work_dir}/out", "device string, reading_index bigint, gt string, prediction string").drop("batch")
