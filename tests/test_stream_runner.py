"""The run-to-completion stream runner on small made-up files: batches, restarts and update-mode results."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from orchard.session import work_path
from orchard.streaming import devices, trades, weblog
from orchard.streaming.runner import landed, latest_per_key, run_available


def _write(spark, folder, rows):
    # Made-up click events: (user, ts); the last file repeats a key with a later timestamp.
    spark.createDataFrame(rows, "user string, ts timestamp").coalesce(1).write.mode("append").parquet(folder)


def test_update_counts_survive_restart(spark):
    root = work_path(spark, "runner-test")
    t0 = datetime.datetime(2024, 1, 1)
    _write(spark, f"{root}/src", [("a", t0), ("b", t0), ("a", t0 + datetime.timedelta(seconds=1))])
    stream = spark.readStream.schema("user string, ts timestamp").option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
    counts = stream.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts, f"{root}/out", f"{root}/ck", mode="update")
    _write(spark, f"{root}/src", [("a", t0 + datetime.timedelta(seconds=5)), ("c", t0)])
    run_available(counts, f"{root}/out", f"{root}/ck", mode="update")
    rows = landed(spark, f"{root}/out", "user string, n bigint")
    assert sorted(rows.select("batch").distinct().collect()) == [(0,), (1,)]
    final = {r.user: r.n for r in latest_per_key(rows, ["user"]).collect()}
    assert final == {"a": 3, "b": 1, "c": 1}


def test_nothing_landed_gives_empty_result(spark):
    root = work_path(spark, "runner-empty")
    rows = landed(spark, f"{root}/never-written", "user string, n bigint")
    assert rows.count() == 0 and rows.columns == ["user", "n", "batch"]


@pytest.mark.parametrize("read,fmt", [(weblog.request_stream, "parquet"), (trades.raw_orders, "json"),
                                      (devices.reading_stream, "parquet")], ids=["requests", "orders", "readings"])
def test_many_files_make_few_batches(spark, read, fmt):
    root = work_path(spark, "runner-files")
    # Thirteen files without any well-formed line or reading.
    rows = spark.createDataFrame([(None, None)] * 13, "received_at timestamp, line string")
    rows.repartition(13).write.option("ignoreNullFields", "false").format(fmt).save(f"{root}/src")
    query = run_available(read(spark, f"{root}/src"), f"{root}/out", f"{root}/ck")
    assert 1 < len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) <= 6


def test_state_follows_the_source_not_the_session(spark):
    root = work_path(spark, "runner-state")
    _write(spark, f"{root}/src", [("a", datetime.datetime(2024, 1, 1))])
    counts = spark.readStream.schema("user string, ts timestamp").parquet(f"{root}/src").groupBy("user").count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        query = run_available(counts, f"{root}/out", f"{root}/ck", mode="update", source_dir=f"{root}/src")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] == spark.sparkContext.defaultParallelism


def test_sessions_are_counted_in_one_reading_of_the_log(spark):
    root = work_path(spark, "runner-sessions")
    # Made-up requests of one session, the second four minutes after the first.
    line = '10.0.0.1 - - [03/Jun/2024:00:0{}:30 +0000] "GET /cart HTTP/1.1" 200 1 "-" "Brows/1.0" 0000001c55 49'
    spark.createDataFrame([(datetime.datetime(2024, 6, 3), line.format(m)) for m in (1, 5)],
                          "received_at timestamp, line string").write.parquet(f"{root}/src")
    got = {r.minute.minute: r.active_sessions for r in weblog.active_sessions(spark, f"{root}/src", root).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}
    assert sorted(os.listdir(root.removeprefix("file:"))) == ["checkpoint", "out", "src"]
