"""Streams of made-up readings and orders whose late arrivals change earlier results."""

import datetime

import pytest
from pyspark.sql import functions as F

from orchard.streaming import devices, trades

SECOND, DAY = 1_000_000_000, 86_400_000_000_000
START = 1_717_400_000 * SECOND


def send(spark, folder, *batches):
    """Each batch of (creation_time, reading_index, activity) arrives as a file of its own, from one device and user."""
    for i, batch in enumerate(batches):
        rows = [(i, START + at, "d1", index, "m", "u1", activity, float(index), 0.0, 1.0) for at, index, activity in batch]
        spark.createDataFrame(rows, devices.READING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/source")
    return f"{folder}/source", str(folder)


def test_group_ends_with_a_batch(spark, tmp_path):
    """The first batch fills a group exactly; a reading from before it arrives three days later and shifts both groups."""
    first, rest = [(i * SECOND, i, "sit") for i in range(500)], [(3 * DAY + i * SECOND, 500 + i, "sit") for i in range(499)]
    found = devices.device_count_window_means(spark, *send(spark, tmp_path / "a", first)).collect()
    assert [(r.group_no, r.mean_x) for r in found] == [(1, pytest.approx(249.5))]
    late = [(-SECOND, 5000, "sit")]
    found = devices.device_count_window_means(spark, *send(spark, tmp_path / "b", first, rest, [*late, first[3]])).collect()
    assert {r.group_no: r.mean_x for r in found} == pytest.approx(
        {1: (5000 + sum(range(499))) / 500, 2: (499 + sum(range(500, 999))) / 500})


def test_late_reading_joins_two_sessions(spark, tmp_path):
    batches = [[(0, 0, "sit"), (8 * SECOND, 1, "walk")], [(5 * DAY, 2, None)], [(4 * SECOND, 3, "walk")]]
    two = devices.device_timeout_sessions(spark, *send(spark, tmp_path / "a", batches[0])).collect()
    assert sorted((r.session_no, r.readings) for r in two) == [(1, 1), (2, 1)]
    joined = devices.device_timeout_sessions(spark, *send(spark, tmp_path / "b", *batches)).collect()
    assert sorted((r.session_no, r.readings, r.activities) for r in joined) == [(1, 3, ["sit", "walk"]), (2, 1, [])]


def test_long_sessions_are_cut(spark, tmp_path):
    """2,500 readings without a pause, over an hour's border."""
    found = devices.device_timeout_sessions(spark, *send(spark, tmp_path, [(i * 2 * SECOND, i, "sit") for i in range(2500)]))
    assert sorted((r.session_no, r.readings) for r in found.collect()) == [(1, 1000), (2, 1000), (3, 500)]


def test_late_reading_interrupts_the_activity(spark, tmp_path):
    batches = [[(0, 0, "sit"), (10 * SECOND, 1, "sit")], [(4 * DAY, 2, "sit")], [(5 * SECOND, 3, "walk"), (10 * SECOND, 1, "sit")]]
    (found,) = devices.device_activity_state(spark, *send(spark, tmp_path, *batches)).collect()
    assert (found.activity, found.readings) == ("sit", 2)
    assert found.activity_end - found.activity_start == datetime.timedelta(days=4, seconds=-10)


def test_resent_order_counts_once(spark, tmp_path):
    line = "2024-06-03 10:00:00,1,7,ABC,2,1.0,B"
    for i, (received, text) in enumerate([("2024-06-03 10:00:01", line), ("2024-06-05 12:00:00", line.replace(",1,7", ",2,7")),
                                          ("2024-06-05 12:00:01", line)]):
        (spark.createDataFrame([(received, text)], "received_at string, line string").coalesce(1)
         .withColumn("received_at", F.to_timestamp("received_at")).write.mode("append").json(f"{tmp_path}/source"))
    found = trades.trade_parse(spark, f"{tmp_path}/source", str(tmp_path)).collect()
    assert sorted(r.order_id for r in found) == [1, 2]


def test_late_orders_move_an_alert(spark, tmp_path):
    """Made-up orders of (second, order id, client, value); each batch arrives as a file of its own."""
    def alerts(name, *batches):
        for i, batch in enumerate(batches):
            lines = [(f"2024-06-03 10:00:{s:02d},{order},{client},AAA,1,{value},B",) for s, order, client, value in batch]
            (spark.createDataFrame(lines, "line string").withColumn("received_at", F.lit(f"2024-06-03 11:00:0{i}").cast("timestamp"))
             .select(F.to_json(F.struct("received_at", "line"), {"timestampFormat": trades.JSON_TIME_FORMAT}))
             .coalesce(1).write.mode("append").text(f"{tmp_path}/{name}/source"))
        found = trades.client_value_alerts(spark, f"{tmp_path}/{name}/source", f"{tmp_path}/{name}", threshold=100).collect()
        return {r.client_id: (r.order_id, r.order_time.second, r.running_value) for r in found}

    first = [(10, 1, 7, 60), (20, 2, 7, 50), (30, 3, 7, 500), (5, 4, 8, 99)]
    assert alerts("first", first, [first[0], first[2]]) == {7: (2, 20, 110.0)}
    assert alerts("late", first, [(15, 9, 7, 45), (5, 5, 8, 1)]) == {7: (9, 15, 105.0), 8: (5, 5, 100.0)}
    assert alerts("earlier", first, [(1, 9, 7, 5)], [first[3]]) == {7: (2, 20, 115.0)}
