"""A partitioned catalog table over existing files, and web sessions that late requests join; all rows are made up."""

import datetime
import random
import uuid

from pyspark.sql import functions as F

from orchard.plans import monthly_table
from orchard.streaming.weblog import ip_sessions

ORDERS = "order_id bigint, order_date timestamp_ntz, order_customer_id bigint, order_status string"


def orders(spark, *dates):
    rows = [(i, datetime.datetime.fromisoformat(d), 1, "CLOSED") for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, ORDERS)


def test_table_over_existing_files(spark, tmp_path):
    folder, table = f"{tmp_path}/orders", f"orders_{uuid.uuid4().hex[:8]}"
    monthly_table.write_months(orders(spark, "2024-01-05", "2024-01-31 23:59:59", "2024-02-01"), folder)
    monthly_table.adopt_folder(spark, table, folder)
    adopted = sorted(map(tuple, spark.table(table).collect()))
    monthly_table.insert_month(table, orders(spark, "2024-03-01", "2024-04-01"), "2024-03")
    monthly_table.insert_orders(table, orders(spark, "2024-05-01", "2024-02-09"))
    report = {r.order_month: (r.adopted, r.orders) for r in monthly_table.partition_report(spark, table, "2024-03").collect()}
    assert report == {"2024-01": (True, 2), "2024-02": (True, 2), "2024-03": (False, 1), "2024-05": (False, 1)}
    assert set(adopted) < set(map(tuple, spark.table(table).collect()))

    # A month that someone else writes into the folder appears once partitions are recovered.
    monthly_table.with_month(orders(spark, "2024-06-01")).write.mode("append").partitionBy("order_month").parquet(folder)
    assert spark.table(table).count() == 6
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    assert spark.table(table).count() == 7
    spark.sql(f"DROP TABLE {table}")
    assert spark.read.parquet(folder).count() == 7


def line(ip, seconds):
    at = datetime.datetime(2024, 6, 3, 10) + datetime.timedelta(seconds=seconds)
    return f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 5 "-" "agent" s1 3'


def run_sessions(spark, folder, batches):
    """The sessions after each list of lines arrived as a file of its own."""
    for i, lines in enumerate(batches):
        (spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1)
         .select(F.lit(f"2024-06-04 00:00:0{i}").cast("timestamp").alias("received_at"), "line")
         .write.mode("append").parquet(f"{folder}/source"))
    found = ip_sessions(spark, f"{folder}/source", folder).collect()
    start = datetime.datetime(2024, 6, 3, 10)
    return sorted((r.ip, (r.session_start - start).seconds, (r.session_end - start).seconds, r.requests) for r in found)


def test_late_requests_join_sessions(spark, tmp_path):
    """Two sessions 8 minutes apart; a request between them comes last, exactly 5 minutes after the first."""
    two = [line("1.1.1.1", 0), line("1.1.1.1", 480), line("2.2.2.2", 0)]
    assert run_sessions(spark, f"{tmp_path}/a", [two]) == [
        ("1.1.1.1", 0, 300, 1), ("1.1.1.1", 480, 780, 1), ("2.2.2.2", 0, 300, 1)]
    assert run_sessions(spark, f"{tmp_path}/b", [two, [line("2.2.2.2", 50_000)], [line("1.1.1.1", 300)]]) == [
        ("1.1.1.1", 0, 780, 3), ("2.2.2.2", 0, 300, 1), ("2.2.2.2", 50_000, 50_300, 1)]


def test_sessions_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(6)
    times = [rng.randint(0, 9000) for _ in range(60)]
    lines = [line("3.3.3.3", t) for t in times]
    expected, ordered = [], sorted(set(times))
    for t in ordered:
        if expected and t - expected[-1][1] <= 300:
            expected[-1][1] = t
        else:
            expected.append([t, t])
    expected = [("3.3.3.3", a, b + 300, sum(a <= t <= b for t in set(times))) for a, b in expected]
    lines = list(dict.fromkeys(lines))
    assert run_sessions(spark, f"{tmp_path}/c", [lines[:20], lines[20:40], lines[40:]]) == expected
