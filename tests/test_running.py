"""Running values in pieces against plain windows and loops, and the jobs built on them."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from orchard.operators.running import last_known, running_max, running_sum
from orchard.plans import bikes, devices, markets
from tests.conftest import check_against_sql, odd_dir

CASES = [
    (markets.symbol_drawdown, markets.SYMBOL_DRAWDOWN_SQL),
    (markets.realised_profit, markets.REALISED_PROFIT_SQL),
    (bikes.bikes_at_stations, bikes.BIKES_AT_STATIONS_SQL),
    (devices.activity_filled, devices.ACTIVITY_FILLED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in filter(None, (tiny_dir, odd_dir())):
        check_against_sql(spark, query, sql, folder)


@pytest.mark.parametrize("width", [1, 10, 1000])
def test_pieces_do_not_change_the_result(spark, width):
    """One large group, a null group, null values and ties; the pieces hold one, ten or all places."""
    rng = random.Random(2)
    rows = [(rng.choice(["big"] * 8 + ["small", None]), rng.randint(0, 60), rng.choice([None, 1, 2, 5])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, at int, v int")
    piece = F.floor(F.col("at") / width)
    for function, fold in ((running_sum, sum), (running_max, max)):
        got = function(df, ["g"], ["at"], piece, F.col("v"), "r").collect()
        assert len(got) == len(rows)
        for r in got:
            values = [v for g, at, v in rows if g == r.g and at <= r.at and v is not None]
            assert r.r == (fold(values) if values else None)
    for r in last_known(df, ["g"], ["at"], piece, "v", "r").collect():
        known = [(at, v) for g, at, v in rows if g == r.g and at <= r.at and v is not None]
        assert r.r == (max(known)[1] if known else None)


def test_profit_pairs_units_in_order(spark, tmp_path):
    """Made-up orders: three units bought at 1, 1 and 4, two sold at 5 and 6 before the last purchase."""
    lines = ["2024-06-03 10:00:00,1,7,ABC,2,1.0,B", "2024-06-04 10:00:00,2,7,ABC,1,5.0,S", "2024-06-04 11:00:00,3,7,ABC,1,6.0,S",
             "2024-06-05 10:00:00,4,7,ABC,1,4.0,B", "2024-06-05 10:00:00,5,8,ABC,3,4.0,S"]
    spark.createDataFrame([(line,) for line in lines], "line string").select(
        F.to_timestamp(F.lit("2024-06-06")).alias("received_at"), "line").write.parquet(f"{tmp_path}/trade_orders.parquet")
    got = {r.client_id: tuple(map(float, r[2:])) for r in markets.realised_profit(spark, str(tmp_path)).collect()}
    assert got == {7: (2, 9, 1), 8: (0, 0, -3)}


def test_late_ride_moves_a_bike(spark, tmp_path):
    """Made-up trips: one ends after midnight, and the bike then rests for a day on which another is ridden."""
    trips = [(1, "1/1/2024 23:00", "1/2/2024 1:00", "A", "B", 5), (2, "1/2/2024 8:00", "1/2/2024 9:00", "A", "A", 6),
             (3, "1/3/2024 8:00", "1/4/2024 0:00", "A", "C", 6)]
    spark.createDataFrame(trips, "trip_id long, start_date string, end_date string, start_station string, end_station string, "
                          "bike_id long").selectExpr("*", "60 AS duration_sec", "'S' AS subscriber_type", "'1' AS zip_code"
                                                     ).write.parquet(f"{tmp_path}/bike_trips.parquet")
    got = {(r.station, r.stock_date.day): r.bikes for r in bikes.bikes_at_stations(spark, str(tmp_path)).collect()}
    standing = {("b", 2): 1, ("b", 3): 1, ("a", 2): 1, ("c", 3): 1}
    assert got == {k: standing.get(k, 0) for k in itertools.product("abc", (1, 2, 3))}
