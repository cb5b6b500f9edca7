"""Shop reports against their DuckDB statements, and their building blocks on made-up rows."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orchard.functions.vectors import dot, norm, normalised, polynomial, weighted
from orchard.operators.records import cogroup, count_failures, flatten_structs, keyword_flags
from orchard.plans import customers, legacy, sales_trends, shop_checks
from orchard.plans.retail import DAILY_PRODUCT_REVENUE_SQL
from orchard.sources.numbered_lines import numbered_lines
from tests.conftest import check_against_sql, duck, odd_dir

CASES = [
    (customers.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    (customers.customer_touchpoints, customers.CUSTOMER_TOUCHPOINTS_SQL),
    (shop_checks.shop_data_checks, shop_checks.SHOP_DATA_CHECKS_SQL),
    (sales_trends.product_sales_trend, sales_trends.PRODUCT_SALES_TREND_SQL),
    (sales_trends.product_median_trend, sales_trends.PRODUCT_MEDIAN_TREND_SQL),
    (sales_trends.part_colour_sales, sales_trends.PART_COLOUR_SALES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in filter(None, (tiny_dir, odd_dir())):
        check_against_sql(spark, query, sql, folder)


def test_gini(spark, tiny_dir):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0), ("c", None), ("d", 0.0)]
    got = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(sales_trends.gini("v")).collect())
    assert got == pytest.approx({"a": 0.25, "b": 0.0, "c": 0.0, "d": 0.0})
    daily = duck(tiny_dir).execute(f"SELECT order_date, CAST(sum(product_revenue) AS DOUBLE) AS v FROM ({DAILY_PRODUCT_REVENUE_SQL})"
                                   " GROUP BY 1").df()
    for r in sales_trends.revenue_evenness(spark, tiny_dir).collect():
        v = daily.v[pd.to_datetime(daily.order_date).dt.strftime("%Y-%m") == r.order_month].to_numpy()
        assert r.gini == pytest.approx(np.abs(v[:, None] - v).mean() / (2 * v.mean()), abs=1e-9)


def test_flatten_structs(spark):
    df = spark.sql("SELECT 1 AS a_b, named_struct('b', 2, 'c', named_struct('d', 3)) AS a, named_struct('x', 4) AS `p.q`, "
                   "CAST(NULL AS struct<y:int>) AS n")
    flat = flatten_structs(df)
    assert flat.columns == ["a_b", "a_b_2", "a_c", "p.q_x", "n_y"]
    assert tuple(flat.first()) == (1, 2, (3,), 4, None)
    assert flatten_structs(flat).columns == ["a_b", "a_b_2", "a_c_d", "p.q_x", "n_y"]


def test_cogroup_flags_and_failures(spark):
    left = spark.createDataFrame([(1, 5), (1, 6), (2, 7), (None, 8)], "k int, v int")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z"), (None, "z")], "k int, w string")
    got = cogroup(left, right, ["k"], F.count("left"), F.sum("left.v"), F.count("right"), F.max("right.w")).collect()
    assert {tuple(r) for r in got} == {(1, 2, 11, 1, "x"), (2, 1, 7, 0, None), (3, 0, None, 1, "y"), (None, 1, 8, 2, "z")}
    flags = keyword_flags(right, "w", ["X", "y"]).orderBy(F.col("w")).collect()
    assert [(r.is_X, r.is_y) for r in flags] == [(True, False), (False, True), (False, False), (False, False)]
    checks = {"large": F.col("v") > 6, "none": F.col("v") < 0}
    assert {tuple(r) for r in count_failures(left, checks).collect()} == {("large", 4, 2), ("none", 4, 0)}
    assert {tuple(r) for r in count_failures(left.limit(0), checks).collect()} == {("large", 0, 0), ("none", 0, 0)}


def test_vectors_equal_numpy(spark):
    rng = np.random.default_rng(0)
    rows = [(rng.normal(size=3).tolist(), rng.normal(size=3).tolist()) for _ in range(5)] + [([0.0] * 3, [1.0] * 3)]
    v, w = F.col("v"), F.col("w")
    found = spark.createDataFrame(rows, "v array<double>, w array<double>").select(
        "v", "w", norm(v).alias("two"), norm(v, 1).alias("one"), norm(v, float("inf")).alias("most"), dot(v, w).alias("dot"),
        normalised(v).alias("unit"), weighted(v, [1, 2, 3]).alias("weighted"), polynomial(v, 3).alias("terms")).collect()
    for r in found:
        a, b = np.array(r.v), np.array(r.w)
        assert [r.two, r.one, r.most] == pytest.approx([np.linalg.norm(a, p) for p in (2, 1, np.inf)])
        assert r.dot == pytest.approx(a @ b) and r.weighted == pytest.approx(a * [1, 2, 3])
        assert r.terms == pytest.approx([*a, *(a[i] * a[j] for i in range(3) for j in range(i, 3))])
        assert r.unit is None if not a.any() else r.unit == pytest.approx(a / np.linalg.norm(a))


def test_lines_keep_their_numbers(spark, tmp_path):
    """Several files, read in blocks of 64 bytes and in whatever order Spark packs them."""
    rng, expected = random.Random(1), []
    (tmp_path / "text").mkdir()
    for part in range(4):
        lines = ["x" * rng.randint(0, 40) + str(rng.random()) for _ in range(rng.randint(1, 60))]
        (tmp_path / "text" / f"part-{part}.txt").write_text("\n".join(lines) + "\n")
        expected += lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = numbered_lines(spark, f"{tmp_path}/text").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [tuple(r) for r in got] == list(enumerate(expected, 1))


def test_legacy_import(spark, tmp_path):
    """Made-up export lines."""
    dates = {"1/2/6": datetime.date(2006, 2, 1), "31/12/0": datetime.date(2000, 12, 31), "5/5/20": datetime.date(2020, 5, 5),
             "5/5/21": datetime.date(1921, 5, 5), "29/2/1999": None, "30/2/4": None, "1/1/1875": datetime.date(1875, 1, 1), "": None}
    (tmp_path / "keys.txt").write_text("".join(f"{i}\n" for i in range(len(dates))))
    (tmp_path / "dates.txt").write_text("".join(f"{d}\n" for d in dates))
    got = legacy.import_orders(spark, f"{tmp_path}/keys.txt", f"{tmp_path}/dates.txt").orderBy("line_no").collect()
    assert [(r.order_key, r.order_date) for r in got] == list(enumerate(dates.values()))
    (tmp_path / "short.txt").write_text("1\n")
    with pytest.raises(ValueError, match="8 and 1 lines"):
        legacy.import_orders(spark, f"{tmp_path}/keys.txt", f"{tmp_path}/short.txt")
