"""Retail jobs with joins, layouts and written tables, against DuckDB and brute-force checks."""

import math
import random

import pytest
from pyspark.sql import functions as F

from orchard.operators.joins import range_lookup
from orchard.operators.positions import exact_percentiles, positions_within_groups
from orchard.operators.sketches import approx_distinct_counts
from orchard.plans import events, retail, retail_io
from orchard.session import work_path
from tests.conftest import assert_same_rows, check_against_sql, duck, odd_dir

CASES = [
    (retail.salted_product_join, retail.SALTED_PRODUCT_JOIN_SQL),
    (retail.null_key_order_join, retail.NULL_KEY_ORDER_JOIN_SQL),
    (retail.order_xml_documents, retail.ORDER_XML_DOCUMENTS_SQL),
    (retail.product_name_labels, retail.PRODUCT_NAME_LABELS_SQL),
    (retail.price_rescale_by_category, retail.PRICE_RESCALE_BY_CATEGORY_SQL),
    (retail.product_price_bins, retail.PRODUCT_PRICE_BINS_SQL),
    (retail_io.bucketed_order_totals, retail_io.BUCKETED_ORDER_TOTALS_SQL),
    (retail_io.retail_load, retail_io.RETAIL_LOAD_SQL),
    (retail_io.config_etl, retail_io.CONFIG_ETL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    check_against_sql(spark, query, sql, tiny_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_odd(spark, query, sql):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd data set")
    check_against_sql(spark, query, sql, folder)


def test_salting_splits_hot_product(spark, tiny_dir):
    # A low threshold forces salting of the best seller; the result must equal the plain join.
    result = retail.salted_product_join(spark, tiny_dir, rows_per_task=50, hot_share=0.05, hot_min_rows=1)
    expected = duck(tiny_dir).execute(retail.SALTED_PRODUCT_JOIN_SQL).df()
    assert_same_rows(result, expected)


def test_bucketed_join_has_no_exchange(spark, tiny_dir):
    # Without broadcasting the small side, the join must still need no shuffle: both tables are bucketed alike.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = retail_io.bucketed_order_totals(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_roundtrip_keeps_every_value(spark, tiny_dir):
    result = retail_io.orders_format_roundtrip(spark, tiny_dir)
    base = duck(tiny_dir).execute("SELECT DISTINCT * FROM shop_orders").df()
    for fmt in retail_io.ROUNDTRIP_FORMATS:
        part = result.where(F.col("format") == fmt).drop("format")
        assert_same_rows(part, base[["order_id", "order_date", "order_customer_id", "order_status"]])


def test_positions_split_equals_plain(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate([(0, 5.0), (0, 1.0), (0, 1.0), (0, None), (1, 2.0)] * 40)]
    df = spark.createDataFrame(rows, "g int, v double, i int")
    split = positions_within_groups(df, ["g"], F.col("v"), ["i"], ranges=40)
    plain = positions_within_groups(df, ["g"], F.col("v"), ["i"], ranges=1)
    assert sorted(split.select("i", "pos", "group_size").collect()) == sorted(plain.select("i", "pos", "group_size").collect())
    got = sorted(plain.where("g = 0").orderBy("pos").select("pos").collect())
    assert [r.pos for r in got] == list(range(160))


def test_exact_percentiles_split(spark):
    values = [float(x) for x in [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_percentiles(df, [], "v", {"m": 0.5, "p": 0.9}, ranges=4).first()
    s = sorted(values)

    def pct(p):
        r = p * (len(s) - 1)
        lo, hi = math.floor(r), math.ceil(r)
        return s[lo] + (r - lo) * (s[hi] - s[lo])
    assert got["m"] == pytest.approx(pct(0.5)) and got["p"] == pytest.approx(pct(0.9))


def test_quantiles_within_rank_error(spark, tiny_dir):
    result = retail.order_value_quantiles_approx(spark, tiny_dir).collect()
    values = sorted(duck(tiny_dir).execute(retail._ORDER_VALUES_SQL + " SELECT order_value FROM vals").df()["order_value"])
    n = len(values)
    for row in result:
        lo = sum(1 for v in values if v < row.value)
        hi = sum(1 for v in values if v <= row.value)
        assert row.value in values
        assert lo - 0.01 * n - 1 <= row.q * n <= hi + 0.01 * n + 1


def test_stratified_sample_is_reproducible_and_bounded(spark, tiny_dir):
    a = retail.stratified_order_sample(spark, tiny_dir, seed=7)
    b = retail.stratified_order_sample(spark, tiny_dir, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = duck(tiny_dir).execute(
        "SELECT upper(trim(order_status)) s, COUNT(*) n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1").df()
    kept = {r.status: r.n for r in a.groupBy("status").agg(F.count("*").alias("n")).collect()}
    for s, n in zip(counts["s"], counts["n"]):
        if s is None or s not in retail.SAMPLE_FRACTIONS:
            assert s not in kept
            continue
        f = retail.SAMPLE_FRACTIONS[s]
        assert abs(kept.get(s, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_monthly_customers_close_to_exact(spark, tiny_dir):
    got = {r.order_month: r.approx_customers for r in retail.approx_monthly_customers(spark, tiny_dir).collect()}
    exact = duck(tiny_dir).execute(
        "SELECT strftime(order_date, '%Y-%m') m, COUNT(DISTINCT order_customer_id) n FROM shop_orders GROUP BY 1").df()
    for m, n in zip(exact["m"], exact["n"]):
        assert got[m] == n if n <= 100 else abs(got[m] - n) <= 0.1 * n


def test_chisq_statistic_matches_formula(spark, tiny_dir):
    row = retail.status_state_chisq(spark, tiny_dir).first()
    con = duck(tiny_dir)
    cells = con.execute("""
        WITH o AS (SELECT DISTINCT * FROM shop_orders),
        b AS (SELECT COALESCE(upper(trim(o.order_status)), 'NONE') s, c.customer_state t
              FROM o JOIN shop_customers c ON c.customer_id = o.order_customer_id)
        SELECT s, t, COUNT(*) n FROM b GROUP BY 1, 2""").df()
    n = cells["n"].sum()
    rows = cells.groupby("s")["n"].sum()
    cols = cells.groupby("t")["n"].sum()
    obs = {(s, t): v for s, t, v in zip(cells["s"], cells["t"], cells["n"])}
    stat = sum((obs.get((s, t), 0) - rows[s] * cols[t] / n) ** 2 / (rows[s] * cols[t] / n) for s in rows.index for t in cols.index)
    assert row.statistic == pytest.approx(stat, rel=1e-9)
    assert row.dof == (len(rows) - 1) * (len(cols) - 1)
    assert 0.0 <= row.p_value <= 1.0


def test_upsert_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, "PENDING")], "order_id long, order_status string")
    changes = spark.createDataFrame([(1, "PROCESSING"), (1, "CLOSED")], "order_id long, order_status string")
    with pytest.raises(ValueError):
        retail_io.merge_order_status(target, changes)


def test_upsert_keeps_canceled(spark):
    target = spark.createDataFrame([(1, "d1", " canceled"), (2, "d2", "PENDING"), (3, "d3", None)],
                                   "order_id long, order_date string, order_status string")
    changes = spark.createDataFrame([(1, "x", "PROCESSING"), (2, "x", "PROCESSING"), (4, "d4", "NEW")],
                                    "order_id long, order_date string, order_status string")
    got = {r.order_id: (r.order_date, r.order_status) for r in retail_io.merge_order_status(target, changes).collect()}
    assert got == {1: ("d1", " canceled"), 2: ("d2", "PROCESSING"), 3: ("d3", None), 4: ("d4", "NEW")}


def test_load_rerun_replaces_one_month(spark, tiny_dir):
    root = work_path(spark, "test_load")
    full = retail_io.load_curated_lines(spark, tiny_dir, f"{root}/t", f"{root}/q")
    before = {r.order_month: r.n for r in full.groupBy("order_month").agg(F.count("*").alias("n")).collect()}
    again = retail_io.load_curated_lines(spark, tiny_dir, f"{root}/t", f"{root}/q", month="2024-01")
    after = {r.order_month: r.n for r in again.groupBy("order_month").agg(F.count("*").alias("n")).collect()}
    assert before == after
    reasons = {r.reject_reason for r in spark.read.parquet(f"{root}/q").select("reject_reason").distinct().collect()}
    assert reasons <= {"missing_order", "missing_product", "bad_quantity", "bad_status"} and reasons


def test_config_etl_keeps_padding(spark, tmp_path):
    """A made-up customer whose city is padded."""
    row = (1, "Ann", "Lee", None, None, None, " Oslo ", "NO ", None)
    spark.createDataFrame([row], retail_io.CUSTOMERS_SCHEMA).write.parquet(f"{tmp_path}/shop_customers.parquet")
    assert tuple(retail_io.config_etl(spark, str(tmp_path)).first()) == (1, "Ann Lee", " Oslo ", "NO ")


def test_null_groups_keep_their_rows_when_groups_are_split(spark):
    rows = spark.createDataFrame([(g, v) for g in ("a", None) for v in range(6)], "g string, v int")
    placed = positions_within_groups(rows, ["g"], F.col("v"), ranges=5).collect()
    assert sorted((r.g or "", r.v, r.pos, r.group_size) for r in placed) == [(g, v, v, 6) for g in ("", "a") for v in range(6)]


def test_months_of_unknown_customers_count_zero(spark):
    rows = spark.createDataFrame([("m1", None), ("m2", 5), ("m2", None)], "month string, customer int")
    counted = approx_distinct_counts(rows, ["month"], "customer", "n")
    assert {r.month: r.n for r in counted.collect()} == {"m1": 0, "m2": 1}


def test_event_props_must_be_valid_json(spark, tmp_path):
    props = ['{"k":5}', "{'k':5}", '{"k":5} xyz', '{"k":"5"}', None, ""]
    spark.createDataFrame([(i, i, p) for i, p in enumerate(props)], "event_id long, user_id long, props string").write.parquet(
        f"{tmp_path}/events.parquet")
    found = {r.event_id: r.k for r in events.event_props_extract(spark, str(tmp_path)).collect()}
    assert found == {0: 5, 1: None, 2: None, 3: None, 4: None, 5: None}


def test_range_lookup_in_bins(spark):
    """Overlapping ranges from no width to very wide ones; the result is that of comparing each point with each range."""
    rng = random.Random(3)
    ranges = [(i, low, low + rng.choice([0.0, 0.5, 3.0, 1000.0, -1.0])) for i, low in
              enumerate(float(rng.randint(-50, 50)) for _ in range(60))] + [(60, None, 1.0), (61, 5.0, None)]
    points = [(i, rng.choice([None, float(rng.randint(-60, 60)), rng.uniform(-60, 60)])) for i in range(150)]
    points += [(900 + i, 7.0) for i in range(20)]
    expected = [(i, r[0]) for i, v in points for r in [
        r for r in ranges if None not in (v, r[1], r[2]) and r[1] <= v <= r[2]] or [(None,)]]
    p, r = spark.createDataFrame(points, "i int, v double"), spark.createDataFrame(ranges, "r int, low double, high double")
    for limit in (0, 1000):
        got = range_lookup(p, "v", r, "low", "high", max_broadcast_rows=limit).select("i", "r").collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
