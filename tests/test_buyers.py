"""Baskets, cohorts, customer tokens and churn."""

import hashlib
import hmac
import math

import pytest
from pyspark.sql import functions as F

from orchard.plans import buyers
from tests.conftest import check_against_sql, duck, odd_dir

CASES = [
    (buyers.products_bought_together, buyers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (buyers.customer_cohorts, buyers.CUSTOMER_COHORTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in filter(None, (tiny_dir, odd_dir())):
        check_against_sql(spark, query, sql, folder)


def test_orders_without_customers(spark, tiny_dir):
    for folder in filter(None, (tiny_dir, odd_dir())):
        rows = duck(folder).execute("SELECT DISTINCT order_id, order_customer_id, customer_state FROM shop_orders "
                                    "LEFT JOIN (SELECT DISTINCT * FROM shop_customers) ON customer_id = order_customer_id").fetchall()
        token = lambda c, key: None if c is None else hmac.new(key, str(c).encode(), hashlib.sha256).hexdigest()
        shared = buyers.pseudonymous_orders(spark, folder)
        assert sorted((r.order_id, r.customer_token, r.customer_state) for r in shared.collect()) == sorted(
            (o, token(c, b"change-me"), state) for o, c, state in rows)
    spark.conf.set(buyers.SECRET_SETTING, "made-up secret")  # made up for this test
    try:
        shared = buyers.pseudonymous_orders(spark, tiny_dir)
    finally:
        spark.conf.unset(buyers.SECRET_SETTING)
    customers = dict(duck(tiny_dir).execute("SELECT order_id, order_customer_id FROM shop_orders").fetchall())
    assert all(r.customer_token == token(customers[r.order_id], b"made-up secret") for r in shared.collect())
    assert "made-up secret" not in shared._jdf.queryExecution().toString()


def auc(scores: list[tuple[float, bool]]) -> float:
    gone, stayed = [s for s, churned in scores if churned], [s for s, churned in scores if not churned]
    return sum((a > b) + (a == b) / 2 for a in gone for b in stayed) / (len(gone) * len(stayed))


def test_churn(spark, tiny_dir, tmp_path):
    cutoff = "2024-07-01 00:00:00"
    found = buyers.customer_churn(spark, tiny_dir, cutoff, str(tmp_path / "model")).collect()
    known = {c: (n, churned) for c, n, churned in duck(tiny_dir).execute(
        f"SELECT order_customer_id, count(DISTINCT order_id) FILTER (order_date < '{cutoff}') AS n, max(order_date) < '{cutoff}' "
        "FROM shop_orders WHERE order_customer_id % 5 = 0 GROUP BY 1 HAVING n > 0").fetchall()}
    assert {r.customer_id: r.churned for r in found} == {c: churned for c, (_, churned) in known.items()}
    fewer = min(sum(r.churned for r in found), sum(not r.churned for r in found))
    if fewer:
        assert auc([(r.risk, r.churned) for r in found]) >= auc([(-n, churned) for n, churned in known.values()]) - 1 / math.sqrt(fewer)


def test_churn_model_finds_idle_customers(spark, tmp_path):
    """Made-up customers: those idle for long never return, whatever else they did."""
    rows = [(i, i % 4 + 1.0, 0.0, idle, 6.0, 5.0, idle > 3) for i in range(200) for idle in [(i * 37 % 50) / 8]]
    history = spark.createDataFrame(rows, "customer_id int, orders double, recent_orders double, idle_days double, "
                                          "known_days double, spent double, churned boolean")
    buyers.fit_churn_model(history.where("customer_id % 5 <> 0"), str(tmp_path / "model"))
    scored = buyers.churn_risk(history.where("customer_id % 5 = 0"), str(tmp_path / "model")).collect()
    assert auc([(r.risk, r.churned) for r in scored]) > 0.99


def test_later_orders_only_tell_the_end(spark):
    """Made-up orders of one customer on both sides of the cutoff."""
    orders = spark.sql("SELECT * FROM VALUES (1, TIMESTAMP '2024-06-01', 9L), (2, TIMESTAMP '2024-08-01', 9L), (3, TIMESTAMP '2024-08-02', 8L) "
                       "AS t(order_id, order_date, order_customer_id)")
    lines = spark.sql("SELECT * FROM VALUES (1, 5.0D), (1, 6.0D), (2, 100.0D) AS t(order_item_order_id, order_item_subtotal)")
    both = buyers.customer_history(orders, lines, "2024-07-01").collect()
    before = buyers.customer_history(orders.where(F.col("order_id") == 1), lines, "2024-07-01").collect()
    assert [r.customer_id for r in both] == [r.customer_id for r in before] == [9]
    assert [both[0][c] for c in buyers.HISTORY] == [before[0][c] for c in buyers.HISTORY]
    assert (both[0].churned, before[0].churned) == (False, True) and both[0].spent == pytest.approx(math.log(12))
