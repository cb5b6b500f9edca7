"""Further shop reports against DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from orchard.plans import retail_more
from tests.conftest import check_against_sql, duck, odd_dir

CASES = [
    (retail_more.big_spenders, retail_more.BIG_SPENDERS_SQL),
    (retail_more.order_grouping_sets, retail_more.ORDER_GROUPING_SETS_SQL),
    (retail_more.frequent_products, retail_more.FREQUENT_PRODUCTS_SQL),
    (retail_more.customer_year_overlap, retail_more.CUSTOMER_YEAR_OVERLAP_SQL),
    (retail_more.product_category_names, retail_more.PRODUCT_CATEGORY_NAMES_SQL),
    (retail_more.order_calendar, retail_more.ORDER_CALENDAR_SQL),
    (retail_more.order_value_by_status_code, retail_more.ORDER_VALUE_BY_STATUS_CODE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in [tiny_dir] + ([odd_dir()] if odd_dir() else []):
        check_against_sql(spark, query, sql, folder)


def test_compaction_keeps_rows_in_date_ranges(spark, tiny_dir):
    rows_per_file = -(-duck(tiny_dir).execute("SELECT count(*) FROM shop_orders").fetchone()[0] // 4)
    files = retail_more.compact_orders(spark, tiny_dir, rows_per_file=rows_per_file).collect()
    total = duck(tiny_dir).execute("SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)").fetchall()[0][0]
    assert sum(f.rows for f in files) == total and len(files) <= 4
    ranges = sorted((f.first_date, f.last_date) for f in files)
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_approx_totals_cover_exact(spark, tiny_dir):
    exact = duck(tiny_dir).execute(
        "SELECT COUNT(*) n, SUM(order_item_subtotal) t, AVG(order_item_subtotal) m FROM (SELECT DISTINCT * FROM order_lines)"
    ).fetchall()[0]
    got = {r.measure: r for r in retail_more.approx_line_totals(spark, tiny_dir, fraction=0.3).collect()}
    for name, value in zip(["count", "sum", "mean"], exact):
        assert got[name].low <= value <= got[name].high, (name, got[name], value)


def test_crosstab_counts(spark, tiny_dir):
    table = retail_more.status_state_crosstab(spark, tiny_dir)
    total = sum(sum(v for k, v in r.asDict().items() if k != "status_customer_state") for r in table.collect())
    n = duck(tiny_dir).execute("""SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders) o
                                  JOIN shop_customers c ON c.customer_id = o.order_customer_id""").fetchall()[0][0]
    assert total == n
