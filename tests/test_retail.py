"""Retail reports against their DuckDB statements, on the small and the odd data sets."""

import pytest
from pyspark.sql import functions as F

from orchard.plans import retail
from tests.conftest import check_against_sql, odd_dir

CASES = [
    (retail.daily_product_revenue, retail.DAILY_PRODUCT_REVENUE_SQL),
    (retail.customer_month_order_count, retail.CUSTOMER_MONTH_ORDER_COUNT_SQL),
    (retail.dormant_customers, retail.DORMANT_CUSTOMERS_SQL),
    (retail.customer_month_revenue, retail.CUSTOMER_MONTH_REVENUE_SQL),
    (retail.category_month_revenue, retail.CATEGORY_MONTH_REVENUE_SQL),
    (retail.department_product_count, retail.DEPARTMENT_PRODUCT_COUNT_SQL),
    (retail.cte_top_products, retail.CTE_TOP_PRODUCTS_SQL),
    (retail.weekly_order_summary, retail.WEEKLY_ORDER_SUMMARY_SQL),
    (retail.unit_price_stats, retail.UNIT_PRICE_STATS_SQL),
    (retail.promotion_rules, retail.PROMOTION_RULES_SQL),
    (retail.revenue_rollup, retail.REVENUE_ROLLUP_SQL),
    (retail.state_status_cube, retail.STATE_STATUS_CUBE_SQL),
    (retail.status_month_pivot, retail.STATUS_MONTH_PIVOT_SQL),
    (retail.running_daily_revenue, retail.RUNNING_DAILY_REVENUE_SQL),
    (retail.moving_avg_revenue, retail.MOVING_AVG_REVENUE_SQL),
    (retail.top_products_per_category, retail.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (retail.order_value_median, retail.ORDER_VALUE_MEDIAN_SQL),
    (retail.top_decile_orders, retail.TOP_DECILE_ORDERS_SQL),
    (retail.customer_revenue_quartiles, retail.CUSTOMER_REVENUE_QUARTILES_SQL),
    (retail.status_frequency_index, retail.STATUS_FREQUENCY_INDEX_SQL),
    (retail.dimension_coverage, retail.DIMENSION_COVERAGE_SQL),
    (retail.order_gap_days, retail.ORDER_GAP_DAYS_SQL),
    (retail.order_row_numbers, retail.ORDER_ROW_NUMBERS_SQL),
    (retail.regression_metrics, retail.REGRESSION_METRICS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_small(spark, tiny_dir, query, sql):
    check_against_sql(spark, query, sql, tiny_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_odd(spark, query, sql):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd data set")
    check_against_sql(spark, query, sql, folder)
