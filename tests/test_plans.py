"""Physical plan checks: shuffles, pruning and pushdown of the headline reports."""

from orchard.plans import retail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_shuffles_each_side_once(spark, tiny_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(retail.daily_product_revenue(spark, tiny_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange per join side and one for the (date, product) totals after map-side partial sums.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SortMergeJoin" in plan
    assert "ReadSchema: struct<order_item_id:bigint,order_item_order_id:bigint,order_item_product_id:bigint," \
           "order_item_subtotal:double>" in retail.daily_product_revenue(spark, tiny_dir)._jdf.queryExecution() \
        .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_month_filter_reaches_the_scan(spark, tiny_dir):
    text = retail.customer_month_order_count(spark, tiny_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(order_date,2024-01-01T00:00)" in text and "LessThan(order_date,2024-02-01T00:00)" in text


def test_products_are_summed_before_they_are_joined(spark, tiny_dir):
    """A best seller's lines must not meet in one task of the product join."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for query in (retail.revenue_rollup, retail.top_products_per_category, retail.category_month_revenue):
            plan = _plan(query(spark, tiny_dir))
            join = next(line for line in plan.splitlines() if "Join" in line and "order_item_product_id" in line)
            below = plan[plan.index(join) + len(join):]
            assert below.index("Aggregate(keys=[order_item_product_id") < below.index("order_item_order_id")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
