"""Catalogue and feature jobs against DuckDB, NumPy and a Python reference of the slug rule."""

import numpy as np
import pytest

from orchard.plans import catalog
from tests.conftest import check_against_sql, duck, odd_dir


@pytest.mark.parametrize("query,sql", [(catalog.product_revenue_ranks, catalog.PRODUCT_REVENUE_RANKS_SQL),
                                       (catalog.product_price_imputed, catalog.PRODUCT_PRICE_IMPUTED_SQL)],
                         ids=["product_revenue_ranks", "product_price_imputed"])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in [tiny_dir] + ([odd_dir()] if odd_dir() else []):
        check_against_sql(spark, query, sql, folder)


def test_slug_rule():
    # Made-up product names with accents, padding and punctuation.
    assert catalog.slug("  Crème Brûlée  TENT-XL 2 ") == "creme-brulee-tent-xl-2"
    assert catalog.slug("") == "" and catalog.slug(None) is None


def test_slugs_match_python(spark, tiny_dir):
    names = duck(tiny_dir).execute("SELECT product_id, product_name FROM products").fetchall()
    got = {r.product_id: r.slug for r in catalog.product_name_slugs(spark, tiny_dir).collect()}
    assert got == {pid: catalog.slug(name) for pid, name in names}


def test_reader_modes(spark, tiny_dir):
    modes = {r.mode: r for r in catalog.trade_reader_modes(spark, tiny_dir).collect()}
    lines = [r[0] for r in duck(tiny_dir).execute("SELECT line FROM trade_orders").fetchall()]
    # Lines whose amount field is not a whole number cannot be read into the declared schema.
    bad_amount = sum(1 for ln in lines if len(ln.split(",")) >= 5 and not ln.split(",")[4].strip().lstrip("-").isdigit())
    assert modes["PERMISSIVE"].corrupt >= bad_amount
    assert modes["DROPMALFORMED"].rows == modes["PERMISSIVE"].rows - modes["PERMISSIVE"].corrupt
    failed = modes["PERMISSIVE"].corrupt > 0
    assert modes["FAILFAST"].rows == (0 if failed else modes["PERMISSIVE"].rows)


def test_partition_profile_counts_every_line(spark, tiny_dir):
    total = duck(tiny_dir).execute("SELECT COUNT(*) FROM order_lines").fetchall()[0][0]
    rows = catalog.line_partition_profile(spark, tiny_dir).collect()
    for layout in ("hash_product", "range_product", "round_robin"):
        assert sum(r.rows for r in rows if r.layout == layout) == total


def test_one_hot(spark, tiny_dir):
    rows = catalog.status_one_hot(spark, tiny_dir).collect()
    width = len(rows[0].one_hot)
    for r in rows:
        assert len(r.one_hot) == width and sum(r.one_hot) == (1.0 if r.status_index < width else 0.0)


def test_feature_selection(spark, tiny_dir):
    rows = catalog.embedding_feature_selection(spark, tiny_dir).collect()
    chosen = sorted((r for r in rows if r.selected), key=lambda r: -r.f_value)
    rest = [r for r in rows if not r.selected]
    assert len(chosen) == 8 and min(r.f_value for r in chosen) >= max(r.f_value for r in rest)


def test_json_documents_round_trip(spark, tiny_dir):
    flat = catalog.flatten_order_documents(catalog.order_json_documents(spark, tiny_dir))
    sql = """WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
             SELECT o.order_id, strftime(o.order_date, '%Y-%m-%d') AS order_date, o.order_customer_id AS order_customer,
                    o.order_status, l.order_item_id AS line_id, l.order_item_product_id AS line_product,
                    l.order_item_quantity AS line_quantity, CAST(l.order_item_subtotal AS DECIMAL(18,2)) AS line_subtotal
             FROM l JOIN o ON l.order_item_order_id = o.order_id"""
    from tests.conftest import assert_same_rows
    assert_same_rows(flat, duck(tiny_dir).execute(sql).df())
