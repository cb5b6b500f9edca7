"""Triangle listing, price series, lenient trade parsing and the table report."""

import pytest
from pyspark.sql import functions as F

from orchard.plans import bikes, catalog, trades
from tests.conftest import check_against_sql, duck, odd_dir


@pytest.mark.parametrize("query,sql", [(bikes.station_unique_triangles, bikes.STATION_UNIQUE_TRIANGLES_SQL),
                                       (trades.symbol_price_series, trades.SYMBOL_PRICE_SERIES_SQL)],
                         ids=["station_unique_triangles", "symbol_price_series"])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in [tiny_dir] + ([odd_dir()] if odd_dir() else []):
        check_against_sql(spark, query, sql, folder)


def test_lenient_parse_extends_strict(spark, tiny_dir):
    lenient = trades.trade_lenient_parse(spark, tiny_dir)
    strict = duck(tiny_dir).execute(trades._ORDERS_SQL + " SELECT COUNT(*) FROM v").fetchall()[0][0]
    got_strict = lenient.where("strict").count()
    assert got_strict == strict
    assert lenient.count() >= got_strict
    assert lenient.where(F.col("price") < 0).count() == 0


def test_money_text(spark):
    # Made-up money texts: currency sign, separators, padding and one unreadable value.
    df = spark.createDataFrame([("$1,234.50",), (" 12 ",), ("-0.75",), ("n/a",)], "t string")
    got = [r[0] for r in df.select(trades.parse_money_text(F.col("t"))).collect()]
    assert [None if v is None else float(v) for v in got] == [1234.5, 12.0, -0.75, None]


def test_table_report_counts(spark, tiny_dir):
    rows = catalog.shop_table_report(spark, tiny_dir).collect()
    con = duck(tiny_dir)
    for table in catalog.SHOP_TABLES:
        n = con.execute(f"SELECT COUNT(*) FROM {table}").fetchall()[0][0]
        cols = [r for r in rows if r.table_name == table]
        assert cols and all(r.table_rows == n for r in cols)
        assert [r.column_name for r in sorted(cols, key=lambda r: r.position)] == \
            [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
