"""Shared fixtures: one local Spark session, data folders from TEST_DATA_DIR, DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from orchard.session import build_session

TABLES = ["shop_orders", "order_lines", "products", "categories", "shop_customers", "movies", "movie_ratings",
          "bike_trips", "web_log", "trade_orders", "device_readings", "sequence_lines", "documents", "events",
          "embeddings", "labels", "lineitem", "orders", "part", "customer"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("orchard-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_dir() -> str | None:
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else None


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6):
    """Spark result equals a DuckDB result as a bag of rows, floats within tolerance."""
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = sorted(rows_of([r.asDict() for r in spark_df.collect()], cols), key=_key)
    want = sorted(rows_of(expected.to_dict("records"), cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for gv, wv, c in zip(g, w, cols):
            if isinstance(gv, float) or isinstance(wv, float):
                assert gv is not None and wv is not None, (c, g, w)
                assert math.isclose(float(gv), float(wv), rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            else:
                if isinstance(gv, datetime.date) and isinstance(wv, datetime.date) and type(gv) is not type(wv):
                    gv, wv = str(gv)[:10], str(wv)[:10]
                assert gv == wv, (c, g, w)


def check_against_sql(spark, query, sql: str, data_dir: str, **kwargs):
    result = query(spark, data_dir, **kwargs)
    expected = duck(data_dir).execute(sql).df()
    assert_same_rows(result, expected)
    return result
