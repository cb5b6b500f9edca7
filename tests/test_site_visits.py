"""Site visits against their DuckDB statements, and on made-up log lines with ties, long sessions and broken searches."""

import pandas as pd
import pytest

from orchard.plans import site_visits
from tests.conftest import assert_same_rows, check_against_sql, duck, odd_dir

CASES = [
    (site_visits.ad_conversions, site_visits.AD_CONVERSIONS_SQL),
    (site_visits.checkout_funnel, site_visits.CHECKOUT_FUNNEL_SQL),
    (site_visits.product_search, site_visits.PRODUCT_SEARCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in filter(None, (tiny_dir, odd_dir())):
        check_against_sql(spark, query, sql, folder)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """A folder with a made-up web log of (minute, session, url) and a few made-up products."""
    folder = tmp_path_factory.mktemp("log")
    visits = [(0, "a", "/ads/7/1/clickfw"), (0, "a", "/ads/3/1/clickfw"), (0, "a", "/checkout"), (30, "a", "/checkout"),
              (61, "a", "/checkout"), (59, "b", "/ads/7/2/clickfw"), (62, "b", "/checkout"), (62, "b", "/checkout"),
              (5, "c", "/checkout"), (6, "c", "/ads/9/1/clickfw"),
              (1, "d", "/cart"), (2, "d", "/products/1"), (2, "d", "/checkout"), (3, "d", "/cart"), (3, "d", "/checkout"),
              (1, "e", "/cart"), (2, "e", "/products/1"), (3, "e", "/checkout"), (1439, "f", "/products/2"), (1441, "f", "/cart"),
              *((i, "g", f"/search?q={q}") for i, q in enumerate(
                  ["Red+shoe&page=2", "shoe%20red++RED", "%C3%89t%C3%A9", "%FF", "%2", "%+1", "", "+", "blue", "shoe", "%EF%BF%BD"]))]
    times = [pd.Timestamp("2024-05-01") + pd.Timedelta(minutes=m) for m, _, _ in visits]
    lines = [f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 5 "-" "x" {session} 3'
             for t, (_, session, url) in zip(times, visits)]
    received = [pd.Timestamp("2024-05-01") + pd.Timedelta(seconds=i) for i in range(len(lines))]
    pd.DataFrame({"received_at": received, "line": lines}).to_parquet(folder / "web_log.parquet", coerce_timestamps="us")
    names = ["Shoe red", "red  SHOE shoe", "shoe Red", "red shoe", "old shoe", "ÉTÉ", "hat"]
    pd.DataFrame({"product_id": range(1, 8), "product_name": names}).to_parquet(folder / "products.parquet")
    return str(folder)


def test_conversions_and_funnel(spark, log_dir):
    found = {r.ad_category: (r.clicks, r.conversions) for r in site_visits.ad_conversions(spark, log_dir).collect()}
    assert found == {"3": (1, 2), "7": (2, 2), "9": (1, 0)}
    steps = site_visits.checkout_funnel(spark, log_dir).orderBy("visit_date", "step").collect()
    assert [(str(r.visit_date), r.step, r.sessions) for r in steps] == [("2024-05-01", 1, 3), ("2024-05-01", 2, 2), ("2024-05-01", 3, 1)]


def test_searches(spark, log_dir, tmp_path):
    found = site_visits.product_search(spark, log_dir, output=str(tmp_path / "out")).collect()
    ids = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        ids.setdefault((r.search, r.searches), []).append(r.product_id)
    assert ids == {("red shoe", 2): [1, 2, 3], ("shoe", 1): [1, 2, 3], ("été", 1): [6]}
    missed = spark.read.parquet(str(tmp_path / "out/unanswered")).collect()
    assert {tuple(r) for r in missed} == {("blue", 1), ("�", 1)}


def test_search_of_very_many_words(spark, tmp_path):
    # A made-up search of 20,000 words, of which a product has the last.
    query = "+".join(f"w{i}" for i in range(20_000))
    line = f'10.0.0.1 - - [01/May/2024:00:00:00 +0000] "GET /search?q={query} HTTP/1.1" 200 5 "-" "x" s 3'
    pd.DataFrame({"received_at": [pd.Timestamp("2024-05-01")], "line": [line]}).to_parquet(
        tmp_path / "web_log.parquet", coerce_timestamps="us")
    pd.DataFrame({"product_id": [1, 2], "product_name": ["W19999 hat", "hat"]}).to_parquet(tmp_path / "products.parquet")
    found = site_visits.product_search(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert [(r.product_id, r["rank"], len(r.search.split())) for r in found.collect()] == [(1, 1, 20_000)]


def test_unanswered_searches_match_sql(spark, tiny_dir, tmp_path):
    site_visits.product_search(spark, tiny_dir, output=str(tmp_path / "out"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/unanswered")),
                     duck(tiny_dir).execute(site_visits.UNANSWERED_SEARCHES_SQL).df())
