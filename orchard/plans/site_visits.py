"""What visitors of the shop's site do: ad clicks that lead to a checkout, steps towards it, and product searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.joins import salted_join
from orchard.operators.running import last_known
from orchard.plans.weblog import _REQUESTS_SQL
from orchard.session import work_path, written
from orchard.sources.weblog import ad_category, requests
from orchard.tables import read_table

CHECKOUT = "/checkout"


def ad_conversions(spark: SparkSession, data_dir: str, window: str = "30 minutes") -> DataFrame:
    """Clicks and the checkouts they earned for each ad category.

    A checkout is credited to the latest click of its session that is at most ``window`` older, the first category if
    several were clicked in that second. The hours of a session are worked on apart, so a session may be of any length.
    """
    log = requests(read_table(spark, data_dir, "web_log")).select("session_id", "request_time", "url")
    seen = log.withColumn("ad_category", ad_category("url")).where(
        F.col("ad_category").isNotNull() | (F.col("url") == CHECKOUT))
    # One row for each session and second, whatever happened in it.
    steps = written(spark, seen.groupBy("session_id", "request_time", "ad_category").count(), "ad_steps")
    seconds = steps.groupBy("session_id", "request_time").agg(
        F.min("ad_category").alias("first"), F.sum(F.when(F.col("ad_category").isNull(), F.col("count"))).alias("checkouts"))
    clicked = seconds.withColumn("click", F.when(
        F.col("first").isNotNull(), F.struct("request_time", F.col("first").alias("ad_category"))))
    latest = last_known(clicked, ["session_id"], ["request_time"], F.date_trunc("hour", "request_time"), "click", "latest")
    recent = F.col("latest.request_time") + F.expr(f"INTERVAL {window}") >= F.col("request_time")
    earned = (latest.where(recent & F.col("checkouts").isNotNull())
              .groupBy("latest.ad_category").agg(F.sum("checkouts").alias("conversions")))
    clicks = steps.where(F.col("ad_category").isNotNull()).groupBy("ad_category").agg(F.sum("count").alias("clicks"))
    conversions = F.coalesce("conversions", F.lit(0))
    return clicks.join(earned, "ad_category", "left").select(
        "ad_category", "clicks", conversions.alias("conversions"), (conversions / F.col("clicks")).alias("conversion_rate"))


AD_CONVERSIONS_SQL = _REQUESTS_SQL + """
, click AS (SELECT session_id, request_time, regexp_extract(url, '^.*/ads/([0-9]+)/([0-9]+)/clickfw$', 1) AS ad_category
            FROM req WHERE regexp_matches(url, '^.*/ads/([0-9]+)/([0-9]+)/clickfw$')),
checkout AS (SELECT session_id, request_time, row_number() OVER () AS id FROM req WHERE url = '/checkout'),
earned AS (SELECT ad_category FROM checkout k JOIN click c ON c.session_id = k.session_id AND c.request_time <= k.request_time
                                                          AND c.request_time >= k.request_time - INTERVAL 30 MINUTE
           QUALIFY row_number() OVER (PARTITION BY k.id ORDER BY c.request_time DESC, ad_category) = 1),
n AS (SELECT ad_category, count(*) AS conversions FROM earned GROUP BY 1)
SELECT ad_category, count(*) AS clicks, coalesce(any_value(conversions), 0) AS conversions,
       coalesce(any_value(conversions), 0) / count(*) AS conversion_rate
FROM click LEFT JOIN n USING (ad_category) GROUP BY 1
"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that viewed a product, went on to the cart and then to the checkout, by the day of the first view.

    A session reaches a step with its first request of that kind at or after the time of the step before.
    """
    log = requests(read_table(spark, data_dir, "web_log"))
    step = F.when(F.col("url").startswith("/products/"), 1).when(F.col("url") == "/cart", 2).when(F.col("url") == CHECKOUT, 3)
    seen = written(spark, log.select("session_id", "request_time", step.alias("step")).where("step IS NOT NULL").distinct(),
                   "funnel_steps")
    reached = seen.where("step = 1").groupBy("session_id").agg(F.min("request_time").alias("at_1"))
    sessions = reached
    for number in (2, 3):
        before = reached.select(F.col("session_id").alias("session"), F.col(f"at_{number - 1}").alias("since"))
        later = salted_join(seen.where(F.col("step") == number), before, "session_id", "session")
        reached = later.where("request_time >= since").groupBy("session_id").agg(F.min("request_time").alias(f"at_{number}"))
        sessions = sessions.join(reached, "session_id", "left")
    daily = sessions.groupBy(F.to_date("at_1").alias("visit_date")).agg(*(F.count(f"at_{i}").alias(f"n_{i}") for i in (1, 2, 3)))
    rows = F.array(*(F.struct(F.lit(i).alias("step"), F.col(f"n_{i}").alias("sessions")) for i in (1, 2, 3)))
    return daily.select("visit_date", "n_1", F.inline(rows)).select(
        "visit_date", "step", "sessions", (F.col("sessions") / F.col("n_1")).alias("conversion"))


CHECKOUT_FUNNEL_SQL = _REQUESTS_SQL + """
, one AS (SELECT session_id, min(request_time) AS at FROM req WHERE starts_with(url, '/products/') GROUP BY 1),
two AS (SELECT session_id, min(request_time) AS at FROM req JOIN one USING (session_id)
        WHERE url = '/cart' AND request_time >= one.at GROUP BY 1),
three AS (SELECT session_id, min(request_time) AS at FROM req JOIN two USING (session_id)
          WHERE url = '/checkout' AND request_time >= two.at GROUP BY 1),
n AS (SELECT CAST(one.at AS DATE) AS visit_date, [count(*), count(two.at), count(three.at)] AS n
      FROM one LEFT JOIN two USING (session_id) LEFT JOIN three USING (session_id) GROUP BY 1)
SELECT visit_date, step, n[step] AS sessions, n[step] / n[1] AS conversion
FROM n CROSS JOIN (SELECT CAST(unnest([1, 2, 3]) AS INTEGER) AS step)
"""


def search_text(url: Column) -> Column:
    """What was typed into the search page of this URL; null for other pages and text that can't be decoded."""
    typed = F.regexp_extract(url, r"^/search\?q=([^&]*)", 1)
    text = F.try_url_decode(typed)
    # Bytes that aren't UTF-8 decode to this character, which may also have been typed.
    unknown = "�"
    broken = typed.rlike("%(?![0-9A-Fa-f]{2})") | (
        F.regexp_count(text, F.lit(unknown)) != F.regexp_count(typed, F.lit(f"{unknown}|%[Ee][Ff]%[Bb][Ff]%[Bb][Dd]")))
    return F.when(url.startswith("/search?q=") & ~broken, text)


def distinct_words(text: Column) -> Column:
    """The different lower-case words between the spaces of a text, in code point order."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(text), " "), lambda word: word != "")))


def product_search(spark: SparkSession, data_dir: str, top: int = 3, output: str | None = None) -> DataFrame:
    """The best products for each search typed into the shop, by the weights of the words that their names share with it.

    A word weighs more the fewer products have it. Searches that find nothing are written to the folder ``unanswered``
    under ``output``, with their number of requests.
    """
    root = output or work_path(spark, "product_search")
    log = requests(read_table(spark, data_dir, "web_log")).select(distinct_words(search_text(F.col("url"))).alias("words"))
    # A search may have any number of words, so its rows for single words hold a number instead of all of them.
    searches = written(spark, log.where(F.size("words") > 0).groupBy("words").agg(F.count(F.lit(1)).alias("searches")).select(
        F.monotonically_increasing_id().alias("search_id"), "words", "searches"), "searches")
    names = read_table(spark, data_dir, "products").select("product_id", distinct_words(F.col("product_name")).alias("words"))
    total = names.count()
    weights = names.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.log((F.lit(total) + 1) / (F.count(F.lit(1)) + 1)).alias("weight"))
    # Products with the same words score alike in every search, so only the first few of them can be among the best.
    alike = Window.partitionBy("words").orderBy("product_id")
    likely = names.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= top)
    postings = likely.select("product_id", F.explode("words").alias("word")).join(weights, "word")
    asked = searches.select("search_id", F.explode("words").alias("word"))
    scored = asked.join(postings, "word").groupBy("search_id", "product_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("search_id").orderBy(F.col("score").desc(), "product_id")
    search = F.array_join("words", " ").alias("search")
    answered = asked.join(weights, "word", "left_semi").select("search_id").distinct()
    searches.join(answered, "search_id", "left_anti").select(search, "searches").write.parquet(f"{root}/unanswered")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(searches, "search_id").select(
        search, "searches", "rank", "product_id", "score")


_SEARCHES_SQL = _REQUESTS_SQL + r"""
, typed AS (SELECT regexp_extract(url, '^/search\?q=([^&]*)', 1) AS q FROM req WHERE starts_with(url, '/search?q=')),
asked AS (SELECT list_sort(list_distinct(list_filter(string_split(lower(try(url_decode(replace(q, '+', ' ')))), ' '), lambda w: w <> ''))) AS words
          FROM typed WHERE NOT regexp_matches(q, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)')),
s AS (SELECT words, count(*) AS searches FROM asked WHERE len(words) > 0 GROUP BY 1),
p AS (SELECT DISTINCT product_id, unnest(string_split(lower(product_name), ' ')) AS word FROM products),
w AS (SELECT word, ln(((SELECT count(*) FROM products) + 1) / (count(*) + 1)) AS weight FROM p WHERE word <> '' GROUP BY 1),
r AS (SELECT words, searches, product_id, round(sum(weight), 6) AS score
      FROM (SELECT *, unnest(words) AS word FROM s) JOIN p USING (word) JOIN w USING (word) GROUP BY ALL)
"""

PRODUCT_SEARCH_SQL = _SEARCHES_SQL + """
SELECT array_to_string(words, ' ') AS search, searches,
       CAST(row_number() OVER (PARTITION BY words ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM r QUALIFY rank <= 3
"""

UNANSWERED_SEARCHES_SQL = _SEARCHES_SQL + """
SELECT array_to_string(words, ' ') AS search, searches FROM s WHERE words NOT IN (SELECT words FROM r)
"""
