"""Jobs over the events table (event_id, ts, user_id, event_type, value, props) and stand-ins built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.correlation import pearson_p_value, pearson_pairs, spearman_pairs
from orchard.operators.positions import positions_within_groups
from orchard.operators.running import last_known
from orchard.tables import read_table

# End of the open interval of the latest version of a user.
OPEN_END = "9999-12-31 00:00:00"


#: In brackets, a valid text is an array of one element; anything after the object spoils it.
WHOLE_JSON = "json_array_length(concat('[', props, ']')) = 1"


def event_props_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer under top-level key "k" of each event's JSON props; null unless it is a 64-bit integer."""
    events = read_table(spark, data_dir, "events").select("event_id", "user_id", "props")
    parsed = F.from_json("props", "k bigint", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # The reader above stops after the first object; the whole text must be valid.
    return events.select("event_id", "user_id", F.when(F.expr(WHOLE_JSON), parsed["k"]).alias("k"))


EVENT_PROPS_EXTRACT_SQL = """
SELECT event_id, user_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""


def _item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-null value per (event_type, user_id): event types stand in for genes, users for patients."""
    events = read_table(spark, data_dir, "events").where(
        F.col("event_type").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull())
    return events.groupBy("event_type", "user_id").agg(F.avg("value").alias("v"))


def pairwise_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and two-sided p-value for every pair of event types over the users having both."""
    pairs = pearson_pairs(_item_values(spark, data_dir), "event_type", "user_id", "v")
    return pairs.select("item_a", "item_b", "n", "r", pearson_p_value("r", "n").alias("p_value"))


PAIRWISE_PEARSON_SQL = """
WITH v AS (SELECT event_type, user_id, AVG(value) AS v FROM events
           WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2)
SELECT a.event_type AS item_a, b.event_type AS item_b, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS r
FROM v a JOIN v b ON a.user_id = b.user_id AND a.event_type < b.event_type GROUP BY 1, 2
"""


def pairwise_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation for every pair of event types over the users having both."""
    return spearman_pairs(_item_values(spark, data_dir), "event_type", "user_id", "v")


PAIRWISE_SPEARMAN_SQL = """
WITH v AS (SELECT event_type, user_id, AVG(value) AS v FROM events
           WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a.event_type AS item_a, b.event_type AS item_b, a.v AS va, b.v AS vb
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.event_type < b.event_type),
r AS (SELECT item_a, item_b, rank() OVER (PARTITION BY item_a, item_b ORDER BY va) + (COUNT(*) OVER (PARTITION BY item_a, item_b, va) - 1) / 2.0 AS ra,
             rank() OVER (PARTITION BY item_a, item_b ORDER BY vb) + (COUNT(*) OVER (PARTITION BY item_a, item_b, vb) - 1) / 2.0 AS rb FROM p)
SELECT item_a, item_b, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
FROM r GROUP BY 1, 2
"""


def rank_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product of items over studies: geometric mean of per-study ranks by descending |mean value|.

    Stand-in: study = l_returnflag, item = l_partkey, value = l_extendedprice.
    Ranks come from exact positions, so a large study is ranked by many tasks.
    """
    li = read_table(spark, data_dir, "lineitem").select(
        F.col("l_returnflag").alias("study"), F.col("l_partkey").alias("item"), F.col("l_extendedprice").alias("value"))
    li = li.where(F.col("study").isNotNull() & F.col("item").isNotNull() & F.col("value").isNotNull())
    means = li.groupBy("study", "item").agg(F.avg("value").alias("m"))
    ranked = positions_within_groups(means, ["study"], -F.abs(F.col("m")), ["item"])
    return ranked.groupBy("item").agg(F.count(F.lit(1)).alias("studies"),
                                      F.exp(F.avg(F.log(F.col("pos") + 1))).alias("rank_product"))


RANK_PRODUCT_SQL = """
WITH m AS (SELECT l_returnflag AS study, l_partkey AS item, AVG(l_extendedprice) AS m FROM lineitem
           WHERE l_returnflag IS NOT NULL AND l_partkey IS NOT NULL AND l_extendedprice IS NOT NULL GROUP BY 1, 2),
r AS (SELECT item, row_number() OVER (PARTITION BY study ORDER BY abs(m) DESC, item) AS rk FROM m)
SELECT item, COUNT(*) AS studies, exp(AVG(ln(rk))) AS rank_product FROM r GROUP BY 1
"""


def user_versions(events: DataFrame) -> DataFrame:
    """Versioned history per user: each event a version valid from its ts to the next version's ts."""
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "event_id", "user_id", "event_type", F.col("ts").cast("timestamp").alias("ts"))
    ranked = positions_within_groups(e, ["user_id"], F.col("ts"), ["event_id", "event_type"])
    nxt = ranked.select(F.col("user_id").alias("u"), (F.col("pos") - 1).alias("p"), F.col("ts").alias("next_ts"))
    joined = ranked.join(nxt, (ranked["user_id"] == nxt["u"]) & (ranked["pos"] == nxt["p"]), "left")
    return joined.select("event_id", "user_id", "event_type", F.col("ts").alias("valid_from"),
                         F.coalesce("next_ts", F.lit(OPEN_END).cast("timestamp")).alias("valid_to"),
                         F.col("next_ts").isNull().alias("is_current"))


def user_state_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned user history built from distinct events."""
    return user_versions(read_table(spark, data_dir, "events").distinct())


USER_STATE_VERSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT event_id, user_id, event_type, ts AS valid_from,
             lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS nxt FROM e)
SELECT event_id, user_id, event_type, valid_from, COALESCE(nxt, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       nxt IS NULL AS is_current FROM w
"""


def user_state_lookup(spark: SparkSession, data_dir: str, lag: str = "1 hour") -> DataFrame:
    """Each event with the event type of the user's version valid one hour before it.

    That version is the last event up to then. Versions and lookups are put in one order and the last known type is carried
    along, day by day, so a user with very many events is neither compared with itself nor left to one task.
    """
    events = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "ts", F.col("ts").cast("timestamp"))
    versions = events.distinct().select("user_id", F.col("ts").alias("at"), F.struct("event_id", "event_type").alias("version"))
    lookups = events.select("user_id", (F.col("ts") - F.expr(f"INTERVAL {lag}")).alias("at"), "event_id", "ts")
    rows = versions.unionByName(lookups, allowMissingColumns=True)
    known = last_known(rows, ["user_id"], ["at"], F.date_trunc("day", "at"), "version", "known")
    return known.where("ts IS NOT NULL").select("event_id", "user_id", "ts", F.col("known.event_type").alias("prior_type"))


USER_STATE_LOOKUP_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT user_id, event_type, ts AS valid_from,
             COALESCE(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type), TIMESTAMP '9999-12-31') AS valid_to FROM e)
SELECT p.event_id, p.user_id, p.ts, w.event_type AS prior_type
FROM events p LEFT JOIN w ON w.user_id = p.user_id AND w.valid_from <= p.ts - INTERVAL 1 HOUR AND p.ts - INTERVAL 1 HOUR < w.valid_to
WHERE p.user_id IS NOT NULL AND p.ts IS NOT NULL
"""

