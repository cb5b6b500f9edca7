"""Bike trip jobs: parsing, station statistics and graph algorithms over the station graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import graph
from orchard.operators.positions import exact_percentiles
from orchard.session import checkpoint_root, work_path
from orchard.sources.bikes import parse_trips
from orchard.tables import read_table


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, de-duplicated trips with station ids (rejected rows left out)."""
    return parse_trips(read_table(spark, data_dir, "bike_trips"))[0]


def bike_trip_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parsed trips; unreadable rows are written with their reason to a quarantine folder."""
    good, bad = parse_trips(read_table(spark, data_dir, "bike_trips"))
    bad.write.mode("errorifexists").parquet(quarantine or work_path(spark, "bike_trip_quarantine"))
    return good


def _parsed_sql(extra: str = "") -> str:
    return """
WITH raw AS (SELECT DISTINCT * FROM bike_trips),
t AS (SELECT trip_id, try_strptime(start_date, '%-m/%-d/%Y %-H:%M') AS start_time,
             try_strptime(end_date, '%-m/%-d/%Y %-H:%M') AS end_time, duration_sec,
             lower(trim(start_station)) AS src, lower(trim(end_station)) AS dst, bike_id, subscriber_type,
             CASE WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN zip_code END AS zip_code FROM raw),
trips AS (SELECT * FROM t WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time)
""" + extra


BIKE_TRIP_PARSE_SQL = _parsed_sql("SELECT * FROM trips")


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips leaving and entering each station, and in / out."""
    d = graph.degrees(trips(spark, data_dir).select("src", "dst"))
    return d.select(F.col("id").alias("station"), F.col("in_degree").cast("long").alias("in_degree"),
                    F.col("out_degree").cast("long").alias("out_degree"),
                    F.when(F.col("out_degree") > 0, F.col("in_degree") / F.col("out_degree")).alias("degree_ratio"))


STATION_DEGREES_SQL = _parsed_sql("""
, o AS (SELECT src AS station, COUNT(*) AS out_degree FROM trips GROUP BY 1),
i AS (SELECT dst AS station, COUNT(*) AS in_degree FROM trips GROUP BY 1)
SELECT COALESCE(o.station, i.station) AS station, COALESCE(in_degree, 0) AS in_degree,
       COALESCE(out_degree, 0) AS out_degree,
       CASE WHEN COALESCE(out_degree, 0) > 0 THEN COALESCE(in_degree, 0) / out_degree END AS degree_ratio
FROM o FULL OUTER JOIN i ON o.station = i.station
""")


def _vertices(t: DataFrame) -> DataFrame:
    return t.select(F.col("src").alias("id")).unionByName(t.select(F.col("dst").alias("id"))).distinct()


def station_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """PageRank of stations over distinct station pairs with trips, ten rounds from 1.0."""
    t = trips(spark, data_dir).select("src", "dst")
    ranks = graph.pagerank(_vertices(t), t, rounds=rounds)
    return ranks.select(F.col("id").alias("station"), F.col("rank").alias("pagerank"))


def _pagerank_sql(rounds: int = 10) -> str:
    steps = ["r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v)"]
    for i in range(1, rounds + 1):
        steps.append(f"r{i} AS (SELECT v.id, 0.15 + 0.85 * COALESCE(SUM(r.rank / d.deg), 0) AS rank FROM v "
                     f"LEFT JOIN e ON e.dst = v.id LEFT JOIN r{i - 1} r ON r.id = e.src LEFT JOIN d ON d.src = e.src "
                     f"GROUP BY v.id)")
    return _parsed_sql(", v AS (SELECT src AS id FROM trips UNION SELECT dst FROM trips), "
                       "e AS (SELECT DISTINCT src, dst FROM trips WHERE src <> dst), "
                       "d AS (SELECT src, COUNT(*) AS deg FROM e GROUP BY 1), " + ", ".join(steps)
                       + f" SELECT id AS station, rank AS pagerank FROM r{rounds}")


STATION_PAGERANK_SQL = _pagerank_sql()


def _edges(t: DataFrame) -> DataFrame:
    return t.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def station_bfs(spark: SparkSession, data_dir: str, from_station: str | None = None,
                to_station: str | None = None, max_hops: int = 2) -> DataFrame:
    """Every shortest path of at most ``max_hops`` trips between two stations (defaults: smallest and largest id)."""
    t = trips(spark, data_dir)
    if from_station is None or to_station is None:
        bounds = _vertices(t).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        from_station = from_station or bounds["lo"]
        to_station = to_station or bounds["hi"]
    return graph.shortest_paths(_edges(t), from_station, to_station, max_hops)


def landmark_hops(spark: SparkSession, data_dir: str, landmarks: list[str] | None = None) -> DataFrame:
    """Fewest trips from every station to each landmark (BFS from the landmarks over reversed edges)."""
    t = trips(spark, data_dir)
    if landmarks is None:
        landmarks = [r["id"] for r in _vertices(t).orderBy("id").limit(3).collect()]
    reverse = _edges(t).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    sources = spark.createDataFrame([(x,) for x in landmarks], "source string")
    hops = graph.hops_from(reverse, sources)
    return hops.select(F.col("id").alias("station"), F.col("source").alias("landmark"), F.col("hops").cast("int"))


def _day_trips(spark: SparkSession, data_dir: str, day: str | None) -> DataFrame:
    t = trips(spark, data_dir)
    if day is None:
        day = t.agg(F.to_date(F.min("start_time")).cast("string")).first()[0]
    return t.where(F.to_date("start_time") == F.lit(day).cast("date"))


def station_components(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Connected groups of stations linked by trips on ``day`` (default: the first day), direction ignored."""
    t = _day_trips(spark, data_dir, day)
    comp = graph.weak_components(_vertices(t), t.select("src", "dst"))
    return comp.select(F.col("id").alias("station"), "component")


def station_strong_components(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Strongly connected groups of stations linked by trips on ``day``, labelled by their smallest id."""
    t = _day_trips(spark, data_dir, day)
    comp = graph.strong_components(_vertices(t), t.select("src", "dst"))
    return comp.select(F.col("id").alias("station"), "component")


def station_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles each station belongs to in the undirected simple station graph."""
    t = trips(spark, data_dir)
    tri = graph.triangle_counts(_vertices(t), t.select("src", "dst"))
    return tri.select(F.col("id").alias("station"), "triangles")


STATION_TRIANGLES_SQL = _parsed_sql("""
, v AS (SELECT src AS id FROM trips UNION SELECT dst FROM trips),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM trips WHERE src <> dst),
tri AS (SELECT x.a, x.b, y.b AS c FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
c AS (SELECT unnest([a, b, c]) AS id FROM tri)
SELECT v.id AS station, CAST(COUNT(c.id) AS BIGINT) AS triangles FROM v LEFT JOIN c ON c.id = v.id GROUP BY v.id
""")


def station_label_propagation(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Station communities after ``rounds`` rounds of label propagation."""
    t = trips(spark, data_dir)
    labels = graph.label_propagation(_vertices(t), t.select("src", "dst"), rounds)
    return labels.select(F.col("id").alias("station"), "label")


def fastest_route(spark: SparkSession, data_dir: str, from_station: str | None = None) -> DataFrame:
    """Least total ride time from one station to every reachable station over the quickest trip per pair."""
    t = trips(spark, data_dir)
    if from_station is None:
        from_station = _vertices(t).agg(F.min("id")).first()[0]
    weights = (t.where(F.col("src") != F.col("dst")).groupBy("src", "dst")
               .agg(F.min("duration_sec").cast("long").alias("weight")))
    costs = graph.least_costs(weights, from_station)
    return costs.select(F.col("id").alias("station"), "cost")


def trip_duration_outliers(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Trips whose duration is a median-absolute-deviation outlier for their start station."""
    t = trips(spark, data_dir).select("trip_id", "src", "duration_sec")
    return mad_outliers(t, ["src"], "duration_sec", threshold).select("trip_id", "src", "duration_sec", "score")


def mad_outliers(df: DataFrame, group_cols: list[str], value_col: str, threshold: float = 2.0) -> DataFrame:
    """Rows whose 0.6745 · |x − median| / MAD exceeds ``threshold`` within their group (score null when MAD is 0).

    The input is checkpointed once, since both medians and the scoring read it.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    med = exact_percentiles(df, group_cols, value_col, {"_med": 0.5})
    with_med = df.join(med, group_cols).withColumn("_dev", F.abs(F.col(value_col) - F.col("_med")))
    mad = exact_percentiles(with_med, group_cols, "_dev", {"_mad": 0.5})
    scored = with_med.join(mad, group_cols).withColumn(
        "score", F.when(F.col("_mad") != 0, 0.6745 * F.col("_dev") / F.col("_mad")))
    return scored.where(F.col("score") > threshold).drop("_med", "_dev", "_mad")


TRIP_DURATION_OUTLIERS_SQL = _parsed_sql("""
, m AS (SELECT src, quantile_cont(duration_sec, 0.5) AS med FROM trips GROUP BY 1),
d AS (SELECT t.trip_id, t.src, t.duration_sec, abs(t.duration_sec - m.med) AS dev FROM trips t JOIN m USING (src)),
mad AS (SELECT src, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY 1),
s AS (SELECT d.trip_id, d.src, d.duration_sec, CASE WHEN mad.mad <> 0 THEN 0.6745 * d.dev / mad.mad END AS score
      FROM d JOIN mad USING (src))
SELECT * FROM s WHERE score > 2
""")

# Bucket edges of trip_duration_histogram in seconds: seven buckets [e_i, e_i+1), the last closed.
DURATION_EDGES = [0, 300, 600, 1200, 1800, 3600, 86400, 2592000]


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts per fixed duration bucket, empty buckets included."""
    d = F.col("duration_sec")
    bucket = None
    for i in range(len(DURATION_EDGES) - 1):
        lo, hi = DURATION_EDGES[i], DURATION_EDGES[i + 1]
        inside = (d >= lo) & ((d < hi) if i < len(DURATION_EDGES) - 2 else (d <= hi))
        bucket = F.when(inside, F.lit(i + 1)) if bucket is None else bucket.when(inside, F.lit(i + 1))
    counts = trips(spark, data_dir).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))
    buckets = spark.createDataFrame(
        [(i + 1, DURATION_EDGES[i], DURATION_EDGES[i + 1]) for i in range(len(DURATION_EDGES) - 1)],
        "bucket int, low_sec bigint, high_sec bigint")
    return buckets.join(counts, "bucket", "left").select(
        "bucket", "low_sec", "high_sec", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))


TRIP_DURATION_HISTOGRAM_SQL = _parsed_sql("""
, b AS (SELECT * FROM (VALUES (1, 0, 300), (2, 300, 600), (3, 600, 1200), (4, 1200, 1800), (5, 1800, 3600),
                              (6, 3600, 86400), (7, 86400, 2592000)) AS b(bucket, low_sec, high_sec))
SELECT b.bucket, CAST(b.low_sec AS BIGINT) AS low_sec, CAST(b.high_sec AS BIGINT) AS high_sec,
       CAST(COUNT(t.trip_id) AS BIGINT) AS trips
FROM b LEFT JOIN trips t ON t.duration_sec >= b.low_sec
  AND (t.duration_sec < b.high_sec OR (b.bucket = 7 AND t.duration_sec = b.high_sec))
GROUP BY 1, 2, 3
""")


def station_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips started per (station, date) over every start station and every trip date, zero when none.

    The dates are a calendar list (bounded by the days covered), exploded per
    station, so the grid needs no Cartesian join.
    """
    t = trips(spark, data_dir).select("src", F.to_date("start_time").alias("trip_date"))
    dates = sorted(r["trip_date"] for r in t.select("trip_date").distinct().collect())
    stations = t.select(F.col("src").alias("station")).distinct()
    grid = stations.select("station", F.explode(F.array(*[F.lit(d) for d in dates])).alias("trip_date"))
    counts = t.groupBy(F.col("src").alias("station"), "trip_date").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["station", "trip_date"], "left").select(
        "station", "trip_date", F.coalesce("n", F.lit(0)).cast("long").alias("trips"))


STATION_DAILY_TRIPS_SQL = _parsed_sql("""
, s AS (SELECT DISTINCT src AS station FROM trips), d AS (SELECT DISTINCT CAST(start_time AS DATE) AS trip_date FROM trips),
c AS (SELECT src AS station, CAST(start_time AS DATE) AS trip_date, COUNT(*) AS n FROM trips GROUP BY 1, 2)
SELECT s.station, d.trip_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS trips
FROM s JOIN d ON TRUE LEFT JOIN c ON c.station = s.station AND c.trip_date = d.trip_date
""")


def bike_cycle_motifs(spark: SparkSession, data_dir: str, window_sec: int = 3600) -> DataFrame:
    """The quickest three-trip cycles a → b → c → a ridden by one bike with rising start times.

    Cycles are searched inside a time window: trips are bucketed by start time,
    so each join only pairs a bike's trips at one station within one or two
    buckets. If no cycle fits the window it is widened four-fold; once cycles
    are found the quickest among them is the quickest overall, since every
    cycle shorter than the window has been seen.
    """
    t = trips(spark, data_dir).select("trip_id", "bike_id", "src", "dst", "start_time", "end_time",
                                      F.unix_micros("start_time").alias("us"))
    span = t.agg(F.max("us") - F.min("us")).first()[0] or 0
    width = window_sec * 1_000_000
    while True:
        found = _cycles_within(t, width)
        best = found.agg(F.min("span")).first()[0]
        if best is not None:
            return found.where(F.col("span") == best).select(
                "bike_id", "a", "b", "c", "trip_ab", "trip_bc", "trip_ca", "ab_start", "ca_end")
        if width > span:
            return found.select("bike_id", "a", "b", "c", "trip_ab", "trip_bc", "trip_ca", "ab_start", "ca_end")
        width *= 4


def _cycles_within(t: DataFrame, width: int) -> DataFrame:
    bucketed = t.withColumn("bucket", F.floor(F.col("us") / width))
    ab = bucketed.select(F.col("trip_id").alias("trip_ab"), F.col("bike_id"), F.col("src").alias("a"),
                         F.col("dst").alias("b"), F.col("us").alias("t1"), F.col("start_time").alias("ab_start"),
                         F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)).alias("k"))
    ab = ab.where(F.col("a") != F.col("b"))
    bc = bucketed.select(F.col("trip_id").alias("trip_bc"), F.col("bike_id").alias("bike2"), F.col("src").alias("b2"),
                         F.col("dst").alias("c"), F.col("us").alias("t2"), F.col("bucket").alias("k2"))
    bc = bc.where(F.col("b2") != F.col("c"))
    first_two = ab.join(bc, (ab["bike_id"] == bc["bike2"]) & (ab["b"] == bc["b2"]) & (ab["k"] == bc["k2"])
                        & (bc["t2"] > ab["t1"]) & (bc["t2"] - ab["t1"] <= width))
    first_two = first_two.select("trip_ab", "bike_id", "a", "b", "c", "t1", "t2", "ab_start", "trip_bc",
                                 F.floor(F.col("t1") / width).alias("k1"))
    pairs = first_two.withColumn("k", F.explode(F.array(F.col("k1"), F.col("k1") + 1)))
    ca = bucketed.select(F.col("trip_id").alias("trip_ca"), F.col("bike_id").alias("bike3"), F.col("src").alias("c3"),
                         F.col("dst").alias("a3"), F.col("us").alias("t3"), F.col("end_time").alias("ca_end"),
                         F.col("bucket").alias("k3"))
    cycles = pairs.join(ca, (pairs["bike_id"] == ca["bike3"]) & (pairs["c"] == ca["c3"]) & (pairs["a"] == ca["a3"])
                        & (pairs["k"] == ca["k3"]) & (ca["t3"] > pairs["t2"]) & (ca["t3"] - pairs["t1"] <= width))
    return cycles.select("bike_id", "a", "b", "c", "trip_ab", "trip_bc", "trip_ca",
                         F.col("ab_start").cast("timestamp").alias("ab_start"),
                         F.col("ca_end").cast("timestamp").alias("ca_end"), (F.col("t3") - F.col("t1")).alias("span"))


BIKE_CYCLE_MOTIFS_SQL = _parsed_sql("""
, c AS (SELECT ab.bike_id, ab.src AS a, ab.dst AS b, bc.dst AS c, ab.trip_id AS trip_ab, bc.trip_id AS trip_bc,
               ca.trip_id AS trip_ca, ab.start_time AS ab_start, ca.end_time AS ca_end,
               epoch_us(ca.start_time) - epoch_us(ab.start_time) AS span
        FROM trips ab JOIN trips bc ON bc.bike_id = ab.bike_id AND bc.src = ab.dst AND bc.start_time > ab.start_time
        JOIN trips ca ON ca.bike_id = ab.bike_id AND ca.src = bc.dst AND ca.dst = ab.src AND ca.start_time > bc.start_time
        WHERE ab.src <> ab.dst AND bc.src <> bc.dst)
SELECT bike_id, a, b, c, trip_ab, trip_bc, trip_ca, ab_start, ca_end FROM c WHERE span = (SELECT MIN(span) FROM c)
""")


def station_unique_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle of the undirected station graph once, as station ids a > b > c."""
    return graph.triangles(trips(spark, data_dir).select("src", "dst"))


STATION_UNIQUE_TRIANGLES_SQL = _parsed_sql("""
, u AS (SELECT DISTINCT greatest(src, dst) AS a, least(src, dst) AS b FROM trips WHERE src <> dst)
SELECT x.a, x.b, y.b AS c FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b
""")


def bikes_at_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes standing at each station at the end of each day on which some trip started; zero when none.

    A bike has one row for each day it was ridden, its last trip of that day, which says where it stands until the day
    before its next ride. Arrivals and departures are summed over the days, so idle bikes cost no row a day.
    """
    t = trips(spark, data_dir)
    days = [r[0] for r in t.select(F.to_date("start_time")).distinct().collect()]  # as many as the calendar has
    ridden = t.groupBy("bike_id", F.to_date("start_time").alias("day")).agg(
        F.max(F.struct("start_time", "trip_id", "end_time", "dst")).alias("trip"))
    next_day = F.lead("day").over(Window.partitionBy("bike_id").orderBy("day"))
    arrived = F.greatest("day", F.to_date(F.col("trip.end_time") - F.expr("INTERVAL 1 MICROSECOND")))
    stays = ridden.select(F.col("trip.dst").alias("station"), arrived.alias("first"), next_day.alias("until")).where(
        "until IS NULL OR first < until")
    changes = stays.select("station", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))).alias("c")).where("c.day IS NOT NULL")
    calendar = F.array(*map(F.lit, days)).cast("array<date>")
    grid = _vertices(t).select(F.col("id").alias("station"), F.explode(calendar).alias("day"), F.lit(0).alias("change"),
                               F.lit(True).alias("listed"))
    daily = (changes.select("station", "c.*", F.lit(False).alias("listed")).unionByName(grid)
             .groupBy("station", "day").agg(F.sum("change").alias("change"), F.max("listed").alias("listed")))
    upto = F.sum("change").over(Window.partitionBy("station").orderBy("day"))
    return daily.withColumn("bikes", upto).where("listed").select("station", F.col("day").alias("stock_date"), "bikes")


BIKES_AT_STATIONS_SQL = _parsed_sql("""
, s AS (SELECT src AS station FROM trips UNION SELECT dst FROM trips),
d AS (SELECT DISTINCT CAST(start_time AS DATE) AS stock_date FROM trips),
l AS (SELECT stock_date, bike_id, arg_max(dst, (start_time, trip_id)) AS dst, arg_max(end_time, (start_time, trip_id)) AS end_time
      FROM d JOIN trips ON start_time < stock_date + INTERVAL 1 DAY GROUP BY ALL)
SELECT s.station, d.stock_date, count(l.bike_id) AS bikes
FROM s JOIN d ON TRUE LEFT JOIN l ON l.dst = s.station AND l.stock_date = d.stock_date AND l.end_time <= d.stock_date + INTERVAL 1 DAY
GROUP BY ALL
""")
