"""Phone sensor jobs over device_readings (batch side)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.positions import exact_percentiles
from orchard.operators.running import last_known
from orchard.plans.bikes import mad_outliers
from orchard.session import work_path
from orchard.tables import read_table

AXES = ("x", "y", "z")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per (device, reading_index); rows equal on those are copies."""
    return read_table(spark, data_dir, "device_readings").dropDuplicates(["device", "reading_index"])


def device_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, nulls, NaNs, mean, sample deviation, extremes and exact median of x, y and z (all rows)."""
    raw = read_table(spark, data_dir, "device_readings")
    long = raw.select(F.explode(F.array(*[F.struct(F.lit(a).alias("column_name"), F.col(a).alias("v"))
                                          for a in AXES])).alias("p")).select("p.*")
    clean = F.when(~F.isnan("v"), F.col("v"))
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.isnan("v")).alias("nans"), F.avg(clean).alias("mean"), F.stddev_samp(clean).alias("stddev"),
        F.min(clean).alias("min"), F.max(clean).alias("max"))
    median = exact_percentiles(long, ["column_name"], "v", {"median": 0.5})
    return stats.join(median, "column_name", "left").select(
        "column_name", "count", "nulls", "nans", "mean", "stddev", "min", "max", "median")


DEVICE_READING_PROFILE_SQL = """
WITH l AS (SELECT 'x' AS column_name, x AS v FROM device_readings UNION ALL SELECT 'y', y FROM device_readings
           UNION ALL SELECT 'z', z FROM device_readings)
SELECT column_name, COUNT(v) AS count, COUNT(*) FILTER (WHERE v IS NULL) AS nulls, COUNT(*) FILTER (WHERE isnan(v)) AS nans,
       AVG(v) FILTER (WHERE NOT isnan(v)) AS mean, stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev,
       MIN(v) FILTER (WHERE NOT isnan(v)) AS min, MAX(v) FILTER (WHERE NOT isnan(v)) AS max,
       quantile_cont(v, 0.5) FILTER (WHERE NOT isnan(v)) AS median
FROM l GROUP BY 1
"""


def acceleration_outliers(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Readings whose acceleration magnitude is a median-absolute-deviation outlier for their user."""
    r = readings(spark, data_dir).select(
        "device", "reading_index", "user_name",
        F.sqrt(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2).alias("magnitude"))
    return mad_outliers(r, ["user_name"], "magnitude", threshold).select(
        "device", "reading_index", "user_name", "magnitude", "score")


ACCELERATION_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT ON (device, reading_index) device, reading_index, user_name, sqrt(x * x + y * y + z * z) AS magnitude
           FROM device_readings),
m AS (SELECT user_name, quantile_cont(magnitude, 0.5) AS med FROM r GROUP BY 1),
d AS (SELECT r.*, abs(magnitude - med) AS dev FROM r JOIN m USING (user_name)),
mad AS (SELECT user_name, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY 1),
s AS (SELECT device, reading_index, user_name, magnitude, CASE WHEN mad <> 0 THEN 0.6745 * dev / mad END AS score
      FROM d JOIN mad USING (user_name))
SELECT * FROM s WHERE score > 2
"""


def acceleration_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """x standardised, min-max scaled and max-abs scaled over all readings (one global aggregate)."""
    r = readings(spark, data_dir).select("device", "reading_index", "x")
    s = r.agg(F.avg("x").alias("mu"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"),
              F.max("x").alias("hi"), F.max(F.abs("x")).alias("ma")).first()
    mu, sd, lo, hi, ma = (s["mu"], s["sd"], s["lo"], s["hi"], s["ma"])
    x = F.col("x")
    return r.select("device", "reading_index",
                    (((x - F.lit(mu)) / F.lit(sd)) if sd else F.lit(None).cast("double")).alias("x_std"),
                    (((x - F.lit(lo)) / F.lit(hi - lo)) if hi is not None and hi != lo else F.lit(None).cast("double")).alias("x_minmax"),
                    ((x / F.lit(ma)) if ma else F.lit(None).cast("double")).alias("x_maxabs"))


ACCELERATION_SCALING_SQL = """
WITH r AS (SELECT DISTINCT ON (device, reading_index) device, reading_index, x FROM device_readings),
s AS (SELECT AVG(x) AS mu, stddev_samp(x) AS sd, MIN(x) AS lo, MAX(x) AS hi, MAX(abs(x)) AS ma FROM r)
SELECT device, reading_index, CASE WHEN sd <> 0 THEN (x - mu) / sd END AS x_std,
       CASE WHEN hi <> lo THEN (x - lo) / (hi - lo) END AS x_minmax, CASE WHEN ma <> 0 THEN x / ma END AS x_maxabs
FROM r, s
"""


def activity_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict the activity of held-out readings (reading_index divisible by 5) from x, y and z.

    A pipeline of label indexing, feature assembly and a random forest is fitted
    on the other readings and saved; predictions are mapped back to labels. A held-out
    reading with a missing axis is predicted from the others.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    r = readings(spark, data_dir).where(F.col("gt").isNotNull()).select("device", "reading_index", "gt", *AXES)
    held = F.col("reading_index") % 5 == 0
    train, test = r.where(~held).dropna(subset=list(AXES)), r.where(held)
    indexer = StringIndexer(inputCol="gt", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        indexer, VectorAssembler(inputCols=list(AXES), outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=10, seed=11),
        IndexToString(inputCol="prediction", outputCol="predicted_gt", labels=indexer.labels)])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path or work_path(spark, "activity_classifier_model"))
    scored = model.transform(test)
    return scored.select("device", "reading_index", "gt", F.col("predicted_gt").alias("prediction"))


def activity_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its user's latest known activity, for readings that came without one.

    The hours of a user's readings are worked on apart, as one user may have a large share of all readings.
    """
    r = readings(spark, data_dir).select("user_name", "device", "reading_index", "creation_time", "gt")
    hour = F.expr(f"creation_time DIV {3_600_000_000_000}")
    filled = last_known(r, ["user_name"], ["creation_time", "device", "reading_index"], hour, "gt", "activity")
    return filled.select("device", "reading_index", "user_name", "activity", F.col("gt").isNull().alias("filled"))


ACTIVITY_FILLED_SQL = """
WITH r AS (SELECT DISTINCT * FROM device_readings)
SELECT device, reading_index, user_name, last_value(gt IGNORE NULLS) OVER (
         PARTITION BY user_name ORDER BY creation_time, device, reading_index
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS activity, gt IS NULL AS filled
FROM r
"""
