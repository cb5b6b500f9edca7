"""Join strategies for skewed keys, null keys, ranges and bucketed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.01, min_rows: int = 100_000) -> DataFrame:
    """Keys holding at least ``share`` of the rows and at least ``min_rows`` rows, with that count as ``_rows``.

    At most ``1 / share`` keys qualify, so the result is small enough to broadcast.
    Counting is a map-side combined aggregation; only the total reaches the driver.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    threshold = max(min_rows, share * total)
    return counts.where(F.col("_rows") >= threshold)


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                rows_per_task: int = 1_000_000, how: str = "inner", share: float = 0.01,
                min_rows: int = 100_000, salt_from: Sequence[str] | None = None) -> DataFrame:
    """Equi-join where a few keys of ``big`` hold a large share of its rows.

    Rows of each hot key are spread over two or more sub-keys of about ``rows_per_task``
    rows by a hash of ``salt_from`` (default: all columns of ``big``), which is
    deterministic, so a lost task recomputes the same split. Only the matching rows of
    ``small`` are replicated, once per sub-key; every other key joins as usual. Inner and
    left joins only: replicating the right side would repeat its unmatched rows
    in an outer join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins only")
    hot = hot_keys(big, big_key, share, min_rows).select(
        big_key, F.greatest(F.lit(2), F.ceil(F.col("_rows") / rows_per_task)).cast("int").alias("_salts"))
    source = list(salt_from) if salt_from else big.columns
    salted_big = (big.join(F.broadcast(hot), big_key, "left")
                  .withColumn("_salt", F.coalesce(F.pmod(F.xxhash64(*source), F.col("_salts")), F.lit(0)).cast("int"))
                  .drop("_salts"))
    hot_small = hot.withColumnRenamed(big_key, small_key)
    salted_small = (small.join(F.broadcast(hot_small), small_key, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
                    .drop("_salts"))
    cond = [salted_big[big_key] == salted_small[small_key], salted_big["_salt"] == salted_small["_salt"]]
    joined = salted_big.join(salted_small, cond, how)
    return joined.drop(salted_big["_salt"]).drop(salted_small["_salt"])


def null_bypass_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join in which rows with a null key skip the shuffle.

    Null keys never match, yet a sort-merge join hashes them all to one
    partition. Here they are passed through with null right-hand columns and
    the rest are joined; the union is the left outer join.
    """
    matched = left.where(F.col(left_key).isNotNull()).join(
        right, F.col(left_key) == right[right_key], "left")
    unmatched = left.where(F.col(left_key).isNull())
    return matched.unionByName(unmatched, allowMissingColumns=True)


def range_lookup(points: DataFrame, value_col: str, ranges: DataFrame, low_col: str,
                 high_col: str, max_broadcast_rows: int = 10_000) -> DataFrame:
    """Left join of each point to the ranges with low ≤ value ≤ high (both inclusive).

    A small range table (checked against ``max_broadcast_rows``) is broadcast and
    compared directly. Beyond that, the different values are looked up by bins:
    each range lies in one or two bins of a grid about as wide as itself, and a
    value looks into its bin of every grid in use, of which there are few. Wide
    ranges among narrow ones therefore cost no more, and the points then join
    their value's ranges on equality.
    """
    value = F.col(value_col)
    if ranges.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        cond = (value >= ranges[low_col]) & (value <= ranges[high_col])
        return points.join(F.broadcast(ranges), cond, "left")
    low, high = (F.col(c).cast("double") for c in (low_col, high_col))
    grid = F.ceil(F.log2(F.greatest(high - low, F.lit(2.0 ** -20)))).cast("int")
    binned = ranges.where(low <= high).withColumn("_grid", grid)
    grids = [r[0] for r in binned.select("_grid").distinct().collect()]

    def bin_of(number: Column) -> Column:
        return F.floor(number / F.pow(F.lit(2.0), F.col("_grid")))

    binned = binned.withColumn("_bin", F.explode(F.array_distinct(F.array(bin_of(low), bin_of(high)))))
    values = points.select(value.alias("_value")).where(value.isNotNull()).distinct().withColumn(
        "_grid", F.explode(F.array(*map(F.lit, grids)).cast("array<int>")))
    found = (values.withColumn("_bin", bin_of(F.col("_value").cast("double"))).join(binned, ["_grid", "_bin"])
             .where((F.col("_value") >= F.col(low_col)) & (F.col("_value") <= F.col(high_col))).drop("_grid", "_bin"))
    return points.join(found, value == F.col("_value"), "left").drop("_value")


def bucket_count(spark: SparkSession, rows: int, rows_per_bucket: int = 5_000_000) -> int:
    """Buckets for tables whose larger one has ``rows`` rows: one for each core at least, none much over ``rows_per_bucket``."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_bucket))


def save_bucketed(spark: SparkSession, df: DataFrame, table: str, key: str, buckets: int,
                  path: str) -> DataFrame:
    """Write ``df`` as a catalog table bucketed and sorted on ``key`` at ``path``.

    Two tables bucketed on their join keys with the same bucket count join
    without an exchange on either side.
    """
    (df.write.mode("errorifexists").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return spark.table(table)
