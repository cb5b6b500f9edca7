"""Retail jobs that write and read tables: bucketed layout, format round trips, curated loads, upserts, ETL.

Every output goes to a fresh folder under the session's checkpoint root (the
shared folder a cluster names in ``spark.checkpoint.dir``) unless a path is
given.
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.retail import MONEY, STATUS_CODES, money, money_sum, month_text, status_code
from orchard.functions.text import strip_spaces
from orchard.operators.joins import bucket_count, save_bucketed
from orchard.plans.retail import distinct_orders
from orchard.session import build_session, work_path
from orchard.tables import read_table

# Declared schemas of the raw retail tables, used instead of inference when loading.
ORDERS_SCHEMA = "order_id bigint, order_date timestamp_ntz, order_customer_id bigint, order_status string"
LINES_SCHEMA = ("order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
                "order_item_quantity int, order_item_subtotal double, order_item_product_price double")
PRODUCTS_SCHEMA = ("product_id bigint, product_category_id int, product_name string, product_description string, "
                   "product_price double, product_image string")
CUSTOMERS_SCHEMA = ("customer_id bigint, customer_fname string, customer_lname string, customer_email string, "
                    "customer_password string, customer_street string, customer_city string, customer_state string, "
                    "customer_zipcode string")


def bucketed_order_totals(spark: SparkSession, data_dir: str, rows_per_bucket: int = 5_000_000) -> DataFrame:
    """Line count and exact total per order, joined from tables bucketed on the order id.

    Both tables are written once with the same bucket count, each bucket as one
    sorted file; the join and the per-order aggregation then run without any
    exchange. The number of buckets follows the number of lines.
    """
    raw_lines = read_table(spark, data_dir, "order_lines")
    buckets = bucket_count(spark, raw_lines.count(), rows_per_bucket)  # counted from file footers
    root = work_path(spark, "bucketed_order_totals")
    tag = uuid.uuid4().hex[:8]
    orders = distinct_orders(spark, data_dir).select("order_id").repartition(buckets, "order_id")
    lines = (raw_lines.select("order_item_id", "order_item_order_id", "order_item_subtotal")
             .dropDuplicates(["order_item_id"]).repartition(buckets, "order_item_order_id"))
    orders_t = save_bucketed(spark, orders, f"orders_by_id_{tag}", "order_id", buckets, f"{root}/orders")
    lines_t = save_bucketed(spark, lines, f"lines_by_order_{tag}", "order_item_order_id", buckets, f"{root}/lines")
    joined = lines_t.join(orders_t, lines_t["order_item_order_id"] == orders_t["order_id"])
    return joined.groupBy(orders_t["order_id"]).agg(
        F.count(F.lit(1)).alias("line_count"), money_sum("order_item_subtotal").alias("order_total"))


BUCKETED_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT o.order_id, COUNT(*) AS line_count,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS order_total
FROM l JOIN o ON l.order_item_order_id = o.order_id GROUP BY 1
"""

# --------------------------------------------------------------------------------------
# Format round trip

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "timestampFormat": _TS_FORMAT, "timestampNTZFormat": _TS_FORMAT, "nullValue": "",
                "emptyValue": '""', "quoteAll": "false"}
_JSON_OPTIONS = {"timestampFormat": _TS_FORMAT, "timestampNTZFormat": _TS_FORMAT, "ignoreNullFields": "false"}


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    """Write ``df`` in ``fmt`` (csv, json, orc or parquet) to a new folder ``path``."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**_JSON_OPTIONS).json(path)
    else:
        writer.format(fmt).save(path)


def read_format(spark: SparkSession, fmt: str, path: str, schema: str) -> DataFrame:
    """Read ``path`` in ``fmt`` with a declared schema (no inference pass)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**_CSV_OPTIONS).csv(path)
    if fmt == "json":
        return reader.options(**_JSON_OPTIONS).json(path)
    return reader.format(fmt).load(path)


ROUNDTRIP_FORMATS = ("csv", "json", "orc", "parquet")


def orders_format_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write distinct orders in each format, one folder per format, and read each back with the declared schema.

    CSV keeps padding spaces (no trimming on write or read), tells null from
    the empty string, and keeps microseconds.
    """
    root = root or work_path(spark, "orders_format_roundtrip")
    orders = distinct_orders(spark, data_dir)
    parts = []
    for fmt in ROUNDTRIP_FORMATS:
        path = f"{root}/{fmt}"
        write_format(orders, fmt, path)
        back = read_format(spark, fmt, path, ORDERS_SCHEMA)
        parts.append(back.select(F.lit(fmt).alias("format"), "order_id",
                                 F.col("order_date").cast("timestamp").alias("order_date"),
                                 "order_customer_id", "order_status"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

# --------------------------------------------------------------------------------------
# Curated load with quarantine


def validate_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines joined to their order, each with the first rule it breaks (null when valid).

    Rules, in order: the order exists, the product exists, quantity ≥ 1, the
    normalised status is one of the shop's nine codes.
    """
    o = orders.dropDuplicates(["order_id"]).select(
        "order_id", "order_date", "order_customer_id", status_code("order_status").alias("status"),
        F.lit(True).alias("_order_found"))
    p = products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_product_found"))
    l = lines.dropDuplicates(["order_item_id"])
    joined = (l.join(o, l["order_item_order_id"] == o["order_id"], "left")
              .join(p, l["order_item_product_id"] == p["_pid"], "left"))
    reason = (F.when(F.col("_order_found").isNull(), F.lit("missing_order"))
              .when(F.col("_product_found").isNull(), F.lit("missing_product"))
              .when(~(F.col("order_item_quantity") >= 1) | F.col("order_item_quantity").isNull(), F.lit("bad_quantity"))
              .when(~F.coalesce(F.col("status").isin(*STATUS_CODES), F.lit(False)), F.lit("bad_status")))
    return joined.withColumn("reject_reason", reason)


CURATED_COLUMNS = ["order_item_id", "order_id", "order_date", "order_month", "order_customer_id", "order_status",
                   "product_id", "quantity", "subtotal", "product_price"]
CURATED_SCHEMA = ("order_item_id bigint, order_id bigint, order_date timestamp, order_customer_id bigint, "
                  "order_status string, product_id bigint, quantity int, subtotal decimal(18,2), "
                  "product_price double, order_month string")


def load_curated_lines(spark: SparkSession, data_dir: str, target: str, quarantine: str,
                       month: str | None = None) -> DataFrame:
    """Load raw orders and lines into a validated line table partitioned by order month.

    Inputs are read with declared schemas. Valid lines are written under
    ``target`` partitioned by ``order_month`` with dynamic partition overwrite,
    so a rerun restricted to ``month`` (yyyy-MM) replaces only that month;
    rejected lines go to ``quarantine`` with their reason, partitioned and
    replaced the same way. These two month partitions are the only existing
    files the job replaces. Returns the table.
    """
    base = data_dir.rstrip("/")
    orders = spark.read.schema(ORDERS_SCHEMA).parquet(f"{base}/shop_orders.parquet")
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{base}/order_lines.parquet")
    products = spark.read.schema(PRODUCTS_SCHEMA).parquet(f"{base}/products.parquet")
    checked = validate_lines(orders, lines, products)
    if month is not None:
        checked = checked.where(month_text("order_date") == F.lit(month))
    # Both outputs come from one validation pass, kept for the two writes.
    checked = checked.persist()
    valid = checked.where(F.col("reject_reason").isNull()).select(
        "order_item_id", "order_id", F.col("order_date").cast("timestamp").alias("order_date"),
        "order_customer_id", F.col("status").alias("order_status"),
        F.col("order_item_product_id").alias("product_id"), F.col("order_item_quantity").alias("quantity"),
        money("order_item_subtotal").alias("subtotal"), F.col("order_item_product_price").alias("product_price"),
        month_text("order_date").alias("order_month"))
    (valid.hint("rebalance", "order_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(target))
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(
        *lines.columns, "reject_reason", month_text("order_date").alias("order_month"))
    (rejected.hint("rebalance", "order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(quarantine))
    checked.unpersist()
    return spark.read.schema(CURATED_SCHEMA).parquet(target).select(*CURATED_COLUMNS)


def retail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated line table built from the raw tables of ``data_dir``."""
    root = work_path(spark, "retail_load")
    return load_curated_lines(spark, data_dir, f"{root}/curated_lines", f"{root}/quarantine")


RETAIL_LOAD_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_item_id, o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month,
       o.order_customer_id, upper(trim(o.order_status)) AS order_status, l.order_item_product_id AS product_id,
       l.order_item_quantity AS quantity, CAST(l.order_item_subtotal AS DECIMAL(18,2)) AS subtotal,
       l.order_item_product_price AS product_price
FROM l JOIN o ON l.order_item_order_id = o.order_id JOIN products p ON p.product_id = l.order_item_product_id
WHERE l.order_item_quantity >= 1 AND upper(trim(o.order_status)) IN (""" + ", ".join(f"'{c}'" for c in STATUS_CODES) + ")"

# --------------------------------------------------------------------------------------
# Upsert of order status changes


def merge_order_status(target: DataFrame, changes: DataFrame, key: str = "order_id",
                       protected_status: str = "CANCELED") -> DataFrame:
    """Merge status changes into an order table on ``key``.

    A matched row takes the new status unless its own normalised status is
    ``protected_status``; unmatched change rows are inserted; other rows stay.
    A change batch that repeats a key is rejected, since its outcome would
    depend on row order.
    """
    repeated = changes.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"change batch repeats {key}")
    cols = [c for c in target.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = changes.select(key, *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    both = t.join(s, key, "full")
    matched = F.col("_in_t") & F.col("_in_s")
    out = [F.col(key)]
    for c in cols:
        if c == "order_status":
            keep_old = status_code(F.col("t_order_status")) == F.lit(protected_status)
            value = (F.when(matched & F.coalesce(keep_old, F.lit(False)), F.col("t_order_status"))
                     .when(matched, F.col("s_order_status"))
                     .when(F.col("_in_t"), F.col("t_order_status"))
                     .otherwise(F.col("s_order_status")))
        else:
            value = F.when(F.col("_in_t"), F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(value.alias(c))
    return both.select(*out)


def upsert_and_write(spark: SparkSession, target: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Merge ``changes`` into ``target``, write the merged table to ``path`` and return it."""
    merge_order_status(target, changes).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

# --------------------------------------------------------------------------------------
# Configured ETL job


def customer_locations(customers: DataFrame, states: list[str] | None) -> DataFrame:
    """Name and location per customer, optionally only for the listed states."""
    if states:
        customers = customers.where(F.col("customer_state").isin(*states))
    return customers.select("customer_id",
                            F.concat(strip_spaces("customer_fname"), F.lit(" "), strip_spaces("customer_lname")).alias("customer_name"),
                            "customer_city", "customer_state")


CUSTOMER_LOCATIONS_SCHEMA = "customer_id bigint, customer_name string, customer_city string, customer_state string"


def read_config(spark: SparkSession, config_path: str) -> dict:
    """Read a small JSON configuration through Spark, so the path may be on any shared file system."""
    row = spark.read.option("multiLine", "true").json(config_path).first()
    return row.asDict(recursive=True) if row is not None else {}


def run_config_etl(spark: SparkSession, config_path: str) -> DataFrame:
    """Extract customers, transform them as the JSON configuration says, load them as CSV.

    The configuration holds ``source`` (a data folder), ``output`` (a folder,
    replaced on every run) and optionally ``states`` (a list of codes; all when
    absent or null). Returns the written table read back.
    """
    config = read_config(spark, config_path)
    customers = spark.read.schema(CUSTOMERS_SCHEMA).parquet(f"{config['source'].rstrip('/')}/shop_customers.parquet")
    result = customer_locations(customers, config.get("states"))
    result.write.mode("overwrite").options(**_CSV_OPTIONS).csv(config["output"])
    return spark.read.schema(CUSTOMER_LOCATIONS_SCHEMA).options(**_CSV_OPTIONS).csv(config["output"])


def write_config(spark: SparkSession, config: dict, path: str) -> str:
    """Write a configuration as one JSON document under ``path`` and return the path."""
    spark.createDataFrame([(json.dumps(config),)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path


def config_etl(spark: SparkSession, data_dir: str, states: list[str] | None = None) -> DataFrame:
    """Run the configured ETL job with a configuration written for ``data_dir``."""
    root = work_path(spark, "config_etl")
    config = {"source": data_dir, "output": f"{root}/customers_csv", "states": states}
    return run_config_etl(spark, write_config(spark, config, f"{root}/config"))


CONFIG_ETL_SQL = """
SELECT customer_id, trim(customer_fname) || ' ' || trim(customer_lname) AS customer_name, customer_city, customer_state
FROM shop_customers
"""


def main(argv: list[str] | None = None) -> None:
    """Job entry point for the configured customer job and the curated load of order lines.

    ``python -m orchard.plans.retail_io --config etl_config.json``, or
    ``python -m orchard.plans.retail_io --load /data/shop --target /curated/lines --quarantine /curated/rejected``,
    with ``--month 2024-06`` to replace one month only.
    """
    parser = argparse.ArgumentParser(description="Shop table jobs")
    job = parser.add_mutually_exclusive_group(required=True)
    job.add_argument("--config", help="configuration file of the customer job")
    job.add_argument("--load", metavar="DATA_DIR", help="folder of the raw order tables")
    parser.add_argument("--target", help="folder of the curated line table")
    parser.add_argument("--quarantine", help="folder of the rejected lines")
    parser.add_argument("--month", help="replace only this month, yyyy-MM")
    args = parser.parse_args(argv)
    if args.load and not (args.target and args.quarantine):
        parser.error("--load needs --target and --quarantine")
    spark = build_session("orchard-shop-tables")
    if args.config:
        run_config_etl(spark, args.config)
    else:
        load_curated_lines(spark, args.load, args.target, args.quarantine, args.month)


if __name__ == "__main__":
    main()
