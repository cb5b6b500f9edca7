"""Product catalogue and feature jobs: rank windows, imputation, name slugs, embedding correlations, reader modes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from orchard.functions.retail import money_sum
from orchard.plans.retail import finished_lines
from orchard.session import work_path
from orchard.tables import read_table


def product_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished revenue of each product with its rank, dense rank, row number and percent rank in its category,
    its share of the category's revenue and its gap to the category's best product.

    All windows are partitioned by category over per-product totals, so a
    partition holds one category's products, not its lines.
    """
    lines = finished_lines(spark, data_dir, ["order_item_product_id", "order_item_subtotal"])
    products = read_table(spark, data_dir, "products").select("product_id", "product_category_id")
    revenue = (lines.join(products, lines["order_item_product_id"] == products["product_id"])
               .groupBy("product_category_id", "product_id").agg(money_sum("order_item_subtotal").alias("revenue")))
    ordered = Window.partitionBy("product_category_id").orderBy(F.col("revenue").desc(), F.col("product_id"))
    by_value = Window.partitionBy("product_category_id").orderBy(F.col("revenue").desc())
    whole = Window.partitionBy("product_category_id")
    return revenue.select(
        "product_category_id", "product_id", "revenue",
        F.rank().over(by_value).cast("int").alias("rank"), F.dense_rank().over(by_value).cast("int").alias("dense_rank"),
        F.row_number().over(ordered).cast("int").alias("row_number"), F.percent_rank().over(by_value).alias("percent_rank"),
        (F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(whole)).alias("share"),
        (F.max("revenue").over(whole) - F.col("revenue")).alias("gap_to_top"))


PRODUCT_REVENUE_RANKS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT p.product_category_id, p.product_id, CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
      FROM l JOIN o ON l.order_item_order_id = o.order_id JOIN products p ON p.product_id = l.order_item_product_id
      WHERE upper(trim(o.order_status)) IN ('COMPLETE', 'CLOSED') GROUP BY 1, 2)
SELECT product_category_id, product_id, revenue,
       CAST(rank() OVER (PARTITION BY product_category_id ORDER BY revenue DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY product_category_id ORDER BY revenue DESC) AS INTEGER) AS dense_rank,
       CAST(row_number() OVER (PARTITION BY product_category_id ORDER BY revenue DESC, product_id) AS INTEGER) AS row_number,
       percent_rank() OVER (PARTITION BY product_category_id ORDER BY revenue DESC) AS percent_rank,
       CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER (PARTITION BY product_category_id) AS share,
       MAX(revenue) OVER (PARTITION BY product_category_id) - revenue AS gap_to_top
FROM r
"""


def product_price_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product prices with missing or zero prices replaced by their category's mean known price.

    The per-category means are a grouped aggregate joined back (one row per
    category), and a product whose category has no known price keeps null.
    """
    products = read_table(spark, data_dir, "products").select("product_id", "product_category_id", "product_price")
    known = F.when(F.col("product_price") > 0, F.col("product_price"))
    means = products.groupBy("product_category_id").agg(F.avg(known).alias("category_mean"))
    return products.join(means, "product_category_id", "left").select(
        "product_id", "product_category_id", "product_price",
        F.coalesce(known, F.col("category_mean")).alias("price_filled"), known.isNull().alias("was_imputed"))


PRODUCT_PRICE_IMPUTED_SQL = """
WITH m AS (SELECT product_category_id, AVG(CASE WHEN product_price > 0 THEN product_price END) AS category_mean
           FROM products GROUP BY 1)
SELECT p.product_id, p.product_category_id, p.product_price,
       COALESCE(CASE WHEN p.product_price > 0 THEN p.product_price END, m.category_mean) AS price_filled,
       CASE WHEN p.product_price > 0 THEN FALSE ELSE TRUE END AS was_imputed
FROM products p LEFT JOIN m USING (product_category_id)
"""


def slug(text: str | None) -> str | None:
    """Lower-case ASCII words of a name joined by hyphens; accents are removed by Unicode decomposition."""
    if text is None:
        return None
    plain = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii").lower()
    words, current = [], []
    for ch in plain:
        if ch.isalnum():
            current.append(ch)
        elif current:
            words.append("".join(current))
            current = []
    if current:
        words.append("".join(current))
    return "-".join(words)


@pandas_udf(StringType())
def slug_udf(names: pd.Series) -> pd.Series:
    """Vectorised :func:`slug` (Arrow batches): Spark has no Unicode decomposition function."""
    return names.map(slug)


def product_name_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL slugs of product names: accents stripped, lower-cased, non-alphanumeric runs turned into hyphens."""
    products = read_table(spark, data_dir, "products").select("product_id", "product_name")
    return products.select("product_id", slug_udf("product_name").alias("slug"))


def embedding_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of embedding positions, as (i, j, value) rows.

    Spark's ``Correlation`` aggregates the column statistics in one distributed
    pass; the d × d matrix (d = embedding length) is the only thing collected.
    """
    from pyspark.ml.stat import Correlation

    from orchard.plans.models import _with_vector, clean_vectors

    vectors = _with_vector(clean_vectors(spark, data_dir))
    matrix = Correlation.corr(vectors, "features", "pearson").first()[0].toArray()
    d = len(matrix)
    rows = [(i, j, float(matrix[i][j])) for i in range(d) for j in range(d)]
    return spark.createDataFrame(rows, "i int, j int, value double")


TRADE_CSV_SCHEMA = ("order_time string, order_id bigint, client_id bigint, symbol string, amount int, price double, "
                    "side string, _corrupt string")


def trade_reader_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the CSV reader's PERMISSIVE, DROPMALFORMED and FAILFAST modes over the raw trade lines.

    The lines are written once as a text file and read back with a declared
    schema; PERMISSIVE keeps malformed lines in a corrupt-record column,
    DROPMALFORMED drops them, and FAILFAST reports whether any exists.
    """
    root = work_path(spark, "trade_reader_modes")
    read_table(spark, data_dir, "trade_orders").select("line").write.text(f"{root}/lines")
    reader = spark.read.schema(TRADE_CSV_SCHEMA).option("columnNameOfCorruptRecord", "_corrupt")
    permissive = reader.option("mode", "PERMISSIVE").csv(f"{root}/lines")
    # Every parsed column is referenced, so the reader converts (and can reject) every field;
    # the corrupt-record column may only be queried together with parsed columns anyway.
    fields = [c.split()[0] for c in TRADE_CSV_SCHEMA.split(", ") if not c.startswith("_corrupt")]
    counts = permissive.agg(F.count(F.lit(1)).alias("rows"), F.count("_corrupt").alias("corrupt"),
                            F.max(F.struct(*fields)).alias("_all")).first()
    dropped = (spark.read.schema(TRADE_CSV_SCHEMA.replace(", _corrupt string", "")).option("mode", "DROPMALFORMED")
               .csv(f"{root}/lines").count())
    try:
        (spark.read.schema(TRADE_CSV_SCHEMA.replace(", _corrupt string", "")).option("mode", "FAILFAST")
         .csv(f"{root}/lines").write.format("noop").mode("overwrite").save())
        failfast_ok = True
    except Exception:
        failfast_ok = False
    rows = [("PERMISSIVE", int(counts["rows"]), int(counts["corrupt"])),
            ("DROPMALFORMED", int(dropped), 0),
            ("FAILFAST", int(counts["rows"]) if failfast_ok else 0, 0 if failfast_ok else int(counts["corrupt"]))]
    return spark.createDataFrame(rows, "mode string, rows bigint, corrupt bigint")


def line_partition_profile(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Rows per partition when order lines are laid out by product hash, by product range, or round robin.

    Shows how a hot product concentrates rows in one hash partition, which is
    why joins on the product id are salted.
    """
    lines = read_table(spark, data_dir, "order_lines").select("order_item_id", "order_item_product_id")
    layouts = {
        "hash_product": lines.repartition(partitions, "order_item_product_id"),
        "range_product": lines.repartitionByRange(partitions, "order_item_product_id"),
        "round_robin": lines.repartition(partitions),
    }
    parts = [df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("layout", F.lit(name)) for name, df in layouts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layout", "partition", "rows")


def status_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encoding of each distinct order's normalised status (indexed by frequency, the rarest dropped)."""
    from pyspark.ml.feature import OneHotEncoder, StringIndexer
    from pyspark.ml.functions import vector_to_array

    from orchard.functions.retail import status_or_none
    from orchard.plans.retail import distinct_orders

    orders = distinct_orders(spark, data_dir).select("order_id", status_or_none("order_status").alias("status"))
    indexed = StringIndexer(inputCol="status", outputCol="status_index",
                            stringOrderType="frequencyDesc").fit(orders).transform(orders)
    encoded = OneHotEncoder(inputCols=["status_index"], outputCols=["v"]).fit(indexed).transform(indexed)
    return encoded.select("order_id", "status", F.col("status_index").cast("int").alias("status_index"),
                          vector_to_array("v").alias("one_hot"))


def embedding_feature_selection(spark: SparkSession, data_dir: str, top: int = 8) -> DataFrame:
    """Every embedding position's one-way ANOVA F statistic against the label, with its p-value, and the
    ``top`` positions Spark's univariate selector keeps (continuous features, categorical label).

    The F statistics come from per-(position, label) counts, means and
    variances aggregated across the cluster; only one row per position remains.
    """
    from pyspark.ml.feature import UnivariateFeatureSelector

    from orchard.operators.correlation import regularized_beta
    from orchard.plans.models import _with_vector, clean_vectors

    vectors = clean_vectors(spark, data_dir).where(F.col("label").isNotNull())
    data = _with_vector(vectors).withColumn("y", F.col("label").cast("double"))
    selector = (UnivariateFeatureSelector(featuresCol="features", labelCol="y", outputCol="selected",
                                          selectionMode="numTopFeatures")
                .setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(top).fit(data))
    chosen = set(selector.selectedFeatures)
    long = vectors.select("label", F.posexplode("values").alias("position", "v"))
    groups = long.groupBy("position", "label").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"),
                                                   F.var_pop("v").alias("vp"))
    stats = groups.groupBy("position").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
        F.collect_list(F.struct("n", "m", "vp")).alias("g")).collect()
    rows = []
    for r in stats:
        n, k = int(r["n"]), int(r["k"])
        ssb = sum(g["n"] * (g["m"] - r["grand"]) ** 2 for g in r["g"])
        ssw = sum(g["n"] * g["vp"] for g in r["g"])
        f = (ssb / (k - 1)) / (ssw / (n - k)) if k > 1 and n > k and ssw > 0 else None
        p = regularized_beta((n - k) / 2.0, (k - 1) / 2.0, (n - k) / (n - k + (k - 1) * f)) if f is not None else None
        rows.append((int(r["position"]), f, p, int(r["position"]) in chosen))
    return spark.createDataFrame(rows, "position int, f_value double, p_value double, selected boolean")


def order_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its lines (sorted by line id) as one JSON document."""
    from orchard.plans.retail import distinct_lines, distinct_orders, lines_with_orders

    orders = distinct_orders(spark, data_dir)
    lines = distinct_lines(spark, data_dir, ["order_item_product_id", "order_item_quantity", "order_item_subtotal"])
    grouped = (lines_with_orders(orders, lines)
               .groupBy("order_id", "order_date", "order_customer_id", "order_status")
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col("order_item_id").alias("id"), F.col("order_item_product_id").alias("product"),
                   F.col("order_item_quantity").alias("quantity"),
                   F.col("order_item_subtotal").cast("decimal(18,2)").alias("subtotal")))).alias("lines")))
    doc = F.to_json(F.struct(F.col("order_id").alias("id"), F.date_format("order_date", "yyyy-MM-dd").alias("date"),
                             F.col("order_customer_id").alias("customer"), F.col("order_status").alias("status"),
                             "lines"))
    return grouped.select("order_id", doc.alias("json"))


ORDER_DOCUMENT_SCHEMA = ("id bigint, date string, customer bigint, status string, "
                         "lines array<struct<id: bigint, product: bigint, quantity: int, subtotal: decimal(18,2)>>")


def flatten_order_documents(documents: DataFrame, json_col: str = "json") -> DataFrame:
    """JSON order documents back to one flat row per line (order columns prefixed ``order_``)."""
    parsed = documents.select(F.from_json(json_col, ORDER_DOCUMENT_SCHEMA).alias("d"))
    lines = parsed.select("d.id", "d.date", "d.customer", "d.status", F.explode("d.lines").alias("l"))
    return lines.select(F.col("id").alias("order_id"), F.col("date").alias("order_date"),
                        F.col("customer").alias("order_customer"), F.col("status").alias("order_status"),
                        *[F.col(f"l.{c}").alias(f"line_{c}") for c in ("id", "product", "quantity", "subtotal")])


SHOP_TABLES = ("shop_orders", "order_lines", "products", "categories", "shop_customers")


def shop_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row counts of the shop tables, read through temporary SQL views and the catalog.

    Each table is registered as a session view under a unique name, its
    columns are listed from the catalog and its rows counted with SQL; the
    views are dropped afterwards.
    """
    import uuid

    tag = uuid.uuid4().hex[:8]
    rows = []
    for table in SHOP_TABLES:
        view = f"{table}_{tag}"
        read_table(spark, data_dir, table).createOrReplaceTempView(view)
        try:
            count = spark.sql(f"SELECT COUNT(*) AS n FROM {view}").first()["n"]
            for position, col in enumerate(spark.catalog.listColumns(view)):
                rows.append((table, position, col.name, col.dataType, bool(col.nullable), int(count)))
        finally:
            spark.catalog.dropTempView(view)
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, "
                                       "nullable boolean, table_rows bigint")


def file_texts(spark: SparkSession, root: str) -> DataFrame:
    """One row per text file under ``root``: path, characters and lines, reading each file whole.

    Suited to many small files; each file's text is one row, so very large
    files belong to the line-by-line reader instead.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.length("value").alias("chars"),
                        F.size(F.filter(F.split("value", "\n"), lambda x: F.length(x) > 0)).alias("lines"))
