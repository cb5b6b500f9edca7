"""Mixing sources to target weights: nested hash thresholds found from histograms, without sorting documents.

Every document has a fixed hash. A source whose target is 1.4 times its size is taken once whole, and again up to the
hash below which 0.4 times its words lie. That hash is found from sums of words by source and hash bucket: only the
bucket in which the budget ends is divided further. A larger target always keeps what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.common import materialise, ranked, word_count
from orchard.tables import read_table

HASH_BITS = 60
BUCKET_BITS = 12


def place(doc_id: Column, text: Column) -> Column:
    """A document's fixed place in [0, 2**HASH_BITS)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id, text), 64 - HASH_BITS)


def same_source(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def source_targets(spark: SparkSession, sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Columns source, source_size and target (in words) of each source.

    Sources take ``weights`` in turn, in code point order with null last, and share the words of all sources by
    weight. No target passes ``most_copies`` times its source; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    cycle = F.array(*map(F.lit, weights))
    sources = materialise(spark, ranked(spark, sources, order, "rank").select(
        "source", "source_size", F.get(cycle, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
        (most_copies * F.col("source_size")).alias("cap")), "mix-sources")

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    words_per_weight, settled = 0.0, total == 0
    while not settled:
        capped = F.col("cap") <= words_per_weight * F.col("weight")
        full, open_weight = sources.agg(F.sum(F.when(capped, F.col("cap")).otherwise(0)),
                                        F.sum(F.when(capped, 0).otherwise(F.col("weight")))).first()
        level = (total - full) / open_weight if open_weight else words_per_weight
        settled, words_per_weight = level <= words_per_weight, max(level, words_per_weight)
    return sources.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.lit(float(words_per_weight)) * F.col("weight")).alias("target"))


def mixing_plan(spark: SparkSession, sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                most_copies: int = 3) -> DataFrame:
    """How to take each source: ``copies`` of every document and one more of those placed below ``threshold``.

    ``sizes`` has source, size (words) and place of every document.
    """
    targets = source_targets(spark, sizes, weights, most_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialise(spark, targets.withColumn("copies", copies.cast("int")), "mix-targets")

    budget = F.col("target") - F.col("copies") * F.col("source_size")
    edge = plan.select(F.col("source").alias("edge_source"), budget.alias("left"), F.lit(0).cast("long").alias("low"))
    upto = Window.partitionBy("edge_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = F.shiftright("place", shift + BUCKET_BITS) == F.shiftright("low", shift + BUCKET_BITS)
        histogram = (sizes.join(edge, same_source("source", "edge_source")).where(inside)
                     .groupBy("edge_source", "left", F.shiftright("place", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
        edge = materialise(spark, histogram.withColumn("upto", F.sum("words").over(upto))
                           .where(F.col("upto") > F.col("left")).groupBy("edge_source")
                           .agg(F.min_by(F.struct("bucket", "words", "rows", "upto", "left"), "bucket").alias("b"))
                           .select("edge_source", (F.col("b.left") - F.col("b.upto") + F.col("b.words")).alias("left"),
                                   F.shiftleft("b.bucket", shift).alias("low"), "b.words", "b.rows"), "mix-edge")
        if (edge.agg(F.max("rows")).first()[0] or 0) <= 1:
            break
    # The bucket left at the end goes in or stays out as a whole, whichever comes nearer the target.
    # A source taken as often as allowed gets no further copy, not even of documents without words.
    threshold = F.when(F.col("copies") < most_copies, F.col("low") + F.when(
        F.col("left") * 2 >= F.col("words"), F.lit(1 << shift)).otherwise(0))
    return (plan.join(edge, same_source("source", "edge_source"), "left")
            .select(*plan.columns, F.coalesce(threshold, F.lit(0)).cast("long").alias("threshold")))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       place(F.col("doc_id"), F.col("text")).alias("place"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the plan's columns of its source and ``taken_copies``, how often the mix takes the document."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return (docs.join(plan, same_source("source", "plan_source")).drop("plan_source")
            .withColumn("taken_copies", F.col("copies") + (F.col("place") < F.col("threshold")).cast("int")))


def mix_documents(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                  most_copies: int = 3) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with the columns of ``docs``.

    Null sources form one source; null and empty texts have no words and follow their place like others. Rows equal
    in doc_id and text share a place, so they are taken equally often. An empty table gives an empty mix.
    """
    plan = mixing_plan(spark, materialise(spark, document_sizes(docs), "mix-sizes"), weights, most_copies)
    kept = docs.select(F.struct("*").alias("doc"), "source", place(F.col("doc_id"), F.col("text")).alias("place"))
    return (with_copies(kept, plan).where("taken_copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("taken_copies"))).alias("copy")).select("doc.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the documents table, with its source's size and target."""
    sizes = materialise(spark, document_sizes(read_table(spark, data_dir, "documents")), "mix-sizes")
    return with_copies(sizes, mixing_plan(spark, sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"))
