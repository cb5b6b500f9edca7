"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept. Between stages the documents are written to the shared
checkpoint folder, so a lost executor costs at most the stage at work.

Null and empty texts pass through like others: they aren't toxic, are near duplicates of each other, hold no private data
and have no tokens. An empty table gives an empty result, and further columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.common import materialise
from orchard.llm.mixing import mix_documents
from orchard.llm.piece_codec import encode_documents
from orchard.llm.pieces import load_vocabulary
from orchard.llm.private_data import mask_private_data
from orchard.llm.simhash import near_duplicate_groups
from orchard.llm.toxicity import score_toxicity
from orchard.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a toxicity score below 0.7."""
    labels = read_table(spark, sf_dir, "labels")
    return score_toxicity(docs, labels).where("toxicity < 0.7").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, of equal ids the first by hash."""
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"),
                   F.sha2(F.coalesce("text", F.lit("")), 256).alias("hash"))
    groups = near_duplicate_groups(spark, docs.select(key.alias("doc_id"), "text"), shingle=4, radius=4)
    kept = groups.where("doc_id = component_id").select(
        F.col("doc_id.id").alias("_kept_id"), F.col("doc_id.hash").alias("_kept_hash")).distinct()
    keyed = docs.withColumn("_hash", key["hash"])
    return (keyed.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")),
                       "left_semi")
            .dropDuplicates(["doc_id", "_hash"]).select(*docs.columns))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    masked = mask_private_data(spark, docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them: a document of a raised source may come up to three times."""
    return mix_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids instead of text."""
    return encode_documents(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", mask_personal),
    ("source_mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
