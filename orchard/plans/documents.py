"""Text jobs over the documents table (doc_id, text, ...).

Words are produced with column expressions (split, regular-expression
extraction) and exploded into rows; every count is a grouped aggregation that
Spark combines map-side, so the shuffle carries one row per distinct word and
task, never one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.text import WHITESPACE, adjacent_pairs, characters, strip_spaces, whitespace_tokens
from orchard.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id and text, spread over at least the cluster's default parallelism.

    Tokenising long texts is CPU-bound; a data set stored in a few large files
    would otherwise be processed by a few tasks. Many input files leave the
    scan as it is.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    wanted = spark.sparkContext.defaultParallelism
    return docs.repartition(wanted) if docs.rdd.getNumPartitions() < wanted else docs


def word_count(spark: SparkSession, data_dir: str, min_length: int = 3, min_count: int = 2) -> DataFrame:
    """Words split at spaces, line feeds and carriage returns (case and punctuation kept),
    at least ``min_length`` characters long and seen at least ``min_count`` times."""
    words = _documents(spark, data_dir).select(F.explode(F.split("text", "[ \n\r]")).alias("word"))
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count))


WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[ \n\r]')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, COUNT(*) AS count FROM w WHERE length(word) >= 3 GROUP BY 1 HAVING COUNT(*) >= 2
"""

# Characters not counted by char_count: white space as Python's str.isspace() sees it.
NOT_COUNTED = WHITESPACE


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-white-space character over all texts after full Unicode upper-casing."""
    chars = _documents(spark, data_dir).select(
        F.explode(characters(F.upper("text"), "(?s)[^" + NOT_COUNTED[1:-1] + "]")).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("count"))


def anagrams(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Words (runs of letters and digits, lower-cased) grouped by their sorted characters.

    Words are counted first, so the signature is computed once per distinct
    word; only signatures with at least two distinct words are kept.
    """
    words = (_documents(spark, data_dir)
             .select(F.explode(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0)).alias("w"))
             .select(F.lower("w").alias("word")).where(F.length("word") >= min_length))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    signed = counted.withColumn("signature", F.array_join(F.array_sort(characters("word")), ""))
    # A signature's group holds only permutations of one multiset of characters, so a window per signature is small.
    sized = signed.withColumn("words", F.count(F.lit(1)).over(Window.partitionBy("signature")))
    return sized.where(F.col("words") >= 2).select("signature", "word", "occurrences")


def tf_idf(spark: SparkSession, data_dir: str, word_length_threshold: int = 2) -> DataFrame:
    """TF-IDF of every whitespace token longer than ``word_length_threshold`` in every document.

    tf is the count in the document, df the number of documents holding the
    token and N the number of documents: tf × log10(N / df). Adaptive skew
    handling splits very common tokens in the tf ⋈ df join.
    """
    docs = _documents(spark, data_dir)
    n_docs = read_table(spark, data_dir, "documents").count()  # from file footers, no text is read
    tokens = docs.select("doc_id", F.explode(whitespace_tokens("text")).alias("token")).where(
        F.length("token") > word_length_threshold)
    tf = tokens.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("tf"))
    # Summing least(tf, 1) (1 per document) reads the tf column, so both branches share the same tf
    # aggregate, its exchange is reused and the texts are tokenised once.
    df = tf.groupBy("token").agg(F.sum(F.least(F.col("tf"), F.lit(1))).alias("df"))
    return tf.join(df, "token").select(
        "doc_id", "token", "tf", (F.col("tf") * F.log10(F.lit(float(n_docs)) / F.col("df"))).alias("tf_idf"))


TF_IDF_SQL = """
WITH t AS (SELECT doc_id, unnest(string_split_regex(COALESCE(text, ''), '\\s+')) AS token FROM documents),
tf AS (SELECT doc_id, token, COUNT(*) AS tf FROM t WHERE length(token) > 2 GROUP BY 1, 2),
df AS (SELECT token, COUNT(*) AS df FROM tf GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM documents)
SELECT tf.doc_id, tf.token, tf.tf, tf.tf * log10(n.n / df.df) AS tf_idf FROM tf JOIN df USING (token), n
"""


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and smoothed idf = ln((N + 1) / (df + 1)) of every lower-cased term."""
    docs = _documents(spark, data_dir)
    n_docs = read_table(spark, data_dir, "documents").count()  # from file footers, no text is read
    terms = docs.select(F.explode(F.array_distinct(whitespace_tokens(F.lower("text")))).alias("term"))
    return (terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((F.lit(float(n_docs)) + 1) / (F.col("df") + 1))))


TERM_IDF_SQL = """
WITH t AS (SELECT DISTINCT doc_id, unnest(string_split_regex(lower(COALESCE(text, '')), '\\s+')) AS term FROM documents),
n AS (SELECT COUNT(*) AS n FROM documents)
SELECT term, COUNT(*) AS df, ln((n.n + 1) / (COUNT(*) + 1)) AS idf FROM t, n WHERE term <> '' GROUP BY term, n.n
"""


def document_bigrams(spark: SparkSession, data_dir: str, documents_per_task: int = 5_000) -> DataFrame:
    """Counts of adjacent lower-cased token pairs per document.

    The texts are dealt out by document before they are cut up, about ``documents_per_task`` to a task. So each text
    is sent once, not every pair of its tokens.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tasks = max(spark.sparkContext.defaultParallelism, -(-docs.count() // documents_per_task))  # from file footers
    pairs = docs.repartition(tasks, "doc_id").select(
        "doc_id", F.explode(adjacent_pairs(whitespace_tokens(F.lower("text")))).alias("bigram"))
    return pairs.groupBy("doc_id", "bigram").agg(F.count(F.lit(1)).alias("count"))


DOCUMENT_BIGRAMS_SQL = """
WITH t AS (SELECT doc_id, list_filter(string_split_regex(lower(COALESCE(text, '')), '\\s+'), lambda x: x <> '') AS toks
           FROM documents),
b AS (SELECT doc_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS bigram FROM t)
SELECT doc_id, bigram, COUNT(*) AS count FROM b GROUP BY 1, 2
"""


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose stripped texts are equal, with the lowest id kept.

    Texts are grouped by their SHA-256 digest and length, so the shuffle moves
    40 bytes per document instead of the whole text.
    """
    docs = (_documents(spark, data_dir).where(F.col("text").isNotNull())
            .select("doc_id", strip_spaces("text").alias("t")))
    keyed = docs.select("doc_id", F.sha2("t", 256).alias("digest"), F.length("t").alias("chars"))
    return (keyed.groupBy("digest", "chars")
            .agg(F.min("doc_id").alias("kept_doc_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("kept_doc_id", "copies"))
