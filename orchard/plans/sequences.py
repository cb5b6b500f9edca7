"""DNA sequence jobs over sequence_lines (file_name, line_no, line) holding FASTA (.fa) and FASTQ (.fq) files.

Letter counts avoid one row per character: the frequent letters are counted
per line as length differences inside a single aggregation, and only the rare
remaining characters are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.text import characters
from orchard.tables import read_table

# Letters counted per line without exploding: the DNA bases and the unknown base.
COMMON_BASES = ("a", "c", "g", "t", "n")
# Base under which FASTA headers and FASTQ reads are counted.
RECORD_BASE = "z"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "sequence_lines").select("file_name", "line_no", "line")
    return lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def fasta_sequence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """FASTA rows with a flag for header lines."""
    return (_lines(spark, data_dir).where(F.col("file_name").endswith(".fa"))
            .withColumn("is_header", F.col("line").startswith(">")))


def fastq_sequence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """FASTQ rows with a flag for sequence lines, fixed by position in the four-line record."""
    return (_lines(spark, data_dir).where(F.col("file_name").endswith(".fq"))
            .withColumn("is_sequence", F.col("line_no") % 4 == 2))


def base_counts(sequences: DataFrame, records: Column) -> DataFrame:
    """(base, count) over the lower-cased characters of ``sequences.seq``; ``records`` adds to base z."""
    lowered = sequences.select(F.lower("seq").alias("s"), records.alias("rec"))
    common = [F.sum(F.length("s") - F.length(F.replace("s", F.lit(b), F.lit("")))).alias(b) for b in COMMON_BASES]
    totals = lowered.agg(*common, F.sum("rec").alias("_records"))
    stacked = totals.select(F.explode(F.array(
        *[F.struct(F.lit(b).alias("base"), F.col(b).alias("count")) for b in COMMON_BASES],
        F.struct(F.lit(RECORD_BASE).alias("base"), F.col("_records").alias("count")))).alias("x")).select("x.*")
    rest_pattern = "(?s)[^" + "".join(COMMON_BASES) + "]"
    rare = (lowered.select(F.explode(characters("s", rest_pattern)).alias("base"))
            .groupBy("base").agg(F.count(F.lit(1)).alias("count")))
    both = stacked.unionByName(rare)
    return (both.groupBy("base").agg(F.sum("count").cast("long").alias("count"))
            .where(F.col("count") > 0))


def fasta_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased letter counts of FASTA sequence lines; each header adds one to base z."""
    lines = fasta_sequence_lines(spark, data_dir)
    seqs = lines.select(F.when(F.col("is_header"), F.lit("")).otherwise(F.col("line")).alias("seq"),
                        "is_header")
    return base_counts(seqs, F.col("is_header").cast("long"))


FASTA_BASE_COUNT_SQL = """
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS line FROM sequence_lines WHERE file_name LIKE '%.fa'),
c AS (SELECT unnest(string_split(lower(line), '')) AS base FROM l WHERE NOT starts_with(line, '>') AND line <> ''
      UNION ALL SELECT 'z' FROM l WHERE starts_with(line, '>'))
SELECT base, COUNT(*) AS count FROM c GROUP BY 1
"""


def fastq_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased letter counts of FASTQ sequence lines (line 2 of each record); each read adds one to z."""
    seqs = (fastq_sequence_lines(spark, data_dir).where("is_sequence")
            .select(F.col("line").alias("seq")))
    return base_counts(seqs, F.lit(1).cast("long"))


FASTQ_BASE_COUNT_SQL = """
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS line FROM sequence_lines
           WHERE file_name LIKE '%.fq' AND line_no % 4 = 2),
c AS (SELECT unnest(string_split(lower(line), '')) AS base FROM l WHERE line <> ''
      UNION ALL SELECT 'z' FROM l)
SELECT base, COUNT(*) AS count FROM c GROUP BY 1
"""


def kmer_top(spark: SparkSession, data_dir: str, K: int = 3, N: int = 10) -> DataFrame:
    """The ``N`` most frequent case-sensitive substrings of length ``K`` within FASTA sequence lines.

    The top N is taken with a per-partition top-N and a merge (TakeOrderedAndProject);
    the final numbering runs over those N rows only.
    """
    lines = fasta_sequence_lines(spark, data_dir).where(~F.col("is_header") & (F.length("line") >= K))
    kmers = lines.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("line") - K + 1),
                                               lambda i: F.substring("line", i, K))).alias("kmer"))
    counts = kmers.groupBy("kmer").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("kmer")).limit(N)
    return top.select(F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("kmer"))).cast("int").alias("rank"),
                      "kmer", "count")


KMER_TOP_SQL = """
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS line FROM sequence_lines
           WHERE file_name LIKE '%.fa' AND NOT starts_with(line, '>')),
k AS (SELECT unnest(list_transform(range(1, length(line) - 3 + 2), lambda i: substring(line, i, 3))) AS kmer
      FROM l WHERE length(line) >= 3),
c AS (SELECT kmer, COUNT(*) AS count FROM k GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, kmer) AS INTEGER) AS rank, kmer, count
FROM c ORDER BY count DESC, kmer LIMIT 10
"""


def sequence_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: format, records, sequence letters and the share of G or C among them."""
    lines = _lines(spark, data_dir)
    fmt = (F.when(F.col("file_name").endswith(".fa"), F.lit("fasta"))
           .when(F.col("file_name").endswith(".fq"), F.lit("fastq")))
    tagged = lines.withColumn("format", fmt)
    is_record = F.when(F.col("format") == "fasta", F.col("line").startswith(">")).otherwise(
        (F.col("format") == "fastq") & (F.col("line_no") % 4 == 2))
    is_seq = F.when(F.col("format") == "fasta", ~F.col("line").startswith(">")).otherwise(
        (F.col("format") == "fastq") & (F.col("line_no") % 4 == 2))
    seq = F.when(is_seq, F.col("line")).otherwise(F.lit(""))
    gc = F.length(seq) - F.length(F.regexp_replace(seq, "[gcGC]", ""))
    summary = tagged.groupBy("file_name", "format").agg(
        F.count_if(is_record).alias("records"), F.sum(F.length(seq)).cast("long").alias("letters"),
        F.sum(gc).cast("long").alias("gc"))
    return summary.select("file_name", "format", "records", "letters",
                          F.when(F.col("letters") > 0, F.col("gc") / F.col("letters")).alias("gc_share"))


SEQUENCE_FILE_SUMMARY_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line,
                  CASE WHEN file_name LIKE '%.fa' THEN 'fasta' WHEN file_name LIKE '%.fq' THEN 'fastq' END AS format
           FROM sequence_lines),
f AS (SELECT *, CASE WHEN format = 'fasta' THEN starts_with(line, '>') ELSE format = 'fastq' AND line_no % 4 = 2 END AS rec,
             CASE WHEN format = 'fasta' THEN NOT starts_with(line, '>') ELSE format = 'fastq' AND line_no % 4 = 2 END AS sq
      FROM l),
s AS (SELECT file_name, format, COUNT(*) FILTER (WHERE rec) AS records,
             CAST(SUM(CASE WHEN sq THEN length(line) ELSE 0 END) AS BIGINT) AS letters,
             SUM(CASE WHEN sq THEN length(line) - length(regexp_replace(line, '[gcGC]', '', 'g')) ELSE 0 END) AS gc
      FROM f GROUP BY 1, 2)
SELECT file_name, format, records, letters, CASE WHEN letters > 0 THEN gc / letters END AS gc_share FROM s
"""


def file_inventory(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Path, name, size and modification time of the files under ``root`` matching ``glob``.

    Uses the binary-file source without selecting its content column, so only
    file metadata is listed and no file is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("name"),
                        F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
