"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within the radius are never missed. Each of the 64 bit positions gets a non-zero code of ``radius + 1``
bits; each non-zero vector of that length stands for a table, whose mask holds the positions whose code has an odd
overlap with the vector. Up to ``radius`` differing positions have codes that leave some vector orthogonal to all of
them, so that table's mask skips every difference and the pair meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.common import materialise
from orchard.llm.components import connected_components
from orchard.tables import read_table

SHINGLE_SEED = 42

#: Fingerprints of one bucket that a task compares with each other; larger buckets are linked through shared neighbours.
BUCKET_LIMIT = 8192


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64 majority bits of the XXH64 values of all word shingles, as a signed number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SHINGLE_SEED) for a, b in zip(starts, ends[shingle - 1:])]
                      or [digest(joined, SHINGLE_SEED)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Columns doc_id and fingerprint (long) of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        work, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """The bit masks of all tables, as signed 64-bit numbers."""
    vectors = range(1, 1 << (radius + 1))
    codes = [1 + i % len(vectors) for i in range(64)]
    masks = (sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in vectors)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) joining the connected fingerprints of each bucket (column ``members``), one per fingerprint."""

    def forest(members: np.ndarray) -> Iterator[tuple[int, int]]:
        rest = np.sort(members)
        while len(rest):
            root, rest, frontier = rest[0], rest[1:], rest[:1]
            while len(frontier) and len(rest):
                near = np.zeros(len(rest), dtype=bool)
                for x in frontier:
                    near |= np.bitwise_count(rest ^ x) <= radius
                frontier, rest = rest[near], rest[~near]
                yield from ((int(x), int(root)) for x in frontier)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = {link for members in batch.column("members")
                     for link in forest(members.values.to_numpy(zero_copy_only=False).view(np.uint64))}
            a, b = (np.array([x[i] for x in links], dtype=np.uint64).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.select("members").mapInArrow(work, "a long, b long")


def linked_by_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between fingerprints whose balls of half the radius share a point; exact, and linear in their number.

    Two fingerprints differ in at most ``radius`` bits exactly if some point lies within half of it (rounded up for
    one of them) of both. Every fingerprint is linked with the points around it instead of with its neighbours.
    """
    def points(least: int, most: int) -> Column:
        flips, found = [(0, -1)], [0] * (least == 0)
        for size in range(1, most + 1):
            flips = [(mask | 1 << i, i) for mask, last in flips for i in range(last + 1, 64)]
            found += [mask for mask, _ in flips] if size >= least else []
        return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in found))

    near = prints.select("fingerprint", F.explode(points(0, radius // 2)).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    hubs = near.groupBy("point").agg(F.min("fingerprint").alias("hub"))
    if radius % 2:
        outer = prints.select("fingerprint", F.explode(points(0, radius // 2 + 1)).alias("flip"))
        near = outer.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    return near.join(hubs.hint("merge"), "point").where("fingerprint <> hub").select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Columns doc_id, fingerprint (long) and component_id of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; component_id is the smallest doc_id
    that links lead to. Null and wordless texts have fingerprint 0 and are linked like others. Repeated rows come back
    as often as they came; a component whose ids are all null has a null id. An empty table gives an empty result.
    Only distinct fingerprints are compared, so any number of copies costs one comparison.
    """
    prints = materialise(spark, with_fingerprints(docs, shingle), "fingerprints")
    nodes = materialise(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "nodes")

    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                       for i, mask in enumerate(covering_masks(radius))))
    entries = nodes.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.table", "t.key")
    shared = entries.groupBy("table", "key").count().where("count > 1")
    met = materialise(spark, entries.join(shared.hint("merge"), ["table", "key"]), "buckets")
    small = met.where(F.col("count") <= BUCKET_LIMIT).groupBy("table", "key").agg(
        F.collect_list("fingerprint").alias("members"))
    crowded = met.where(F.col("count") > BUCKET_LIMIT).select("fingerprint").distinct()
    links = linked_in_buckets(small, radius).unionByName(linked_by_neighbours(crowded, radius))

    # Merged joins: none of these tables passes through the driver.
    roots = connected_components(spark, links).hint("merge")
    labelled = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(components.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document of the documents table."""
    groups = near_duplicate_groups(spark, read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
