"""Compression-like similarity: minimum-hash signatures of Lempel-Ziv phrase sets.

A text is parsed into phrases, each the longest known phrase and one character more. Texts that compress well together
have many phrases in common, so the share of equal minima estimates how alike two texts would look to a compressor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.tables import read_table

SLOTS = 128


def parse(text: str, seen: set[str], unfinished: str = "") -> tuple[list[str], str]:
    """The new phrases of ``text`` in order, after a part that left ``unfinished``, and what is unfinished at its end.

    ``seen`` holds the phrases known so far and is added to.
    """
    phrases: list[str] = []
    phrase, learn, keep = unfinished, seen.add, phrases.append
    for char in text:
        phrase += char
        if phrase not in seen:
            learn(phrase)
            keep(phrase)
            phrase = ""
    return phrases, phrase


def hashed(phrases: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), dtype=np.uint64, count=len(phrases))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least phrase hash in each of ``SLOTS`` parts of the hash range, cut to 16 bits; all ones without phrases.

    One pass fills all slots. An empty slot borrows from the next full one, changed by the distance, so that equal
    sets still agree everywhere.
    """
    if not len(hashes):
        return np.full(SLOTS, 0xFFFF, dtype=">u2")
    ordered = np.sort(hashes)
    full, first = np.unique(ordered >> np.uint64(57), return_index=True)
    lender = np.searchsorted(full, np.arange(SLOTS)) % len(full)
    distance = (full[lender].astype(np.int64) - np.arange(SLOTS)) % SLOTS
    mixed = (ordered[first][lender] + distance.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(">u2")


class Parsed(NamedTuple):
    """What a document leaves for the comparison with its successor: mostly the part that its edited copy keeps."""

    piece: int
    doc_id: int | None
    n_chars: int
    kept: str
    phrases: list[str]
    unfinished: str
    hashes: np.ndarray
    signature: np.ndarray


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, from 0 to 1; wordless texts are like each other and like nothing else."""
    return float((a == b).mean())


def with_successors(docs: DataFrame) -> DataFrame:
    """Rows (piece, ahead, doc_id, text), so that each document's successor by id follows it within its partition.

    Ids are cut into ranges of like size. The first document of a range is sent to the range before it as well,
    marked ``ahead``; the very first goes to the last range. Every text is shuffled once.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = 4 * tasks
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = docs.agg(F.percentile_approx(key, [i / pieces for i in range(1, pieces)] or [0.5], 10_000)).first()[0] or []
    piece = F.size(F.filter(F.array(*(F.lit(c) for c in sorted(set(cuts)))), lambda c: c < key))
    firsts = sorted((r["piece"], r["first"]) for r in docs.groupBy(piece.alias("piece")).agg(
        F.min(key).alias("first")).collect())
    own = F.struct(piece.alias("piece"), F.lit(False).alias("ahead"))
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    earlier = F.create_map(*(F.lit(x).cast(t) for pair in before.items() for x, t in zip(pair, ("long", "int")))) \
        if before else F.create_map(F.lit(0).cast("long"), F.lit(0))
    also = F.struct(F.try_element_at(earlier, key).alias("piece"), F.lit(True).alias("ahead"))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(
        F.when(F.try_element_at(earlier, key).isNull(), F.array(own)).otherwise(F.array(own, also))).alias("at"))
    return (placed.select("at.piece", "at.ahead", "doc_id", "text").repartition(tasks, "piece")
            .sortWithinPartitions("piece", "ahead", "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the two and the next document are.

    ``docs`` has doc_id (long) and text. The edited copy replaces the last half of the characters by the beginning of
    the next document by id; after the last comes the first, and a lone document follows itself. Null texts count as
    empty. Null ids come first; rows with one id follow each other by text. An empty table gives an empty result.
    """
    columns = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for piece, ahead, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                kept, seen = text[:len(text) - len(text) // 2], set()
                first, unfinished = parse(kept, seen)
                first_hashes = hashed(first)
                own = signature(np.concatenate([first_hashes, hashed(parse(text[len(kept):], seen, unfinished)[0])]))
                if last and last.piece == piece:
                    tail = text[:last.n_chars // 2]
                    added = hashed(parse(tail, set(last.phrases), last.unfinished)[0])
                    edited = signature(np.concatenate([last.hashes, added]))
                    digest = hashlib.sha256((last.kept + tail).encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((last.doc_id, last.n_chars, digest, last.signature.tobytes().hex(),
                                 edited.tobytes().hex(), likeness(last.signature, edited),
                                 likeness(last.signature, own)))
                last = None if ahead else Parsed(piece, doc_id, len(text), kept, first, unfinished, first_hashes, own)
            kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())
            found = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)],
                                             [c.split()[0] for c in columns.split(", ")])

    return with_successors(docs).mapInArrow(work, columns)


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of the documents table, compared with edited copies and next documents."""
    return compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
