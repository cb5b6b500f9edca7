"""Removal of long passages that occur more than once in a corpus, found over a content-defined parse.

A rolling hash marks places in every text that depend only on the bytes around them, so equal passages are marked, and
cut into phrases, alike. Most phrases occur once and are settled by one count over the dictionary of distinct phrases.
A phrase that repeats with all its surroundings is a repeat throughout. Where equal phrases differ in their
surroundings, they are cut into short stretches and counted again. Only what is still open then, mostly the ends of
repeated passages, is compared position by position, by the first ``length`` bytes of the text from there: two suffixes
of the corpus that agree on those stand next to each other in corpus order, and nothing else counts here.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.common import materialise
from orchard.tables import read_table

#: Bytes that the rolling hash sees at once.
GRAM = 16

#: Positions in a stretch of an open phrase.
STRETCH = 32


def reach(length: int) -> int:
    """Bytes from a passage's start within which its mark lies. More of them make fewer, less telling phrases."""
    return 3 * length // 4


def phrase_marks(data: bytes, length: int) -> np.ndarray:
    """For every position where a passage of ``length`` bytes can start, the mark that stands for it.

    It is the place of the least hash (the last of equals) in the passage's first part: any copy has it in the same
    place. Neighbouring positions mostly share a mark; the run of positions that do, with what follows, is a phrase.
    """
    starts, span = len(data) - length + 1, reach(length) - GRAM
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    last = (1 << 39) - 1
    ranked = ((mixed >> np.uint64(40)).astype(np.int64) << 39) | (last - np.arange(len(mixed)))
    blocks = np.full(-(-len(ranked) // span) * span, np.iinfo(np.int64).max)
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, span)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return last - (np.minimum(after[:starts], before[span - 1:span - 1 + starts]) & last)


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint half-open runs covering the same positions."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


#: A run of positions is one number, ``start << 32 | stop``: short rows make small shuffles.
PHRASE = pa.struct([("core", pa.int64()), ("whole", pa.int64()), ("copies", pa.int32()), ("run", pa.int64())])
PHRASE_SQL = "struct<core:long,whole:long,copies:int,run:long>"


def bounds(runs: list[int] | None) -> list[tuple[int, int]]:
    """The (start, stop) of every run."""
    return [(run >> 32, run & 0xFFFFFFFF) for run in runs or ()]


def with_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Columns key, id, repeated (runs of starts known to repeat within the text) and phrases of every text.

    A phrase has a hash of the bytes that all its positions share (core), a hash of all bytes they reach (whole), and
    how often it occurs in this text; copies beyond the first only add to ``repeated``.
    """
    core, digest = length - reach(length), lambda data: xxhash.xxh3_64_intdigest(data) - (1 << 63)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated, phrases = [], []
            for data in batch.column("data"):
                data, found, again = data.as_py(), {}, []
                if len(data) >= length:
                    marks = phrase_marks(data, length)
                    edges = np.flatnonzero(np.diff(marks)) + 1
                    for a, b, at in zip([0, *edges.tolist()], [*edges.tolist(), len(marks)],
                                        marks[np.r_[0, edges]].tolist()):
                        whole = digest(data[a:b - 1 + length])
                        if whole in found:
                            found[whole]["copies"] = 2
                            again.append((a, b))
                        else:
                            found[whole] = {"core": digest(data[at:at + core]), "whole": whole, "copies": 1,
                                            "run": a << 32 | b}
                repeated.append([a << 32 | b for a, b in merged(again)])
                phrases.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(repeated, pa.list_(pa.int64())),
                                              pa.array(phrases, pa.list_(PHRASE))], ["key", "id", "repeated", "phrases"])

    return texts.mapInArrow(work, f"key long, id long, repeated array<long>, phrases array<{PHRASE_SQL}>")


def stretches(texts: DataFrame, length: int) -> DataFrame:
    """Rows (core, whole, copies, key, id, run) as of phrases, for the stretches of the phrases in the texts' ``runs``.

    Stretches are laid out from the phrase's mark, so copies are cut alike, and share more bytes than phrases do.
    """
    digest = lambda data: xxhash.xxh3_64_intdigest(data) - (1 << 63)

    def packed(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          ["core", "whole", "copies", "key", "id", "run"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, ...]] = []
        for batch in batches:
            for key, number, data, runs in zip(*(batch.column(c) for c in ("key", "id", "data", "runs"))):
                key, number, data = key.as_py(), number.as_py(), data.as_py()
                for start, stop in bounds(runs.as_py()):
                    mark = start + int(phrase_marks(data[start:start + length], length)[0])
                    # The stretch's last position; the first one that reaches into the phrase may begin before it.
                    for end in range(mark - (mark - start) // STRETCH * STRETCH, stop + STRETCH - 1, STRETCH):
                        a, b = max(start, end - STRETCH + 1), min(stop, end + 1)
                        rows.append((digest(data[end:end - STRETCH + 1 + length]), digest(data[a:b - 1 + length]), 1,
                                     key, number, a << 32 | b))
                if len(rows) > 10_000:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    return texts.select("key", "id", "data", "runs").mapInArrow(
        work, "core long, whole long, copies long, key long, id long, run long")


def settled(phrases: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repeated, open): runs (key, run) that repeat throughout, and one place of each that may in part (key, places).

    ``dictionary`` has the distinct phrases with their number of copies and one place where each stands.
    """
    again = dictionary.where("copies > 1").select("whole")
    repeated = phrases.select("whole", "key", "run").join(again, "whole", "left_semi").select("key", "run")
    varied = dictionary.groupBy("core").count().where("count > 1").select("core")
    return repeated, dictionary.join(varied, "core").groupBy("key").agg(
        F.collect_list(F.struct("id", "run")).alias("places"))


def prefix_hashes(texts: DataFrame, length: int) -> DataFrame:
    """Rows (prefix, key, at): the hash of the ``length`` bytes from every position in the texts' ``runs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data, runs in zip(*(batch.column(c) for c in ("key", "data", "runs"))):
                data = data.as_py()
                at = [i for start, stop in bounds(runs.as_py()) for i in range(start, stop)]
                hashes = np.array([xxhash.xxh3_64_intdigest(data[i:i + length]) for i in at], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), key.as_py(), np.int64)),
                     pa.array(at, pa.int32())], ["prefix", "key", "at"])

    return texts.select("key", "data", "runs").mapInArrow(work, "prefix long, key long, at int")


def equal_neighbours(prefixes: DataFrame) -> DataFrame:
    """The positions (key, at) whose prefix occurs again: sorted, it equals the one before or after it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]) if held or batch else None
            if rows is None:
                return
            prefix = rows.column("prefix").to_numpy()
            same = np.r_[False, prefix[1:] == prefix[:-1], False]
            again = same[1:] | same[:-1]
            # The last row waits for its successor; when it comes round again, it may already be known to repeat.
            again |= np.r_[waiting, np.zeros(len(again) - 1, bool)] if held is not None else False
            done = len(again) if batch is None else len(again) - 1
            waiting, held = bool(again[-1]), rows.slice(len(again) - 1).combine_chunks().to_batches()[0]
            yield from rows.slice(0, done).filter(pa.array(again[:done])).select(["key", "at"]).to_batches()

    return prefixes.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(work, "key long, at int")


def repeated_starts(spark: SparkSession, texts: DataFrame, length: int) -> DataFrame:
    """Columns key and runs: where passages start that also start elsewhere. ``texts`` has key, doc_id and data (binary)."""
    parsed = materialise(spark, with_phrases(texts.select("key", F.xxhash64("doc_id").alias("id"), "data"), length), "phrases")
    phrases = parsed.select("key", "id", F.explode("phrases").alias("p")).select("key", "id", "p.*")
    # All of a phrase's first values come from the same row. Which one it is may change between runs, so it is written.
    dictionary = materialise(spark, phrases.groupBy("core", "whole").agg(
        F.sum("copies").alias("copies"), *(F.first(c).alias(c) for c in ("key", "id", "run"))), "dictionary")
    throughout, varied = settled(phrases, dictionary)

    def one_copy(places: DataFrame) -> DataFrame:
        here = F.filter("places", lambda place: place["id"] == F.xxhash64("doc_id"))
        return texts.join(places, "key").select("key", F.xxhash64("doc_id").alias("id"), "data",
                                                here["run"].alias("runs")).where(F.size("runs") > 0)

    # From here on nothing is written, so that all joins with the texts read the same shuffle of them.
    short = stretches(one_copy(varied), length)
    inside, ends = settled(short, short.groupBy("core", "whole").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "id", "run")).alias("one"))
        .select("core", "whole", "copies", "one.*"))
    single = equal_neighbours(prefix_hashes(one_copy(ends), length)).select(
        "key", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("at") + 1).alias("run"))

    within = parsed.select("key", F.explode("repeated").alias("run"))
    # Copies of a text have the same runs, so a set holds no more of them than one copy has.
    return throughout.unionByName(inside).unionByName(single).unionByName(within).groupBy("key").agg(F.collect_set("run").alias("runs"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """Columns doc_id, data (the remaining bytes), n_bytes, n_removed and n_spans (removed stretches) of every document.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in the corpus, the same
    document included; strings are judged on the input. Passages never cross documents. Null texts count as empty;
    repeated rows are copies of each other; rows may share an id; an empty table gives an empty result.
    """
    if length < 4 * GRAM:
        raise ValueError(f"passages must have at least {4 * GRAM} bytes")
    data = F.coalesce("text", F.lit("")).cast("binary")
    # Equal texts share a key. All joins take the same columns, so that they share one shuffle of the texts.
    texts = docs.select(F.xxhash64(data).alias("key"), "doc_id", data.alias("data"))
    runs = repeated_starts(spark, texts, length)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for data, runs in zip(batch.column("data"), batch.column("runs")):
                data, at, parts = data.as_py(), 0, []
                gone = merged([(start, stop - 1 + length) for start, stop in bounds(runs.as_py())])
                for a, b in gone:
                    parts.append(data[at:a])
                    at = b
                kept.append(b"".join([*parts, data[at:]]))
                spans.append(len(gone))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), batch.column("size"),
                                              pa.array(spans, pa.int64())], ["doc_id", "data", "n_bytes", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = texts.join(runs, "key", "left").select("doc_id", "data", "runs", F.length("data").cast("long").alias("size"))
    return cut.mapInArrow(work, f"doc_id {kind}, data binary, n_bytes long, n_spans long").withColumn(
        "n_removed", F.col("n_bytes") - F.length("data"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 400 bytes leaves of every document of the documents table."""
    cut = remove_repeated_passages(spark, read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))
