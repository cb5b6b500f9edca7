"""Language-model scores by stupid backoff, from n-gram counts over the whole corpus.

Documents are taken in blocks. A block asks for the counts of its distinct n-grams; the questions go to count tables
partitioned by n-gram hash, are summed there over all blocks, and the answers come back to the block, where the
documents' n-grams look them up and are summed per document. A frequent n-gram costs one row entry per block.

Every document is scored by the rest of the corpus: its own occurrences are taken off each count. Otherwise every
n-gram would have been seen, and nothing would ever back off.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.common import materialise
from orchard.tables import read_table

def hash_bits(buckets: int) -> int:
    """Bits of an n-gram's hash in use: enough that about one n-gram in a million shares its hash with another.

    Buckets are ranges of the hash, so each block's sorted n-grams lie in bucket order.
    """
    return min(63, 41 + buckets.bit_length())


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first: small numbers then take little room."""
    planes = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


class Block:
    """The words of some documents as numbers, and the n-grams that end at each word."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, order: int, bits: int):
        self.words, self.tokens, self.sizes, self.drop = words, tokens, sizes, np.uint64(64 - bits)
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        word = words[tokens]
        self.grams = [word]
        for _ in range(order - 1):
            longer = np.zeros_like(word)
            longer[1:] = (self.grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) ^ word[1:]) * np.uint64(0xD6E8FEB86659FD93)
            self.grams.append(longer ^ (longer >> np.uint64(32)))

    def ends(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words end an n-gram, and these n-grams."""
        whole = np.flatnonzero(self.place >= n - 1)
        return whole, self.grams[n - 1][whole] >> self.drop


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values, each value's number among them, and their counts; for whole numbers from 0.

    Numpy sorts plain numbers many times faster than it finds their order, so each value is sorted with its place in
    its lowest bits. Values too wide for that lose their own lowest bits, and a second pass puts the few left in disorder right.
    """
    if not len(values):
        return values, np.zeros(0, np.int64), np.zeros(0, np.int64)
    values, place_bits = values.astype(np.uint64, copy=False), len(values).bit_length()
    lost = max(0, int(values.max()).bit_length() + place_bits - 64)
    packed = (values >> np.uint64(lost) << np.uint64(place_bits)) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << place_bits) - 1)).astype(np.int64)
    if lost:
        order = order[np.argsort(values[order], kind="stable")]
    ranged = values[order]
    first = np.r_[True, ranged[1:] != ranged[:-1]]
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(first) - 1
    return ranged[first], number, np.diff(np.flatnonzero(np.r_[first, True]))



def questions(docs: DataFrame, order: int, buckets: int, most_words: int) -> DataFrame:
    """Rows (bucket, block, n, grams, counts) for the count tables, and each block's own documents with a bucket below 0."""

    def rows_of(ids: list, sizes: list[int], numbers: dict[bytes, int], tokens: array, name: str) -> Iterator[tuple]:
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        numbers.clear()
        block = Block(words, np.frombuffer(tokens, np.int32), np.array(sizes, np.int64), order, bits)
        yield -1 - xxhash.xxh32_intdigest(name) % buckets, name, 0, b"".join(len(p).to_bytes(8, "little") + p for p in (
            pack(words), pack(block.tokens), pack(block.sizes))), None, ids
        for n in range(1, order + 1):
            # Plain sorting, as no word's number is needed here.
            grams, counts = np.unique(block.ends(n)[1], return_counts=True)
            cuts = np.searchsorted(grams, [(b << bits) // buckets for b in range(buckets + 1)])
            for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    yield bucket, name, n, pack(np.diff(grams[a:b], prepend=np.uint64(0))), pack(counts[a:b]), None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> pa.RecordBatch:
            nonlocal made
            made += 1
            columns = zip(*rows_of(ids, sizes, numbers, tokens, f"{TaskContext.get().partitionId()}.{made}"))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

        fields = pa.schema([("bucket", pa.int32()), ("block", pa.string()), ("n", pa.int32()), ("grams", pa.binary()),
                            ("counts", pa.binary()), ("ids", pa.list_(id_type))])
        made, ids, sizes, numbers, tokens = 0, [], [], {}, array("i")
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                words = (text.as_py() or b"").lower().split()
                sizes.append(len(words))
                tokens.extend([numbers.setdefault(w, len(numbers)) for w in words])
                if len(tokens) >= most_words:
                    yield send()
                    ids, sizes, numbers, tokens = [], [], {}, array("i")
        if ids:
            yield send()

    kind, bits = docs.schema["doc_id"].dataType.simpleString(), hash_bits(buckets)
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        work, f"bucket int, block string, n int, grams binary, counts binary, ids array<{kind}>")


def answer(asked: pa.Table) -> pa.Table:
    """The count table of one bucket: sums over all blocks, sent back to each in the order of its questions.

    A block's own documents pass through.
    """
    if asked.column("bucket")[0].as_py() < 0:
        return asked
    answers = []
    for n in sorted(set(asked.column("n").to_pylist())):
        rows = [r for r in asked.to_pylist() if r["n"] == n]
        grams = [np.cumsum(unpack(r["grams"]), dtype=np.uint64) for r in rows]
        _, number, _ = numbered(np.concatenate(grams))
        totals = np.bincount(number, np.concatenate([unpack(r["counts"]) for r in rows])).astype(np.uint64)[number]
        for row, part in zip(rows, np.split(totals, np.cumsum([len(g) for g in grams])[:-1])):
            answers.append(row | {"grams": None, "counts": pack(part)})
    return pa.Table.from_pylist(answers, schema=asked.schema)


def score_block(rows: pa.Table, order: int, bits: int, backoff: float, unseen: float) -> pa.Table:
    """Per document: words, words scored by their own frequency, and the log score up to the size of the corpus."""
    rows = sorted(rows.to_pylist(), key=lambda r: (r["n"], r["bucket"]))
    own, parts, at = rows[0], [], 0
    while at < len(own["grams"]):
        size = int.from_bytes(own["grams"][at:at + 8], "little")
        parts.append(unpack(own["grams"][at + 8:at + 8 + size]))
        at += 8 + size
    block = Block(parts[0], parts[1].astype(np.int64), parts[2].astype(np.int64), order, bits)
    seen = []
    for n in range(1, order + 1):
        whole, ending = block.ends(n)
        grams, number, _ = numbered(ending)
        totals = np.concatenate([np.zeros(0, np.uint64), *(unpack(r["counts"]) for r in rows if r["n"] == n)])
        _, pair, own_counts = numbered(block.document[whole] * max(len(grams), 1) + number)
        elsewhere = np.zeros(len(block.tokens))
        elsewhere[whole] = totals[number] - own_counts[pair].astype(float)
        seen.append(elsewhere)
    log_score, open_words = np.zeros(len(block.tokens)), np.ones(len(block.tokens), bool)
    for n in range(order, 1, -1):
        found = open_words & (seen[n - 1] > 0)
        context = np.r_[1.0, seen[n - 2][:-1]]
        log_score[found] += np.log(seen[n - 1][found]) - np.log(context[found])
        open_words &= ~found
        log_score[open_words & (block.place >= n - 1)] += np.log(backoff)
    log_score[open_words] += np.log(np.maximum(seen[0][open_words], unseen))
    per_document = lambda w: np.bincount(block.document, w, len(block.sizes))
    return pa.table({"doc_id": pa.array(own["ids"], rows_type(own)), "n_words": pa.array(block.sizes),
                     "n_unigram": pa.array(per_document(open_words).astype(np.int64)),
                     "log_sum": pa.array(per_document(log_score))})


def rows_type(own: dict) -> pa.DataType | None:
    return None if any(i is not None for i in own["ids"]) else pa.int64()


def score_documents(spark: SparkSession, docs: DataFrame, order: int = 3, backoff: float = 0.4, unseen: float = 0.5,
                    most_words: int = 2_000_000) -> DataFrame:
    """Columns doc_id, n_words, n_unigram, log_score (natural, summed) and mean_log_score of every document.

    A word's score is the count of the longest n-gram ending there that occurs in another document, over that of its
    first n-1 words; each shortening costs the factor ``backoff``. A word found nowhere else counts as ``unseen``
    occurrences. Words are lower-cased in A-Z; n-grams stay within a document. Documents without words score 0 with a
    null mean; repeated rows count as different documents; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = questions(docs, order, buckets, most_words)
    answered = asked.groupBy("bucket").applyInArrow(answer, asked.schema)
    scored = materialise(spark, answered.groupBy("block").applyInArrow(
        lambda rows: score_block(rows, order, hash_bits(buckets), backoff, unseen),
        f"doc_id {kind}, n_words long, n_unigram long, log_sum double"), "log-scores")
    total = scored.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    elsewhere = F.greatest(F.lit(total) - F.col("n_words"), F.lit(1))
    log_score = F.col("log_sum") - F.col("n_unigram") * F.log(elsewhere)
    return scored.select("doc_id", "n_words", "n_unigram", log_score.alias("log_score"),
                         F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram scores of the documents table, each document judged by all others."""
    return score_documents(spark, read_table(spark, data_dir, "documents"))
