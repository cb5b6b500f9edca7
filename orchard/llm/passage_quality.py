"""Quality of documents by attention over their passages.

Labels are given to whole documents, though often a few passages decide them. Every passage is encoded from the shapes
of its words and from how much it repeats itself. A gated attention learns from the documents' labels which passages
count; the score is read from their weighted mean.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.tables import read_table

#: Words of a passage. A document's last passage may be shorter; an empty document has one without words.
PASSAGE = 128

#: Word shapes are hashed to this many numbers.
SHAPES = 128

#: Further features of a passage: share of repeated three-word runs, mean word length, how full it is, a constant.
FEATURES = SHAPES + 4

#: Characters read at once; longer texts are read in parts.
BLOCK = 1 << 20

LETTERS, REPEATED = re.compile(r"[^\W\d_]+"), re.compile(r"(\W|\d)\1+")

Weights = dict[str, np.ndarray]


def shape(word: str) -> str:
    """A word's pattern of letters, digits and signs: ``Aa!`` for "Stop!!!", ``A-0`` for "WW-11"."""
    runs = LETTERS.sub(lambda m: "A" if m[0].isupper() else "a" if m[0].islower() else "Aa", word)
    return REPEATED.sub(r"\1", runs)[:16]


class Words(dict):
    """Word to (number, hashed shape and length in one number); a word met for the first time is remembered."""

    def __missing__(self, word: str) -> int:
        self[word] = found = len(self) << 32 | min(len(word), 255) << 16 | zlib.crc32(shape(word).encode()) % SHAPES
        return found


def parts(text: str) -> Iterator[str]:
    """A text in parts of about ``BLOCK`` characters, cut at white space where there is some."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            cut = re.compile(r"\s").search(text, end, end + BLOCK)
            end = cut.start() if cut else end + BLOCK
        yield text[start:end]
        start = end


def encoded(texts: list[str | None], known: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document of each passage, features of each passage) of the texts, about ``BLOCK`` characters at a time."""
    owners: list[int] = []
    words: list[str] = []
    sizes: list[int] = []
    waiting = 0
    for document, text in enumerate(texts):
        for part in parts(text) if text else [""]:
            found = part.split()
            counts = [PASSAGE] * (len(found) // PASSAGE) + [len(found) % PASSAGE] * (len(found) % PASSAGE > 0) or [0]
            owners += [document] * len(counts)
            words += found
            sizes += counts
            waiting += len(part)
            if waiting > BLOCK:
                yield np.array(owners), features(words, np.array(sizes), known)
                owners, words, sizes, waiting = [], [], [], 0
    if owners:
        yield np.array(owners), features(words, np.array(sizes), known)


def features(words: list[str], sizes: np.ndarray, known: Words) -> np.ndarray:
    """One row of features for each passage, given all words in a row and the number of words of each passage."""
    if len(known) > 500_000:
        known.clear()
    codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    passage, full = np.repeat(np.arange(len(sizes)), sizes), np.maximum(sizes, 1)
    out = np.ones((len(sizes), FEATURES), np.float32)
    cells = np.bincount(passage * SHAPES + (codes & 0xFFFF), minlength=len(sizes) * SHAPES)
    out[:, :SHAPES] = cells.reshape(len(sizes), SHAPES) / full[:, None]

    number = (codes >> 32).astype(np.uint64)
    runs = (number[:-2] * np.uint64(0x9E3779B97F4A7C15) + number[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + number[2:]
    inside = passage[2:] == passage[:-2]
    runs, place = runs[inside], passage[2:][inside]
    order = np.lexsort((runs, place))
    again = (np.diff(runs[order]) == 0) & (np.diff(place[order]) == 0)
    out[:, SHAPES] = np.bincount(place[order][1:][again], minlength=len(sizes)) / full
    out[:, SHAPES + 1] = np.bincount(passage, codes >> 16 & 0xFFFF, len(sizes)) / full / 10
    out[:, SHAPES + 2] = sizes / PASSAGE
    return out


def attention(x: np.ndarray, w: Weights) -> tuple[np.ndarray, ...]:
    """(hidden vectors, the attention's two factors, unnormalised attention) of passages.

    The factors lie between -1 and 1, so the exponentials stay in range and simply add up over a document.
    """
    hidden = np.tanh(x @ w["encode"])
    content, gate = np.tanh(hidden @ w["content"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
    return hidden, content, gate, np.exp(content * gate @ w["attend"])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_attention(x: np.ndarray, owner: np.ndarray, y: np.ndarray, hidden: int = 16, rounds: int = 400,
                  rate: float = 0.02, penalty: float = 1e-4) -> Weights:
    """Weights learned by Adam on the log loss of all documents at once.

    ``owner`` has the document of each passage, ascending from 0 and without gaps, and ``y`` the label of each document.
    """
    rng = np.random.default_rng(0)
    shapes = {"encode": (x.shape[1], hidden), "content": (hidden, hidden), "gate": (hidden, hidden),
              "attend": (hidden,), "score": (hidden,), "constant": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k != "constant" else np.zeros(1) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    for t in range(1, rounds + 1):
        h, content, gate, weight = attention(x, w)
        share = weight / np.add.reduceat(weight, starts)[owner]
        pooled = np.add.reduceat(share[:, None] * h, starts)
        wrong = (sigmoid(pooled @ w["score"] + w["constant"]) - y) / len(y)

        # Backwards through the pooling, the attention's factors and the encoding.
        to_pooled = (wrong[:, None] * w["score"])[owner]
        to_logit = share * ((h - pooled[owner]) * to_pooled).sum(1)
        to_product = to_logit[:, None] * w["attend"]
        to_content, to_gate = to_product * gate * (1 - content ** 2), to_product * content * gate * (1 - gate)
        to_hidden = share[:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T
        slopes = {"encode": x.T @ (to_hidden * (1 - h ** 2)), "content": h.T @ to_content, "gate": h.T @ to_gate,
                  "attend": (content * gate).T @ to_logit, "score": pooled.T @ wrong, "constant": wrong.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + penalty * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope ** 2
            w[k] = w[k] - rate * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.999 ** t)) + 1e-8)
    return w


def learn_quality(docs: DataFrame, labels: DataFrame, most_examples: int = 4_000, most_passages: int = 32) -> Weights | None:
    """Weights from about ``most_examples`` labelled documents, taken by a hash of their id; None without labels.

    ``labels`` has doc_id and quality; null labels are ignored, and a document labelled twice is good only if it always
    was. Of longer documents ``most_passages`` evenly spread passages are learned from; scores use all of them.
    """
    labels = labels.where("doc_id is not null and quality is not null")
    share = min(1.0, most_examples / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    chosen = chosen.groupBy(F.col("doc_id").alias("labelled")).agg((F.min("quality") == 1).cast("double").alias("label"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                x = np.concatenate([part for _, part in encoded([text], known)])
                x = x[np.linspace(0, len(x) - 1, min(len(x), most_passages)).astype(int)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label")[i:i + 1], pa.array([x.tobytes()], pa.binary())], ["label", "passages"])

    rows = (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "label")
            .mapInArrow(work, "label double, passages binary").collect())
    if not rows:
        return None
    rows.sort()  # so that the weights don't depend on which task was first
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    return fit_attention(np.concatenate(bags).astype(float), owner, np.array([r["label"] for r in rows]))


def quality_of(text: Column, weights: Weights) -> Column:
    """Scores between 0 and 1; null is read as an empty text, and equal texts get equal scores."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Words()
        for texts in batches:
            total, pooled = np.zeros(len(texts)), np.zeros((len(texts), len(weights["score"])))
            for owner, x in encoded(texts.to_pylist(), known):
                hidden, _, _, weight = attention(x, weights)
                np.add.at(total, owner, weight)
                np.add.at(pooled, owner, weight[:, None] * hidden)
            yield pa.array(sigmoid(pooled / total[:, None] @ weights["score"] + weights["constant"]))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with column ``passage_quality``, learned from the labels outside the held-out fifth.

    Only the text enters a score. Without labels to learn from every score is 0.5. A column of that name is replaced.
    """
    weights = learn_quality(docs.select("doc_id", "text"), labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("passage_quality", F.lit(0.5) if weights is None else quality_of(F.col("text"), weights))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document of the documents table."""
    scored = score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("passage_quality").alias("score"),
                         (F.col("passage_quality") >= 0.3).cast("int").alias("predicted"))
