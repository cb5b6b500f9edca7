"""Toxicity of texts by a weighted finite-state grammar over clauses.

Small transducers follow one aspect each: whether a clause addresses someone, whether it is negated and whether it
reports what others said. Their composition reads a text word by word and puts every insult or threat into a class such
as "insult, aimed, negated". A document's score is a logistic function of how many matches of each class it holds, in
all and per word. Insult stems and class weights are learned from labelled documents.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.tables import read_table

#: An apostrophe parts words, as in "you're" or "l'idiot", except in a negation such as "isn't".
TOKEN = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t(?![^\W\d_]))?|[.;!?\n]")

#: Closed word classes in English, German, French and Spanish. Insults are learned.
THREATS = "kill hurt destroy beat punish töten schlagen vernichten tuer tuerai frapper matar mataré golpear".split()
TARGETS = "you your yours yourself du dich dir dein deine ihr tu toi ton ta vous votre usted ustedes te tú".split()
NEGATIONS = "not never no nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says wrote called quoted alleged sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, STOP = range(7)

#: Each aspect: its transitions from (state, word class) to the next state; what is missing counts down to state 0.
#: A target is in force for 6 words of its clause, a negation for 3; a report lasts to the end of the sentence.
AIMED = {(s, TARGET): 6 for s in range(7)} | {(s, STOP): 0 for s in range(7)}
NEGATED = {(s, NEGATION): 3 for s in range(4)} | {(s, STOP): 0 for s in range(4)}
REPORTED = {(s, REPORT): 1 for s in range(2)} | {(s, STOP): 0 for s in range(2)} | {(1, c): 1 for c in range(6)}
STANCES = ("asserted", "negated", "reported")
CLASSES = [f"{kind}_{aim}_{stance}" for kind in ("insult", "threat") for aim in ("plain", "aimed") for stance in STANCES]

State = tuple[int, int, int]


def compose() -> dict[tuple[State, int], tuple[State, int]]:
    """The product of the aspects: (state, word class) to (next state, matched class or -1)."""
    table = {}
    for state in itertools.product(range(7), range(4), range(2)):
        for word in range(7):
            then = tuple(aspect.get((s, word), max(0, s - 1)) for aspect, s in zip((AIMED, NEGATED, REPORTED), state))
            stance = 2 if state[2] else 1 if state[1] else 0
            match = 6 * (word == THREAT) + 3 * (state[0] > 0) + stance if word in (INSULT, THREAT) else -1
            table[state, word] = (then, match)
    return table


class Lexicon(dict):
    """Word to word class; a word met for the first time is classed by its stem and remembered."""

    def __init__(self, stems: list[str], most: int = 500_000):
        super().__init__()
        self.stems, self.most = frozenset(stems), most
        self.lengths = sorted({len(s) for s in stems})
        self.closed = {w: c for c, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS),
                                             (REPORT, REPORTS), (STOP, ".;!?\n")) for w in words}

    def __missing__(self, word: str) -> int:
        found = NEGATION if word.endswith(("n't", "n’t")) else self.closed.get(word, OTHER)
        if found == OTHER and any(word[:n] in self.stems for n in self.lengths):
            found = INSULT
        if len(self) >= self.most:
            self.clear()
        self[word] = found
        return found


def clause_counts(text: str | None, lexicon: Lexicon, table: dict) -> list[int]:
    """Matches of every class in the text, and last its number of words."""
    classes = list(map(lexicon.__getitem__, TOKEN.findall((text or "").lower())))
    counts = [0] * (len(CLASSES) + 1)
    counts[-1] = len(classes) - classes.count(STOP)
    if INSULT in classes or THREAT in classes:
        state = (0, 0, 0)
        for word in classes:
            state, match = table[state, word]
            if match >= 0:
                counts[match] += 1
    return counts


def features(counts: np.ndarray) -> np.ndarray:
    """Per document: a constant, log counts and log rates per 1,000 words of all matches, and each class's share."""
    matches, words = counts[:, :-1], np.maximum(counts[:, -1:], 1)
    total = matches.sum(axis=1, keepdims=True)
    return np.hstack([np.ones_like(total, dtype=float), np.minimum(total, 1), np.log1p(total),
                      np.log1p(1000 * total / words), np.log(words) / 10, matches / np.maximum(total, 1)])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the constant is not penalised."""
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def stem_counts(docs: DataFrame, wanted: frozenset[str] | None, shortest: int = 3, longest: int = 10) -> DataFrame:
    """In how many documents some word starts with each stem (column stem and documents)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                words = set(TOKEN.findall((text.as_py() or "").lower()))
                stems = {w[:n] for w in words for n in range(shortest, min(longest, len(w)) + 1)}
                seen.update(stems if wanted is None else stems & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                         ["stem", "documents"])

    return docs.select("text").mapInArrow(work, "stem string, documents long").groupBy("stem").agg(
        F.sum("documents").alias("documents"))


def insult_stems(toxic: DataFrame, clean: DataFrame, least_share: float = 0.004, least_ratio: float = 12.0) -> list[str]:
    """Stems in at least ``least_share`` of the toxic documents, and ``least_ratio`` times as common there as elsewhere.

    A stem that starts with another chosen one is left out. The rest are lengthened as long as that loses hardly any
    documents, so that a stem covers one word family and not all words that begin alike.
    """
    n_toxic, n_clean = toxic.count(), clean.count()
    common = {r["stem"]: r["documents"] for r in stem_counts(toxic, None).where(
        F.col("documents") >= max(3, math.ceil(least_share * n_toxic))).collect()}
    elsewhere = {r["stem"]: r["documents"] for r in stem_counts(clean, frozenset(common)).collect()}
    ratio = {s: (n / max(n_toxic, 1)) / ((elsewhere.get(s, 0) + 0.5) / (n_clean + 1)) for s, n in common.items()}
    chosen: list[str] = []
    for stem in sorted((s for s in common if ratio[s] >= least_ratio), key=lambda s: (len(s), s)):
        if not any(stem.startswith(c) for c in chosen):
            chosen.append(stem)
    longer = lambda stem: max((s for s in common if s.startswith(stem) and common[s] >= 0.97 * common[stem]), key=len)
    return [longer(stem) for stem in chosen]


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000) -> dict:
    """Insult stems and class weights from at most about ``most_examples`` labelled documents, taken by a hash of their id.

    ``labels`` has doc_id and toxic; null labels are ignored and an id labelled twice counts as toxic if it ever was.
    Without documents of both kinds every score is the share of toxic ones.
    """
    labels = labels.where("doc_id is not null and toxic is not null")
    share = min(1.0, most_examples / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        stems = insult_stems(sample.where("toxic = 1"), sample.where("toxic <> 1"))
        rows = with_clause_counts(sample, stems, "toxic").select("toxic", "counts").collect()
    finally:
        sample.unpersist()
    x = features(np.array([r["counts"] for r in rows] or np.zeros((1, len(CLASSES) + 1))))
    y = np.array([float(r["toxic"] == 1) for r in rows] or [0.0])
    return {"stems": stems, "weights": fit_logistic(x, y)}


def with_clause_counts(docs: DataFrame, stems: list[str], *keep: str) -> DataFrame:
    """The columns ``keep`` and ``counts`` (matches of every class, then words) of each document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, table = Lexicon(stems), compose()
        for batch in batches:
            counts = [clause_counts(t.as_py(), lexicon, table) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep),
                                              pa.array(counts, pa.list_(pa.int64()))], [*keep, "counts"])

    kinds = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keep)
    return docs.select("text", *keep).mapInArrow(work, f"{kinds}, counts array<long>")


def scorer(model: dict) -> Callable[[Column], Column]:
    """A vectorised function from texts to scores between 0 and 1."""
    stems, weights = model["stems"], model["weights"]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, table = Lexicon(stems), compose()
        for texts in batches:
            counts = np.array([clause_counts(t, lexicon, table) for t in texts]).reshape(-1, len(CLASSES) + 1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(features(counts) @ weights, -30, 30))))

    return score


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with column toxicity, learned from the labels outside the held-out third.

    Only the text enters a score. Null and empty texts are scored as texts without a match; equal texts get equal
    scores; an empty table gives an empty result.
    """
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("toxicity", scorer(model)(F.col("text")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document of the documents table."""
    scored = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                            read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
