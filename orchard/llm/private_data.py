"""Personal data in texts: exact patterns, and a skip-chain random field that carries their labels to variants.

Patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. Looser candidates (a phone number
without its country code, a card number in unusual groups, an address written with "(at)") are nodes of a conditional
random field. Neighbouring nodes form a chain; all mentions of the same digits or address in a document, however far
apart, hang on a shared node, so a mention that a pattern has identified labels its variants. Marginals come from loopy
message passing. The potentials are counted over all documents, with the pattern matches as labels.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.common import materialise
from orchard.tables import read_table

KINDS = ("email", "ip", "card", "phone")
PHONE_LABEL = KINDS.index("phone")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Candidates beyond the patterns: 7 to 19 digits in groups, and addresses around a spelt-out or spaced "at" sign.
NUMBER = re.compile(r"(?<![0-9A-Za-z])[(+]?[0-9](?:[ ().-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z])")
AT_SIGN = re.compile(r" ?(?:[\[(] ?at ?[\])]| @ |@ | @) ?")
SPELT_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63}+)+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(twice[int(d)] for d in digits[-2::-2])) % 10 == 0


def in_range(address: re.Match[str]) -> bool:
    """Whether the four parts of a match of ``IP`` are at most 255."""
    return all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in address.groups())


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the well-formed matches, by kind and then start; time is linear in the text."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    found += [(1, *m.span()) for m in IP.finditer(text) if in_range(m)]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) <= 19 and len(digits) >= 16 and luhn(digits):
                found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def loose_spans(text: str) -> list[tuple[int, int]]:
    """Candidates that the patterns may miss."""
    spans = [m.span() for m in NUMBER.finditer(text)]
    for m in AT_SIGN.finditer(text) if "(" in text or "[" in text or " @" in text or "@ " in text else ():
        start = m.start()
        while start > 0 and text[start - 1] in LOCAL_CHARS:  # ends at the latest at the mark before
            start -= 1
        domain = SPELT_DOMAIN.match(text, m.end())
        if domain and start < m.start():
            spans.append((start, domain.end()))
    return spans


def identity(mention: str, label: int = -1) -> str:
    """What variants of one entity share: the last digits and rough kind of a number, or an address in plain form.

    A phone number has a country code or a trunk zero in one place and not in another, and national numbers may be as
    short as eight digits. So the zero is dropped and the last eight digits count. ``label`` is the kind that a pattern
    found, if any: it tells a phone number written with dots from an IP address.
    """
    if "@" in mention or " at" in mention or "(at" in mention or "[at" in mention:
        plain = re.sub(r" ?[\[(] ?dot ?[\])] ?", ".", re.sub(r" ?(?:[\[(] ?at ?[\])]|@) ?", "@", mention))
        return plain.replace(" ", "").lower()
    digits = re.sub(r"[^0-9]", "", mention)
    address = IP.fullmatch(mention) if label != PHONE_LABEL else None
    if address and in_range(address):
        return f"{'.'.join(str(int(p)) for p in address.groups())}/ip"
    return f"{digits[-10:]}/card" if len(digits) > 15 else f"{digits.removeprefix('0')[-8:]}/number"


def shape(mention: str) -> str:
    """Outward form of a mention: number of digits, separators in use and first character class."""
    digits = sum(c.isdigit() for c in mention)
    return f"{min(digits, 20)}{''.join(c for c in ' ().-@[' if c in mention)}{'+' if mention[:1] == '+' else ''}"


def with_mentions(docs: DataFrame) -> DataFrame:
    """Columns doc_id and mentions: label (-1 if no pattern matched), start, end, identity and shape, by start."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = pattern_spans(text)
                taken = sorted((a, b) for _, a, b in base)
                loose = [(-1, a, b) for a, b in loose_spans(text)]
                if taken and loose:
                    starts, ends = np.array(taken).T
                    before = np.searchsorted(starts, [b for _, _, b in loose])
                    reach = np.maximum.accumulate(ends)
                    loose = [x for x, k in zip(loose, before) if k == 0 or reach[k - 1] <= x[1]]
                rows.append([{"label": k, "start": a, "end": b, "identity": identity(text[a:b], k),
                              "shape": shape(text[a:b])}
                             for k, a, b in sorted([*base, *loose], key=lambda s: s[1:])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, MENTIONS)], ["doc_id", "mentions"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, mentions array<{MENTION_SQL}>")


MENTION_SQL = "struct<label:int,start:int,end:int,identity:string,shape:string>"
MENTIONS = pa.list_(pa.struct([("label", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                               ("identity", pa.string()), ("shape", pa.string())]))


def learn_potentials(mentions: DataFrame, doubt: float = 0.1) -> dict:
    """Log potentials counted over all documents.

    ``doubt`` is the assumed share of mentions whose label the patterns get wrong (an entity in an odd format counts
    as none). It keeps the form of a mention from outweighing its neighbours and its variants.
    """
    label = lambda m: m["label"] + 1
    one = mentions.select("doc_id", F.posexplode("mentions").alias("at", "m"))
    forms = one.groupBy(F.col("m.shape").alias("shape"), label(F.col("m")).alias("label")).count().collect()
    next_label = F.get("mentions", F.col("at") + 1)["label"] + 1
    steps = (mentions.select("mentions", F.posexplode("mentions").alias("at", "m"))
             .groupBy(label(F.col("m")).alias("a"), next_label.alias("b")).count().where("b is not null").collect())
    size = len(KINDS) + 1
    by_form: dict[str, np.ndarray] = {}
    for row in forms:
        by_form.setdefault(row["shape"], np.full(size, 0.5))[row["label"]] += row["count"]
    unary = {k: np.log((1 - doubt) * v / v.sum() + doubt / size).tolist() for k, v in by_form.items()}
    chain = np.ones((size, size))
    for row in steps:
        chain[row["a"], row["b"]] += row["count"]
    joint = chain / chain.sum()
    lift = np.log(joint / np.outer(joint.sum(1), joint.sum(0)))
    return {"unary": unary, "chain": np.clip(lift, -1, 1).tolist(), "doubt": doubt}


def marginals(unary: np.ndarray, chain: np.ndarray, follows: np.ndarray, hub: np.ndarray, agree: float,
              rounds: int = 20) -> np.ndarray:
    """Label probabilities of every mention by loopy message passing.

    ``follows[i]`` tells whether mention i comes after mention i-1 in one document; ``hub[i]`` numbers the shared node
    that all mentions of one identity in a document hang on. Work is linear in the mentions, however often one repeats.
    """
    def through(message: np.ndarray, potential: np.ndarray) -> np.ndarray:
        out = np.logaddexp.reduce(message[:, :, None] + potential[None], axis=1)
        return out - out.max(axis=1, keepdims=True)

    n, size = unary.shape
    same = agree * np.eye(size)
    left, right, down = np.zeros((n, size)), np.zeros((n, size)), np.zeros((n, size))
    for _ in range(rounds):
        up = through(unary + left + right, same)
        total = np.zeros((hub.max() + 1, size))
        np.add.at(total, hub, up)
        new_down = through(total[hub] - up, same)
        new_left, new_right = np.zeros((n, size)), np.zeros((n, size))
        new_left[1:] = np.where(follows[1:, None], through((unary + left + down)[:-1], chain), 0)
        new_right[:-1] = np.where(follows[1:, None], through((unary + right + down)[1:], chain.T), 0)
        moved = max(np.abs(new_down - down).max(), np.abs(new_left - left).max(), np.abs(new_right - right).max())
        left, right, down = new_left, new_right, new_down
        if moved < 1e-3:
            break
    belief = unary + left + right + down
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def labeller(model: dict, agree: float, certainty: float) -> Callable[[list[list[dict]]], list[list[Span]]]:
    """A function from the mentions of some documents to the spans that the field adds to each."""
    chain, size = np.array(model["chain"]), len(KINDS) + 1
    unseen = [float(np.log(1 / size))] * size

    def label(documents: list[list[dict]]) -> list[list[Span]]:
        added: list[list[Span]] = [[] for _ in documents]
        open_docs = [d for d, ms in enumerate(documents) if any(m["label"] < 0 for m in ms)]
        nodes = [(d, m) for d in open_docs for m in documents[d]]
        if not nodes:
            return added
        unary = np.array([model["unary"].get(m["shape"], unseen) for _, m in nodes])
        known = np.array([m["label"] for _, m in nodes])
        # Seven digits, as of a number without its area code, hang on the phone number that ends in them.
        whole = {(d, m["identity"][1:]): m["identity"] for d, m in nodes if m["label"] == PHONE_LABEL}
        hubs: dict[tuple[int, str], int] = {}
        hub = np.array([hubs.setdefault((d, whole.get((d, m["identity"]), m["identity"])), len(hubs))
                        for d, m in nodes])
        # A pattern match settles the kind of all mentions on its node: forms that no pattern knows count as no entity
        # in the potentials, and where they are common, that would outweigh the same digits elsewhere.
        settled = np.full(len(hubs), -1)
        settled[hub[known >= 0]] = known[known >= 0]
        settled = settled[hub]
        unary[settled >= 0] = -1e3
        unary[settled >= 0, settled[settled >= 0] + 1] = 0
        owner = np.array([d for d, _ in nodes])
        chance = marginals(unary, chain, np.r_[False, owner[1:] == owner[:-1]], hub, agree)
        best = chance[:, 1:].argmax(axis=1)
        for i in np.flatnonzero((known < 0) & (chance[np.arange(len(nodes)), best + 1] >= certainty)):
            d, m = nodes[i]
            added[d].append((int(best[i]), m["start"], m["end"]))
        return added

    return label


def find_private_data(spark: SparkSession, docs: DataFrame, agree: float = 5.0, certainty: float = 0.8) -> DataFrame:
    """Columns doc_id, base and added of every document: arrays of (kind, start, end) in code points, end exclusive.

    ``agree`` is the log potential for a mention to have the label of its identity, where no pattern settles that;
    ``certainty`` the least marginal probability of an added span. Null and empty texts have no spans; repeated rows are labelled one by one;
    an empty table gives an empty result; columns other than doc_id and text are ignored.
    """
    mentions = materialise(spark, with_mentions(docs), "mentions")
    label = labeller(learn_potentials(mentions), agree, certainty)
    spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda found: [dict(zip(("kind", "start", "end"), s)) for s in sorted(found)]
        for batch in batches:
            documents = batch.column("mentions").to_pylist()
            base = [named((m["label"], m["start"], m["end"]) for m in ms if m["label"] >= 0) for ms in documents]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(base, spans), pa.array(map(named, label(documents)), spans)],
                ["doc_id", "base", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind:int,start:int,end:int>>"
    return mentions.mapInArrow(work, f"doc_id {kind}, base {span}, added {span}")


def mask_private_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets, as in ``<email>``.

    The field's labels are found once per document text and joined back by its hash, so repeated ids do no harm.
    """
    keyed = docs.withColumn("_text_key", F.sha2(F.col("text"), 256))
    found = (find_private_data(spark, docs.select(F.sha2(F.col("text"), 256).alias("doc_id"), "text"))
             .where("size(base) + size(added) > 0").dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("_found_key"), F.sort_array(F.transform(
                 F.concat("base", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("_spans")))
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    # Overlapping spans of two kinds are masked as one, under the name of the first.
    piece = lambda acc, s: F.when(s["start"] < acc["end"], F.struct(
        acc["text"].alias("text"), F.greatest(acc["end"], s["end"]).alias("end"))).otherwise(F.struct(
            F.concat(acc["text"], F.substring(F.col("text"), acc["end"] + 1, s["start"] - acc["end"]),
                     F.get(names, s["kind"])).alias("text"), s["end"].alias("end")))
    masked = F.aggregate("_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), piece,
                         lambda acc: F.concat(acc["text"], F.substr(F.col("text"), acc["end"] + 1)))
    return (keyed.join(found, F.col("_text_key") == F.col("_found_key"), "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked))
            .select(*docs.columns))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the pattern matches and all spans for every document of the documents table."""
    found = find_private_data(spark, read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda spans, kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count("base", i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))
