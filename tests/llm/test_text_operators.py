"""Each text operator against a plain Python version, on small rows with nulls, repeats, ties and odd characters."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orchard.llm import (compression, mixing, private_data, repeated_passages, simhash, stupid_backoff,
                         toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"


@pytest.fixture(scope="module")
def rows():
    """Invented word soup; with copies, near copies, a shared passage, empty and null texts and a repeated row."""
    rng = random.Random(5)
    vocabulary = ["alpha", "beta", "Gamma", "délta", "of", "the", "x1", "eps,", "zeta\n", "\t", "#tag"]
    soup = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "s", "ed"]) for _ in range(n))
    shared, texts = soup(110), [soup(rng.randint(1, 160)) for _ in range(24)]
    texts += [texts[3], texts[3], texts[4] + " end", soup(20) + shared + soup(5), shared + soup(9), None, "", "   ",
              "a" * 900, "ab" * 300, "word"]
    made = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, "clash", "clash")
            for i, t in enumerate(texts)]
    return [*made, made[7], (None, "no id here", "en", "s1", 0, "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(items):
    return sorted(items, key=lambda r: tuple((x is not None, x) for x in r))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets(spark, nothing):
    made = [(i, "w " * (1 + i % 7), "x", s, 0, "", "") for i, s in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 60)]
    docs = spark.createDataFrame(made, SCHEMA)
    sizes = mixing.document_sizes(docs).persist()
    found = mixing.with_copies(sizes, mixing.mixing_plan(spark, sizes)).collect()
    size = {s: sum(r.size for r in found if r.source == s) for s in ("a", "b", None)}
    # The group without a source is small enough to stop at three times its size; the others share the rest 1 to 2.
    rest = sum(size.values()) - 3 * size[None]
    share = {None: 3 * size[None], "a": rest - min(3 * size["b"], rest * 2 / 3), "b": min(3 * size["b"], rest * 2 / 3)}
    for source, target in share.items():
        rows = [r for r in found if r.source == source]
        assert rows[0].target == pytest.approx(target)
        assert sum(r.size * r.taken_copies for r in rows) == pytest.approx(target, abs=8)
        assert max(r.taken_copies for r in rows) <= 3
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken_copies for r in found)
    assert mixing.mix_documents(spark, nothing).count() == 0


def test_simhash_components(spark, docs, rows, nothing):
    def expected(text):
        ws = (text or "").encode().lower().split()
        if not ws:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(ws[i:i + 4]), 42) for i in range(max(1, len(ws) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r[0], expected(r[1])) for r in rows]
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 4)
    first = {g: min((i for i, p in prints if group[p] == g and i is not None), default=None) for g in group.values()}
    groups = simhash.near_duplicate_groups(spark, docs)
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()  # nothing passes through the driver
    found = groups.collect()
    assert ordered((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == ordered(
        (i, p, first[group[p]]) for i, p in prints)
    assert simhash.near_duplicate_groups(spark, nothing).count() == 0


def test_every_close_pair_meets_in_a_table():
    rng, masks = random.Random(1), simhash.covering_masks(4)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << i for i in rng.sample(range(64), 4))
        assert any((a ^ b) & m % (1 << 64) == 0 for m in masks)


@pytest.mark.parametrize("radius", [2, 3])
def test_crowded_buckets_are_linked_exactly(spark, radius):
    rng = random.Random(radius)
    prints = [0, *(sum(1 << i for i in rng.sample(range(40), rng.randint(1, 6))) for _ in range(60))]
    links = simhash.linked_by_neighbours(spark.createDataFrame([(p,) for p in set(prints)], "fingerprint long"), radius)
    near = {(a, b) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= radius}
    found = {(r.a, r.b) for r in links.collect()}

    def groups(pairs):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    assert found <= near and groups(found) == groups(near)


def test_private_data_patterns():
    """Invented fragments of numbers and addresses, against plain regular expressions."""
    rng = random.Random(2)
    parts = ["1", "2", "0", ".", ".", "-", " ", "+", "@", "a", "b.c", "x@y.z", "4111111111111111", "(", "é", "10.0.0.1"]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for _ in range(4000):
        t = "".join(rng.choice(parts) for _ in range(rng.randint(1, 24)))
        expected = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        expected += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t)
                     if all(int(p) <= 255 for p in m[0].split("."))]
        expected += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t)
                     if 16 <= len(digits(m)) <= 19 and private_data.luhn(digits(m))]
        expected += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 8 <= len(digits(m)) <= 15]
        assert private_data.pattern_spans(t) == expected


def test_private_data_variants(spark, docs, rows, nothing):
    """Invented contacts: the field labels variants of a known number or address, and nothing else."""
    made = spark.createDataFrame([
        (1, "Call +1 (017) 555-7713 or (017) 555-7713. Build 2.0.11."), (2, None), (3, ""), (5, "only 123-456-7890"),
        (4, "jo.x@mail.example.com, also jo.x (at) mail.example (dot) com")], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.added] for r in private_data.find_private_data(spark, made).collect()}
    assert found == {1: [(3, 26, 40)], 2: [], 3: [], 5: [], 4: [(0, 28, 60)]}
    masked = {r.doc_id: r.text for r in private_data.mask_private_data(spark, made).collect()}
    assert masked[1] == "Call <phone> or <phone>. Build 2.0.11." and masked[2] is None
    assert private_data.mask_private_data(spark, docs).count() == len(rows)
    assert private_data.find_private_data(spark, nothing).count() == 0


def test_phone_number_variants(spark):
    """Invented phone numbers: national forms are masked beside the international one, however common the form is."""
    pairs = [("+33 1 23 45 67 89", "01 23 45 67 89"), ("+34 612 345 678", "612 345 678"),
             ("+1.415.555.2671", "(415) 555-2671"), ("+1.212.255.0100", "212-255-0100"),
             ("+45 12 34 56 78", "12 34 56 78"), ("+44 20 7946 0958", "(020) 7946 0958"),
             ("+7 912 345-67-89", "8 912 345-67-89"), ("+1 415 555 2671", "555-2671"), ("+1 (000) 000-1234", "(000) 000-1234")]
    texts = [f"{known}, also {variant}, not 98 76 54 32 10" for known, variant in pairs]
    alone = [variant for _, variant in pairs] * 30
    made = spark.createDataFrame(list(enumerate(texts + alone)), "doc_id long, text string")
    masked = [r.text for r in private_data.mask_private_data(spark, made).orderBy("doc_id").collect()]
    # The fourth is an IP address as well, behind its plus sign.
    assert masked == ["<phone>, also <phone>, not 98 76 54 32 10"] * len(pairs) + alone


def test_private_data_without_a_match(spark):
    """Invented card numbers: one with a wrong digit is labelled by its form, with or without an address beside it."""
    cards = [f"card {n}" for n in range(4111111111110000, 4111111111111000) if private_data.luhn(str(n))]
    texts = ["card 4111111111111112", "card 4111111111111112, unrelated to a@b.com", *cards]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.added] for r in private_data.find_private_data(spark, made).collect()}
    assert found == {i: [(2, 5, 21)] if i < 2 else [] for i in range(len(texts))}


def test_repeated_passages(spark, docs, rows, nothing):
    for length in (64, 400):
        data = [(i, (t or "").encode()) for i, t, *_ in rows]
        often = collections.Counter(d[i:i + length] for _, d in data for i in range(len(d) - length + 1))
        expected = []
        for doc_id, d in data:
            gone = bytearray(len(d) + 1)
            for i in range(len(d) - length + 1):
                if often[d[i:i + length]] > 1:
                    gone[i:i + length] = b"\1" * length
            expected.append((doc_id, len(d), sum(gone), sum(gone[i] > gone[i - 1] for i in range(len(d))),
                             bytes(b for b, g in zip(d, gone) if not g)))
        found = repeated_passages.remove_repeated_passages(spark, docs, length).collect()
        assert ordered((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.data)) for r in found) == ordered(expected)
    assert repeated_passages.remove_repeated_passages(spark, nothing).count() == 0


def test_backoff_scores(spark, docs, rows, nothing):
    texts = [(i, tuple((t or "").encode().lower().split())) for i, t, *_ in rows]
    grams = lambda ws: collections.Counter(ws[i:i + n] for n in (1, 2, 3) for i in range(len(ws) - n + 1))
    whole, total = sum((grams(ws) for _, ws in texts), collections.Counter()), sum(len(ws) for _, ws in texts)

    def score(ws):
        rest, out = whole - grams(ws), 0.0
        for i in range(len(ws)):
            for n in range(min(3, i + 1), 0, -1):
                gram = ws[i - n + 1:i + 1]
                if n == 1:
                    out += math.log(max(rest[gram], 0.5) / max(total - len(ws), 1))
                elif rest[gram]:
                    out += math.log(rest[gram] / rest[gram[:-1]])
                    break
                else:
                    out += math.log(0.4)
        return out

    found = ordered((r.doc_id, r.n_words, r.log_score) for r in
                    stupid_backoff.score_documents(spark, docs, most_words=300).collect())
    expected = ordered((i, len(ws), score(ws)) for i, ws in texts)
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert [f[2] for f in found] == pytest.approx([e[2] for e in expected])
    assert stupid_backoff.score_documents(spark, nothing).count() == 0


def test_numbering_equals_plain_order():
    rng = np.random.default_rng(4)
    for width in (1, 20, 50, 63):
        # Few distinct values, and neighbours that differ in their lowest bits only.
        values = rng.integers(0, 1 << width, 500, dtype=np.uint64)[rng.integers(0, 500, 5000)]
        values ^= rng.integers(0, 2, 5000, dtype=np.uint64)
        for got, want in zip(stupid_backoff.numbered(values), np.unique(values, return_inverse=True, return_counts=True)):
            assert np.array_equal(got, want)


def test_compression_fingerprints(spark, docs, rows, nothing):
    texts = ordered((r[0], r[1] or "") for r in rows)
    following = [t for _, t in texts[1:]] + [texts[0][1]]
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for (_, t), n in zip(texts, following)]
    found = compression.compare_with_edits(docs).collect()
    assert ordered((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == ordered(
        (i, len(t), hashlib.sha256(e.encode()).hexdigest()) for (i, t), e in zip(texts, edited))
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[3] == prints[24] == prints[25] != prints[4]
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert next(r for r in found if r.doc_id == 24).near_next == 1
    assert compression.compare_with_edits(nothing).count() == 0


def test_toxicity_on_held_out_documents(spark, nothing):
    """Invented labels: documents with made-up insults among ordinary words are toxic."""
    rng = random.Random(3)
    plain = lambda n: [rng.choice("the house tree river walks under bright quiet stone with paper".split()) for _ in range(n)]
    rows = []
    for i in range(900):
        ws = plain(rng.randint(20, 90))
        if i % 4 == 0:
            for _ in range(3):
                ws.insert(rng.randrange(len(ws)), rng.choice(["blorgface", "snarfling", "gruntwad"]))
        rows.append((i, " ".join(ws), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = {r.doc_id: r.toxicity for r in scored.where(toxicity.held_out(F.col("doc_id"))).collect()}
    right = sum((found[i] >= 0.7) == bool(y) for i, _, y in rows if i in found)
    assert right >= 0.97 * sum(i in found for i, _, _ in rows)
    assert all(0 <= r.toxicity <= 1 for r in scored.collect()) and scored.count() == 902
    assert toxicity.score_toxicity(nothing.select("doc_id", "text"), table).count() == 0


def test_toxicity_grammar_separates_stances():
    lexicon, table = toxicity.Lexicon(["moron"]), toxicity.compose()
    classes = lambda text: {c for c, n in zip(toxicity.CLASSES, toxicity.clause_counts(text, lexicon, table)) if n}
    assert classes("a moron") == {"insult_plain_asserted"}
    assert classes("you are a moron") == {"insult_aimed_asserted"}
    assert classes("you are not a moron") == {"insult_aimed_negated"}
    for negation in ("aren't", "AREN’T", "don't be", "won't be"):
        assert classes(f"you {negation} a moron") == {"insult_aimed_negated"}
    assert classes("you're a moron") == classes("tu es l'moron") == {"insult_aimed_asserted"}
    assert classes("she said he is one of the morons") == {"insult_plain_reported"}
    assert classes("she said so. Moron!") == {"insult_plain_asserted"}
