"""Piece counts against a tokenizer with the same vocabulary, and lossless sampled segmentations."""

import collections
import math
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from orchard.llm import piece_codec
from orchard.llm.piece_codec import Sampler, decode, encode_documents, speller
from orchard.llm.piece_counts import SegmentCounter, count_pieces
from orchard.llm.pieces import SEGMENT, Vocabulary, load_vocabulary


def made_vocabulary(rng):
    pieces = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(1, 4))) for _ in range(12)} | {" ", " a", " ab"})
    return Vocabulary([(p, 257 + i, -float(rng.randint(1, 6))) for i, p in enumerate(pieces)], list(range(1, 257)))


def test_counts_equal_the_tokenizer():
    """Few distinct scores make many ties."""
    rng = random.Random(4)
    for _ in range(30):
        vocabulary = made_vocabulary(rng)
        listed = [("<unk>", -0.5), *((f"<0x{b:02X}>", -0.5) for b in range(256)), *((p, s) for p, _, s in vocabulary.pieces)]
        tokenizer = Tokenizer(models.Unigram(listed, unk_id=0, byte_fallback=True))
        counter = SegmentCounter(vocabulary)
        for _ in range(40):
            text = "".join(rng.choice("abcé zß") for _ in range(rng.randint(1, 30)))
            assert sum(counter[s][1] for s in SEGMENT.findall(text)) == len(tokenizer.encode(text).ids)


def test_samples_follow_the_path_weights():
    vocabulary = Vocabulary([("a", 300, -1.0), ("aa", 301, -1.5), (" ", 302, -1.0)], list(range(256)))
    tokens, counts = Sampler(vocabulary, 1.0).sample(["aaa"] * 8000, [str(i) for i in range(8000)])
    drawn = collections.Counter(tuple(path.tolist()) for path in np.split(tokens, np.cumsum(counts)[:-1]))
    weights = {(302, 300, 300, 300): math.exp(-4), (302, 301, 300): math.exp(-3.5), (302, 300, 301): math.exp(-3.5)}
    for path, weight in weights.items():
        assert drawn[path] / 8000 == pytest.approx(weight / sum(weights.values()), abs=0.03)


def test_large_smoothing_draws_the_best_path():
    """Pieces score below -32 once scaled, and still differ."""
    rng = random.Random(8)
    for _ in range(20):
        vocabulary = made_vocabulary(rng)
        scores = {i: s for _, i, s in vocabulary.pieces}
        known = {p for p, _, _ in vocabulary.pieces if len(p) == 1}
        text = "".join(rng.choice(sorted(known - {" "}) or ["a"]) for _ in range(40)) if known - {" "} else ""
        tokens, _ = Sampler(vocabulary, 100.0).sample([text], ["key"])
        assert sum(scores[t] for t in tokens.tolist()) == SegmentCounter(vocabulary)[" " + text][0] * bool(text)


@pytest.mark.parametrize("length, block", [(2000, 1 << 19), (50, 16)])
def test_long_runs_keep_one_lattice(monkeypatch, length, block):
    """Pieces are drawn alike at every place of a run without spaces, also at the edges of blocks."""
    monkeypatch.setattr(piece_codec, "BLOCK", block)
    vocabulary = Vocabulary([("a", 300, -1.0), ("aa", 301, -1.0), (" ", 302, -1.0), ("\n", 303, -1.0)], list(range(256)))
    run, keys = "a" * length + "\n" + "a" * length, [str(i) for i in range(400)]
    tokens, counts = Sampler(vocabulary, 1.0).sample([run] * 400, keys)
    crossed = np.zeros(2 * length + 2)
    for path in np.split(tokens, np.cumsum(counts)[:-1]):
        ends = np.cumsum(np.where(path == 301, 2, 1))
        assert ends[-1] == len(crossed)
        crossed[ends[path == 301] - 1] += 1
    inner = np.r_[crossed[10:length - 10], crossed[length + 12:-10]] / 400
    # With x = exp(-1), paths grow by g = (x + sqrt(x * x + 4 * x)) / 2 a character; a pair ends at a character with
    # probability x / (g * g + x).
    x = math.exp(-1)
    g = (x + math.sqrt(x * x + 4 * x)) / 2
    assert inner.mean() == pytest.approx(x / (g * g + x), abs=0.01) and inner.min() > 0.1


def test_draws_do_not_depend_on_neighbours():
    """A text gets the same tokens alone as among others; a very long one comes back whole."""
    vocabulary = load_vocabulary()
    sampler, spelling = Sampler(vocabulary, 1e-3), speller(vocabulary)
    texts = ["one  two three ", "", " tail of spaces   ", "漢字😀 mixed é", "long words " * 60_000, "last"]
    keys = [f"key {i}" for i in range(len(texts))]
    tokens, counts = sampler.sample(texts, keys)
    together = np.split(tokens, np.cumsum(counts)[:-1])
    for text, key, found in zip(texts, keys, together):
        assert decode(found, spelling) == text
        assert sampler.sample([text], [key])[0].tolist() == found.tolist()


def test_documents_round_trip(spark):
    vocabulary = load_vocabulary()
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "▁mark", "é😀漢字", "x" * 500, "Plain words here."]
    docs = spark.createDataFrame([(i, t, 7) for i, t in [*enumerate(texts), (8, texts[8]), (None, "no id")]],
                                 "doc_id long, text string, n_tokens int")
    found = encode_documents(docs, vocabulary).collect()
    assert len(found) == len(texts) + 2 and all(r.lossless for r in found)
    spelling, tokens = speller(vocabulary), {r.doc_id: r.token_ids for r in found}
    assert [decode(np.array(tokens[i]), spelling) for i in range(len(texts))] == [t or "" for t in texts]
    assert len({tuple(r.token_ids) for r in found if r.doc_id == 8}) == 1
    counted = {r.doc_id: r.n_tokens for r in count_pieces(docs, vocabulary).collect()}
    assert counted[0] == counted[1] == 0 and counted[8] > 0
    assert count_pieces(docs.limit(0), vocabulary).count() == encode_documents(docs.limit(0), vocabulary).count() == 0
