"""The passage classifier: attention on made-up bags, held-out accuracy, and defined results for unusual rows."""

import random

import numpy as np
import pytest

from orchard.llm.passage_quality import (FEATURES, PASSAGE, Words, attention, encoded, fit_attention, score_quality,
                                         sigmoid)


def test_attention_finds_the_telling_passage():
    """Documents of 20 noisy passages; in half of them one passage has a feature of its own."""
    rng = np.random.default_rng(2)
    x, y = rng.normal(0, 1, (600, 20, 6)), np.arange(600) % 2
    x[:, :, 5] = 0
    x[y == 1, 7, 5] = 3
    weights = fit_attention(x[:400].reshape(-1, 6), np.repeat(np.arange(400), 20), y[:400], hidden=8)
    hidden, _, _, weight = attention(x[400:].reshape(-1, 6), weights)
    share = weight.reshape(200, 20) / weight.reshape(200, 20).sum(1, keepdims=True)
    score = sigmoid((share[:, :, None] * hidden.reshape(200, 20, 8)).sum(1) @ weights["score"] + weights["constant"])
    assert ((score > 0.5) == (y[400:] == 1)).mean() > 0.95
    assert share[y[400:] == 1, 7].mean() > 0.25  # an even share is 0.05


def test_repeats_stay_within_their_passage():
    text = " ".join(["one two three four"] * 2 + [f"w{i}" for i in range(PASSAGE - 8)] + ["one two three", "x"])
    (_, found), = encoded([text], Words())
    assert found.shape == (2, FEATURES)
    assert found[:, FEATURES - 4].tolist() == pytest.approx([2 / PASSAGE, 0])


def made_up(good, rng):
    words = ["river", "stone", "light", "under", "Morning", "walks", "slowly", "a", "the", "of", "green."]
    text = [rng.choice(words) + ("" if good else rng.choice(["%%%", "$$$", "***"])) for _ in range(rng.randint(30, 300))]
    return " ".join(text)


def test_scores(spark):
    rng = random.Random(4)
    texts = [made_up(i % 3 > 0, rng) for i in range(400)] + [None, "", " \n\t", "word " * 600_000, "x" * 2_500_000, "word"]
    texts[7] = texts[4]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(None, texts[4], "clash", 0), (4, texts[4], "clash", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passage_quality string, label long").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (301, None), (0, 0)],
                                   "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.passage_quality <= 1 for r in found)
    score = {r.doc_id: r.passage_quality for r in found}
    assert all((score[i] >= 0.3) == (i % 3 > 0) for i in range(300, 400))
    assert score[None] == pytest.approx(score[4], abs=1e-12) == pytest.approx(score[7], abs=1e-12)
    assert score[400] == pytest.approx(score[401], abs=1e-12) == pytest.approx(score[402], abs=1e-12)

    assert {r.passage_quality for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
    one_kind = score_quality(docs, labels.where("quality = 1")).collect()
    assert all(0 <= r.passage_quality <= 1 for r in one_kind)
