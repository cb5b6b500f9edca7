"""Every stage of the corpus pipeline on made-up documents with null, empty, repeated and very long texts."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents and labels; every fourth text holds an invented insult several times."""
    rng, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    words = [a + b for a in "river stone light under morning walk".split() for b in ("", "s", "ing", "ly", "er", "al")]
    soup = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [soup(60) + (" you are a grobnik. you grobnik!" * 4 if i % 4 == 0 else ".") for i in range(240)]
    texts += [texts[1], texts[1] + " end", None, "", "  \n", soup(150_000), "mail ann.lee@example.org or +1 212 555 0100 " + soup(40)]
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[2], None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(240)], "doc_id long, toxic int, quality int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    last, kept = corpus_pipeline.STAGES[-1][0], {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        before, docs = docs, stage(spark, docs, folder).persist()
        kept[name] = docs.collect()
        if name != last:
            assert docs.columns == before.columns

    toxic = {i for i in range(240) if i % 4 == 0}
    ids = [r.doc_id for r in kept["toxicity"]]
    assert not toxic & set(ids) and set(range(247)) - toxic <= set(ids) and ids.count(5) == 2 and None in ids

    ids = [r.doc_id for r in kept["near_duplicates"]]
    assert len(ids) == len(set(ids)) and 1 in ids and 240 not in ids
    assert len({r.text or "" for r in kept["near_duplicates"]}) == len(ids)

    masked = {r.doc_id: r.text for r in kept["private_data"]}
    assert set(masked) == set(ids) and masked[5] == next(r.text for r in kept["toxicity"] if r.doc_id == 5)
    assert "ann.lee@example.org" not in masked[246] and "555 0100" not in masked[246]

    assert all(r.text == masked[r.doc_id] for r in kept["source_mix"])
    assert max(sum(r.doc_id == i for r in kept["source_mix"]) for i in ids) <= 3
    assert len(kept["pieces"]) == len(kept["source_mix"]) and all(r.lossless for r in kept["pieces"])
