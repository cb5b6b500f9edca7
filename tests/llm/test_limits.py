"""Cases at the edge of what the operators allow, on made-up rows."""

from collections import Counter

from orchard.llm.mixing import mix_documents
from orchard.llm.private_data import loose_spans


def test_no_document_is_taken_more_often_than_allowed(spark):
    """A small source that reaches the limit also has documents without words."""
    rows = [(i, "many words here " * 20, "a") for i in range(40)]
    rows += [(100 + i, "few words" if i % 2 else "", "b") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r.doc_id for r in mix_documents(spark, docs).collect())
    assert {taken[100 + i] for i in range(1, 60, 2)} == {3}
    assert max(taken.values()) == 3


def test_long_local_parts_are_whole():
    text = "write to " + "long.name." * 20 + "x (at) example (dot) org"
    assert (9, len(text)) in loose_spans(text)
