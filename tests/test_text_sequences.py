"""Text and sequence jobs against DuckDB statements or brute-force Python counts."""

import collections

import pytest
import regex

from orchard.plans import documents, sequences
from tests.conftest import check_against_sql, duck, odd_dir

CASES = [
    (documents.word_count, documents.WORD_COUNT_SQL),
    (documents.tf_idf, documents.TF_IDF_SQL),
    (documents.term_idf, documents.TERM_IDF_SQL),
    (documents.document_bigrams, documents.DOCUMENT_BIGRAMS_SQL),
    (sequences.fasta_base_count, sequences.FASTA_BASE_COUNT_SQL),
    (sequences.fastq_base_count, sequences.FASTQ_BASE_COUNT_SQL),
    (sequences.kmer_top, sequences.KMER_TOP_SQL),
    (sequences.sequence_file_summary, sequences.SEQUENCE_FILE_SUMMARY_SQL),
]


def folders(tiny):
    return [tiny] + ([odd_dir()] if odd_dir() else [])


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in folders(tiny_dir):
        check_against_sql(spark, query, sql, folder)


def test_bigrams_send_texts_not_pairs(spark, tiny_dir):
    plan = documents.document_bigrams(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate explode") < plan.index("Exchange")  # operators above come first


def _texts(folder):
    return [r[0] for r in duck(folder).execute("SELECT text FROM documents").fetchall()]


def test_char_count_brute_force(spark, tiny_dir):
    for folder in folders(tiny_dir):
        want = collections.Counter(ch for t in _texts(folder) if t for ch in t.upper() if not ch.isspace())
        got = {r.ch: r["count"] for r in documents.char_count(spark, folder).collect()}
        assert got == dict(want)


def test_anagrams_brute_force(spark, tiny_dir):
    for folder in folders(tiny_dir):
        words = collections.Counter(w.lower() for t in _texts(folder) if t
                                    for w in regex.findall(r"[\p{L}\p{N}]+", t) if len(w.lower()) >= 2)
        by_sig = collections.defaultdict(set)
        for w in words:
            by_sig["".join(sorted(w))].add(w)
        want = {(s, w, words[w]) for s, ws in by_sig.items() if len(ws) >= 2 for w in ws}
        got = {(r.signature, r.word, r.occurrences) for r in documents.anagrams(spark, folder).collect()}
        assert got == want


def test_exact_duplicates_brute_force(spark, tiny_dir):
    for folder in folders(tiny_dir):
        groups = collections.defaultdict(list)
        for doc_id, text in duck(folder).execute("SELECT doc_id, text FROM documents").fetchall():
            if text is not None:
                groups[text.strip()].append(doc_id)
        want = {(min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2}
        got = {(r.kept_doc_id, r.copies) for r in documents.exact_duplicate_documents(spark, folder).collect()}
        assert got == want


def test_base_counts_on_made_up_lines(spark):
    # Made-up FASTA and FASTQ lines: a soft-masked run, a quality line starting with @, CR endings.
    rows = [("x.fa", 1, ">h1"), ("x.fa", 2, "ACgtNN\r"), ("x.fa", 3, ""), ("x.fa", 4, ">h2"), ("x.fa", 5, "aaRy"),
            ("y.fq", 1, "@r1"), ("y.fq", 2, "ACGT\r"), ("y.fq", 3, "+"), ("y.fq", 4, "@@##")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    folder = _write(spark, df)
    fa = {r.base: r["count"] for r in sequences.fasta_base_count(spark, folder).collect()}
    assert fa == {"a": 3, "c": 1, "g": 1, "t": 1, "n": 2, "r": 1, "y": 1, "z": 2}
    fq = {r.base: r["count"] for r in sequences.fastq_base_count(spark, folder).collect()}
    assert fq == {"a": 1, "c": 1, "g": 1, "t": 1, "z": 1}


def _write(spark, df):
    from orchard.session import work_path
    folder = work_path(spark, "seq-test")
    df.write.parquet(f"{folder}/sequence_lines.parquet")
    return folder
