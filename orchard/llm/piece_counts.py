"""Counts of unigram tokens without producing them: best-path search that carries only a score and a count."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.pieces import SEGMENT, Vocabulary, load_vocabulary, matcher
from orchard.tables import read_table


class SegmentCounter(dict):
    """Segment to (score, tokens, bytes spelled out) of its best path; short segments are remembered."""

    def __init__(self, vocabulary: Vocabulary, most: int = 300_000, longest: int = 48):
        super().__init__()
        self.matches, self.unknown = matcher(vocabulary).iter, vocabulary.unknown_score
        self.most, self.longest = most, longest

    def __missing__(self, segment: str) -> tuple[float, int, int]:
        found = self.best_path(segment)
        if len(segment) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[segment] = found
        return found

    def best_path(self, segment: str) -> tuple[float, int, int]:
        """Viterbi search with the tokenizer's tie rule: of equal paths to a position, the longest last piece wins.

        A character without a piece of its own may also be spelled in UTF-8 bytes, one token each.
        """
        paths: list[tuple[float, int, int]] = [(0.0, 0, 0)]

        def settle(end: int, best: tuple[float, int, int] | None, single: bool) -> None:
            if not single:
                score, tokens, spelled = paths[end - 1]
                if best is None or score + self.unknown > best[0]:
                    size = len(segment[end - 1].encode("utf-8", "surrogatepass"))
                    best = (score + self.unknown, tokens + size, spelled + size)
            paths.append(best)

        best, single = None, False
        for last, (length, _, value) in self.matches(segment):
            while len(paths) <= last:
                settle(len(paths), best, single)
                best, single = None, False
            score, tokens, spelled = paths[last + 1 - length]
            if best is None or score + value > best[0]:
                best = (score + value, tokens + 1, spelled)
            single = single or length == 1
        while len(paths) <= len(segment):
            settle(len(paths), best, single)
            best, single = None, False
        return paths[-1]


def count_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Columns doc_id, n_tokens, n_byte_tokens (long) and score (double) of the best segmentation of every text.

    As the tokenizer does, a text gets a space in front and the mark for a space counts as one. Null and empty texts
    have no tokens. Repeated rows are counted one by one; other columns are ignored; an empty table gives an empty result.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SegmentCounter(vocabulary)
        for batch in batches:
            totals = []
            for text in batch.column("text"):
                text = text.as_py()
                parts = SEGMENT.findall(" " + text.replace("▁", " ")) if text else ()
                totals.append([sum(x) for x in zip(*map(counter.__getitem__, parts))] or [0.0, 0, 0])
            score, tokens, spelled = zip(*totals) if totals else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(spelled, pa.int64()),
                 pa.array(score, pa.float64())], ["doc_id", "n_tokens", "n_byte_tokens", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, n_tokens long, n_byte_tokens long, score double")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table under the 32,000-piece vocabulary."""
    return count_pieces(read_table(spark, data_dir, "documents"), load_vocabulary())
