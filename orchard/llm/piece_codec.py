"""Sampled subword segmentations that decode to the exact text.

A text's segmentations form a lattice of vocabulary pieces. A forward pass sums the weights of all paths to each
position; a backward pass then draws a path in proportion to its weight. Both run over all words of a block of text at
once. The draws are hashed from the row's key and the place in the text, so a rerun, a repeated task or another split
into blocks gives the same tokens.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.pieces import SEGMENT, Vocabulary, load_vocabulary
from orchard.tables import read_table

#: Characters sampled at once, or a few more: a text is only cut where no piece can cross.
BLOCK = 1 << 17

#: Characters of distinct words whose lattices a task remembers.
REMEMBERED = 500_000

#: Probabilities are whole multiples of 2^-31, so sums of them don't depend on what else is in the block.
BITS = 31


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """A random number of ``BITS`` bits for each 64-bit number (the output step of SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((numbers ^ (numbers >> np.uint64(31))) >> np.uint64(64 - BITS)).astype(np.uint32)


class Sampler:
    """Draws segmentations under a vocabulary whose scores are scaled by ``smoothing``."""

    def __init__(self, vocabulary: Vocabulary, smoothing: float):
        used = [p for p in vocabulary.pieces if p[2] > -1e6]  # pieces below are marked as never to be used
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.ids = np.array([number for _, number, _ in used], np.int32)
        self.weights = np.array([score * smoothing for _, _, score in used])  # logarithms, as all weights
        self.joined = {piece[i:i + 2] for piece, _, _ in used for i in range(len(piece) - 1)}
        # A trie of the pieces: a step is ``node << 21 | character``; the sorted steps lead to the nodes beside them.
        nodes = {"": 0}
        for piece, _, _ in used:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = np.array([nodes[p[:-1]] << 21 | ord(p[-1]) for p in nodes if p] or [-1])
        order = np.argsort(steps)
        self.steps, self.reached = steps[order], order + 1
        self.piece_at = np.full(len(nodes) + 1, -1)
        self.piece_at[[nodes[piece] for piece, _, _ in used]] = np.arange(len(used))
        self.spelled = min(-32.0, self.weights.min(initial=0))  # a character without a piece of its own
        self.forget()

    def forget(self) -> None:
        """Drop the remembered lattices: word to number, and the arrays that ``lattice`` describes."""
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.sizes, self.first, self.bounds = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.length, self.token = np.zeros(0, np.int8), np.zeros(0, np.int32)

    def matches(self, text: str, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(last character, piece, length) of every piece in a text. ``room`` tells how far one may reach from its start."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        start, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for length in itertools.count(1):
            step = node << 21 | codes[start + length - 1]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            alive = self.steps[at] == step
            start, node = start[alive], self.reached[at[alive]]
            piece = self.piece_at[node]
            whole = piece >= 0
            found.append((start[whole] + length - 1, piece[whole], np.full(whole.sum(), length)))
            more = room[start] > length
            start, node = start[more], node[more]
            if not len(start):
                return tuple(map(np.concatenate, zip(*found)))

    def lattice(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The forward pass over distinct words: (first, bounds, lengths, tokens) of the pieces in them.

        ``first`` leads from a character to the pieces that end there. A draw picks the first of these whose bound is
        above it. A token is an index of ``ids``; -1 is a character without a piece of its own, spelled in UTF-8 bytes.
        """
        joined = "".join(words)
        within = ragged(np.zeros(len(words), np.int64), sizes)
        last, token, length = self.matches(joined, np.repeat(sizes, sizes) - within)
        # Where no piece crosses, the lattice falls apart, and each part can start afresh.
        crossing = np.cumsum(np.bincount(last - length + 2, minlength=len(joined) + 2)
                             - np.bincount(last + 1, minlength=len(joined) + 2))[:len(joined)]
        characters = np.arange(len(joined))
        within = characters - np.maximum.accumulate(np.where(crossing > 0, 0, characters))
        bare = np.ones(len(joined), bool)
        bare[last[length == 1]] = False
        bare = np.flatnonzero(bare)
        weight = np.r_[self.weights[token], np.full(len(bare), self.spelled)]
        length = np.r_[length, np.ones(len(bare), np.int64)]
        last, token = np.r_[last, bare], np.r_[token, np.full(len(bare), -1)]
        order = np.argsort(last, kind="stable")
        last, token, length, weight = last[order], token[order], length[order], weight[order]

        # All parts advance by one character together; a path's weight waits at its last character. There, weights are
        # divided by their sum, whose logarithm is kept, so they stay in range however long a part is.
        totals, place = np.zeros(len(joined)), within[last]
        by_place = np.argsort(place.astype(np.min_scalar_type(place.max(initial=0))), kind="stable")
        ends = np.cumsum(np.bincount(place))
        for start, end in zip(np.r_[0, ends[:-1]], ends):
            step = by_place[start:end]
            at, size = last[step], length[step]
            paths = weight[step] + np.where(size > place[step], 0.0, totals[at - size])
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            counts = np.diff(first, append=len(at))
            most = np.maximum.reduceat(paths, first)
            paths = np.exp(paths - np.repeat(most, counts))
            sums = np.add.reduceat(paths, first)
            totals[at[first]] = most + np.log(sums)
            weight[step] = paths / np.repeat(sums, counts)

        sums = np.cumsum((weight * (1 << BITS)).astype(np.int64))
        first = np.flatnonzero(np.r_[True, last[1:] != last[:-1]])  # every character has a piece that ends there
        bounds = sums - np.r_[0, sums[first[1:] - 1]][last]
        bounds[np.r_[first[1:], len(last)] - 1] = 1 << BITS
        return first, bounds.astype(np.uint32), length.astype(np.int8), token.astype(np.int32)

    def block(self, parts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, places): token ids of texts in a row and the character at which each begins. Each part has a seed."""
        segments = list(itertools.chain.from_iterable(map(SEGMENT.findall, parts)))
        text, known = "".join(parts), len(self.number)
        which = np.fromiter(map(self.number.__getitem__, segments), np.int64, len(segments))
        if len(self.number) > known:
            words = list(itertools.islice(self.number, known, None))
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            first, *pieces = self.lattice(words, sizes)
            self.first = np.r_[self.first, first + len(self.token)]
            self.bounds, self.length, self.token = map(
                np.concatenate, zip((self.bounds, self.length, self.token), pieces))
            self.sizes = np.r_[self.sizes, sizes]
        extents = np.fromiter(map(len, parts), np.int64, len(parts))
        places = ragged(np.zeros(len(parts), np.int64), extents).astype(np.uint64)
        draws = scrambled(np.repeat(seeds, extents) + places * np.uint64(0x9E3779B97F4A7C15))

        # The backward pass: every word draws its last piece, then the one before it.
        taken = np.full(len(text), -1)
        left, last = self.sizes[which], np.cumsum(self.sizes)[which] - 1
        place = np.cumsum(left) - 1
        while len(left):
            drawn, draw = self.first[last], draws[place]
            above = np.flatnonzero(draw >= self.bounds[drawn])
            while len(above):
                drawn[above] += 1
                above = above[draw[above] >= self.bounds[drawn[above]]]
            size = self.length[drawn]
            taken[place - size + 1] = self.token[drawn] + 1
            more = left > size
            left, last, place = (x[more] - size[more] for x in (left, last, place))

        places = np.flatnonzero(taken >= 0)
        tokens = taken[places] - 1
        ids, bare = self.ids[tokens], np.flatnonzero(tokens < 0)
        if len(bare):
            spelled = [text[i].encode() for i in places[bare].tolist()]
            counts = np.ones(len(tokens), np.int64)
            counts[bare] = [len(s) for s in spelled]
            ids, places = np.repeat(ids, counts), np.repeat(places, counts)
            ids[ragged((np.cumsum(counts) - counts)[bare], counts[bare])] = self.byte_ids[
                np.frombuffer(b"".join(spelled), np.uint8)]
        if self.sizes.sum() > REMEMBERED:
            self.forget()
        return ids, places

    def parts(self, text: str) -> Iterator[tuple[int, str]]:
        """(start, part) of a text cut about every ``BLOCK`` characters, between two that no piece has side by side."""
        start = 0
        while start < len(text):
            end = start + BLOCK
            while end < len(text) and text[end - 1:end + 1] in self.joined:
                end += 1
            yield start, text[start:end]
            start = end

    def sample(self, texts: list[str], keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, counts): the token ids of all texts in a row, and how many each text has.

        Texts get a space in front; empty ones have no tokens.
        """
        cut = [(i, part, f"{at}/{keys[i]}") for i, text in enumerate(texts) if text
               for at, part in self.parts(" " + text)]
        counts, tokens = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
        blocks = np.cumsum([len(part) for _, part, _ in cut]) // BLOCK
        for _, group in itertools.groupby(range(len(cut)), blocks.__getitem__):
            rows, parts, names = zip(*(cut[i] for i in group))
            seeds = np.array([xxhash.xxh3_64_intdigest(name) for name in names], np.uint64)
            ids, places = self.block(parts, seeds)
            tokens.append(ids)
            ends = np.searchsorted(places, np.cumsum([len(part) for part in parts]))
            np.add.at(counts, list(rows), np.diff(ends, prepend=0))
        return np.concatenate(tokens), counts


def speller(vocabulary: Vocabulary) -> dict[int, bytes]:
    """The UTF-8 bytes that each token id stands for."""
    return {i: piece.encode() for piece, i, _ in vocabulary.pieces} | {
        i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}


def decode(tokens: np.ndarray, spelling: dict[int, bytes]) -> str:
    """The text of some tokens, without the space that encoding put in front."""
    return b"".join(map(spelling.__getitem__, tokens.tolist())).decode("utf-8", "surrogatepass")[1:]


def portions(batch: pa.RecordBatch, most_bytes: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows with about ``most_bytes`` of text, so that few tokens wait to be sent."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    run = np.cumsum(sizes, dtype=np.int64) // most_bytes
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]]) if len(run) else run
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, key: Column | None = None, smoothing: float = 1e-3,
                     seed: int = 0) -> DataFrame:
    """``docs`` without text, with ``token_ids`` of a sampled segmentation, ``n_tokens`` and ``lossless``.

    ``smoothing`` scales the piece scores: 0 draws all segmentations alike, a large value always the best one.
    ``key`` (doc_id by default) and ``seed`` fix the draws. Every text is decoded again; ``lossless`` tells whether it
    came back unchanged. Null and empty texts have no tokens; rows with one key and text get the same tokens; columns
    of the three names in ``docs`` are replaced.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, spelling = Sampler(vocabulary, smoothing), speller(vocabulary)
        for batch in itertools.chain.from_iterable(map(portions, batches)):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens, counts = sampler.sample(texts, [f"{seed}/{key}" for key in batch.column("_key").to_pylist()])
            offsets = np.r_[0, np.cumsum(counts)]
            lossless = [decode(tokens[a:b], spelling) == text for a, b, text in zip(offsets, offsets[1:], texts)]
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens))
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in ("_key", "text")}
            columns |= {"token_ids": ids, "n_tokens": pa.array(counts),
                        "lossless": pa.array(lossless, pa.bool_())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    others = [c for c in docs.columns if c not in ("text", "token_ids", "n_tokens", "lossless")]
    named = docs.select(*others, "text", (F.col("doc_id") if key is None else key).cast("string").alias("_key"))
    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    return named.mapInArrow(work, f"{kinds}token_ids array<int>, n_tokens long, lossless boolean")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document of the documents table."""
    return encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), load_vocabulary())
