"""The piece vocabulary of a SentencePiece model file, and the lattice of pieces over a text."""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import ahocorasick

MODEL_FILE = "piece_bpe_32k.model"

#: Pieces hold white space only at their start, so no piece crosses from a word into the space after it. A text falls
#: into segments that can be parsed, and remembered, on their own.
SEGMENT = re.compile(r" *[^ ]+| +")


class Vocabulary(NamedTuple):
    """Ordinary pieces with their ids and scores, and the ids of the 256 byte pieces that spell everything else."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]

    @property
    def unknown_score(self) -> float:
        """Score of a character that no piece covers, below every piece."""
        return min((score for _, _, score in self.pieces), default=0.0) - 10.0


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary of ``MODEL_FILE`` in ``folder``, by default the one named by TOKENIZER_DIR.

    The driver reads the file; tasks get the pieces with their code and need no file. The mark for a space becomes a
    space, so that the mark itself in a text is a character like any other.
    """
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i).replace("▁", " "), i, model.get_score(i)) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    spelled = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    if any(" " in piece.lstrip(" ") for piece, _, _ in pieces):
        raise ValueError(f"{path}: a piece has a space after other characters, so texts can't be cut at words")
    return Vocabulary(pieces, [spelled[f"<0x{b:02X}>"] for b in range(256)])


def matcher(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton that reports (length, id, score) of every piece in a text, longest first at each end."""
    found = ahocorasick.Automaton()
    for piece, number, score in vocabulary.pieces:
        found.add_word(piece, (len(piece), number, score))
    found.make_automaton()
    return found
