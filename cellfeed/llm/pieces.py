"""Vocabularies of subword pieces, read from a SentencePiece model file. In a model built by merges
the scores are ranks, not log probabilities."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import ahocorasick
import sentencepiece

#: Stands for a space in pieces.
SPACE = "▁"


@dataclass
class Vocabulary:
    """Pieces of text with their scores, and the scores of the 256 byte pieces that spell
    characters without a piece."""

    pieces: list[str]
    scores: list[float]
    byte_scores: list[float]
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def matcher(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton that finds every piece in a text, as (length, number)."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for k, piece in enumerate(self.pieces):
                self.automaton.add_word(piece, (len(piece), k))
            self.automaton.make_automaton()
        return self.automaton


def load_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> sentencepiece.SentencePieceProcessor:
    """The tokenizer model ``name`` in ``tokenizer_dir``, by default that of ``TOKENIZER_DIR``."""
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def load_vocabulary(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> Vocabulary:
    """The vocabulary of model ``name`` in ``tokenizer_dir``, by default that of ``TOKENIZER_DIR``."""
    model = load_model(tokenizer_dir, name)
    ids = range(model.get_piece_size())
    text = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte = {int(model.id_to_piece(i)[1:-1], 16): model.get_score(i) for i in ids if model.is_byte(i)}
    return Vocabulary([model.id_to_piece(i) for i in text], [model.get_score(i) for i in text], [byte[k] for k in range(256)])
