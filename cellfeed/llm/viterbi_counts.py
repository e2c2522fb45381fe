"""Token counts, equal to those of a tokenizer.

A tokenizer model counts by its own rule. Where that is merging, a piece's score is the rank of
its merge, and the segmentation with the best sum of ranks would be another one.

A unigram vocabulary, whose scores are log probabilities, counts by a Viterbi search that keeps only
scores and counts. An Aho-Corasick automaton lists the vocabulary's pieces that end at each character. The best
segmentation up to there has the highest sum of scores; no segmentation is stored, only its score
and number of pieces. As in unigram tokenizers, the longest piece wins a tie, and a character
without a piece of its own costs ten more than the worst piece and counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cellfeed.llm.common import CACHED_WORDS, append_columns
from cellfeed.llm.pieces import SPACE, Vocabulary, load_model

#: Spaces with the word after them; no piece goes on from a word into the next space.
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_PENALTY = 10.0


class PieceCounts(dict):
    """Number of pieces of a segment, forgotten and recomputed after ``most`` segments."""

    def __init__(self, vocabulary: Vocabulary, most: int = 3 * CACHED_WORDS) -> None:
        super().__init__()
        self.matches = vocabulary.matcher().iter
        self.scores, self.most = vocabulary.scores, most
        self.unknown = min([*vocabulary.scores, *vocabulary.byte_scores]) - UNKNOWN_PENALTY

    def __missing__(self, segment: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[segment] = value = self.count(segment)
        return value

    def count(self, segment: str) -> int:
        """Pieces of the best segmentation."""
        scores, unknown, size = self.scores, self.unknown, len(segment)
        best, number = [0.0] * (size + 1), [0] * (size + 1)
        ending: list[list[tuple[int, int]]] = [[] for _ in segment]
        for end, match in self.matches(segment):
            ending[end].append(match)
        for end, found in enumerate(ending, 1):
            top, count, single = None, 0, False
            for length, piece in sorted(found, reverse=True):
                score = best[end - length] + scores[piece]
                if top is None or score > top:
                    top, count = score, number[end - length] + 1
                single |= length == 1
            if not single and (top is None or best[end - 1] + unknown > top):
                top, count = best[end - 1] + unknown, number[end - 1] + len(segment[end - 1].encode())
            best[end], number[end] = top, count
        return number[size]


def model_counter(model: bytes) -> Callable[[str], int]:
    """Counts the tokens of a text as the tokenizer ``model`` cuts it."""
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    return lambda text: len(encode(text))


def unigram_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """Counts the tokens of a text in its likeliest segmentation."""
    counts = PieceCounts(vocabulary)
    return lambda text: sum(map(counts.__getitem__, SEGMENT.findall(SPACE + text.replace(" ", SPACE))))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole text: by the tokenizer model in
    ``TOKENIZER_DIR``, or by a unigram ``vocabulary``.

    A text is read with a space before it. Null and empty texts have no tokens. An input column
    ``n_tokens`` is replaced.
    """
    if vocabulary and any(SPACE in p.lstrip(SPACE) for p in vocabulary.pieces):
        raise ValueError("the vocabulary has pieces that go on past a word")
    model = None if vocabulary else load_model().serialized_model_proto()

    def make():
        count = unigram_counter(vocabulary) if vocabulary else model_counter(model)
        return lambda table: {"n_tokens": pa.array([count(t) if t else 0 for t in table.column(text_column).to_pylist()], pa.int64())}

    return append_columns(docs, make, [T.StructField("n_tokens", T.LongType())])
