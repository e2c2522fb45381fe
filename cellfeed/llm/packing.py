"""Packing token sequences by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two, the longest first, so a
piece is a whole training sequence: none holds padding and none crosses documents. Sequences
of one length form a bucket, from which batches are drawn.

Token ids are those of the tokenizer file. Most texts get them from an encoder of the same
vocabulary that takes a quarter of the time, but knows no added tokens and fails at very long
white space; texts with either go through the tokenizer itself.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cellfeed.llm.common import CHUNK_BYTES

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

PIECES = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
          T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
          T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]


def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file: lines of a base64 token and its id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


#: Characters of white space in a row from which on a text goes through the tokenizer itself.
LONG_SPACE = 10_000


class Encoder:
    """Token ids of texts, as the tokenizer file gives them."""

    def __init__(self, tokenizer_file: bytes, rank_lines: bytes, added: list[str]) -> None:
        self.tokenizer_file, self.added = tokenizer_file, added
        self.plain = load_encoding(rank_lines)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.tokenizer_file)

    def encode(self, text: str) -> list[int]:
        long_space = len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text))
        if long_space or any(token in text for token in self.added):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.plain.encode_ordinary(text)


def encoder_files(folder: str) -> tuple[bytes, bytes, list[str]]:
    """What an ``Encoder`` is made of: the tokenizer file, the rank file and the added tokens."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as file, open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        tokenizer_file, rank_lines = file.read(), ranks.read()
    return tokenizer_file, rank_lines, [t.content for t in Tokenizer.from_buffer(tokenizer_file).get_added_tokens_decoder().values()]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as whole sequences of ``longest`` and then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", longest: int = 2048, end_id: int = 1) -> DataFrame:
    """The sequences of ``docs``: the id column, ``start`` (tokens of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens`` (with
    the closing ``end_id``), ``sequence_id`` and ``offset`` (0, as a piece is a sequence).

    ``longest`` is a power of two. A null or empty text gives one sequence of one id, equal
    rows give equal sequences, and columns besides the id are left out. Sequence ids sort by
    length, then by input partition, so a bucket is one range of ids. They take 4 bits for the
    length, 24 for the partition and 35 for the count.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    files = docs.sparkSession.sparkContext.broadcast(encoder_files(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), *PIECES])
    tail = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                      ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches):
        encoder = Encoder(*files.value)
        made = TaskContext.get().partitionId() << 35

        def emit(ids, rows):
            source, start, length, blob, total, sequence = zip(*rows)
            columns = [ids.take(pa.array(source)), *(pa.array(c, t.type) for c, t in zip(
                (start, length, blob, total, sequence, [0] * len(rows)), tail))]
            return pa.RecordBatch.from_arrays(columns, names=[id_column, *tail.names])

        for batch in batches:
            ids, rows, size = batch.column(0), [], 0
            for i, text in enumerate(batch.column(1)):
                tokens = np.array([*encoder.encode(text.as_py() or ""), end_id], "<u4")
                start = 0
                for length in piece_lengths(len(tokens), longest):
                    bucket = length.bit_length() - 1
                    rows.append((i, start, length, tokens[start:start + length].tobytes(), len(tokens), bucket << 59 | made))
                    made, start = made + 1, start + length
                size += 4 * len(tokens)
                if size >= CHUNK_BYTES:
                    yield emit(ids, rows)
                    rows, size = [], 0
            if rows:
                yield emit(ids, rows)

    return docs.select(id_column, text_column).mapInArrow(run, schema)
