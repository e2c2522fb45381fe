"""Benchmark decontamination with an FM-index over every shard of the corpus.

Each shard of documents becomes one sequence of word numbers with its suffixes sorted. The
Burrows-Wheeler transform of that sequence is kept in a wavelet matrix, whose ranks answer a
backward search for a whole block of test windows at once. Occurrences are located through sampled suffix
positions and merged into the spans to remove.

The alphabet of an index is the vocabulary of the block. Any other word can be part of no
match, so it becomes a break, as the end of a document does; a run between two breaks that is
shorter than the shortest window is a break as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.llm.common import append_columns, byte_texts

#: ASCII letters and digits, and every byte of a character beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]))
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("item_ids", T.ArrayType(T.StringType())), T.StructField("spans", SPAN)]
ARROW_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``symbols`` in ascending order, by prefix doubling.
    Symbol 0 is a break: breaks are smaller than all words and ordered by position."""
    n = len(symbols)
    breaks = symbols == 0
    rank = symbols.astype(np.int64) + breaks.sum()
    rank[breaks] = np.arange(breaks.sum())
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - step, 0)] = rank[step:] + 1
        key = rank * (rank.max() + 2) + after
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Searches a sequence of symbols 0..``top``, 0 being a break, for many patterns at once.
    The sequence begins and ends with a break."""

    def __init__(self, symbols: np.ndarray, top: int, sample_rate: int = 8) -> None:
        order = suffix_order(symbols)
        transform = symbols[order - 1]
        # A walk to a sampled position never steps over a break: what follows one is sampled.
        sampled = (order % sample_rate == 0) | (transform == 0)
        self.sampled, self.order = sampled, order[sampled]
        self.sample_number = np.cumsum(sampled) - 1
        self.transform = transform
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.bits = list(range(int(top).bit_length() - 1, -1, -1))
        self.ones, self.zeros = [], []
        for bit in self.bits:
            is_one = transform >> bit & 1
            self.ones.append(np.concatenate([[0], np.cumsum(is_one)]))
            self.zeros.append(len(is_one) - int(is_one.sum()))
            transform = np.concatenate([transform[is_one == 0], transform[is_one == 1]])
        self.begin = self._descend(np.arange(top + 1), np.zeros(top + 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            at = np.where(symbol >> bit & 1, zeros + ones[at], at - ones[at])
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row of ``symbol`` plus its number of occurrences before row ``at``."""
        return self.first[symbol] + self._descend(symbol, at) - self.begin[symbol]

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the rows of ``patterns`` (right-aligned in their array): the
        pattern of each occurrence and its position."""
        live = np.arange(len(patterns))
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.transform))
        for back in range(1, patterns.shape[1] + 1):
            on = live[lengths[live] >= back]
            symbol = patterns[on, -back]
            low[on], high[on] = self.step(symbol, low[on]), self.step(symbol, high[on])
            live = live[low[live] < high[live]]
        count = np.zeros(len(patterns), np.int64)
        count[live] = high[live] - low[live]
        which = np.repeat(np.arange(len(patterns)), count)
        row = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        walked = np.zeros(len(row), np.int64)
        moving = np.flatnonzero(~self.sampled[row])
        while len(moving):
            row[moving] = self.step(self.transform[row[moving]], row[moving])
            walked[moving] += 1
            moving = moving[~self.sampled[row[moving]]]
        return which, self.order[self.sample_number[row]] + walked


class Windows(NamedTuple):
    """The windows of a block of test items: the block's vocabulary, its distinct windows
    (right-aligned, filled up with 0), their lengths, and the ids of the items of each: those of
    window ``k`` are ``items[bounds[k]:bounds[k + 1]]``."""

    vocabulary: dict[bytes, int]
    patterns: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


def windows_of(items: list[tuple[str | None, str | None]], size: int) -> Windows:
    """The windows of test items. An item without words has no window; one shorter than ``size``
    is one window."""
    vocabulary: dict[bytes, int] = {}
    parts, counts = [np.zeros(0, np.int32)], []
    for _, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall((text or "").encode().lower())]
        parts.append(np.array([0] * (size - len(words)) + words if words else [], np.int32))
        counts.append(max(1, len(words) - size + 1) if words else 0)
    sizes = np.array([len(p) for p in parts[1:]], np.int64)
    item = np.repeat(np.arange(len(items)), counts)
    if not len(item):
        return Windows({}, np.zeros((0, size), np.int32), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, object))
    begin = np.arange(len(item)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate(parts), size)[begin]
    order = np.lexsort([item, *windows.T])
    windows, item = windows[order], item[order]
    is_new = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    patterns, window = windows[is_new], np.cumsum(is_new) - 1
    ids = np.array([i for i, _ in items], object)[item]
    listed = np.array([i is not None for i in ids], bool) & (is_new | np.append(True, item[1:] != item[:-1]))
    return Windows(vocabulary, patterns, (patterns != 0).sum(axis=1), np.searchsorted(window[listed], np.arange(len(patterns) + 1)), ids[listed])


def blocks_of_windows(benchmark: DataFrame, size: int, block_bytes: int) -> list[Broadcast]:
    """The windows of all rows ``(item, text)``, in blocks of about ``block_bytes`` of text. The
    driver holds one block at a time."""
    context = benchmark.sparkSession.sparkContext
    blocks, held, held_bytes = [], [], 0
    for item, text in benchmark.toLocalIterator():
        held.append((item, text))
        held_bytes += len(text or "") + 64
        if held_bytes >= block_bytes:
            blocks.append(context.broadcast(windows_of(held, size)))
            held, held_bytes = [], 0
    return [*blocks, context.broadcast(windows_of(held, size))] if held else blocks


def each_value(blocks: list[Broadcast]) -> Iterator[Windows]:
    """The values of ``blocks``. A worker keeps an only one; of several it holds one at a time."""
    for block in blocks:
        path = getattr(block, "_path", None)
        yield block.value if len(blocks) == 1 or path is None else block.load_from_path(path)


def search_shard(texts: list[bytes], blocks: Iterable[Windows]) -> dict:
    """Search one shard of ``texts`` for all ``blocks`` and return the new columns of its documents."""
    lowered = [t.lower() for t in texts]
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    counts = np.zeros(len(texts), np.int64)
    parts = []
    for i, text in enumerate(lowered):
        words = WORD.findall(text)
        counts[i] = len(words)
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    first_word = np.cumsum(counts) - counts
    items: list[set[str]] = [set() for _ in texts]
    spans: list[list[dict]] = [[] for _ in texts]
    inside = np.zeros(counts.sum(), bool)
    if len(inside):
        shard_words = np.concatenate(parts)
        # One break before each document and one at the end, then the shard's words between them.
        place = np.arange(len(inside)) + np.repeat(np.arange(len(texts)), counts) + 1
        starts = first_word + np.arange(len(texts))
        for block in blocks:
            known = np.fromiter(map(block.vocabulary.get, numbers, repeat(0)), np.int64, len(numbers))
            symbols = np.zeros(len(inside) + len(texts) + 1, np.int64)
            symbols[place] = known[shard_words]
            begin, which = occurrences(symbols, block)
            edge = np.bincount(begin, minlength=len(symbols) + 1) - np.bincount(begin + block.lengths[which], minlength=len(symbols) + 1)
            inside |= np.cumsum(edge)[place] > 0
            doc = np.searchsorted(starts, begin, side="right") - 1
            for d, w in np.unique(np.stack([doc, which]), axis=1).T:
                items[d].update(block.items[block.bounds[w]:block.bounds[w + 1]])
    hits = np.bincount(np.repeat(np.arange(len(texts)), counts)[inside], minlength=len(texts))
    for d in np.flatnonzero(hits):
        spans[d] = merged_spans(lowered[d], inside[first_word[d]:first_word[d] + counts[d]])
    return {"n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
            "item_ids": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            "spans": pa.array(spans, ARROW_SPAN)}


def occurrences(symbols: np.ndarray, block: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``block`` begin in ``symbols``, and which."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(block.patterns):
        return nothing
    breaks = np.flatnonzero(symbols == 0)
    gaps = np.diff(breaks) - 1
    symbols[np.repeat(breaks[:-1], gaps) + 1 + np.arange(gaps.sum()) - np.repeat(np.cumsum(gaps) - gaps, gaps)] *= np.repeat(gaps >= block.lengths.min(), gaps)
    kept = np.flatnonzero((symbols != 0) | np.concatenate([[True], symbols[:-1] != 0]))
    short = np.append(symbols[kept], 0)
    # Only a window whose words all occur can be found.
    possible = np.flatnonzero((np.bincount(short, minlength=len(block.vocabulary) + 1) > 0)[block.patterns].all(axis=1))
    if len(kept) < 2 or not len(possible):
        return nothing
    which, at = FMIndex(short, len(block.vocabulary)).find(block.patterns[possible], block.lengths[possible])
    return kept[at], possible[which]


def merged_spans(text: bytes, inside: np.ndarray) -> list[dict]:
    """Character spans of the runs of hit words of one text."""
    bounds = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    spans, chars, at = [], 0, 0
    for first, last in zip(edges[::2], edges[1::2]):
        start, end = bounds[first][0], bounds[last - 1][1]
        chars += len(text[at:start].decode())
        length = len(text[start:end].decode())
        spans.append({"start": chars, "length": length})
        chars, at = chars + length, end
    return spans


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                       item_text: str = "text", window: int = 10, shard_bytes: int = 6 << 20, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a test window),
    ``item_ids`` (items with occurring windows, sorted) and ``spans`` (merged character spans of
    the hit words).

    A document without words, null or empty, has zeros and empty lists. Items of equal text all
    count; a null item id is never listed, but its windows hit. An input column named like a
    result is replaced. Each shard is searched for the test set in blocks of about ``block_bytes``
    of text, so a test set may have any number of items.
    """
    blocks = blocks_of_windows(benchmark.select(F.col(item_column).cast("string"), F.col(item_text)), window, block_bytes)
    return append_columns(docs, lambda: lambda table: search_shard(byte_texts(table, text_column), each_value(blocks)), FIELDS, shard_bytes)


def without_spans(text: str, spans: str) -> Column:
    """``text`` without its ``spans``; a line break stands where each was."""
    cut = F.aggregate(spans, F.struct(F.lit("").alias("kept"), F.lit(1).alias("at")), lambda done, span: F.struct(
        F.concat(done["kept"], F.substring(text, done["at"], span["start"] + 1 - done["at"]), F.lit("\n")).alias("kept"),
        (span["start"] + span["length"] + 1).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(cut["kept"], F.substring(text, cut["at"], F.length(text)))).otherwise(F.col(text))
