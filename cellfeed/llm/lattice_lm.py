"""Language-model scores by subword lattices.

The probability of a word is the sum over all its segmentations into pieces of an existing unigram
vocabulary, found by a forward recursion in log space. The vocabulary's ranks give the pieces'
first probabilities, which expected counts over the words of the corpus then replace. A word seen
in training has one more way through its lattice, as a whole, with the share of its count. How
much weight the pieces keep is the share of words seen once, which estimates how often a new word
comes.

Texts of one kind, such as a language, share words. So each kind has its own counts, which fall back
to those of all texts, and a text's probability is the sum over kinds of the kind's share times
the product over the text's words and its end. The kind of the scored text is not looked at.

Every block of documents keeps its own list of words. Only those lists are shuffled, so a frequent
word moves once per block, not once per document.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.llm.common import append_columns, stored
from cellfeed.llm.pieces import SPACE, Vocabulary, load_vocabulary

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
#: Text bytes of a block of documents.
BLOCK_BYTES = 16 << 20
#: Kinds of text with counts of their own: the most frequent ones, and one for all others.
MOST_KINDS = 8


def first_weights(vocabulary: Vocabulary) -> np.ndarray:
    """Log probabilities of the pieces, bytes and the end, falling with their rank by score."""
    order = np.argsort(np.argsort(-np.array(vocabulary.scores), kind="stable"), kind="stable")
    weights = np.concatenate([1 / (order + 10.0), np.full(257, 1e-4)])
    return np.log(weights / weights.sum())


def lattice(word: str, vocabulary: Vocabulary, weights: list[float]) -> list[list[tuple[int, float, tuple[int, ...]]]]:
    """For each character, the pieces that end there: length, log probability and numbers. A
    character without a piece is spelled in bytes, numbered after the pieces."""
    text = SPACE + word
    ending: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in text]
    for end, (length, piece) in vocabulary.matcher().iter(text):
        ending[end].append((length, weights[piece], (piece,)))
    for at, found in enumerate(ending):
        if not any(way[0] == 1 for way in found):
            spelled = tuple(len(vocabulary.pieces) + b for b in text[at].encode("utf-8", "replace"))
            found.append((1, sum(weights[i] for i in spelled), spelled))
    return ending


def forward(ending: list) -> list[float]:
    """Log probabilities of all beginnings of a word, over all their segmentations."""
    alpha = [0.0]
    for end, found in enumerate(ending, 1):
        if len(found) == 1:
            length, weight, _ = found[0]
            alpha.append(alpha[end - length] + weight)
        else:
            ways = [alpha[end - length] + weight for length, weight, _ in found]
            top = max(ways)
            alpha.append(top + math.log(sum([math.exp(w - top) for w in ways])))
    return alpha


def expected_counts(words: list[str], vocabulary: Vocabulary, weights: list[float]) -> np.ndarray:
    """How often each piece is used over all segmentations of ``words``, by their probability."""
    counts = [0.0] * len(weights)
    for word in words:
        ending = lattice(word, vocabulary, weights)
        alpha = forward(ending)
        behind = [0.0] * len(alpha)
        behind[-1] = 1.0
        for end in range(len(ending), 0, -1):
            if share := behind[end]:
                total = alpha[end]
                for length, weight, ids in ending[end - 1]:
                    used = share * math.exp(alpha[end - length] + weight - total)
                    behind[end - length] += used
                    for i in ids:
                        counts[i] += used
    return np.array(counts)


def reweighted(counts: np.ndarray, texts: float) -> np.ndarray:
    """Log probabilities from expected counts, each piece having a small share from the start."""
    counts = counts + 0.01
    counts[-1] = texts
    return np.log(counts / counts.sum())


def blocks_of_words(docs: DataFrame, id_column: str, text_column: str, kind: Column, kinds: int) -> DataFrame:
    """Documents and the words of their block, in one table on shared storage.

    ``kind`` is the number of a text to learn from, null for others. A row with ``word`` has its
    ``number`` in the block and its counts by kind, ``c0`` and so on. Other rows are documents, with
    the numbers of their words and how often each occurs.
    """
    names = [f"c{k}" for k in range(kinds)]
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("word", T.BinaryType()), T.StructField("number", T.IntegerType()),
                           *[T.StructField(n, T.LongType()) for n in names], T.StructField("id", docs.schema[id_column].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("numbers", T.BinaryType()), T.StructField("times", T.BinaryType())])

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        numbers: dict[bytes, int] = {}
        learned, size = np.zeros((0, kinds), np.int64), 0

        def filled(columns: dict, rows: int, id_type: pa.DataType) -> pa.RecordBatch:
            types = {"block": pa.int64(), "word": pa.binary(), "number": pa.int32(), **dict.fromkeys(names, pa.int64()), "id": id_type,
                     "n_words": pa.int64(), "numbers": pa.binary(), "times": pa.binary()}
            columns["block"] = pa.array([block] * rows)
            return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(rows, t)) for n, t in types.items()], names=list(types))

        def word_rows(id_type: pa.DataType):
            every = list(numbers)
            for at in range(0, len(every), 50_000):
                part = every[at:at + 50_000]
                counts = {n: pa.array(learned[at:at + len(part), k]) for k, n in enumerate(names)}
                yield filled({"word": pa.array(part, pa.binary()), "number": pa.array(np.arange(at, at + len(part), dtype=np.int32)), **counts}, len(part), id_type)

        for batch in batches:
            id_type = batch.column(0).type
            sizes, ids, times = [], [], []
            for text, of_kind in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                words = WORD.findall((text.as_py() or b"").lower())
                mine = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
                distinct, often = np.unique(mine, return_counts=True)
                if len(numbers) > len(learned):
                    learned = np.concatenate([learned, np.zeros((len(numbers), kinds), np.int64)])
                if of_kind is not None:
                    learned[distinct, of_kind] += often
                sizes.append(len(words))
                ids.append(distinct.tobytes())
                times.append(often.astype(np.int32).tobytes())
            yield filled({"id": batch.column(0), "n_words": pa.array(sizes, pa.int64()), "numbers": pa.array(ids, pa.binary()),
                          "times": pa.array(times, pa.binary())}, batch.num_rows, id_type)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield from word_rows(id_type)
                block, numbers, learned, size = block + 1, {}, np.zeros((0, kinds), np.int64), 0
        if numbers:
            yield from word_rows(id_type)

    return stored(docs.select(id_column, text_column, kind.cast("int")).mapInArrow(run, schema), "word-blocks")


class Prices:
    """Log probabilities of words from their counts by kind and the score of their pieces."""

    def __init__(self, tokens: np.ndarray, once: np.ndarray, once_in_all: int) -> None:
        self.tokens = np.maximum(tokens, 1)
        self.fresh = np.clip(once / self.tokens, 1e-6, 0.5)
        self.total = max(int(tokens.sum()), 1)
        # Of the words that are new to their kind, the share that is new to all.
        self.fresh_in_all = min(max(once_in_all, 1) / max(int(once.sum()), 1), 1 - 1e-6)

    def of(self, counts: np.ndarray, piece_scores: np.ndarray) -> np.ndarray:
        """One row for each word, one column for each kind."""
        with np.errstate(divide="ignore"):
            shared = np.logaddexp(np.log((1 - self.fresh_in_all) * counts.sum(1) / self.total), np.log(self.fresh_in_all) + piece_scores)
            return np.logaddexp(np.log((1 - self.fresh) * counts / self.tokens), np.log(self.fresh) + shared[:, None])


def lattice_scores(docs: DataFrame, learn: Column, vocabulary: Vocabulary | None = None, id_column: str = "doc_id",
                   text_column: str = "text", kind_column: str | None = None, first_words: int = 20_000) -> DataFrame:
    """Log probabilities of all texts, learned from those where ``learn`` holds.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words by counts plus one) and ``score``, both as base-10
    logarithms. ``kind_column`` names the kinds of the texts to learn from. Null and empty texts are
    an end alone. With nothing to learn from, the vocabulary's ranks decide. Rows may repeat; columns
    besides the id are left out. The pieces' first probabilities are adapted on about ``first_words`` words,
    then once over all.
    """
    pieces = vocabulary or load_vocabulary()
    learned = docs.where(learn)
    named = F.col(kind_column).cast("string") if kind_column else F.lit("all")
    found = learned.groupBy(named.alias("kind")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "kind").collect()
    own = [r for r in found if r["kind"] is not None][:MOST_KINDS - 1]
    ends = np.array([*[r["n"] for r in own], sum(r["n"] for r in found if r not in own)], np.int64)
    kind = F.coalesce(*[F.when(named == r["kind"], k) for k, r in enumerate(own)], F.lit(len(own)))
    names = [f"c{k}" for k in range(len(ends))]
    table = blocks_of_words(docs, id_column, text_column, F.when(learn, kind), len(ends))
    words = stored(table.where("word is not null").groupBy("word").agg(*[F.sum(n).alias(n) for n in names]), "words")
    count = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    totals = words.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in names], *[F.count_if(F.col(n) == 1) for n in names],
                       F.count_if(count == 1), F.count_if(count > 0)).first()
    prices = Prices(np.array(totals[:len(ends)], np.int64) + ends, np.array(totals[len(ends):2 * len(ends)]), totals[-2])
    tokens, distinct = sum(totals[:len(ends)]) + int(ends.sum()), totals[-1] + int(ends.sum() > 0)
    weights = learn_pieces(words.where(count > 0), pieces, first_words, distinct)

    def make():
        known = weights.tolist()

        def price(part: pa.Table) -> dict:
            by_pieces = np.array([forward(lattice(w.decode("utf-8", "replace"), pieces, known))[-1] for w in part.column("word").to_pylist()])
            counts = np.stack([part.column(n).to_numpy() for n in names], axis=1)
            scores = prices.of(counts, by_pieces).astype(np.float32)
            return {"total": pa.array(counts.sum(1)), "scores": pa.FixedSizeListArray.from_arrays(scores.ravel(), len(names)).cast(pa.list_(pa.float32()))}

        return price

    priced = append_columns(words, make, [T.StructField("total", T.LongType()), T.StructField("scores", T.ArrayType(T.FloatType()))])
    lists = (table.where("word is not null").select(F.col("block").alias("word_block"), "word", F.col("number").alias("word_number"))
             .join(priced.select("word", "total", "scores"), "word").drop("word"))
    schema = T.StructType([docs.schema[id_column], T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    with np.errstate(divide="ignore"):
        shares = np.log(ends / max(ends.sum(), 1)) if ends.sum() else np.zeros(len(ends))
    end = prices.of(ends[None, :], weights[-1:])[0] + shares

    def add_up(texts: pa.Table, block_words: pa.Table) -> pa.Table:
        values = np.zeros((block_words.num_rows, 2 + len(ends)))
        if len(values):
            total = block_words.column("total").to_numpy()
            rows = np.stack([total > 0, np.log10((total + 1) / (tokens + distinct + 1))], axis=1)
            scores = block_words.column("scores").combine_chunks().flatten().to_numpy().reshape(len(total), -1)
            values[block_words.column("word_number").to_numpy()] = np.concatenate([rows, scores], axis=1)
        sums = np.array([np.frombuffer(t, np.int32) @ values[np.frombuffer(n, np.int32)] for n, t in
                         zip(texts.column("numbers").to_pylist(), texts.column("times").to_pylist())]).reshape(-1, values.shape[1])
        base = sums[:, 1] + np.log10((ends.sum() + 1) / (tokens + distinct + 1))
        score = np.logaddexp.reduce(sums[:, 2:] + end, axis=1) / math.log(10)
        return pa.table([texts.column("id"), pa.array(texts.column("n_words").to_numpy() + 1), pa.array(sums[:, 0].round().astype(np.int64) + (ends.sum() > 0)),
                         pa.array(np.full(len(sums), tokens)), pa.array(base), pa.array(score)], names=schema.names)

    return table.where("word is null").groupBy("block").cogroup(lists.groupBy("word_block")).applyInArrow(add_up, schema)


def learn_pieces(words: DataFrame, vocabulary: Vocabulary, first_words: int, distinct: int) -> np.ndarray:
    """Log probabilities of pieces, bytes and the end, from every distinct training word."""
    weights = first_weights(vocabulary)
    share = F.lit(first_words << 30) / F.lit(max(distinct, 1))
    early = [r["word"].decode("utf-8", "replace") for r in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share).select("word").collect()]
    for _ in range(4 if early else 0):
        weights = reweighted(expected_counts(early, vocabulary, weights.tolist()), len(early) / 100)
    if not early:
        return weights

    def count(batches):
        known, total = weights.tolist(), np.zeros(len(weights))
        for batch in batches:
            total += expected_counts([w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()], vocabulary, known)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    rows = words.select("word").mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(weights))
    counts[rows["piece"]] = rows["n"]
    return reweighted(counts, counts.sum() / 100)
