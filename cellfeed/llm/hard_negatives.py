"""Hard negatives for training embeddings, found through an inverted multi-index.

A hard negative has another label than its anchor and yet scores close to, but below, one of the
anchor's positives. Each vector is cut into two halves, and each half belongs to the nearest word of its own
codebook; a pair of words is a cell. Half scores of words, with the radius of what belongs to them, bound the score of
every vector of a cell. The multi-sequence search visits cells by falling bound and ends when no further
cell can hold anything better than what was found, so results are exact.

Codebooks come from a bounded sample; they decide how fast a search ends, not what it finds. All rows are
indexed where they are read, and only the best finds of each task are shuffled. Anchors are sent to the tasks in
blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.llm.common import sample_rows, stored
from cellfeed.operators.ranking import global_rank
from cellfeed.session import new_work_dir

#: Anchors searched in one pass over the rows, vectors that train a codebook, and its words.
BLOCK_ANCHORS = 16_384
SAMPLED_VECTORS = 10_000
WORDS = 16
#: Bytes of vectors that a task indexes at a time, and vectors scored between two looks at the best finds.
INDEX_BYTES = 64 << 20
SCORED_VECTORS = 2_048


def _matrix(column: pa.ChunkedArray | pa.Array, width: int, kind: type) -> np.ndarray:
    """A list column as a matrix; shorter lists end in zeros."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(rows), width), kind)
    matrix[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return matrix


def fit_codebook(vectors: np.ndarray, words: int, rounds: int = 8) -> np.ndarray:
    """Up to ``words`` centres of ``vectors`` by k-means."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    centres = np.unique(vectors.astype(float), axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:words]]
    for _ in range(rounds):
        nearest = _nearest(vectors, centres)
        centres = np.array([vectors[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * (vectors @ centres.T)).argmin(1)


class MultiIndex:
    """Vectors in the cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]) -> None:
        self.cut, self.codebooks, self.radii = codebooks[0].shape[1], codebooks, []
        nearest = []
        for half, centres in zip((vectors[:, :self.cut], vectors[:, self.cut:]), codebooks):
            word = _nearest(half, centres)
            far = np.zeros(len(centres))
            np.maximum.at(far, word, np.sqrt(((half - centres[word]) ** 2).sum(1)))
            nearest.append(word)
            self.radii.append(far)
        cell = nearest[0] * len(codebooks[1]) + nearest[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with vectors, by falling upper bound of their scores with ``query``."""
        bounds, orders = [], []
        for half, centres, far in zip((query[:self.cut], query[self.cut:]), self.codebooks, self.radii):
            bound = centres @ half + np.sqrt((half.astype(float) ** 2).sum()) * far
            orders.append(np.argsort(-bound, kind="stable").tolist())
            bounds.append(bound[orders[-1]].tolist())
        (first, second), width = bounds, len(self.codebooks[1])
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = orders[0][i] * width + orders[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])

    def best(self, query: np.ndarray, wanted: Callable[[slice], np.ndarray], windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ids and scores of its best ``k`` wanted vectors, ties by id."""
        lowest, highest = min(low for low, _ in windows), max(high for _, high in windows)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        fresh, scored, needed = [], 0, lowest
        for bound, rows in self.cells(query):
            if bound + 1 + abs(bound) * 1e-9 < needed:
                break
            score = self.vectors[rows] @ query
            take = (score >= needed) & (score <= highest) & wanted(rows)
            fresh.append((self.ids[rows][take], score[take]))
            scored += len(score)
            if scored >= SCORED_VECTORS:
                ids, scores = (np.concatenate([old, *new]) for old, new in zip((ids, scores), zip(*fresh)))
                fresh, scored = [], 0
                needed = min(_least_needed(scores, low, high, k) for low, high in windows)
                ids, scores = ids[scores >= needed], scores[scores >= needed]
        if fresh:
            ids, scores = (np.concatenate([old, *new]) for old, new in zip((ids, scores), zip(*fresh)))
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        inside = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
        return [(ids[at], scores[at]) for at in inside]


def _least_needed(scores: np.ndarray, low: int, high: int, k: int) -> int:
    """The score that a further vector of a window must reach to be among its best ``k``."""
    inside = scores[(scores >= low) & (scores <= high)]
    return low if len(inside) < k else max(low, np.partition(inside, len(inside) - k)[len(inside) - k])


def _search(rows: DataFrame, anchors: dict, codebooks: list[np.ndarray], kind: type, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows that each task knows for each window of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, codebooks))
    width = sum(c.shape[1] for c in codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, codebooks = shared.value
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            index = MultiIndex(table["_id"].to_numpy(), table["_label"].to_numpy(), _matrix(table["_vector"], width, kind), codebooks)
            found = []
            for a, (own, label, vector, windows) in enumerate(zip(anchors["ids"], anchors["labels"], anchors["vectors"], anchors["windows"])):
                if not windows:
                    continue
                wanted = ((lambda rows: (index.labels[rows] == label) & (index.ids[rows] != own)) if same_label
                          else (lambda rows: index.labels[rows] != label))
                for w, (ids, scores) in enumerate(index.best(vector, wanted, windows, k)):
                    found.append((np.full(len(ids), own), np.full(len(ids), w + 1), ids, scores.astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "window", "id", "score"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows * width * 8
            if size >= INDEX_BYTES:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    found = rows.mapInArrow(run, "anchor_id long, window long, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(items: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                        scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Hard negatives of the rows of ``items`` for which ``anchor`` holds.

    Each component ``x`` counts as the integer ``floor(scale * x)``, and scores are inner products of these. An anchor's
    positives are its best ``positives`` other rows of the same label. For each of them, the best ``negatives`` rows of another label
    whose score lies between ``least`` and ``most`` per cent of the positive's are returned, as ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score`` and ``positive_rank``. Ties go to the smaller id.

    Ids and labels are integers. Rows with a null id, label or vector, or with a component that is null or not finite, take no part; shorter
    vectors end in zeros. A repeated id is one anchor (the least by label and vector), but each of its rows can be found.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = (items.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("_id"), F.col(label_column).cast("long").alias("_label"),
                    F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("_vector"), F.coalesce(anchor, F.lit(False)).alias("_anchor")))
    rows = stored(rows, "vectors")
    largest = F.max(F.greatest(F.array_max("_vector"), -F.array_min("_vector")))
    width, top = rows.agg(F.max(F.size("_vector")), largest).first()
    width = width or 0
    kind = float if width * (top or 0) ** 2 < 1 << 53 else np.int64
    sample = _matrix(sample_rows(rows, "_id", SAMPLED_VECTORS).orderBy("_id", "_vector").select("_vector").toArrow()["_vector"], width, kind)
    codebooks = [fit_codebook(half, WORDS) for half in (sample[:, :width // 2], sample[:, width // 2:])]

    anchors = rows.where("_anchor").groupBy("_id").agg(F.min(F.struct("_label", "_vector")).alias("_row"))
    anchors = stored(global_rank(anchors, [("_id", True)], "_rank").select("_id", "_row.*", F.floor((F.col("_rank") - 1) / BLOCK_ANCHORS).alias("_block")), "anchors")
    blocks = (anchors.agg(F.max("_block")).first()[0] or 0) + 1
    path = f"{new_work_dir(items.sparkSession, 'hard-negatives')}/table"
    for block in range(blocks):
        table = anchors.where(F.col("_block") == block).select("_id", "_label", "_vector").toArrow()
        known = {"ids": table["_id"].to_pylist(), "labels": table["_label"].to_pylist(), "vectors": _matrix(table["_vector"], width, kind)}
        everything = [(-(1 << 62), 1 << 62)]
        near = stored(_search(rows, known | {"windows": [everything] * len(table)}, codebooks, kind, True, positives), "positives")
        windows: dict[int, list] = {own: [] for own in known["ids"]}
        for own, score in near.orderBy("anchor_id", "rank").select("anchor_id", "score").collect():
            windows[own].append((-(-least * score // 100), most * score // 100))
        far = _search(rows, known | {"windows": list(windows.values())}, codebooks, kind, False, negatives)
        found = far.join(near.select("anchor_id", F.col("rank").cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                         ["anchor_id", "window"])
        (found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
                      F.col("window").cast("int").alias("positive_rank")).write.mode("append").parquet(path))
    return items.sparkSession.read.parquet(path)
