"""Toxicity by maximum-scoring segments.

Labelled texts give every token a log-odds score under a Dirichlet prior. The prior of a token
comes from its own beginnings, so an unseen inflection or compound takes the score of the
best beginning that is known. Tokens without evidence cost a little, which makes segments
end. One linear scan finds all maximal scoring segments of a text; the scores of the best
segments of clean texts follow an extreme-value distribution, which tells how surprising each
segment is. A logistic curve turns the total surprise into a probability.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.llm.common import CACHED_WORDS, append_columns, sample_rows, stored

TOKEN = re.compile(r"[^\W\d_]+")
#: Cost of a token without evidence, in the units of log-odds.
DRIFT = 0.02
#: Least log-odds that count as evidence: slight leanings of common words would add up in long texts.
LEAST_SCORE = 1.0
#: Shortest and longest beginning of a token that has a score of its own.
LEAST_STEM, MOST_STEM = 4, 10

PASSAGE = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()),
                                    T.StructField("surprise", T.DoubleType())]))
FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()),
          T.StructField("passages", PASSAGE)]
ARROW_PASSAGE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("surprise", pa.float64())]))


def log_odds(toxic: Column, clean: Column, toxic_total: int, clean_total: int, prior: float = 0.5, doubt: float = 2.0) -> Column:
    """The log-odds of two rates under a Dirichlet prior, less ``doubt`` standard deviations."""
    t, c = toxic + prior, clean + prior
    return F.log(t / (toxic_total + 2 * prior)) - F.log(c / (clean_total + 2 * prior)) - doubt * F.sqrt(1 / t + 1 / c)


def token_scores(tokens: DataFrame, toxic_texts: int, clean_texts: int, common: int = 5) -> tuple[dict[str, float], dict[str, float]]:
    """Positive scores of beginnings and the scores of tokens, from the numbers of ``toxic`` and
    ``clean`` texts with each ``token``.

    A beginning counts every token once, so that one common word does not speak for words yet to
    come. A token in ``common`` texts or more speaks for itself.
    """
    lengths = F.sequence(F.lit(LEAST_STEM), F.least(F.length("token"), F.lit(MOST_STEM)))
    begun = tokens.where(F.length("token") >= LEAST_STEM).select("toxic", "clean", "token", F.explode(lengths).alias("k"))
    begun = begun.select(F.expr("left(token, k)").alias("stem"), "token", F.least("toxic", F.lit(1)).alias("toxic"), F.least("clean", F.lit(1)).alias("clean"))
    kinds = tokens.agg(F.sum(F.least("toxic", F.lit(1))), F.sum(F.least("clean", F.lit(1)))).first()
    stems = (begun.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .select("stem", log_odds(F.col("toxic"), F.col("clean"), kinds[0] or 0, kinds[1] or 0).alias("score"), "toxic").where((F.col("score") >= LEAST_SCORE) & (F.col("toxic") >= 5)).toPandas())
    known = dict(zip(stems["stem"], stems["score"]))
    own = log_odds(F.col("toxic"), F.col("clean"), toxic_texts, clean_texts)
    whole = (tokens.withColumn("score", own).where(F.col("toxic") + F.col("clean") >= common)
             .select("token", "score").toPandas())
    return known, {t: x if x >= LEAST_SCORE else -DRIFT for t, x in zip(whole["token"], whole["score"]) if x >= LEAST_SCORE or any(t[:k] in known for k in range(LEAST_STEM, MOST_STEM + 1))}


class TokenScores(dict):
    """Scores of tokens: their own, else that of their best beginning, looked up when first met.
    It forgets them after ``most`` tokens, to be looked up anew."""

    def __init__(self, scores: tuple[dict[str, float], dict[str, float]], most: int = CACHED_WORDS) -> None:
        super().__init__()
        self.stems, self.whole = scores
        self.most = most

    def __missing__(self, token: str) -> float:
        if len(self) >= self.most:
            self.clear()
        value = self.whole.get(token)
        if value is None:
            value = max((self.stems.get(token[:k], -DRIFT) for k in range(LEAST_STEM, min(len(token), MOST_STEM) + 1)), default=-DRIFT)
        self[token] = value
        return value


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, score), in order of position.

    Each candidate remembers the nearest one before it with a smaller total in front, so a search
    steps over all between them at once and the scan is linear in the number of scores.
    """
    gains = np.flatnonzero(scores > 0)
    if not len(gains):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before it, total at its end, nearest lower one
    for at in gains.tolist():
        first, end, left, right = at, at + 1, total[at], total[at + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            first, left = found[j][0], found[j][2]
            del found[j:]
        found.append((first, end, left, right, j))
    return [(a, b, float(r - l)) for a, b, l, r, _ in found]


def surprise(segments: list[tuple[int, int, float]], tokens: int, curve: tuple[float, float]) -> np.ndarray:
    """How unlikely each segment is in a clean text of ``tokens`` tokens, in nats."""
    scale, constant = curve
    return np.array([scale * s - np.log(max(tokens, 1)) - constant for _, _, s in segments])


def extreme_value_curve(best: np.ndarray, tokens: np.ndarray) -> tuple[float, float]:
    """Scale and constant of the extreme-value distribution of best segments, by moments over the
    clean texts that have a segment. A best score grows with the log of a text's length."""
    if len(best) < 10 or best.std() == 0:
        return 1.0, 0.0
    scale = float(np.clip(np.pi / np.sqrt(6) / best.std(), 0.2, 2.0))
    return scale, float((scale * best - np.log(np.maximum(tokens, 1))).mean() - np.euler_gamma)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic curve over the columns of ``x``, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def features(segments: list[tuple[int, int, float]], tokens: int, curve: tuple[float, float]) -> list[float]:
    """A constant, and the surprise of the best segment and of all segments together."""
    if not segments:
        return [1.0, 0.0, 0.0, 0.0]
    each = np.array([s for _, _, s in segments])
    return [1.0, 1.0, float(np.log1p(np.exp(np.clip(surprise(segments, tokens, curve), -30, 30))).max()), float(np.log1p(each.sum()))]


def train(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, rows: int) -> dict:
    """Token scores and calibration from about ``rows`` labelled texts, with the labels in their own proportion.
    Equal texts count once, else the words of a copied text would pass for common ones."""
    chosen = sample_rows(labels.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_toxic")).where(F.col(label_column).isNotNull()), "_id", rows)
    sample = stored(docs.select(id_column, text_column).join(F.broadcast(chosen), F.col(id_column) == F.col("_id"))
                    .select(F.coalesce(text_column, F.lit("")).alias("text"), (F.col("_toxic") > 0).cast("int").alias("toxic"))
                    .distinct(), "labelled-texts")

    def count(batches):
        for batch in batches:
            tally: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for token in set(TOKEN.findall(text.lower())):
                    tally.setdefault(token, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays([pa.array(tally, pa.string()), pa.array([x[1] for x in tally.values()], pa.int64()),
                                              pa.array([x[0] for x in tally.values()], pa.int64())], names=["token", "toxic", "clean"])

    texts = {int(r["toxic"]): r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    tokens = stored(sample.mapInArrow(count, "token string, toxic long, clean long").groupBy("token")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxic-tokens")
    scores = token_scores(tokens, texts.get(1, 0), texts.get(0, 0))

    def scan(batches):
        known = TokenScores(scores)
        for batch in batches:
            found = [scored(t, known) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([n for _, n in found], pa.int64()),
                                              pa.array([[s for _, _, s in x] for x, _ in found], pa.list_(pa.float64()))], names=["toxic", "tokens", "segments"])

    seen = sample.mapInArrow(scan, "toxic int, tokens long, segments array<double>").toPandas()
    best = np.array([max(x, default=0.0) for x in seen["segments"]])
    clean = (seen["toxic"].to_numpy() == 0) & (best > 0)
    curve = extreme_value_curve(best[clean], seen["tokens"].to_numpy()[clean])
    x = np.array([features([(0, 0, s) for s in segments], n, curve) for segments, n in zip(seen["segments"], seen["tokens"])]).reshape(-1, 4)
    return {"scores": scores, "curve": curve, "weights": logistic(x, seen["toxic"].to_numpy(float))}


def scored(text: str, known: TokenScores) -> tuple[list[tuple[int, int, float]], int]:
    """The maximal segments of a text and its number of tokens."""
    tokens = TOKEN.findall(text.lower())
    return maximal_segments(np.fromiter(map(known.__getitem__, tokens), float, len(tokens))), len(tokens)


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", sample: int = 30_000) -> DataFrame:
    """``docs`` with ``score`` (probability of the toxic label), ``predicted`` (1 from 0.5 on) and
    ``passages``: the surprising segments, as first token, number of tokens and surprise.

    Trained on about ``sample`` rows of ``labels`` with their texts in ``labelled``; ids
    without a text or a label are left out. Null and empty texts have no token and get the score of
    a text without evidence. An input column named like a result is replaced.
    """
    model = train(labelled, labels, id_column, text_column, label_column, sample)

    def make():
        known = TokenScores(model["scores"])

        def predict(table: pa.Table) -> dict:
            found = [scored(t or "", known) for t in table.column(text_column).to_pylist()]
            x = np.array([features(s, n, model["curve"]) for s, n in found])
            score = 1 / (1 + np.exp(-np.clip(x @ model["weights"], -30, 30)))
            passages = [[{"start": a, "length": b - a, "surprise": float(v)} for (a, b, _), v in zip(s, surprise(s, n, model["curve"])) if v > 0]
                        for s, n in found]
            return {"score": pa.array(score, pa.float64()), "predicted": pa.array((score >= 0.5).astype(np.int32)),
                    "passages": pa.array(passages, ARROW_PASSAGE)}

        return predict

    return append_columns(docs, make, FIELDS)
