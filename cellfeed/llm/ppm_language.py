"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to ``ORDER`` bytes. A byte that a context has
not seen escapes to the next shorter one, with the bytes seen excluded, down to a uniform choice
of 256. The statistics are frozen after training, so the cost in bits of every byte after every
context is computed once, and the code length of a text is a sum of table entries. The
language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.llm.common import append_columns, byte_texts, sample_per_group

ORDER = 3
FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
          T.StructField("bits_per_byte", T.DoubleType())]


def gram_counts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``ORDER + 1`` bytes of ``text`` as integers, and their counts."""
    padded = np.concatenate([np.full(ORDER, 10, np.uint8), text]).astype(np.int64)
    grams = sum(padded[k:len(padded) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1))
    return np.unique(grams, return_counts=True)


def context_costs(grams: np.ndarray, counts: np.ndarray, alphabet: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
    """Bits of each symbol after each context of one language; ``contexts[k]`` has those of
    ``k`` bytes, sorted. ``alphabet`` maps bytes to symbols, the last one standing for any byte
    that no language has seen."""
    symbols = int(alphabet.max()) + 1
    known = np.bincount(alphabet, minlength=symbols)
    share = known[None, :] / 256
    levels = []
    for k, names in enumerate(contexts):
        seen = np.zeros((len(names), symbols))
        context = grams >> 8 & ((1 << 8 * k) - 1)
        np.add.at(seen, (np.searchsorted(names, context), alphabet[grams & 255]), counts)
        shorter = share if k == 0 else levels[-1][np.searchsorted(contexts[k - 1], names & ((1 << 8 * (k - 1)) - 1 if k else 0))]
        total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        rest = np.where(seen > 0, 0, shorter)
        left = rest.sum(1, keepdims=True)
        levels.append(np.where(seen > 0, seen / np.maximum(total + distinct, 1), escape * rest / np.maximum(left, 1e-300)))
    spread = np.maximum(known, 1)
    return np.concatenate([-np.log2(np.maximum(level / spread, 1e-30)) for level in levels]).astype(np.float32)


def train(docs: DataFrame, id_column: str, text_column: str, lang_column: str, per_language: int) -> dict:
    """Context trees from about ``per_language`` texts of each language, chosen by hash of id."""
    sample = (sample_per_group(docs, lang_column, id_column, per_language)
              .where(F.col(text_column).isNotNull()).select(lang_column, text_column))

    def count(batches):
        for batch in batches:
            found: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                found.setdefault(lang, []).append(text)
            for lang, texts in found.items():
                grams, counts = gram_counts(np.frombuffer(b"\n".join(texts), np.uint8))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    rows = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    grams = rows["gram"].to_numpy(np.int64)
    seen = np.union1d(grams & 255, [10])
    alphabet = np.full(256, len(seen))
    alphabet[seen] = np.arange(len(seen))
    contexts = [np.unique(grams >> 8 & ((1 << 8 * k) - 1)) for k in range(ORDER + 1)]
    costs = np.stack([context_costs(grams[rows["lang"] == x], rows["n"].to_numpy()[rows["lang"] == x], alphabet, contexts)
                      for x in langs], axis=-1) if langs else None
    return {"langs": langs, "alphabet": alphabet, "contexts": contexts, "costs": costs}


def state_table(model: dict) -> np.ndarray:
    """For every three symbols, the row of their longest known context in the cost table."""
    alphabet, contexts = model["alphabet"], model["contexts"]
    size = int(alphabet.max()) + 1
    starts = np.cumsum([0, *map(len, contexts)])
    table = np.zeros((size,) * ORDER, np.int32)
    for k in range(1, ORDER + 1):
        parts = [alphabet[contexts[k] >> 8 * (k - 1 - j) & 255] for j in range(k)]
        table[(Ellipsis, *parts)] = starts[k] + np.arange(len(contexts[k]))
    return table.reshape(-1)


def code_lengths(texts: list[bytes], model: dict, states: np.ndarray) -> np.ndarray:
    """Bits of each text under each language."""
    size = int(model["alphabet"].max()) + 1
    costs = model["costs"].reshape(-1, len(model["langs"]))
    alphabet = model["alphabet"]
    total = np.zeros((len(texts), len(model["langs"])))
    for i, text in enumerate(texts):
        for at in range(0, len(text), 1 << 20):
            before = text[max(0, at - ORDER):at] if at else b"\n" * ORDER
            symbols = alphabet[np.frombuffer(before + text[at:at + (1 << 20)], np.uint8)]
            state = states[(symbols[:-3] * size + symbols[1:-2]) * size + symbols[2:-1]]
            total[i] += costs[state * np.int64(size) + symbols[3:]].sum(0, dtype=np.float64)
    return total


def identify_language(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", per_language: int = 1000) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the languages' likelihoods per 32
    bytes of text, 0 to 1) and ``bits_per_byte`` (the winner's code length).

    Trained on about ``per_language`` texts of each language of ``labelled``. A text that is null
    or has no letter gives ``und``, 0 and null, as does every text if nothing is labelled. Languages
    of equal length go to the first by name. An input column named like a result is replaced.
    """
    model = train(labelled, id_column, text_column, lang_column, per_language)
    lettered = docs.withColumn("_lettered", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))

    def make():
        states = state_table(model) if model["langs"] else None

        def predict(table: pa.Table) -> dict:
            on = np.array(table.column("_lettered").to_pylist(), bool) & bool(model["langs"])
            texts = [t if o else b"" for t, o in zip(byte_texts(table, text_column), on)]
            names, scores, rates = ["und"] * len(texts), [0.0] * len(texts), [None] * len(texts)
            if on.any():
                bits = code_lengths(texts, model, states)
                size = np.maximum([len(t) for t in texts], 1)
                best = bits.argmin(1)
                odds = np.exp2(-(bits - bits.min(1, keepdims=True)) * np.minimum(1, 32 / size)[:, None])
                share = 1 / odds.sum(1)
                for i in np.flatnonzero(on):
                    names[i], scores[i], rates[i] = model["langs"][best[i]], float(share[i]), float(bits[i, best[i]] / size[i])
            return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()),
                    "bits_per_byte": pa.array(rates, pa.float64())}

        return predict

    return append_columns(lettered, make, FIELDS).drop("_lettered")
