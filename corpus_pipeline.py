"""A pipeline from raw documents to training sequences.

Each stage takes the documents that the one before kept, as a table, and returns those it keeps
with the same columns; the last returns token sequences. Every stage is written to shared storage
before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfeed.llm.common import read_corpus, stored
from cellfeed.llm.dart_minhash import one_of_each_class
from cellfeed.llm.fm_index import find_contamination, without_spans
from cellfeed.llm.packing import pack_documents
from cellfeed.llm.ppm_language import identify_language
from cellfeed.llm.toxic_segments import score_toxicity


def _wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc_id``, ``text`` and all other columns in one, ``document``: results of an operator then never meet a
    document's own columns, whatever their names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("document"))


def _unwrapped(found: DataFrame, docs: DataFrame, changed: dict[str, Column] | None = None) -> DataFrame:
    """The columns of ``docs`` again, with those ``changed``."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col("document").getField(c) for c in docs.columns}
    return found.select(*[(changed or {}).get(c, column).alias(c) for c, column in own.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters that a learned language codes in under eight bits a byte."""
    found = identify_language(_wrapped(docs), read_corpus(spark, sf_dir, "documents"))
    return _unwrapped(found.where("lang_pred != 'und' and bits_per_byte < 8"), docs)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier not toxic, as learned from all labelled ones."""
    found = score_toxicity(_wrapped(docs), read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels"))
    return _unwrapped(found.where("predicted = 0"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-equal texts, and all without a text."""
    return _unwrapped(one_of_each_class(_wrapped(docs)), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items; one that is nothing else goes. ``n_chars``
    follows the text."""
    found = find_contamination(_wrapped(docs), read_corpus(spark, sf_dir, "benchmark")).where("n_hit < n_words or n_hit = 0")
    changed = {"text": without_spans("text", "spans")}
    if "n_chars" in docs.columns:
        length = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(F.col("document").getField("n_chars"))
    return _unwrapped(found, docs, changed)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths up to 2048 tokens."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token sequences of ``documents`` after all stages."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
