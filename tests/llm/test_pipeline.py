"""Each stage of the pipeline, and the whole. All texts are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

#: Columns named like every result of an operator must come out as they went in.
OWN = ["score", "LANG_PRED", "bits_per_byte", "predicted", "passages", "n_words", "n_hit", "item_ids", "spans", "text_key", "kept", "document", "_id", "a.b"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in OWN)
VOCABULARY = {"en": ["the", "river", "runs", "under", "bridge", "old", "with", "stone", "and", "water", "morning", "light"],
              "de": ["der", "fluss", "unter", "brücke", "alte", "mit", "stein", "und", "wasser", "morgen", "licht", "nicht"]}
ITEM = "seventeen copper kettles whistle while nobody in the valley listens to their tune"


def prose(rng: random.Random, lang: str, n: int = 80) -> str:
    return " ".join(f"{rng.choice(VOCABULARY[lang])}{rng.randrange(30) or ''}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark) -> str:
    rng, folder = random.Random(9), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [(prose(rng, lang), lang) for lang in ("en", "de") for _ in range(60)]
    toxic = [(prose(rng, "en", 20) + " " + "grubling snotfiend " * 12, "en") for _ in range(40)]
    texts += toxic + [(None, None), ("", "en"), ("12345 !!", "en"), (prose(rng, "en") + " " + ITEM + " end.", "en"), (ITEM, "en"), (texts[0][0], "en"), (texts[0][0] + " more", "en")]
    rows = [(i, t, lang, "s", len(t or ""), *OWN) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(120 <= i < 160)) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, corpus: str, stage) -> dict[int, str]:
    """Texts by id after a stage, whose other columns must be unchanged."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    found = stage(spark, docs, corpus)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(list(r)[5:] == OWN and r["source"] == "s" for r in rows)
    assert stage(spark, docs.limit(0), corpus).count() == 0
    return {r["doc_id"]: r["text"] for r in rows}


def test_documents_without_letters_go(spark, corpus):
    assert set(range(167)) - set(kept(spark, corpus, pipeline.keep_known_languages)) == {160, 161, 162}


def test_toxic_documents_go_and_clean_ones_stay(spark, corpus):
    left = set(kept(spark, corpus, pipeline.keep_civil))
    assert not left & set(range(120, 160)) and set(range(120)) <= left


def test_one_of_near_copies_stays(spark, corpus):
    left = set(kept(spark, corpus, pipeline.keep_one_of_near_copies))
    assert len(left & {0, 165, 166}) == 1 and set(range(1, 120)) | {160, 161, 164} <= left


def test_benchmark_passages_are_cut(spark, corpus):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    left = kept(spark, corpus, pipeline.cut_benchmark_passages)
    assert set(docs) - set(left) == {164}
    assert "kettles" not in left[163] and left[163].endswith("end.")
    assert all(left[i] == docs[i] for i in left if i != 163)


def test_the_whole_pipeline_packs_what_every_stage_kept(spark, corpus):
    sequences = pipeline.run(spark, corpus)
    docs = {r["doc_id"] for r in sequences.select("doc_id").distinct().collect()}
    assert set(range(1, 120)) | {163} <= docs and not docs & ({160, 161, 162, 164} | set(range(120, 160)))
    assert sequences.groupBy("doc_id").agg((F.sum("length") == F.first("doc_tokens")).alias("whole")).where("not whole").count() == 0
