"""Corpus jobs ``job(spark, data_dir) -> DataFrame`` over the tables ``documents``, ``pages``,
``benchmark`` and ``labels``: each applies one operator to a whole table and returns one row for
each row of it, with hashes in place of long texts and token lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfeed.llm.common import id_bucket, read_corpus
from cellfeed.llm.dart_minhash import near_duplicates
from cellfeed.llm.fair_mixing import mix_sources
from cellfeed.llm.fm_index import find_contamination
from cellfeed.llm.hard_negatives import mine_hard_negatives
from cellfeed.llm.kd_sharding import shard_documents
from cellfeed.llm.lattice_lm import lattice_scores
from cellfeed.llm.multiset_hash import compare_with_edits
from cellfeed.llm.packing import pack_documents
from cellfeed.llm.ppm_language import identify_language
from cellfeed.llm.style_tree import extract_text
from cellfeed.llm.toxic_segments import score_toxicity
from cellfeed.llm.turn_repair import repair_digests, repair_turns
from cellfeed.llm.viterbi_counts import count_tokens


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    shards = shard_documents(read_corpus(spark, data_dir, "documents"), 40)
    return shards.select("doc_id", "size", F.coalesce("text_crc32", F.lit(0)).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of power-of-two lengths up to 2048 tokens."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, of an edited text of each, and how alike they are."""
    compared = compare_with_edits(read_corpus(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    docs = read_corpus(spark, data_dir, "documents")
    scores = lattice_scores(docs, id_bucket("doc_id", 7) != 2, kind_column="lang")
    return scores.select("doc_id", F.coalesce(id_bucket("doc_id", 7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), docs.where(id_bucket("doc_id", 4) != 2))
    return found.select("doc_id", F.coalesce(id_bucket("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = extract_text(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where(id_bucket("doc_id", 5) != 0)
    scored = score_toxicity(docs, docs, labels)
    return scored.select("doc_id", F.coalesce(id_bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted",
                         F.size("passages").alias("n_passages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of tokens of all documents, as the tokenizer model cuts them."""
    return count_tokens(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "n_tokens")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-equal documents."""
    return near_duplicates(read_corpus(spark, data_dir, "documents")).select("doc_id", "class_id", "class_size", "kept")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents that lie inside passages of ten words from benchmark items."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, repeats counted."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("finish_times")).alias("taken"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text of all ``conversations``; those without turns have zeros."""
    edits, summaries = repair_turns(turns)
    known = conversations.select(F.col("conv_id").alias("_conv")).distinct()
    digests = repair_digests(edits).withColumnRenamed("conv_id", "_digest")
    found = (known.join(summaries, known["_conv"].eqNullSafe(summaries["conv_id"]), "left")
             .join(digests, F.col("_conv").eqNullSafe(F.col("_digest")), "left"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("_conv").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def vector_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, by id."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
