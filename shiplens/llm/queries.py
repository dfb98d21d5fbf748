"""Each operator applied to the tables of a data folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import shiplens
from shiplens.llm import byte_bpe, decontamination, embedding_dedup, language, packing, quality, simhash, suffix_dedup, token_counts, toxicity
from shiplens.llm.columns import held_out


def find_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where the session found it."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(shiplens.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", package)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, and which items they repeat."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_contamination(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the 32,000-piece model, and whether they exceed a context of 4,096."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding: how many others have a cosine of 0.95 or more, and the group they form."""
    return embedding_dedup.near_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding"), 0.95).drop("embedding")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels of four fifths of the documents; the others are kept for measuring."""
    return table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 5, 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.classify_quality(docs, training_labels(spark, data_dir), threshold=0.3)
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, training_labels(spark, data_dir), threshold=0.5)
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    kept = held_out(F.col("doc_id"), 4, 2)
    found = language.identify_language(docs.select("doc_id", "text"), docs.where(~kept))
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score", "rejected")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary, and decoded again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, vocabulary, ids=False).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    left = suffix_dedup.remove_repeats(docs, length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces packed into training sequences of 1,024 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode(), capacity=1024, end=2)
