"""The jobs over the tables of documents and embeddings in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm import bpe, centroids, exact_dedup, infilling, jaccard, language, mixing, perplexity, repeats, secrets, token_files, toxicity, vectors
from callgrid.llm.storage import new_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    """The content of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    return bpe.token_digests(documents(spark, folder), vocabulary("byte_bpe_50k.json"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, read back from them."""
    return token_files.token_file_digests(documents(spark, folder), vocabulary("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts of every document, and which one stays."""
    return exact_dedup.exact_groups(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    return mixing.mix_sources(documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned once for each distinct text."""
    return secrets.secret_report(documents(spark, folder), new_folder(spark, "secret-ledger"))


def held_out() -> Column:
    """Whether a document is set aside for testing: a fifth of them, by their id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = documents(spark, folder)
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model, columns=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels of those not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lexicon = toxicity.fit(docs, labels)
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies of every embedding among those with its label."""
    return vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, by its sets of four-word shingles."""
    return jaccard.similar_texts(documents(spark, folder), words=4, percent=85)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    found = repeats.remove_repeats(documents(spark, folder), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, by a language model of those not held out for it."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(True))
    subwords = perplexity.Subwords(vocabulary("word_bpe_49k.json"), end_id=49407)  # <|endoftext|>
    found = perplexity.text_probabilities(documents(spark, folder), ~held, subwords)
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored again."""
    return infilling.restore(infilling.fill_in_middle(documents(spark, folder))).drop("restored")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means cluster of every embedding."""
    return centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
