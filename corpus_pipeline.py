"""Prepare a training corpus from raw documents, stage by stage.

Every stage reads what its predecessor kept and returns documents with the same
columns; the last returns them as token ids.  ``run`` writes each stage's result
to the shared folder before the next one starts, so a lost executor costs no
more than its current tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm import bpe, exact_dedup, jaccard, language, mixing
from callgrid.llm.queries import documents, vocabulary
from callgrid.llm.storage import stored

#: A text whose most likely language is less certain than this is in none of them.
LEAST_LANGUAGE_SCORE = 0.5


def _key() -> Column:
    """A document's id to join by; a null id is the smallest."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language of the corpus."""
    found = language.identify(docs, language.fit(docs), names=("_language", "_certainty"))
    certain = (F.col("_language") != language.UNKNOWN) & (F.col("_certainty") >= LEAST_LANGUAGE_SCORE)
    return found.where(certain).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of identical texts.

    Rows that repeat both id and text are one document.
    """
    kept = exact_dedup.exact_groups(docs).where("kept").groupBy(_key().alias("_key")).agg(F.collect_set("text_sha256").alias("_texts"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    found = docs.withColumn("_key", _key()).join(kept, "_key").where(F.array_contains("_texts", digest))
    return found.dropDuplicates(["_key", "text"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Texts that share an id stay or go together.  Null and empty texts are like nothing.
    """
    classes = jaccard.similar_texts(docs, words=5, percent=80)
    dropped = classes.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares of words.

    Documents are taken whole: a source ends within half a document of its budget.
    Texts that share an id, null included, are taken equally often.
    """
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mixing.mix_sources(docs).groupBy(_key().alias("_key")).agg(F.max(times).alias("_times")).where("_times > 0")
    return docs.withColumn("_key", _key()).join(taken, "_key").withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text; a null text has none and counts as empty."""
    model = vocabulary("byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(docs, model), model)
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("byte-pair encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
