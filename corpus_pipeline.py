"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import langid, neardup, packing, suffixes, toxicity
from chatterlens.llm.components import stored

#: Texts that share less with every known language than this part of what its own texts do are rejected.
LEAST_FIT = 0.3
#: Texts at least as likely toxic are rejected.
TOXIC = 0.7
#: Bytes of a string that goes where it repeats: less than a passage of fifty words takes.
REPEATED = 240


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; texts without a letter go."""
    found = langid.identify_languages(docs, langid.train_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("fit") >= LEAST_FIT)).select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the table ``labels`` doesn't take for toxic."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.toxicity_scores(docs, model).where(F.col("score") < TOXIC).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of exact and near copies: that with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document, and one of them stays; rows without one all stay.
    """
    copies = neardup.near_duplicates(docs).where("doc_id != class_id").select("doc_id").hint("merge")
    return docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(
        docs.columns).unionAll(docs.where("doc_id IS NULL"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings of `REPEATED` bytes that repeat among them."""
    return suffixes.remove_repeats(docs, REPEATED).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048; one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("toxicity", not_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeats", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each one's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
