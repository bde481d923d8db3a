"""Ready-to-run jobs ``(spark, folder) -> DataFrame`` over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import (bpe, collocations, hmm, langid, multiindex, neardup, packing, pagetext, suffixes, tokencount, topk,
                             toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(of: int) -> Column:
    """A document's fold: which rows a model may learn from and which are held out."""
    return F.crc32(F.col("doc_id").cast("long").cast("string")) % of


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; one row of digests per document.

    ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text).
    """
    return bpe.round_trip(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, class_id``: every document's class of exact and near copies."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return topk.top_inner_products(_table(spark, folder, "embeddings"), every=20, k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four folds of five; ``held_out`` marks the fifth."""
    docs = _table(spark, folder, "documents")
    model = langid.train_languages(docs.where(_remainder(5) != 0))
    return langid.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "fit")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from labels of two folds of three; ``held_out`` marks the third."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels").where(_remainder(3) != 1))
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from six folds of seven; ``held_out`` marks the seventh."""
    docs = _table(spark, folder, "documents")
    return hmm.score_documents(docs, docs.where(_remainder(7) != 2)).withColumn("held_out", _remainder(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors that every hundredth one finds in the inverted multi-index."""
    return multiindex.nearest_neighbours(_table(spark, folder, "embeddings"), every=100, k=10)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once strings of 400 bytes that repeat in the corpus are removed."""
    return suffixes.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text and its length in characters."""
    return pagetext.extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than 1024 tokens."""
    return tokencount.token_counts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > 1024)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in every language."""
    return collocations.collocations(_table(spark, folder, "documents"))
