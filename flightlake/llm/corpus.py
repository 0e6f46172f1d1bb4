"""The text and vector operators applied to a warehouse's stored tables.

Every function takes ``(spark, warehouse)`` and covers its whole table.
Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (
    byte_pairs, exact_dedup, language_id, mixing, near_dedup, page_text, passage_dedup, quality, token_counts, toxicity, vector_dedup,
)
from flightlake.sources.tables import table_path


def _table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse, name))


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level ranks in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return byte_pairs.round_trip_digests(_table(spark, warehouse, "documents"), token_ranks())


def toxicity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = _table(spark, warehouse, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_from_labels(docs, _table(spark, warehouse, "labels")))


def word_piece_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document, for sizing a corpus."""
    return token_counts.token_counts(_table(spark, warehouse, "documents"), token_ranks())


def quality_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the base rule."""
    return quality.quality_verdicts(_table(spark, warehouse, "documents"))


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """The order in which to read all documents so that sources mix to tempered shares."""
    return mixing.mixing_order(_table(spark, warehouse, "documents"))


def repeated_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Passages that several documents share, and where."""
    return passage_dedup.repeated_passages(_table(spark, warehouse, "documents"))


def languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = _table(spark, warehouse, "documents")
    return language_id.identify(docs, language_id.fit_languages(docs))


def main_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.page_texts(_table(spark, warehouse, "pages"))


def near_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, warehouse, "documents"), size=2)


def vector_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vector_dedup.vector_duplicates(_table(spark, warehouse, "embeddings"))


def exact_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z, with a digest of each text."""
    digest = F.sha2(exact_dedup.normalised(F.col("text")).cast("binary"), 256)
    docs = _table(spark, warehouse, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs, keep=["text_sha256"])
