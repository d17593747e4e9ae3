"""The text and vector operators applied to whole tables.

Every job takes a session and the folder holding ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` as Parquet.  ``TOKENIZER_DIR`` names the folder of vocabulary files
unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm import (decontamination, html_text, language_id, ngram_join, passage_dedup, piece_encoding, suffix_dedup, token_counts, toxicity,
                          vector_dedup)

from flowlens.session import settled


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a 3-word shingle similarity of 0.9 or more."""
    return settled(spark, "similar-documents", lambda: ngram_join.ngram_components(table(spark, tables_dir, "documents"), n=3, percent=90))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings of length 100 that occur earlier."""
    return settled(spark, "repeated-strings", lambda: suffix_dedup.repeat_digests(table(spark, tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier documents."""
    return settled(spark, "repeated-passages", lambda: passage_dedup.passage_digests(table(spark, tables_dir, "documents")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain half of a benchmark item or more, in any order, with the item."""
    return decontamination.benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_texts(table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them, with a mark on the others."""
    docs = table(spark, tables_dir, "documents")
    network = language_id.learn_languages(docs.where(~toxicity.held_out()))
    return language_id.languages(docs, network).select("doc_id", toxicity.held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document in a byte-level vocabulary."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), vocabulary or vocabulary_path("byte_bpe_50k.json"))


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_encoding.encoded(docs, model or vocabulary_path("piece_bpe_32k.model")).drop("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them, with a mark on the others."""
    docs = table(spark, tables_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs.where(~toxicity.held_out()), table(spark, tables_dir, "labels").where(~toxicity.held_out()))
    return toxicity.toxicity_scores(docs, lexicon).select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with the same label linked by a cosine of 0.98 or more."""
    return settled(spark, "similar-vectors", lambda: vector_dedup.vector_components(table(spark, tables_dir, "embeddings"), least_cosine=0.98))
