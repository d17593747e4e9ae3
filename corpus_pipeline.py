"""Cleans a document table and encodes it for training, one stored table per stage.

    run(spark, "/path/to/tables")

Each stage reads what the one before it has kept, so a run that breaks off has lost one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm.decontamination import without_benchmark
from flowlens.llm.jobs import table, vocabulary_path
from flowlens.llm.ngram_join import keep_first_of_each_group
from flowlens.llm.piece_encoding import encoded
from flowlens.llm.suffix_dedup import without_repeats
from flowlens.llm.toxicity import without_toxic
from flowlens.session import settled


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon does not reject."""
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a 5-word shingle similarity of 0.8 or more."""
    return keep_first_of_each_group(docs, n=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the byte strings of length 100 that an earlier text has."""
    return without_repeats(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold less than half of any benchmark item."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    return encoded(docs, vocabulary_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_join", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("decontamination", drop_benchmark),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the last stage's stored table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(spark, f"pipeline-{name}", lambda: stage(spark, docs, sf_dir))
    return docs
