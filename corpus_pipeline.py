"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import (
    decontamination,
    sentence_pieces,
    simhash,
    suffix_dedup,
    toxicity,
)
from quayside.llm.documents import read_table
from quayside.llm.queries import load_piece_model, train_toxicity_chain
from quayside.llm.tasks import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic."""
    return toxicity.drop_flagged(docs, train_toxicity_chain(spark, sf_dir), ["toxic"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of more than 50 words or at least 400 bytes."""
    return suffix_dedup.remove_repeated_passages(docs, min_words=51, min_bytes=400)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and verify that it round-trips."""
    return sentence_pieces.encode_documents(docs, load_piece_model())


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
