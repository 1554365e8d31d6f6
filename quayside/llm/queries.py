"""Queries that run the operators on a data directory's tables with the pipeline's parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, sha2

from quayside.llm.decontamination import find_leaks
from quayside.llm.documents import bytes_without_spans, text_without_spans, read_table
from quayside.llm.main_text import extract_main_text
from quayside.llm.near_passages import find_near_passages
from quayside.llm.neighbours import build_index, nearest_neighbours
from quayside.llm.piece_model import PieceModel
from quayside.llm.sentence_pieces import encode_documents
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.suffix_dedup import find_repeats
from quayside.llm.toxicity import ClassifierChain, fit_chain, score_documents

_TOTAL_BYTES_TEMPLATE = (
    "aggregate({}, 0L, (total, span) -> total + span.end - span.start)"
)
_SPAN_COUNT_EXPRS = (
    "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
    f"{_TOTAL_BYTES_TEMPLATE.format('spans')} AS n_removed",
    "bigint(size(spans)) AS n_spans",
)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labels: first ``junk`` (low quality), then ``toxic``."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality junk", "toxic"
    )
    return fit_chain(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, plus an ``is_toxic`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_documents(docs, train_toxicity_chain(spark, data_dir))
    return scores.selectExpr("*", "p_toxic >= 0.5 AS is_toxic")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes.

    The last two columns also include shorter duplicate passages of more than 50 words.
    """
    annotated_docs = find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, min_words=51
    )
    deduplicated_hash = sha2(coalesce(bytes_without_spans(), lit(b"")), 256)
    return annotated_docs.select(
        "doc_id",
        *map(expr, _SPAN_COUNT_EXPRS),
        deduplicated_hash.alias("kept_sha256"),
        expr(f"{_TOTAL_BYTES_TEMPLATE.format('passages')} AS n_passage_bytes"),
        expr("bigint(size(passages)) AS n_passages"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def near_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier passages from each document and list their source ids."""
    annotated_docs = find_near_passages(read_table(spark, data_dir, "documents"))
    source_ids = expr(
        "sort_array(array_distinct(passages.source_id)) AS source_doc_ids"
    )
    return annotated_docs.select(
        "doc_id",
        *map(expr, _SPAN_COUNT_EXPRS),
        source_ids,
        text_without_spans().alias("text"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_model()
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items leaked by each document and their maximum LCS score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS is_contaminated",
        "leaks.item_id AS item_ids",
        "coalesce(array_max(leaks.lcs), 0) AS lcs",
    )
