"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression over word features, style features and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities: each row is held
out of both feature selection and fitting, so later models learn how reliable earlier ones are on
unseen text.

Spark computes word counts on a bounded sample of labelled rows, and the models are fitted in memory
on a small selected vocabulary. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    make_valid_utf8,
    xxhash64,
)

from quayside.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from quayside.llm.documents import with_row_key
from quayside.llm.logistic import fit_logistic, sigmoid
from quayside.llm.sparse import SparseRows
from quayside.llm.tasks import Columns, map_chunks, stored, make_text_udf
from quayside.llm.text import Tokens, flatten_bytes, tokenize_words
from quayside.operators.frames import aggregate
from quayside.operators.ranking import top_n_per_group
from quayside.runtime import temporary_results

# Critical value for selecting words with a G-test at the 1% significance level.
_CHI_SQUARED_THRESHOLD = 6.63
_NUM_STYLE_FEATURES = 4


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. ``weights[i]`` holds model ``i``'s word, style, bias and category weights."""

    categories: tuple[str, ...]
    words: np.ndarray
    weights: np.ndarray

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities. Texts with no words score 0."""
        vocabulary = pd.Index(self.words)

        def predict_batch(texts: pa.Array) -> pa.Array:
            tokens = tokenize_words(texts)
            features = _extract_features(texts, tokens, vocabulary)
            probs = np.zeros((len(self.categories), len(texts)))
            for label_idx, weights in enumerate(self.weights):
                coefs, bias, chain_coefs = np.split(
                    weights, [features.width, features.width + 1]
                )
                probs[label_idx] = sigmoid(
                    features.dot(coefs) + bias + chain_coefs @ probs
                )
            probs[:, np.diff(tokens.bounds) == 0] = 0
            return pa.StructArray.from_arrays(list(probs), self.categories)

        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        valid_text = make_valid_utf8(text.cast("string"))
        return make_text_udf(predict_batch, f"struct<{fields}>")(valid_text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain as a single-row Parquet table in a new directory."""
        row = (
            list(self.categories),
            self.words.view(np.int64).tolist(),
            self.weights.tolist(),
        )
        schema = (
            "categories array<string>, words array<long>, weights array<array<double>>"
        )
        spark.createDataFrame([row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassifierChain:
        row = spark.read.parquet(path).first()
        word_hashes = np.array(row.words, np.int64).view(np.uint64)
        return cls(tuple(row.categories), word_hashes, np.array(row.weights))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = 30_000,
    max_words: int = 1_000,
    num_folds: int = 3,
    reg_param: float = 0.03,
) -> ClassifierChain:
    """Fit a chain on ``docs`` joined by ``doc_id`` to the 0/1 ``categories`` columns of ``labels``.

    Memory is bounded by sampling the ``max_training_rows`` labelled IDs with the smallest hashes
    and limiting each model to its ``max_words`` most informative words. A null label excludes the
    row from that category. Conflicting labels resolve to 1, IDs are deduplicated, and null IDs are
    dropped. A category with only one class gets a constant probability near that class, or near 0
    if it has no labels.
    """
    if not categories or num_folds < 2:
        raise ValueError("A chain needs a category and at least two folds")
    with temporary_results(docs.sparkSession):
        examples = stored(
            _sample_training_examples(
                docs, labels, categories, max_training_rows, num_folds
            ),
            "examples",
        )
        vocab_pdf = _select_vocabulary(examples, len(categories), num_folds, max_words)
        words = np.unique(vocab_pdf["word"].to_numpy().view(np.uint64))
        features, fold_ids, targets = _collect_training_data(
            examples, words, len(categories)
        )

    # Trailing feature columns: the bias term and the out-of-fold probabilities computed so far.
    chain_features = np.column_stack((np.ones(len(targets)), np.zeros_like(targets)))

    def fit_model(label_idx: int, held_out: int) -> np.ndarray:
        vocab = vocab_pdf[
            (vocab_pdf["link"] == label_idx) & (vocab_pdf["held_out"] == held_out)
        ]
        # Log-count ratio scaling penalises class-specific words least (Wang and Manning, 2012).
        scale = np.append(
            np.zeros(len(words)), np.ones(_NUM_STYLE_FEATURES + chain_features.shape[1])
        )
        scale[words.searchsorted(vocab["word"].to_numpy().view(np.uint64))] = vocab[
            "ratio"
        ]
        is_train = (fold_ids != held_out) & ~np.isnan(targets[:, label_idx])
        inputs = features.take(is_train, scale != 0).beside(chain_features[is_train])
        return fit_logistic(
            inputs, targets[is_train, label_idx], scale, features.width, reg_param
        )

    weights = []
    for label_idx in range(len(categories)):
        weights.append(fit_model(label_idx, num_folds))
        if label_idx < len(categories) - 1:
            for held_out, model in [
                (i, fit_model(label_idx, i)) for i in range(num_folds)
            ]:
                probs = sigmoid(
                    features.dot(model) + chain_features @ model[features.width :]
                )
                chain_features[fold_ids == held_out, 1 + label_idx] = probs[
                    fold_ids == held_out
                ]
    return ClassifierChain(tuple(categories), words, np.array(weights))


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and ``p_<category>`` for each input row. Null and empty texts score 0."""
    scored = docs.select("doc_id", chain.probabilities(col("text")).alias("p"))
    prob_cols = (col("p")[name].alias(f"p_{name}") for name in chain.categories)
    return scored.select("doc_id", *prob_cols)


def drop_flagged(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold`` in all ``categories``."""
    probabilities = chain.probabilities(col("text"))
    max_prob = array_max(array(*(probabilities[name] for name in categories)))
    return docs.where(max_prob < threshold)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    num_folds: int,
) -> DataFrame:
    targets = array(
        *(F.max(col(name).cast("int") != 0).cast("double") for name in categories)
    )
    labelled = labels.groupBy("doc_id").agg(targets.alias("targets"))
    sample = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = with_row_key(docs).join(broadcast(sample), "doc_id")
    return top_n_per_group(examples, ["doc_id"], ["row_hash"], 1).selectExpr(
        "doc_id", "text", "targets", f"pmod(hash(doc_id), {num_folds}) AS fold"
    )


def _select_vocabulary(
    examples: DataFrame, num_labels: int, num_folds: int, max_words: int
) -> pd.DataFrame:
    """Select each model's words by G-test and return them with their log-count ``ratio``.

    Models are keyed by chain position (``link``) and ``held_out`` fold. The final models use
    ``held_out == num_folds``, which holds out no rows.
    """

    def extract_distinct_words(batch: pa.RecordBatch) -> Columns:
        tokens = tokenize_words(batch["text"])
        distinct = [
            np.unique(row) for row in np.split(tokens.hashes, tokens.bounds[1:-1])
        ]
        offsets = lengths_to_offsets([len(row) for row in distinct])
        word_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(distinct).view(np.int64)
        )
        return [batch["fold"], batch["targets"], word_lists]

    model_keys = [
        (label_idx, fold)
        for label_idx in range(num_labels)
        for fold in range(num_folds + 1)
    ]
    class_counts_sql = ", ".join(
        f"struct({label_idx} AS link, {fold} AS held_out,"
        f" count_if(fold != {fold} AND targets[{label_idx}] = 1) AS yes,"
        f" count_if(fold != {fold} AND targets[{label_idx}] = 0) AS no)"
        for label_idx, fold in model_keys
    )
    class_totals = examples.selectExpr(
        f"array({class_counts_sql}) AS tallies"
    ).selectExpr("inline(tallies) AS (link, held_out, all_yes, all_no)")
    schema = "fold int, targets array<double>, words array<long>"
    doc_words = map_chunks(examples, extract_distinct_words, schema)
    occurrences = doc_words.selectExpr("fold", "targets", "explode(words) AS word")
    counts = aggregate(
        occurrences,
        ["word"],
        f"array({class_counts_sql}) AS tallies",
        "count(*) AS texts",
    )

    def entropy_sql(pos: str, neg: str) -> str:
        total, pos_term, neg_term = (
            f"({n}) * ln(greatest({n}, 1))" for n in (f"{pos} + {neg}", pos, neg)
        )
        return f"({total} - {pos_term} - {neg_term})"

    split_entropy = (
        f"{entropy_sql('yes', 'no')} + {entropy_sql('all_yes - yes', 'all_no - no')}"
    )
    # Additive smoothing: split one pseudocount between the classes in proportion to their size.
    smoothing = "1 / (all_yes + all_no)"
    significant_words = (
        counts.where("texts > 1")
        .selectExpr("word", "inline(tallies)")
        .join(broadcast(class_totals), ["link", "held_out"])
        .selectExpr(
            "*", f"2 * ({entropy_sql('all_yes', 'all_no')} - ({split_entropy})) AS g"
        )
        .where(f"g > {_CHI_SQUARED_THRESHOLD}")
    )
    top_words = top_n_per_group(
        significant_words, ["link", "held_out"], ["g DESC", "word"], max_words
    )
    ratio_sql = (
        f"abs(ln((yes / all_yes + {smoothing}) / (no / all_no + {smoothing}))) AS ratio"
    )
    return (
        top_words.selectExpr("link", "held_out", "word", ratio_sql)
        .toArrow()
        .to_pandas()
    )


def _extract_features(
    texts: pa.Array, tokens: Tokens, vocabulary: pd.Index
) -> SparseRows:
    """Return the square root of each vocabulary word's relative frequency, then style features."""
    token_counts = np.maximum(np.diff(tokens.bounds), 1)
    columns = vocabulary.get_indexer(tokens.hashes)
    rows = offsets_to_row_indices(tokens.bounds)
    in_vocab = columns >= 0
    counts = SparseRows.count(
        rows[in_vocab], columns[in_vocab], len(texts), len(vocabulary)
    )
    word_features = counts.with_values(
        np.sqrt(counts.values / token_counts[counts.rows])
    )

    data, offsets = flatten_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    capitals = np.diff(np.flatnonzero(data - ord("A") < 26).searchsorted(offsets))
    word_bytes = np.diff(lengths_to_offsets(tokens.ends - tokens.starts)[tokens.bounds])
    row_word_keys = np.sort(rows.astype(np.uint64) << 40 | tokens.hashes >> 24)
    repeats = np.bincount(
        rows[1:][row_word_keys[1:] == row_word_keys[:-1]], minlength=len(texts)
    )
    style = (
        capitals / sizes,
        1 - word_bytes / sizes,
        repeats / token_counts,
        token_counts**-0.5,
    )
    return word_features.beside(np.column_stack(style))


def _collect_training_data(
    examples: DataFrame, word_hashes: np.ndarray, num_labels: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect features, fold IDs and labels (NaN if null) to the driver, sorted by ``doc_id``."""
    vocabulary = pd.Index(word_hashes)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = _extract_features(
            batch["text"], tokenize_words(batch["text"]), vocabulary
        )
        entries = (
            features.columns.astype(np.int32),
            features.values.astype(np.float32),
        )
        list_arrays = [
            pa.ListArray.from_arrays(features.bounds(), values) for values in entries
        ]
        return [batch["doc_id"], batch["fold"], batch["targets"], *list_arrays]

    schema = "doc_id long, fold int, targets array<double>, places array<int>, values array<float>"
    sample = map_chunks(examples, featurize_batch, schema).toArrow().sort_by("doc_id")
    pa.default_memory_pool().release_unused()
    targets, indices, values = (
        pc.list_flatten(column).to_numpy() for column in sample.columns[2:]
    )
    lengths = pc.list_value_length(sample["places"]).to_numpy()
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), lengths)
    features = SparseRows(
        rows, indices, values, len(sample), len(word_hashes) + _NUM_STYLE_FEATURES
    )
    return features, sample["fold"].to_numpy(), targets.reshape(-1, num_labels)
