"""Tests for toxicity classification, using made-up words as placeholders for toxic terms."""

from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql.functions import expr

from quayside.llm.documents import read_table
from quayside.llm.toxicity import (
    ClassifierChain,
    drop_flagged,
    fit_chain,
    score_documents,
)
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_rows, create_df

_LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def _get_chained_label_weight(chain, target_idx, upstream_idx):
    return chain.weights[target_idx, upstream_idx - len(chain.categories)]


def test_classifies_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    chain = fit_chain(
        docs_df, labels_df.filter("doc_id % 4 != 0"), ["quality", "toxic"]
    )
    held_out_df = score_documents(docs_df, chain).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    flag_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(expr("avg(int(p_toxic >= 0.5))")).collect()
    )
    assert flag_rate_by_label[1] > 0.88 and flag_rate_by_label[0] < 0.01


def test_sparsely_labeled_category_uses_upstream_predictions(spark, tmp_path):
    rng = Random(1)
    rows = []
    labels = []
    ground_truth = {}
    insults, threats = (
        [f"{n}{suffix}" for n in range(10, 25)] for suffix in ("snarf", "zonk")
    )
    for doc_id in range(2400):
        insult, threat = (int(rng.random() < 0.15) for _ in range(2))
        words = (
            generate_text(rng, 25),
            rng.choice(insults) * insult,
            rng.choice(threats) * threat,
        )
        rows.append((doc_id, " ".join(words)))
        labels.append(
            (doc_id, insult, threat, insult | threat if doc_id < 60 else None)
        )
        ground_truth[doc_id] = insult | threat
    docs_df = documents(spark, rows)
    chain = fit_chain(
        docs_df,
        create_df(spark, _LABELS_SCHEMA, labels[:2000]),
        ["insult", "threat", "toxic"],
    )
    assert (
        min(
            _get_chained_label_weight(chain, 2, 0),
            _get_chained_label_weight(chain, 2, 1),
        )
        > 2
    )

    chain.save(spark, f"{tmp_path}/chain")
    loaded_chain = ClassifierChain.load(spark, f"{tmp_path}/chain")
    predictions = score_documents(
        docs_df.filter("doc_id >= 2000"), loaded_chain
    ).collect()
    assert (
        np.mean(
            [(row.p_toxic >= 0.5) == ground_truth[row.doc_id] for row in predictions]
        )
        > 0.97
    )


def test_overfit_upstream_classifier_gets_low_weight(spark):
    rng = Random(2)
    docs_df = documents(
        spark, [(doc_id, generate_text(rng, 200)) for doc_id in range(600)]
    )
    random_labels = [
        (doc_id, label := rng.randint(0, 1), None, label) for doc_id in range(600)
    ]
    labels_df = create_df(spark, _LABELS_SCHEMA, random_labels)
    chain = fit_chain(docs_df, labels_df, ["insult", "toxic"])
    scored_df = score_documents(docs_df, chain).join(labels_df, "doc_id")
    assert scored_df.filter("int(p_insult > 0.5) = insult").count() > 450
    assert abs(_get_chained_label_weight(chain, 1, 0)) < 1.5


def test_handles_edge_case_rows_and_labels(spark, like_a_cluster):
    rng = Random(3)
    clean_rows = generate_edge_case_rows(rng) + [
        (n, generate_text(rng, 20)) for n in range(60)
    ]
    docs_df = documents(
        spark,
        clean_rows + [(n, f"{generate_text(rng, 20)} snarf") for n in range(60, 90)],
    )
    labels = [(n, None, 1, int(n >= 60)) for n in range(80)]
    labels += [
        (60, None, 1, 0),
        (None, 1, 1, 1),
        (900, None, 1, 0),
        (903, None, 1, 0),
        (5555, 1),
    ]
    labels = create_df(spark, _LABELS_SCHEMA, labels)
    chain = fit_chain(
        docs_df, labels, ["insult", "threat", "toxic"], max_training_rows=70
    )
    filtered_df = drop_flagged(docs_df, chain, ["insult", "toxic"])
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    ids_without_words = [(900,), (901,), (902,), (None,)]
    assert_rows(
        drop_flagged(docs_df, chain, ["threat"]).select("doc_id"), ids_without_words
    )

    untrained_chain = fit_chain(docs_df.limit(0), labels.limit(0), ["insult", "toxic"])
    assert drop_flagged(docs_df, untrained_chain, ["toxic"]).count() == docs_df.count()
    assert score_documents(docs_df.limit(0), chain).collect() == []
