from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from quayside.llm.queries import load_piece_model
from quayside.llm.sentence_pieces import decode_documents
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, create_df


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tmp_path, is_empty
):
    rng = Random(1)
    passage = generate_text(rng, 90)
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 4000)
    clean_docs = {doc_id: generate_text(rng, 60) for doc_id in range(80)} | {
        200: long_text,
        500: None,
    }
    # "snarf" is a placeholder for a toxic word.
    toxic_docs = {
        doc_id: f"{generate_text(rng, 60)} snarf" for doc_id in range(100, 130)
    }
    dirty_docs = {
        201: long_text,
        202: f"{long_text} more",
        300: f"a{passage}b",
        301: f"c{passage}d",
        501: "",
    }
    dirty_docs[400] = (
        f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}"
    )
    short_passage = generate_text(rng, 51)
    common_phrase = generate_text(rng, 40)
    assert 200 < len(common_phrase.encode()) < len(short_passage.encode()) < 400
    dirty_docs |= {310: f"e{short_passage}f", 311: f"g{short_passage}h"}
    clean_docs |= {
        doc_id: f"{generate_text(rng, 60)} {common_phrase}" for doc_id in (320, 321)
    }
    labels = [(doc_id, 1, int(doc_id in toxic_docs)) for doc_id in range(0, 130, 2)]
    tables = {
        "documents": documents(spark, (clean_docs | toxic_docs | dirty_docs).items()),
        "labels": create_df(spark, "doc_id bigint, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        (df.limit(0) if is_empty else df).write.parquet(f"{tmp_path}/{name}.parquet")

    decoded_df = decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)), load_piece_model()
    )
    expected = clean_docs | {300: "ab", 301: "cd", 310: "ef", 311: "gh", 500: ""}
    assert_rows(decoded_df, [] if is_empty else expected.items())
