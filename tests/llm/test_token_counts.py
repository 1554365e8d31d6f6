from __future__ import annotations

from random import Random

import pytest
from tokenizers import Tokenizer

from quayside.llm.queries import get_tokenizer_path
from quayside.llm.token_counts import TokenLedger, count_tokens, read_ranks
from tests.llm.corpus import documents, generate_edge_case_rows
from tests.support import SimulatedJobFailure, assert_rows, create_df, stop_at


def _entries(spark, *rows):
    schema = (
        "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
    )
    return create_df(spark, schema, rows).selectExpr(
        "*", "1L AS documents", "4 * tokens AS bytes"
    )


def _create_doc_ids_df(spark, *doc_ids):
    return create_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def _totals(ledger):
    return ledger.totals().drop("bytes")


def test_token_counts_match_reference_tokenizer_on_full_texts(spark):
    rng = Random(1)
    fragments = [" ", "  ", "\n", "\xa0", "it", "'s", "é", "7", "<|endoftext|>"]
    rows = generate_edge_case_rows(rng) + [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(200)
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'web' AS source", "NULL AS lang")
    ranks = {"v1": read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))}
    reference = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    expected = [
        (n, len((text or "").encode()), len(reference.encode(text or "")))
        for n, text in rows
    ]
    assert_rows(
        count_tokens(docs_df, ranks).select("doc_id", "bytes", "tokens"), expected
    )
    assert count_tokens(docs_df.limit(0), ranks).collect() == []


def test_totals_reflect_inserts_revisions_and_deletes(spark, like_a_cluster, database):
    ledger = TokenLedger(database)
    assert ledger.commit("nothing") and _totals(ledger).collect() == []
    initial_rows = [
        (1, "a", "en", "v1", 10),
        (1, "a", "en", "v2", 8),
        (2, "a", "en", "v1", 5),
    ]
    initial_rows += [(3, None, None, "v1", 7)] * 2 + [(None, "a", "en", "v1", 1)]
    ledger.commit(1, inserts=_entries(spark, *initial_rows))
    ledger.commit(2, revisions=_entries(spark, (1, "b", "en", "v1", 12)))
    expected = [
        ("a", "en", "v1", 2, 6),
        ("a", "en", "v2", 1, 8),
        ("b", "en", "v1", 1, 12),
    ]
    assert_rows(_totals(ledger), [*expected, (None, None, "v1", 2, 14)])
    grand_totals_df = (
        ledger.rollup()
        .filter("level = 'all'")
        .select("tokenizer", "documents", "tokens")
    )
    assert_rows(grand_totals_df, [("v1", 5, 32), ("v2", 1, 8)])

    ledger.commit("a/b 3", deletes=_create_doc_ids_df(spark, 1, 1, 3, 99, None))
    ledger.commit(4, deletes=_create_doc_ids_df(spark, 1))
    assert_rows(_totals(TokenLedger(database)), [("a", "en", "v1", 2, 6)])


@pytest.mark.parametrize("finished", [False, True])
@pytest.mark.parametrize("table", ["token_journal", "token_totals"])
def test_commit_is_idempotent_across_failures_and_retries(
    spark, database, table, finished
):
    batch_df = _entries(spark, (1, "a", "en", "v1", 10))
    with stop_at(table, finished), pytest.raises(SimulatedJobFailure):
        TokenLedger(database).commit(1, inserts=batch_df)
    TokenLedger(database).commit(1, inserts=batch_df)
    assert not TokenLedger(database).commit(1, inserts=batch_df)
    assert_rows(_totals(TokenLedger(database)), [("a", "en", "v1", 1, 10)])
