from __future__ import annotations

import struct
from random import Random

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.documents import read_table
from quayside.llm.piece_model import PieceType, Piece, PieceModel
from quayside.llm.piece_trie import DoubleArrayTrie
from quayside.llm.queries import (
    load_piece_model,
    sentence_piece_ids,
    get_tokenizer_path,
)
from quayside.llm.sentence_pieces import decode_documents, encode_documents
from tests.llm.corpus import documents, generate_edge_case_rows
from tests.support import assert_rows

_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=5).map(bytes)


@given(st.sets(_BYTES, max_size=30), _BYTES)
def test_trie_finds_all_matching_keys_at_every_offset(keys, text):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    data = np.frombuffer(text, np.uint8)
    matches = DoubleArrayTrie.build(key_to_id).prefixes(
        data, np.arange(len(data)), data * 0 + len(data)
    )
    spans = ((start, end) for end in range(len(text) + 1) for start in range(end))
    expected = {(start, end, key_to_id.get(text[start:end])) for start, end in spans}
    assert {*zip(*matches, strict=True)} == {
        match for match in expected if match[2] is not None
    }


def _serialize_unigram_model(model) -> bytes:
    """Serialize the vocabulary and ``model``'s scores as a SentencePiece unigram model file."""
    processor = sentencepiece.SentencePieceProcessor(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    entries = []
    for piece_id, score in enumerate(model.scores):
        text = processor.id_to_piece(piece_id).encode()
        piece_type = (
            1 + processor.is_unknown(piece_id) + 2 * processor.is_control(piece_id)
        )
        piece_type = PieceType.BYTE if processor.is_byte(piece_id) else piece_type
        entry = b"\n%c%b\x15%b\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        entries.append(b"\n%c%b" % (len(entry), entry))
    unigram_with_byte_fallback = b"\x12\x05\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x1a\x02\x20\x00"
    return b"".join([*entries, unigram_with_byte_fallback, preserve_whitespace])


def test_query_scores_at_least_as_high_as_reference_unigram_encoder(
    spark, sample_dir, tmp_path
):
    model = load_piece_model()
    (tmp_path / "unigram.model").write_bytes(_serialize_unigram_model(model))
    assert np.array_equal(
        PieceModel.load(f"{tmp_path}/unigram.model").scores, model.scores
    )
    reference = sentencepiece.SentencePieceProcessor(f"{tmp_path}/unigram.model")
    docs_df = read_table(spark, sample_dir, "documents")
    rows = sentence_piece_ids(spark, sample_dir).join(docs_df, "doc_id").collect()
    exact_matches = 0
    for row in rows:
        expected = reference.encode(row.text)
        # The reference encoder sums in single precision, so it breaks near ties differently.
        assert (
            -1e-6
            <= model.scores[row.token_ids].sum() - model.scores[expected].sum()
            < 0.5
        )
        assert row.round_trips and reference.decode(row.token_ids) == row.text
        exact_matches += row.token_ids == expected
    assert len(rows) == docs_df.count() and exact_matches > 0.9 * len(rows)


def test_edge_case_texts_round_trip(spark):
    rows = generate_edge_case_rows(Random(1)) + [
        (1, " a  b "),
        (2, " " * 99),
        (3, "𓀀\r\n<s>"),
        (4, "ab" * 20_000),
    ]
    model = load_piece_model()
    docs_df = documents(spark, rows)
    encoded_df = encode_documents(docs_df, model)
    assert encoded_df.filter("NOT round_trips OR n_tokens != size(token_ids)").isEmpty()
    assert_rows(
        decode_documents(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert (
        decode_documents(encode_documents(docs_df.limit(0), model), model).collect()
        == []
    )


def test_selects_highest_scoring_segmentation_and_marks_unknown_tokens(spark):
    scores = {"▁": -1, "a": -3, "b": -3, "c": -9, "ab": -2, "bc": -2, "c▁a": -1}
    special_pieces = [
        Piece("<unk>", 0, PieceType.UNKNOWN),
        Piece("<s>", 0, PieceType.CONTROL),
    ]
    model = PieceModel(
        [*special_pieces, *map(Piece, scores, scores.values())], squeezes_spaces=True
    )
    encoded_df = encode_documents(
        documents(spark, enumerate(["abc", " c  a", "aé", None])), model
    )
    expected = [([2, 3, 7], True), ([2, 8], False), ([2, 3, 0], False), ([], True)]
    assert_rows(encoded_df.select("token_ids", "round_trips"), expected)
    edge_case_rows = [(1, [1, 2, 3, 99, None]), (2, None)]
    edge_case_df = spark.createDataFrame(
        edge_case_rows, "doc_id int, token_ids array<int>"
    )
    assert_rows(decode_documents(edge_case_df, model), [(1, "a ⁇  ⁇ "), (2, "")])
