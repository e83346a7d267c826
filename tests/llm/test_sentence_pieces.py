"""Token ids must match SentencePiece without dropout, and be randomized, reproducible by seed and lossless with it."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartlore.llm import merge_agenda
from cartlore.llm.merge_agenda import PieceVocabulary
from cartlore.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_with_dropout,
    merge_dropout_query,
)
from cartlore.llm.tokenizing import resolve_vocabulary_path
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
)

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    generate_text(0, 2000, language) for language in SYLLABLES
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([" ", " ", "e", "in", "th", "=", "▁"]) | st.text()).map(
        "".join
    )
)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(resolve_vocabulary_path(None, DEFAULT_MODEL).read_bytes())


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, DEFAULT_MODEL))
    )


def make_random_keys(texts: list[str]) -> np.ndarray:
    return np.random.default_rng(0).integers(2**63, size=len(texts))


def test_ids_match_sentencepiece_without_dropout(vocabulary, library):
    texts = [text.replace("▁", "") for text in TEXTS]
    assert vocabulary.encode(
        texts, make_random_keys(texts), 0
    ).to_pylist() == library.encode(texts)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY.filter(bool), st.sampled_from([0, 0.1, 0.5, 1]))
def test_encoding_round_trips_at_any_dropout_rate(vocabulary, library, texts, dropout):
    ids = vocabulary.encode(texts, make_random_keys(texts), dropout)
    assert (
        vocabulary.decode(ids)
        == [library.decode(sequence) for sequence in ids.to_pylist()]
        == texts
    )


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6])
def test_vectorized_merges_match_heap_based_merges(vocabulary, monkeypatch, dropout):
    vectorized_ids = vocabulary.encode(TEXTS, make_random_keys(TEXTS), dropout)
    monkeypatch.setattr(merge_agenda, "_WIDTHS", (1,))
    monkeypatch.setattr(merge_agenda, "_PLACES", 1)
    assert vocabulary.encode(TEXTS, make_random_keys(TEXTS), dropout) == vectorized_ids


def test_dropout_token_count_is_close_to_sentencepiece_sampling(vocabulary, library):
    texts = [generate_text(0, 500)] * 60
    actual = vocabulary.encode(texts, make_random_keys(texts), 0.2).to_pylist()
    reference = library.encode(
        texts, enable_sampling=True, alpha=0.2, nbest_size=-1, num_threads=1
    )
    assert len(set(map(tuple, actual))) == len(texts)
    assert sum(map(len, actual)) == pytest.approx(sum(map(len, reference)), rel=0.02)


def test_edge_case_encoding_round_trips_and_depends_on_seed_not_partitioning(spark):
    df = documents(spark, make_edge_case_rows())
    encoded_df = encode_with_dropout(df, seed=1)
    assert to_multiset(decode_pieces(encoded_df)) == to_multiset(
        (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()
    )
    assert (
        to_multiset(encode_with_dropout(df.repartition(2), seed=1))
        == to_multiset(encoded_df)
        != to_multiset(encode_with_dropout(df))
    )


def test_invalid_ids_decode_to_empty_string_or_replacement_characters(spark):
    # Deliberately corrupted ids: control ids, out-of-range ids and a truncated UTF-8 sequence.
    rows = [(1, None), (2, [1, 2]), (3, [-1, None, 10**10, 0]), (4, [3 + 0xC3])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<long>").coalesce(1)
    )
    assert collect_tuples(decoded_df) == [(1, ""), (2, ""), (3, "�" * 4), (4, "�")]


def test_sample_corpus_encodes_losslessly_and_empty_input_returns_no_rows(
    spark, small_dir, no_documents
):
    assert to_multiset(
        merge_dropout_query(spark, small_dir).select("lossless")
    ).keys() == {(True,)}
    assert encode_with_dropout(no_documents).collect() == []
