"""The caching encoder must produce the same token ids as running the tokenizer on the full text."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlore.llm import tokenizing
from cartlore.llm.tokenizing import Encoder, resolve_vocabulary_path
from cartlore.llm.workers import split_lowercase_words, slice_text_batches
from tests.llm.corpora import EDGE_CASE_TEXTS, plain_ids, generate_text, split_words

TEXTS = [text or "" for text in EDGE_CASE_TEXTS]
FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "'",
    "s",
    "ll",
    "é",
    "7",
    "…",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "x", ".", "<|endoftext|>"]) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(resolve_vocabulary_path(None).read_text())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string()), [2]).to_pylist() == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_cache_overflow_does_not_change_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    for seed in range(4):
        texts = [generate_text(seed, 500), *TEXTS]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == list(
            map(plain_ids, texts)
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = resolve_vocabulary_path(None, "word_bpe_49k.json").read_text()
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        TEXTS, add_special_tokens=False
    )
    assert Encoder(tokenizer_json).encode(pa.array(TEXTS)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_whitespace_splitting_and_lowercasing_are_ascii_only():
    words, counts = split_lowercase_words(pa.array(TEXTS))
    assert words.to_pylist() == [
        word for text in TEXTS for word in split_words(text, lower=True)
    ]
    assert counts.tolist() == [len(split_words(text)) for text in TEXTS]


def test_batch_slices_preserve_rows_and_fit_size_limit_excluding_first_row():
    texts = ["", "x" * 25, *["abc"] * 9, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(rows[1:])) <= 10 for rows in slices)
