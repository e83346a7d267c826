"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartlore.llm.workers import (
    WorkerSingleton,
    to_list_array,
    sizes_to_offsets,
    flatten_utf8_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each encoder call scans the entire cache, so pass this much text per call to amortize the cost.
ENCODING_SLICE_BYTES = 6 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")

# A standalone word that forces the text on either side of it to be tokenized independently.
_SEPARATOR = " x"

_ID_LIST_TYPE = pa.list_(pa.int32())
_CACHE_BYTES = 48 << 20
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 128


def resolve_vocabulary_path(
    path: str | None, default_name: str = DEFAULT_VOCABULARY
) -> Path:
    """Return ``path`` if given, otherwise the default vocabulary file under ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a word's ids do not depend on its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    extras = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    affixes = (model.get("continuing_subword_prefix"), model.get("end_of_word_suffix"))
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(extras + affixes)
    )


class Encoder:
    """Encodes text to the same ids as the underlying tokenizer, without adding special tokens.

    Most words in a corpus are repeats. With byte-level BPE, each word is therefore tokenized once
    and then served from a size-bounded cache, which is several times faster.

    Args:
        tokenizer_json: the contents of the vocabulary file.
        special_as_text: whether to encode special token strings in the input as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._by_word = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cache = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _ID_LIST_TYPE)}
        )

    def encode(self, texts: pa.Array, suffix: Sequence[int] = ()) -> pa.ListArray:
        """Return the token ids of each text with ``suffix`` appended. Texts must be non-null."""
        ids = self._encode(texts, suffix)
        # Arrow's memory pool would otherwise retain freed buffers, which neither NumPy nor the tokenizer can reuse.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode(self, texts: pa.Array, suffix: Sequence[int]) -> pa.ListArray:
        prefixes, words, word_counts = self._split(texts)
        words = words.dictionary_encode()
        id_lists = pa.concat_arrays(
            [
                self._ids_of(words.dictionary),
                self._tokenize(prefixes.to_pylist()),
                pa.array([suffix], _ID_LIST_TYPE),
            ]
        )
        # Reassemble each text by gathering its prefix, its words and the suffix from id_lists.
        offsets = sizes_to_offsets(word_counts + 2)
        take_indices = np.full(offsets[-1], -1, np.int32)
        take_indices[offsets[:-1]] = len(words.dictionary) + np.arange(len(texts))
        take_indices[offsets[1:] - 1] = len(id_lists) - 1
        take_indices[take_indices < 0] = words.indices.to_numpy()
        ordered_ids = id_lists.take(take_indices)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(offsets), ordered_ids.values
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return each text's prefix before its first word boundary, the remaining words, and per-text word counts.

        Byte-level BPE has a boundary at a space not followed by whitespace, and between an ASCII letter
        and a following ASCII non-letter. Words are therefore cached without their punctuation.
        """
        data, sizes = flatten_utf8_bytes(texts)
        is_splittable = np.full(len(texts), self._by_word)
        for added_token in self._added:
            is_splittable &= ~pc.match_substring(texts, added_token).to_numpy(
                zero_copy_only=False
            )
        text_offsets = sizes_to_offsets(sizes)
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = np.isin(
            data[spaces + 1], _WHITESPACE_LEAD_BYTES, invert=True, kind="table"
        )
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[text_offsets] = is_boundary[text_offsets - 1] = False
        boundaries = np.flatnonzero(is_boundary[:-1] & np.repeat(is_splittable, sizes))
        first_boundary = np.searchsorted(boundaries, text_offsets)
        segment_offsets = np.insert(boundaries, first_boundary, text_offsets).astype(
            np.int32
        )
        is_prefix = np.insert(
            np.zeros(len(boundaries), bool), first_boundary[:-1], True
        )
        segments = pa.StringArray.from_buffers(
            len(is_prefix), pa.py_buffer(segment_offsets), pa.py_buffer(data)
        )
        return (
            segments.filter(is_prefix),
            segments.filter(~is_prefix),
            np.diff(first_boundary),
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. The cache evicts newest first, as early words tend to be common."""
        while self._cache.nbytes > _CACHE_BYTES:
            self._cache = self._cache.slice(0, len(self._cache) * 3 // 4)
        word_indices = pc.index_in(self._cache["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._cache) + np.arange(len(misses))
        self._cache = pa.concat_batches(
            [
                self._cache,
                pa.record_batch({"word": misses, "ids": self._tokenize_words(misses)}),
            ]
        )
        return self._cache["ids"].take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in concatenated batches, then recover the word boundaries from token byte lengths."""
        separators = pc.if_else(
            pc.match_substring_regex(words, r"^ [\pL\pN]"), "", _SEPARATOR
        )
        strings = pc.binary_join_element_wise(separators, words, "").to_numpy(
            zero_copy_only=False
        )
        joined = [
            "".join(strings[i : i + _WORDS_PER_STRING])
            for i in range(0, len(strings), _WORDS_PER_STRING)
        ]
        ids = self._tokenize(joined).values.to_numpy()
        sizes = np.column_stack(
            [pc.binary_length(separators), pc.binary_length(words)]
        ).ravel()
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes)
        )
        return to_list_array(ids, np.diff(token_offsets)).take(
            np.arange(1, len(sizes), 2)
        )

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        batches = (
            texts[i : i + _STRINGS_PER_CALL]
            for i in range(0, len(texts), _STRINGS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            (encoding.ids for encoding in chain.from_iterable(encoded)), _ID_LIST_TYPE
        )


def shared_encoder(
    spark: SparkSession, path: str | None, special_as_text: bool = False
) -> WorkerSingleton[Encoder]:
    """Return a per-worker encoder for use in tasks. Only the driver needs the vocabulary file."""
    return WorkerSingleton(
        spark,
        Encoder,
        resolve_vocabulary_path(path).read_text(encoding="utf-8"),
        special_as_text,
    )
