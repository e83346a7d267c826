"""The tokens of a training corpus with their exact counts, and the bounded set of symbols that stand for them.

A token is a word, with A-Z in lower case, or the end of a document. The end and the commonest words each have a
symbol of their own. Every other word, known or not, shares one with words of similar ending, which still tells
of its language and punctuation. Within a symbol, words are as likely as their smoothed counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.llm.recurrent_network import END
from cartlore.llm.workers import (
    split_lowercase_words,
    sizes_to_offsets,
    slice_text_batches,
    flatten_utf8_bytes,
)
from cartlore.operators.lineage import materialize

# Added to every token's count, and given to the unknown word.
SMOOTHING = 0.1

SLICE_BYTES = 10 << 20

_SUFFIX_HASH_BITS = 9
_SUFFIX_BYTES = 3
_FIRST_WORD_SYMBOL = END + 1 + 2**_SUFFIX_HASH_BITS

# No word is empty, so this can stand for the end of a document among the counts.
_END_TOKEN = ""

_MAX_SHORTLISTED_BYTES = 64


@dataclass(frozen=True)
class Lexicon:
    """What the training documents' tokens add up to.

    Attributes:
        counts: each distinct ``word``, its ``ending`` and ``count``. It grows with the corpus and stays distributed.
        shortlist: a bounded copy of its commonest rows, commonest first, that tasks look words up in.
        own_words: the words that have a symbol to themselves.
        masses: the smoothed count of all the tokens behind each symbol.
    """

    counts: DataFrame
    shortlist: pa.Table
    own_words: pa.Array
    masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int


def _hash_suffixes(
    words: pa.Array, chosen: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """The symbol that each chosen word shares with others, unless it has its own."""
    data, sizes = flatten_utf8_bytes(words)
    ends = sizes_to_offsets(sizes)[1:][chosen]
    sizes = sizes[chosen]
    tail = np.zeros(len(sizes), np.uint32)
    for back in range(1, _SUFFIX_BYTES + 1):
        tail <<= 8
        tail |= data.take(ends - back, mode="clip") * (sizes >= back)
    return (
        END + 1 + ((tail * np.uint32(0x9E3779B1)) >> (32 - _SUFFIX_HASH_BITS))
    ).astype(np.int32)


def words_to_symbols(words: pa.Array, own_words: pa.Array) -> np.ndarray:
    symbols = (
        _FIRST_WORD_SYMBOL + pc.index_in(words, own_words).fill_null(-1).to_numpy()
    )
    others = np.flatnonzero(symbols < _FIRST_WORD_SYMBOL)
    symbols[others] = _hash_suffixes(words, others)
    return symbols


def append_end_symbols(symbols: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """The symbols of documents that lie end to end, with ``END`` after each."""
    return np.insert(symbols, sizes_to_offsets(word_counts)[1:], END)


def _count_words_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"word": pa.string(), "ending": pa.int32(), "count": pa.int64()})
    for rows in slice_text_batches(batches, SLICE_BYTES):
        words, counts = split_lowercase_words(rows["text"])[0].value_counts().flatten()
        yield pa.record_batch([words, _hash_suffixes(words), counts], schema=schema)
        yield pa.record_batch([[_END_TOKEN], [END], [len(rows)]], schema=schema)


def count_tokens(texts: DataFrame, own_symbols: int, shortlist_size: int) -> Lexicon:
    """Count every token of every ``text``."""
    partial = texts.select("text").mapInArrow(
        _count_words_in_batches, "word string, ending int, count bigint"
    )
    counts = materialize(
        partial.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    return build_lexicon(counts, own_symbols, shortlist_size)


def build_lexicon(counts: DataFrame, own_symbols: int, shortlist_size: int) -> Lexicon:
    """The lexicon that a stored table of ``Lexicon.counts`` determines."""
    shortlist = _get_most_frequent_words(counts, shortlist_size)
    own_words = pa.array(shortlist["word"][:own_symbols].to_pylist(), pa.string())
    own_counts = shortlist["count"][:own_symbols].to_numpy()

    tokens, kinds = np.zeros((2, _FIRST_WORD_SYMBOL), np.int64)
    for ending, total, distinct in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        tokens[ending], kinds[ending] = total, distinct
    totals = {
        "documents": int(tokens[END]),
        "tokens": int(tokens.sum()),
        "distinct_tokens": int(kinds.sum()),
    }
    np.subtract.at(tokens, _hash_suffixes(own_words), own_counts)
    np.subtract.at(kinds, _hash_suffixes(own_words), 1)
    kinds[END] = 0
    # Each ending also stands for the unknown words that have it.
    masses = np.concatenate([tokens + SMOOTHING * (kinds + 1), own_counts + SMOOTHING])
    return Lexicon(counts, shortlist, own_words, masses, **totals)


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """At most so many short words: all from the lowest count at which they still fit. No task sorts the words."""
    words = counts.filter(
        F.octet_length("word").between(1, _MAX_SHORTLISTED_BYTES)
    ).select("word", "count")
    histogram = (
        words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    fitting = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    chosen = (
        words.filter(F.col("count") >= int(fitting[-1]))
        if len(fitting)
        else words.limit(0)
    )
    return chosen.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
