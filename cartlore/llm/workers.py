"""Helpers for the Arrow and NumPy code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def slice_by_weight(
    batch: pa.RecordBatch, weights: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices, each with a total weight of at most ``limit`` plus the weight of its first row."""
    cumulative_weights = np.cumsum(weights.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_weights // limit, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        yield from slice_by_weight(batch, pc.binary_length(batch["text"]), target_bytes)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Split a flat array into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sum_segments(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each contiguous segment of a flat array. Empty segments sum to zero."""
    sums = np.zeros(len(sizes), dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=dtype
    )
    return sums


def flatten_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each text. Texts must be non-null."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the word count of each text. Texts must be non-null."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), sum_segments(
        is_word, parts.value_lengths().to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
