"""Sets of word n-grams ("shingles") as sorted 64-bit hashes. Their numeric order is the global n-gram order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cartlore.llm.workers import (
    to_list_array,
    split_lowercase_words,
    sizes_to_offsets,
    mix64,
    slice_text_batches,
)

PARITY_WORDS = 16

# Number of hash ranges (fragments). Each set is split into one segment per range, and hashes spread evenly over them.
SEGMENTS = 8
_SEGMENT_BOUNDARIES = [2**64 * i // SEGMENTS - 2**63 for i in range(1, SEGMENTS)]

_SLICE_BYTES = 4 << 20
_SHINGLES_PER_FRAGMENT = 1 << 21
_MIN_FRAGMENTS = 64

# Sentinel owner for a shingle already known to occur in multiple sets.
_MULTIPLE_OWNERS = 0


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-gram hashes.

    A text with fewer than ``ngram_size`` words yields one shingle, or none if it has no words.
    """
    words, word_counts = split_lowercase_words(texts)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    # Zero-pad each text so that shingles do not cross into the next one.
    padded = np.insert(
        word_hashes, np.repeat(sizes_to_offsets(word_counts)[1:], ngram_size - 1), 0
    )
    hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    starts = sizes_to_offsets(word_counts + ngram_size - 1)
    ngram_counts = np.maximum(word_counts - ngram_size + 1, np.minimum(word_counts, 1))
    return [
        _sorted_unique(hashes[start : start + count].view(np.int64))
        for start, count in zip(starts, ngram_counts)
    ]


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_find_run_starts(sorted_values)]


def _fingerprint_sets(sets: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """Return each set's 128-bit fingerprint, and its first 64 bits as an integer tag for the set's shingles."""
    fingerprints = [xxh3_128_digest(shingles) for shingles in sets]
    return fingerprints, np.frombuffer(b"".join(fingerprints), np.int64)[::2].copy()


def summarise_sets(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Return the ``fingerprint``, ``tag`` and ``size`` of each ``text``'s shingle set, keyed by ``row_key``."""

    def summarise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            sets = build_shingle_sets(chunk["text"], ngram_size)
            fingerprints, tags = _fingerprint_sets(sets)
            sizes = [len(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "fingerprint": fingerprints,
                    "tag": tags,
                    "size": sizes,
                }
            )

    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.mapInArrow(
        summarise_batches,
        f"row_key {key_type}, fingerprint binary, tag bigint, size bigint",
    )


def build_segmented_sets(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Return the ``size``, ``segments`` and ``parity`` of each ``text``'s shingle set, keyed by ``node``.

    Each shingle flips one bit of the parity bitmap, so the Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference.
    """

    def compute_parity(shingles: np.ndarray) -> np.ndarray:
        flip_counts = np.bincount(
            shingles % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
        )
        return np.packbits(flip_counts % 2).view(np.int64)

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            sets = build_shingle_sets(chunk["text"], ngram_size)
            sizes = [len(shingles) for shingles in sets]
            splits = np.stack(
                [np.searchsorted(shingles, _SEGMENT_BOUNDARIES) for shingles in sets]
            )
            segments = to_list_array(
                np.concatenate(sets),
                np.diff(np.column_stack([splits, sizes]), prepend=0).ravel(),
            )
            parities = to_list_array(
                np.concatenate([compute_parity(shingles) for shingles in sets]),
                [PARITY_WORDS] * len(sets),
            )
            columns = {
                "size": sizes,
                "segments": to_list_array(segments, [SEGMENTS] * len(sets)),
                "parity": parities,
            }
            yield pa.record_batch({"node": chunk["node"], **columns})

    return texts.mapInArrow(
        segment_batches,
        "node bigint, size bigint, segments array<array<bigint>>, parity array<bigint>",
    )


def count_unique_shingles(
    texts: DataFrame, ngram_size: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return each set's ``tag`` and ``lone``, a lower bound on the number of shingles found only in that set.

    The first ``sample_fraction`` of the hash space is partitioned into bounded-size fragments, counted independently.
    Shingles are truncated to 32 bits for the shuffle; collisions can only lower the count. They are also deduplicated
    within each slice, so even the most frequent shingle is shuffled at most once per slice.
    """
    num_fragments = max(
        int(sample_fraction * total_shingles) // _SHINGLES_PER_FRAGMENT, _MIN_FRAGMENTS
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            sets = build_shingle_sets(chunk["text"], ngram_size)
            shingles = np.concatenate(sets)
            owners = np.repeat(
                _fingerprint_sets(sets)[1], [len(shingle_set) for shingle_set in sets]
            )
            fragment_ids = (
                (shingles / 2.0**64 + 0.5) * (num_fragments / sample_fraction)
            ).astype(np.int64)
            sampled_indices = np.flatnonzero(fragment_ids < num_fragments)
            unique_indices, resolved_owners = _find_unique_owners(
                shingles[sampled_indices], owners[sampled_indices]
            )
            owners[sampled_indices[unique_indices]] = resolved_owners
            # Preserve text order within each fragment so that equal owners form runs, which compress well.
            indices = np.sort(sampled_indices[unique_indices])
            indices = indices[np.argsort(fragment_ids[indices], kind="stable")]
            ids, sizes = np.unique(fragment_ids[indices], return_counts=True)
            codes = to_list_array(shingles[indices].astype(np.int32), sizes)
            tags = to_list_array(owners[indices], sizes)
            yield pa.record_batch({"fragment": ids, "codes": codes, "owners": tags})

    def count_unique_in_fragment(postings: pa.Table) -> pa.Table:
        codes, owners = (
            postings[name].combine_chunks().flatten().to_numpy()
            for name in ("codes", "owners")
        )
        tags, unique_counts = np.unique(
            _find_unique_owners(codes, owners)[1], return_counts=True
        )
        return pa.table(
            {
                "tag": tags[tags != _MULTIPLE_OWNERS],
                "lone": unique_counts[tags != _MULTIPLE_OWNERS],
            }
        )

    return (
        texts.select("text")
        .mapInArrow(
            emit_postings, "fragment bigint, codes array<int>, owners array<bigint>"
        )
        .groupBy("fragment")
        .applyInArrow(count_unique_in_fragment, "tag bigint, lone bigint")
        .groupBy("tag")
        .agg(F.sum("lone").alias("lone"))
    )


def _find_unique_owners(
    values: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and the owner of each distinct value, using ``_MULTIPLE_OWNERS`` if it has several."""
    order = np.argsort(values)
    starts = _find_run_starts(values[order])
    owners = owners[order]
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return order[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )
