"""Compute per-language text likelihoods using naive Bayes over hashed byte n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlore.llm.corpus import sanitize_text
from cartlore.llm.workers import (
    to_list_array,
    sizes_to_offsets,
    sum_segments,
    slice_text_batches,
    flatten_utf8_bytes,
)

# Language code for text whose language is unsupported or cannot be identified.
UNDETERMINED = "und"

_GRAM_BYTES = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS

# Fraction of each language's probability mass that is distributed uniformly to cover unseen n-grams.
_NGRAM_SMOOTHING = 0.1

_SLICE_BYTES = 1 << 20


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as "pt-BR", or null if it is invalid or undetermined."""
    code = F.regexp_extract(
        F.lower(tag.cast("string")), r"^\s*([a-z]{2,8})(?![a-z0-9])", 1
    )
    return F.when(~code.isin("", UNDETERMINED), code)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, and the number of n-grams per text.

    Text is lowercased, and each run of non-letter ASCII acts as a single space. N-grams span only one word and
    its surrounding spaces, so they are unaffected by adjacent noise or foreign words.
    """
    data, sizes = flatten_utf8_bytes(pc.utf8_lower(texts))
    letters = data * ((data - ord("a") < 26) | (data > 127))
    letters = np.insert(letters, sizes_to_offsets(sizes)[1:], 0)
    padded = np.concatenate([np.zeros(_GRAM_BYTES, np.uint8), letters])
    ngrams = letters.astype(np.uint32)
    in_word = np.ones(len(letters), bool)
    for lag in range(1, _GRAM_BYTES):
        prev_bytes = padded[_GRAM_BYTES - lag : -lag]
        in_word &= prev_bytes > 0
        ngrams <<= 8
        ngrams |= prev_bytes * in_word
    is_valid = ngrams > 0
    return (ngrams[is_valid] * np.uint32(0x9E3779B1)) >> (
        32 - _BUCKET_BITS
    ), sum_segments(is_valid, sizes + 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram log-likelihood ratios, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def weigh_texts(self, df: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` with ``n_grams`` and ``log_likelihoods`` (last entry: unknown language).

        N-grams are highly correlated and pages can mix languages, so the summed log-likelihoods are divided by the
        square root of the n-gram count. This lets other signals affect the result for short or mixed-language text.
        """
        passthrough_schema = df.drop("text").schema
        log_ratios_broadcast = df.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                buckets, sizes = _hash_ngrams(batch["text"])
                buckets = buckets.astype(np.intp)
                sums = [
                    sum_segments(ratios.take(buckets), sizes, float)
                    for ratios in log_ratios_broadcast.value
                ]
                scaled = (
                    np.column_stack([*sums, np.zeros(len(batch))])
                    / np.sqrt(np.maximum(sizes, 1))[:, None]
                )
                log_likelihoods = to_list_array(
                    scaled.ravel(), [scaled.shape[1]] * len(batch)
                )
                with_counts = batch.drop_columns("text").append_column(
                    "n_grams", pa.array(sizes)
                )
                yield with_counts.append_column("log_likelihoods", log_likelihoods)

        score_schema = StructType.fromDDL(
            "n_grams bigint, log_likelihoods array<double>"
        )
        return df.mapInArrow(
            score_partition, StructType([*passthrough_schema, *score_schema])
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for language in batch["language"].unique():
            buckets, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            np.add.at(counts[language.as_py()], buckets, 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "language": np.full(len(buckets), language),
                "bucket": buckets,
                "count": bucket_counts[buckets],
            }
        )


def train_language_profiles(
    documents: DataFrame, rows_per_language: int = 10_000, max_languages: int = 256
) -> LanguageProfiles:
    """Train profiles on the full ``text`` of rows labelled with ``lang``. Rows where either is null are skipped.

    Args:
        rows_per_language: languages with more rows are downsampled to about this many, by a hash of the text.
        max_languages: maximum number of labels to train on, since misspelt labels accumulate in a crawl. The most
            frequent are used, with ties broken by code. Other rows are treated as unlabelled and identified as usual.
    """
    labelled = documents.select(
        language_code(F.col("lang")).alias("code"), sanitize_text()
    ).dropna()
    label_counts = (
        labelled.groupBy("code")
        .count()
        .orderBy(F.desc("count"), "code")
        .limit(max_languages)
        .toArrow()
        .sort_by("code")
    )
    indexed_labels = documents.sparkSession.createDataFrame(
        label_counts.append_column("language", pa.array(np.arange(len(label_counts))))
    )
    ngram_counts = (
        labelled.join(F.broadcast(indexed_labels), "code")
        .filter(F.pmod(F.xxhash64("text"), "count") < rows_per_language)
        .select("language", "text")
        .mapInArrow(_count_ngrams, "language bigint, bucket bigint, count bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "smallint(language) AS language",
            "int(bucket) AS bucket",
            "float(count) AS count",
        )
        .toArrow()
    )
    counts = np.zeros((len(label_counts), _BUCKETS), np.float32)
    counts[ngram_counts["language"].to_numpy(), ngram_counts["bucket"].to_numpy()] = (
        ngram_counts["count"].to_numpy()
    )
    has_text = counts.any(axis=1)
    frequencies = counts[has_text] / counts[has_text].sum(axis=1, keepdims=True)
    log_ratios = np.log(
        (1 - _NGRAM_SMOOTHING) * _BUCKETS * frequencies + _NGRAM_SMOOTHING
    )
    return LanguageProfiles(
        tuple(label_counts["code"].filter(has_text).to_pylist()), log_ratios
    )
