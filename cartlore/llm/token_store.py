"""ORC storage for tokenized documents, sorted by document id.

A store is a directory with two tables. ``tokens`` is range-partitioned by document id, with one file per shard.
ORC stores the token ids as run-length encoded integers, in stripes that tasks can read in parallel. Its row
index and Bloom filters on ``doc_id`` let a lookup skip files, stripes and row groups. ``shards`` holds each
shard's start offset in the global token stream. It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.llm.corpus import document_id, read_corpus_table, sanitize_text
from cartlore.llm.tokenizing import ENCODING_SLICE_BYTES, shared_encoder
from cartlore.llm.workers import sizes_to_offsets, slice_text_batches
from cartlore.operators.lineage import new_scratch_path

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = (
    "shard int, n_documents bigint, shard_tokens bigint, shard_start bigint"
)


class TokenStore:
    """Reads and writes tokenized documents at a Spark-accessible path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tokens_path = f"{path}/tokens"
        self._shards_path = f"{path}/shards"

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str | None = None,
        eos_token_id: int = 2,
        stripe_bytes: int = 16 << 20,
        rows_per_index_entry: int = 1000,
        bloom_false_positives: float = 0.01,
    ) -> None:
        """Tokenize each ``text``, append ``eos_token_id``, and write the ids. Never overwrites an existing store.

        Null text is treated as empty, and text is never truncated. Rows are not deduplicated. Rows with
        the same document id are stored consecutively in a deterministic order, and null ids sort last.
        Other columns are ignored, and empty input produces an empty store.
        """
        encoder = shared_encoder(self._spark, tokenizer_path)

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
                ids = encoder.get().encode(batch["text"], [eos_token_id])
                offsets = tokens_written + sizes_to_offsets(
                    ids.value_lengths().to_numpy()
                )
                tokens_written = offsets[-1]
                position_cols = {
                    "shard": batch["shard"],
                    "shard_offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **position_cols, "ids": ids}
                )

        # Sort before encoding: text is smaller than its token ids, and range sampling would encode it twice.
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        (
            documents.select(document_id(), sanitize_text())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", F.spark_partition_id())
            .mapInArrow(encode_partition, _TOKENS_SCHEMA)
            .write.option("orc.stripe.size", stripe_bytes)
            .option("orc.rows.between.memory.checks", rows_per_index_entry)
            .option("orc.row.index.stride", rows_per_index_entry)
            .option("orc.bloom.filter.columns", "doc_id")
            .option("orc.bloom.filter.fpp", bloom_false_positives)
            .orc(self._tokens_path, compression="zstd")
        )
        self._write_shards()

    def read(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` offset in the global token stream, ``n_tokens`` and ``ids``."""
        return self._located(self._tokens())

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Return the documents with the given ids, skipping row groups ruled out by the index or Bloom filter."""
        return self._located(self._tokens().filter(F.col("doc_id").isin(list(doc_ids))))

    def read_span(self, start: int, end: int) -> DataFrame:
        """Return the documents that overlap the token offset range ``[start, end)``."""
        overlapping_shards = self._shards().filter(
            _overlaps("shard_start", "shard_tokens", start, end)
        )
        first_shard, last_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        candidates = self._tokens().filter(
            F.col("shard").between(first_shard, last_shard)
        )
        return self._located(candidates).filter(
            _overlaps("start", "n_tokens", start, end)
        )

    def _tokens(self) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).orc(self._tokens_path)

    def _shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARDS_SCHEMA).orc(self._shards_path)

    def _write_shards(self) -> None:
        """Write the shard index. With one row per sort task, it is small enough for a global window and a broadcast."""
        shard_totals = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.count("*").alias("n_documents"),
                F.sum("n_tokens").alias("shard_tokens"),
            )
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_totals.withColumn("shard_start", shard_start).write.orc(self._shards_path)

    def _located(self, tokens: DataFrame) -> DataFrame:
        return tokens.join(F.broadcast(self._shards()), "shard").selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
        )


def _overlaps(offset_col: str, length_col: str, start: int, end: int) -> Column:
    return F.greatest(F.col(offset_col), F.lit(start)) < F.least(
        F.col(offset_col) + F.col(length_col), F.lit(end)
    )


def _compute_checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    bounds = pairwise(sizes_to_offsets(ids.value_lengths().to_numpy()))
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
    )


def token_store_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus's token ids to ORC, then read them back and report each document's offset and checksum."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark))
    store.write(read_corpus_table(spark, data_dir))
    checksum_udf = F.arrow_udf(_compute_checksums, "bigint")
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum_udf("ids").alias("ids_crc32")
    )
