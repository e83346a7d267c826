"""Helpers for reading corpus tables and joining operator results back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. Each key sets three bits.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_MASK_EXPR = "shiftleft(1L, hash(row_key)) | shiftleft(1L, hash(row_key, 1)) | shiftleft(1L, hash(row_key, 2))"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def row_key(*content_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a content hash, which distinguishes rows that share an id."""
    # Cast to the exact type the key has when read back, so that joins preserve partitioning by it.
    return (
        F.struct(document_id(), F.xxhash64(*content_columns))
        .cast("struct<doc_id:bigint,content:bigint>")
        .alias("row_key")
    )


def join_row_results(
    documents: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, which must be unique on ``row_key``.

    The original columns are nested in a ``document`` struct to avoid name collisions.
    """
    return documents.select(key, F.struct("*").alias("document")).join(
        results, "row_key", how
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter on ``keys_df.row_key`` to reduce the shuffle in a later exact join.

    The result may include false positives. The filter size is fixed, so their rate rises beyond about ten million keys.
    """
    word_index = F.pmod(F.xxhash64("row_key"), F.lit(_BLOOM_FILTER_WORDS))
    mask = F.expr(_BLOOM_MASK_EXPR)
    bloom = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        mask.bitwiseAND(F.col("filter_bits")) == mask
    )
    return df.join(F.broadcast(bloom), might_contain, "left_semi")
