"""Encode and decode documents with a SentencePiece BPE model, using seeded BPE-dropout.

Dropout exposes a model to many segmentations of the same words, which makes it more robust to rare spellings. Text
is not normalized, and out-of-vocabulary characters, including a literal U+2581, use byte fallback. Every
segmentation therefore decodes to exactly the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.corpus import document_id, read_corpus_table, sanitize_text
from cartlore.llm.merge_agenda import PieceVocabulary
from cartlore.llm.tokenizing import resolve_vocabulary_path
from cartlore.llm.workers import WorkerSingleton, slice_by_weight, slice_text_batches

DEFAULT_MODEL = "piece_bpe_32k.model"

# Small enough for a slice's working arrays to fit in the CPU cache.
_SLICE_BYTES = 256 << 10


def _shared_vocabulary(
    spark: SparkSession, model_path: str | None
) -> WorkerSingleton[PieceVocabulary]:
    return WorkerSingleton(
        spark,
        PieceVocabulary,
        resolve_vocabulary_path(model_path, DEFAULT_MODEL).read_bytes(),
    )


def encode_with_dropout(
    documents: DataFrame,
    dropout: float = 0.1,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text`` in full, skipping each candidate merge with probability ``dropout``.

    Token ids depend only on the seed, the ``doc_id`` and the text, so task retries are deterministic; use a
    different seed for each epoch. Null text is treated as empty and yields no ids. Each input row produces one
    output row, including duplicates and rows with a null id. Ties between merges go to the leftmost. Other columns
    are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``n_tokens``, ``ids``, and ``lossless``: whether the ids decode to the original text.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    vocabulary = _shared_vocabulary(documents.sparkSession, model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, _SLICE_BYTES):
            texts = chunk["text"].to_pylist()
            ids = vocabulary.get().encode(texts, chunk["key"].to_numpy(), dropout)
            lossless = [
                decoded == text
                for decoded, text in zip(vocabulary.get().decode(ids), texts)
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "lossless": lossless}
            )

    keyed = documents.select(
        document_id(),
        sanitize_text(),
        F.xxhash64(F.lit(seed), document_id()).alias("key"),
    )
    encoded = keyed.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, lossless boolean"
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "lossless"
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, and control ids are skipped. Null or out-of-range elements and invalid
    UTF-8 bytes decode to the replacement character.
    """
    vocabulary = _shared_vocabulary(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                batch, batch["ids"].value_lengths(), _SLICE_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": vocabulary.get().decode(chunk["ids"]),
                    }
                )

    ids = F.col("ids").cast("array<bigint>")
    return encoded.select(document_id(), ids).mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def merge_dropout_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids with 10% BPE-dropout and a round-trip check."""
    return encode_with_dropout(read_corpus_table(spark, data_dir))
