"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

Spark splits the documents into chunks and builds a histogram of chunk lengths, whose size is bounded by the
capacity. ``packing_plan`` uses the histogram to decide which lengths share a sequence. Spark then ranks the
chunks of each length and assigns the n-th chunk to the n-th slot planned for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.corpus import document_id, read_corpus_table, sanitize_text
from cartlore.llm.packing_plan import SequenceRun, plan_sequences
from cartlore.llm.tokenizing import ENCODING_SLICE_BYTES, shared_encoder
from cartlore.llm.workers import sizes_to_offsets, slice_text_batches
from cartlore.operators.lineage import materialize
from cartlore.operators.windows import SlicedWindow, row_number

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    groups: int = 256,
    small_share: float = 0.25,
) -> DataFrame:
    """Assign every document chunk to a position in a sequence of at most ``capacity`` tokens.

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``. Only documents that exceed
    the capacity are split, and only their first chunk may be partial. Null or empty text encodes to just ``end_id``.
    Every row is packed, including duplicate rows and rows with a null id. Chunks of equal length are placed in
    document id order. Other columns are ignored, and empty input returns no rows.

    Args:
        groups: number of sizes that large chunks are rounded to. More groups waste less space but take longer to plan.
        small_share: chunks up to this fraction of the capacity only fill the gaps left by larger chunks.

    Returns:
        ``doc_id``, ``piece`` (0-based chunk index), ``start`` within the document, ``length``, ``ids_crc32``,
        ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers.
    """
    spark = documents.sparkSession
    chunks = _tokenize_and_chunk(documents, capacity, tokenizer_path, end_id)
    chunks = materialize(
        chunks.withColumns(
            {"ids_crc32": F.crc32("ids"), "serial": F.monotonically_increasing_id()}
        )
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    placements = _build_placements(
        spark, plan_sequences(histogram, capacity, groups, int(small_share * capacity))
    )

    sort_keys = ["doc_id", "piece", "ids_crc32", "serial"]
    ranked = SlicedWindow(
        chunks.select("length", *sort_keys), ["length"], sort_keys
    ).with_columns(rank=row_number())
    assignments = (
        ranked.join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "serial",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return chunks.join(assignments, "serial").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _tokenize_and_chunk(
    documents: DataFrame, capacity: int, tokenizer_path: str | None, end_id: int
) -> DataFrame:
    encoder = shared_encoder(documents.sparkSession, tokenizer_path)

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_text_batches(batches, ENCODING_SLICE_BYTES):
            ids = encoder.get().encode(rows["text"], [end_id])
            token_counts = ids.value_lengths().to_numpy()
            chunk_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(rows)), chunk_counts)
            chunk_idx = (
                np.arange(len(row_idx)) - sizes_to_offsets(chunk_counts)[row_idx]
            )
            end = (
                token_counts[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(end, capacity)
            spans = {
                "piece": chunk_idx.astype(np.int32),
                "start": end - length,
                "length": length,
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    **spans,
                    "ids": _ids_to_bytes(ids.values, length),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return documents.select(document_id(), sanitize_text()).mapInArrow(
        chunk_documents, schema
    )


def _ids_to_bytes(ids: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split a flat array of token ids by ``lengths`` into binary values of little-endian 32-bit integers."""
    values = ids.to_numpy().astype("<i4", copy=False)
    offsets = (sizes_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _build_placements(spark: SparkSession, runs: list[SequenceRun]) -> DataFrame:
    """Build a lookup from chunk length and rank range to sequences. The capacity bounds the number of rows."""
    placements = []
    assigned = Counter()
    sequence_id = 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            first_rank = assigned[length] + 1
            assigned[length] += run.sequences * copies
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            assigned[length] + 1,
                            sequence_id,
                            copies,
                            offset,
                        ),
                    )
                )
            )
            offset += length * copies
        sequence_id += run.sequences
    return spark.createDataFrame(
        pa.Table.from_pylist(
            placements, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Returns:
        ``sequence_id``, ``n_tokens``, ``ids``, and the ordered ``doc_ids`` and ``lengths`` of its chunks,
        which a trainer can use to mask cross-document attention.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def sequence_packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the placement of each document chunk."""
    return pack_documents(read_corpus_table(spark, data_dir)).drop("ids")
