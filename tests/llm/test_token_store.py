"""Stored tokens must round-trip exactly, and the ORC layout must support data skipping and parallel reads."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from cartlore.llm.token_store import TokenStore, token_store_query
from tests.comparison import count_scanned_rows, session_settings, collect_tuples
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    plain_ids,
    generate_text,
)
from tests.stops import losing_shuffles


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_documents_round_trip_in_order_despite_shuffle_loss(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((seed * 37 % 101, generate_text(seed), None, None) for seed in range(101)),
    ]
    store = TokenStore(spark, tmp_path)
    with losing_shuffles(spark):
        store.write(documents(spark, rows))
    stored = store.read().orderBy("start").collect()

    assert to_multiset((row.doc_id, row.ids) for row in stored) == to_multiset(
        (doc_id, [*plain_ids(text), 2]) for doc_id, text, *_ in rows
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    assert to_multiset(
        store.read_span(stored[20].start + 1, stored[70].start)
    ) == to_multiset(stored[20:70])
    assert store.read_span(-5, 0).collect() == store.lookup([]).collect() == []
    with pytest.raises(AnalysisException, match="exists"):
        store.write(documents(spark, rows))


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(spark, tmp_path):
    documents_df = spark.range(0, 20_000, 2, 1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    store = TokenStore(spark, tmp_path)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        store.write(
            documents_df,
            stripe_bytes=1 << 16,
            rows_per_index_entry=1000,
            bloom_false_positives=0.001,
        )
    (orc_path,) = tmp_path.glob("tokens/*.orc")
    orc_file = orc.ORCFile(orc_path)

    assert orc_file.nstripes > 3 and orc_file.row_index_stride == 1000
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1 << 16}):
        assert store.read().selectExpr("spark_partition_id()").distinct().count() > 3
    assert [row.doc_id for row in store.lookup([4242]).collect()] == [4242]
    assert count_scanned_rows(store.lookup([4242])) <= 1100
    # This id is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(store.lookup([4243])) <= 1


def test_report_contains_offset_and_checksum_per_document(spark, small_dir):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    report_df = token_store_query(spark, small_dir)
    assert report_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(collect_tuples(report_df)) == expected


def test_empty_input_creates_empty_store(spark, no_documents, tmp_path):
    store = TokenStore(spark, tmp_path)
    store.write(no_documents)
    assert store.read().collect() == []
