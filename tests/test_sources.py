"""Tests for schema enforcement, atomic table writes and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartlore.operators.lineage import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from cartlore.sources.files import Folder
from cartlore.sources.readers import (
    SchemaError,
    conform_schema,
    create_dataframe,
    read_stream,
    read_table,
)
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS
from cartlore.sources.tables import Table
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


def test_conform_schema_reorders_widens_and_drops_extra_columns(spark):
    df = spark.sql(
        "SELECT 1 extra, 2.5 discount_percent, NULL unit_price, 3S quantity, 4 product_id, 5 order_id, 6 order_item_id"
    )
    conformed_df = conform_schema(df, ORDER_ITEMS)
    assert conformed_df.schema.simpleString() == ORDER_ITEMS.schema.simpleString()
    assert collect_tuples(conformed_df) == [(6, 5, 4, 3, None, 2.5)]


@pytest.mark.parametrize(
    ("column", "kind"),
    [
        ("unit_price", "double"),
        ("unit_price", "decimal(10,3)"),
        ("quantity", "bigint"),
        ("order_id", "string"),
    ],
)
def test_conform_schema_rejects_lossy_casts(spark, column, kind):
    df = create_dataframe(spark, [], ORDER_ITEMS).withColumn(
        column, F.col(column).cast(kind)
    )
    with pytest.raises(SchemaError, match=column):
        conform_schema(df, ORDER_ITEMS)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_missing_column_raises_schema_error(spark, tmp_path, read):
    incomplete_df = create_dataframe(spark, [{"order_id": 1}], ORDERS).drop("ship_date")
    incomplete_df.write.parquet(str(tmp_path / "shop_orders.parquet"))
    with pytest.raises(SchemaError, match="ship_date"):
        read(spark, tmp_path, ORDERS)


def test_create_dataframe_allows_missing_columns_and_rejects_unknown_columns(spark):
    df = create_dataframe(
        spark, [{"order_id": 1, "order_date": date(2025, 1, 1)}], ORDERS
    )
    assert collect_tuples(df) == [(1, None, date(2025, 1, 1), None, None)]
    with pytest.raises(SchemaError, match="colour"):
        create_dataframe(spark, [{"colour": "red"}], ORDERS)


def test_failed_write_leaves_data_and_commit_metadata_unchanged(table, pairs):
    table.replace(pairs(("a", 1)), {"step": 1})
    with pytest.raises(PySparkException):
        table.replace(
            pairs(("b", 2)).withColumn("value", F.raise_error("stopped").cast("int")),
            {"step": 2},
        )
    assert (collect_tuples(table.read()), table.mark("step")) == ([("a", 1)], 1)


def test_reads_have_snapshot_isolation(table, pairs):
    table.append(pairs(("a", 1)))
    table.append(pairs(("b", 2)))
    snapshot_df = table.read()
    table.replace(pairs(("c", 3)))
    assert sorted(collect_tuples(snapshot_df)) == [("a", 1), ("b", 2)]
    assert collect_tuples(table.read()) == [("c", 3)]


def test_merge_and_compaction_preserve_latest_upsert(table, pairs):
    latest_by_key = {"kept": 0, "gone": 0, None: 0}
    table.replace(pairs(*latest_by_key.items()))
    for key, value in [
        ("gone", None),
        *((key, value) for value in range(6) for key in ("a", None, "b")),
        ("a", None),
    ]:
        table.upsert(pairs((key, value)), ["key"], remove_when=F.isnull("value"))
        latest_by_key[key] = value
    expected = [
        (key, value) for key, value in latest_by_key.items() if value is not None
    ]

    assert len(table.folders()) < 10
    assert_same_rows(collect_tuples(table.read()), expected)
    table.append(pairs(("gone", 9)))
    table.compact()
    assert len(table.folders()) == 1
    assert_same_rows(collect_tuples(table.read()), [*expected, ("gone", 9)])


def test_small_appends_are_merged_without_rewriting_base_data(table, pairs):
    table.replace(pairs(("first", 0)))
    base_folder = table.folders()[0]
    for value in range(9):
        table.append(pairs(("later", value)))
    assert len(table.folders()) == 3 and table.folders()[0] == base_folder
    assert_same_rows(
        collect_tuples(table.read()),
        [("first", 0), *(("later", value) for value in range(9))],
    )


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table, pairs):
    table.replace(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)), partition_by="key")
    table.replace_partitions(pairs(("a", 2), ("c", 2)), ["a", "b"])
    assert_same_rows(collect_tuples(table.read()), [("a", 2), ("c", 1), (None, 1)])
    table.replace_partitions(pairs((None, 3)), [None])
    assert_same_rows(collect_tuples(table.read()), [("a", 2), ("c", 1), (None, 3)])


def test_missing_table_and_schema_mismatch_raise_errors(table, pairs):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs())
    with pytest.raises(ValueError, match="holds"):
        table.append(pairs().withColumn("value", F.lit("text")))


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_retained_result_outlives_scope_and_release_deletes_only_materialized_files(
    spark, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    with scratch_scope(spark) as retain:
        retained_df = retain(materialize(source_df))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, retained_df)]
    assert retained_df.count() == 1
    release(source_df, retained_df)
    assert [file.exists() for file in files] == [True, False]


def test_latest_version_lookup_uses_few_existence_checks(spark, tmp_path, monkeypatch):
    (tmp_path / "_manifests").mkdir()
    for version in range(1, 1001):
        (tmp_path / f"_manifests/{version:010d}.json").touch()
    calls, original_holds = [], Folder.holds
    monkeypatch.setattr(
        Folder,
        "holds",
        lambda folder, name: calls.append(name) or original_holds(folder, name),
    )
    assert Table(spark, tmp_path).version() == 1000 and len(calls) <= 20


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
