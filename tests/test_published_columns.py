"""Test that each query's output matches its published schema: column names, order and types."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cartlore.cli import find_queries

PUBLISHED_COLUMNS = ConfigParser()
PUBLISHED_COLUMNS.read(Path(__file__).with_name("published_columns.ini"))


@pytest.fixture(scope="module")
def results(spark, empty_dir) -> dict[str, Future]:
    queries = find_queries()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(queries[name], spark, empty_dir)
            for name in PUBLISHED_COLUMNS["columns"]
        }


@pytest.mark.parametrize("name", PUBLISHED_COLUMNS["columns"])
def test_query_output_matches_published_schema(results, name):
    expected_schema = StructType.fromDDL(PUBLISHED_COLUMNS["columns"][name])
    assert results[name].result().dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
