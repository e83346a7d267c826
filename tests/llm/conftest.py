from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparison import explain_plan
from tests.llm.corpora import documents


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def without_python(monkeypatch) -> None:
    """Fail if the plan of any Parquet write contains a Python UDF, Cartesian product or nested loop join."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plan = explain_plan(writer._df)
        assert not any(
            operator in plan
            for operator in ("EvalPython", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
