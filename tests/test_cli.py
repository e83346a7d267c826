"""Tests for the CLI, including that its help text and the README list every query."""

from __future__ import annotations

from pathlib import Path

import pytest

from cartlore.cli import build_parser, find_queries, main
from cartlore.sources.tables import Table
from cartlore.sql import load_statement
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


def test_help_and_readme_list_every_query():
    usage = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in find_queries()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_saves_report_for_as_of_date(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "report")
    main(
        [
            "next_purchase_prediction",
            small_dir,
            "--as-of",
            "2025-03-15",
            "--save",
            output_path,
        ]
    )
    sql = load_statement("next_purchase_prediction").replace("2025-01-01", "2025-03-15")
    assert_matches_sql(spark.read.parquet(output_path), small_dir, sql)


@pytest.mark.usefixtures("spark")
def test_csv_output_is_readable_by_other_tools(small_dir, tmp_path):
    main(
        [
            "cohort_sizes",
            small_dir,
            "--save",
            str(tmp_path / "sizes"),
            "--format",
            "csv",
        ]
    )
    saved_rows = run_sql(small_dir, f"FROM '{tmp_path}/sizes/*.csv'")
    assert_same_rows(saved_rows, run_sql(small_dir, load_statement("cohort_sizes")))


def test_job_requires_and_writes_to_output_dir(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["customer_profile", small_dir])
    main(["customer_profile", small_dir, "--output-dir", str(tmp_path)])
    assert "favourite_category" in capsys.readouterr().out
    assert_matches_sql(
        Table(spark, tmp_path / "customer_profile").read(),
        small_dir,
        load_statement("customer_profile"),
    )
