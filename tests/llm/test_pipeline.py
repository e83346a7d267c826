"""Test that each pipeline stage applies its filters and transformations and leaves clean documents unchanged."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from cartlore.cli import build_parser, find_queries
from cartlore.operators.lineage import materialize
from tests.llm.corpora import (
    CLASHING_NAMES,
    SYLLABLES,
    make_edge_case_rows,
    documents,
    plain_tokenizer,
    generate_text,
)

CLEAN_ROWS = [
    (key, generate_text(key, 150, lang), lang, f"site {key % 12}")
    for key, lang in enumerate([*SYLLABLES] * 20)
]
BOILERPLATE_LINE = "\nall thest ingly reserved"
DIRTY_ROWS = [
    *(
        (100 + site, generate_text(100 + site) + BOILERPLATE_LINE, "en", f"site {site}")
        for site in range(12)
    ),
    (200, generate_text(200).upper(), "en", "site 0"),
    (
        201,
        generate_text(201).translate(str.maketrans("thinerasoglywu", "бвгджзклмнпрст")),
        None,
        "site 0",
    ),
    (202, generate_text(202, 150, "fr"), "en", "site 0"),
    (203, CLEAN_ROWS[0][1], "en", "site 5"),
    (204, CLEAN_ROWS[3][1] + " one more", "en", "site 5"),
    *(
        (300 + site, generate_text("syndicated"), "en", f"site {site}")
        for site in range(12)
    ),
]


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list]:
    docs_df = input_df = documents(
        spark, CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows()
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [
        {row[0] for row in rows}
        for rows in (CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows(), *outputs.values())
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        {200, *range(9000, 9012)},
        {201},
        set(range(301, 312)),
        {203, 204},
        set(),
    ]


def test_modifies_only_expected_texts_and_labels(outputs):
    rows = outputs["near_duplicates"]
    rows_by_id = {row.doc_id: row for row in rows}
    assert all(
        rows_by_id[row[0]] == (*row, len(row[1]), *CLASHING_NAMES) for row in CLEAN_ROWS
    )
    assert (rows_by_id[100].text, rows_by_id[100].n_chars) == (
        generate_text(100),
        len(generate_text(100)),
    )
    assert rows_by_id[202].lang == "fr"
    assert rows_by_id[300].text == generate_text("syndicated")
    assert sorted(row.text for row in rows if row.doc_id == 9100) == sorted(
        [generate_text("twice"), generate_text("namesake")]
    )


def test_packed_tokens_decode_to_cleaned_text(outputs):
    (piece,) = (row for row in outputs["packing"] if row.doc_id == 100)
    assert plain_tokenizer().decode(
        np.frombuffer(piece.ids, "<u4")[:-1].tolist()
    ) == generate_text(100)


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, tmp_path).collect() == []


def test_help_and_readme_list_every_corpus_query():
    usage = build_parser(["cartlore.llm"]).format_help()
    readme = Path(corpus_pipeline.__file__).with_name("README.md").read_text()
    assert [
        name
        for name in find_queries(["cartlore.llm"])
        if name not in usage or f"`{name}`" not in readme
    ] == []
