"""Test that a line is removed if and only if it occurs on enough distinct sites, regardless of repeats within a site."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartlore.llm import boilerplate
from cartlore.sql import load_statement
from tests.comparison import assert_matches_sql, collect_tuples
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.usefixtures("without_python")


def reference_remove_shared_lines(
    rows: list[tuple], min_sites: int
) -> list[str | None]:
    sites_by_line = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line] |= {source} - {None} if split_words(line) else set()
    return [
        text
        and "\n".join(x for x in text.split("\n") if len(sites_by_line[x]) < min_sites)
        for _, text, *_ in rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_boilerplate_removal_matches_reference(spark):
    rows = make_edge_case_rows() + [
        (key, f"house style\n{generate_text(key)}\nalmost", "en", "large")
        for key in range(60)
    ]
    rows += [
        (
            100 + site,
            f"notice\n\n{generate_text(site)}\nnotice\n notice\n",
            "en",
            f"site {site}",
        )
        for site in range(3)
    ]
    rows += [
        (110, "almost\nnotice", None, "site 0"),
        (111, "almost", None, None),
        (None, "notice\nrest", None, None),
    ]
    rows += [(112, "notice", "en", "site 0")] * 2 + [
        (112, "kept\nnotice", "en", "site 0"),
        (113, "notice\n ", "", ""),
    ]
    docs_df = documents(spark, rows)
    expected_texts = reference_remove_shared_lines(rows, 3)

    cleaned_rows = boilerplate.remove_boilerplate(docs_df, min_sites=3).collect()
    assert to_multiset(row[:2] for row in cleaned_rows) == to_multiset(
        zip((row[0] for row in rows), expected_texts)
    )
    assert [tuple(row) for row in cleaned_rows if row.doc_id == 110] == [
        (110, "almost", 2, 1, [1])
    ]
    assert to_multiset(
        boilerplate.strip_boilerplate(docs_df, min_sites=3)
    ) == to_multiset(
        (key, text, lang, source, None if text is None else len(text), *CLASHING_NAMES)
        for (key, original, lang, source), text in zip(rows, expected_texts)
        if split_words(text) or not split_words(original)
    )


@pytest.mark.usefixtures("as_if_large")
def test_keep_originals_retains_one_copy_of_syndicated_text(spark):
    article = generate_text("article")
    null_id_article = generate_text("unnumbered")
    rows = [(key, article, "en", f"site {key}") for key in (7, 5, 5, 6, None)]
    rows += [(None, null_id_article, "en", f"site {site}") for site in range(3)]
    rows += [
        (10 + site, f"notice\npage {site}", "en", f"site {site}") for site in range(3)
    ]
    rows += [
        (20 + i, "notice", "en", site)
        for i, site in enumerate(["site 0", "site 0", "site 1", None])
    ]

    cleaned_df = boilerplate.strip_boilerplate(
        documents(spark, rows), min_sites=3, keep_originals=True
    )
    pages = [(10 + site, f"page {site}") for site in range(3)]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [(5, article)] * 2 + [(None, null_id_article)] * 3 + pages
    )


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [*range(2990, 3010), 500, 9000]
    exploded_df = spark.range(9000).selectExpr(
        "string(id) AS source", "id", f"explode(array{tuple(site_counts)}) AS spread"
    )
    pages_df = exploded_df.filter("id < spread").selectExpr(
        "source", "concat('line ', spread) AS text"
    )
    actual = collect_tuples(
        boilerplate.find_boilerplate_lines(pages_df, min_sites=3000).select(
            "n_sites", "exact"
        )
    )

    assert sorted(count for count, is_exact in actual if is_exact) == list(
        range(3000, 3010)
    )
    assert [count for count, is_exact in actual if not is_exact] == [
        pytest.approx(9000, rel=0.05)
    ]


def test_merging_sketches_does_not_double_count_sites(spark):
    crawl_dfs = (
        spark.range(start, start + 6).selectExpr(
            "string(id) AS source", "'menu' AS text"
        )
        for start in (0, 4)
    )
    merged_df = boilerplate.merge_site_sketches(
        *map(boilerplate.site_sketches, crawl_dfs)
    )
    assert collect_tuples(merged_df.select(F.hll_sketch_estimate("sites"))) == [(10,)]


def test_cleaned_sample_corpus_matches_reference_sql(spark, medium_dir):
    cleaned_df = boilerplate.boilerplate_removal_query(spark, medium_dir)
    assert_matches_sql(
        cleaned_df, medium_dir, load_statement("texts_without_boilerplate")
    )


def test_empty_input_returns_no_rows(no_documents):
    assert boilerplate.remove_boilerplate(no_documents).collect() == []
