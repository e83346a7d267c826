"""Test language identification from text, with markup, TLD and host resolving ambiguity. All pages are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from cartlore.llm import web_pages
from cartlore.llm.corpus import read_corpus_table
from cartlore.llm.language_id import (
    corpus_languages_query,
    identify_languages,
    keep_identified,
)
from cartlore.llm.language_profiles import train_language_profiles
from tests.comparison import LARGE_DATA_SETTINGS, session_settings, collect_tuples
from tests.llm.corpora import SYLLABLES, documents, generate_text

SCHEMA = "page_id string, text string, declared string, address string"

# A word that is equally frequent in every language and shares no letters with any of them.
NEUTRAL_TEXT = "ωψ"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (0, f"{generate_text(seed, 200, lang)} {NEUTRAL_TEXT}", lang.upper(), None)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return train_language_profiles(
        documents(spark, [*rows, (1, None, "xx", None), (2, "unlabelled", None, None)])
    )


@pytest.fixture(scope="module")
def verdicts(spark, profiles) -> dict[str, list]:
    pages = [
        ("crowd", generate_text(seed), "en", f"https://site{seed % 9}.example.com/")
        for seed in range(90)
    ]
    pages += [
        ("crowd", generate_text(seed, 60, "fr"), "fr", "http://www.journal.org/a")
        for seed in range(40)
    ]
    pages += [
        ("crowd", generate_text(seed, 60, "de"), "de", "http://de.example.com/")
        for seed in range(40)
    ]
    pages += [
        ("no evidence", NEUTRAL_TEXT, None, None),
        ("markup", NEUTRAL_TEXT, "FR-ca", "http://new.net/"),
        ("suffix", NEUTRAL_TEXT, None, "https://neu.de/"),
        ("host", NEUTRAL_TEXT, None, "HTTP://user@DE.example.com:80/x"),
        ("domain", NEUTRAL_TEXT, "xx", "http://blog.journal.org/"),
        (
            "clear text",
            generate_text(0, 30_000, "de"),
            "fr",
            "http://www.journal.org/b",
        ),
        (
            "foreign script",
            "слова на другом языке " * 20,
            "en",
            "https://site1.example.com/",
        ),
        ("no letters", "12 + 34", "en", "https://site1.example.com/"),
        *[(None, None, None, None)] * 2,
    ]
    pages_df = spark.createDataFrame(pages, SCHEMA).selectExpr(
        "*", "0 AS host", "0 AS belief", "0 AS key"
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        rows = identify_languages(pages_df, profiles, wanted=["en", "de"]).collect()
    assert len(rows) == len(pages)
    return {row.page_id: row for row in rows}


@pytest.mark.parametrize(
    ("page", "language"),
    [
        ("no evidence", "en"),
        ("markup", "fr"),
        ("suffix", "de"),
        ("host", "de"),
        ("domain", "fr"),
        ("clear text", "de"),
    ],
)
def test_strongest_signal_determines_language(verdicts, page, language):
    assert verdicts[page].language == language


@pytest.mark.parametrize("page", ["foreign script", "no letters", None])
def test_unrecognized_text_is_undetermined_regardless_of_declared_language(
    verdicts, page
):
    assert (verdicts[page].language, verdicts[page].kept) == ("und", False)


def test_keeps_only_confident_predictions_for_target_languages(verdicts):
    assert verdicts["clear text"].kept
    assert verdicts["markup"].confidence > 0.9 and not verdicts["markup"].kept
    assert (
        verdicts["no evidence"].confidence < 0.65 and not verdicts["no evidence"].kept
    )


def test_identifies_held_out_documents_from_text_alone(spark, medium_dir):
    corpus_df = read_corpus_table(spark, medium_dir)
    trained_profiles = train_language_profiles(
        corpus_df.where("doc_id % 2 = 0"), rows_per_language=100
    )
    held_out_df = corpus_df.where("doc_id % 2 = 1").selectExpr(
        "lang", "text", "NULL AS declared", "NULL AS address"
    )
    predictions = identify_languages(
        held_out_df, trained_profiles, key="lang"
    ).toPandas()
    assert ((predictions.lang == predictions.language) & predictions.kept).mean() > 0.98


def test_sample_corpus_predictions_match_declared_languages(spark, small_dir):
    predictions = corpus_languages_query(spark, small_dir).toPandas()
    assert predictions.doc_id.nunique() == read_corpus_table(spark, small_dir).count()
    assert (
        predictions.page_id.nunique()
        == read_corpus_table(spark, small_dir, "pages").count()
    )
    assert (
        predictions.text_language == predictions.declared
    ).mean() > 0.95 and predictions.kept.mean() > 0.95


def test_extracts_text_and_language_from_malformed_html(spark):
    cases = {
        "<html class=x LANG='de-AT'><script>a<b</script><nav><a>menu</a></nav><p>caf&eacute;&amp;x": (
            "cafe x",
            "de",
        ),
        '<meta content="fr_FR" property="og:locale"><!-- no -->oui<footer>open': (
            "oui open",
            "fr",
        ),
        '<html lang=""><p lang="es">plain<style>never closed': ("plain", None),
        "<" * 50_000 + "<nav>" * 50_000: ("<" * 50_000, None),
    }
    html = F.col("html")
    result_df = spark.createDataFrame(
        [(page,) for page in cases], "html string"
    ).select(
        web_pages.extract_visible_text(html), web_pages.extract_declared_language(html)
    )
    assert [
        (" ".join(text.split()), language)
        for text, language in collect_tuples(result_df)
    ] == list(cases.values())


def test_extracts_host_domain_and_tld_from_urls(spark):
    cases = {
        "https://A.b.Example.co.uk.:8080/x?y=a@b.c": (
            "a.b.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "www.example.de:80": ("www.example.de", "example.de", "de"),
        "http://192.0.2.1/": ("192.0.2.1", "", ""),
        "archive7": ("archive7", "", ""),
        None: ("", "", ""),
    }
    host = web_pages.extract_host(F.col("url"))
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert collect_tuples(
        urls_df.select(
            host, web_pages.extract_domain(host), web_pages.extract_tld(host)
        )
    ) == list(cases.values())


def test_handles_empty_input_and_empty_profiles(spark, profiles, no_documents):
    assert (
        identify_languages(spark.createDataFrame([], SCHEMA), profiles).collect() == []
    )
    empty_profiles = train_language_profiles(no_documents)
    (prediction,) = identify_languages(
        spark.createDataFrame([("only", "text", "en", "a.de")], SCHEMA), empty_profiles
    ).collect()
    assert (prediction.language, prediction.kept) == ("und", False)
    assert keep_identified(no_documents, empty_profiles) is no_documents


def test_identifies_language_from_text_despite_hundreds_of_noisy_labels(spark):
    valid_rows = [
        (key, generate_text(key, 100, lang), lang, "site")
        for key, lang in enumerate([*SYLLABLES] * 20)
    ]
    noisy_labels = (
        "q" + "".join(letters) for letters in product("abcdefghijklmnopq", repeat=2)
    )
    mislabelled_rows = [
        (key, generate_text(key, 100, "de"), label, "site")
        for key, label in enumerate(noisy_labels, 100)
    ]
    docs_df = documents(spark, valid_rows + mislabelled_rows)
    capped_profiles = train_language_profiles(docs_df, max_languages=3)

    assert capped_profiles.languages == ("de", "en", "fr")
    capped_predictions = dict(
        collect_tuples(
            keep_identified(docs_df, capped_profiles).select("doc_id", "lang")
        )
    )
    assert capped_predictions == {key: lang for key, _, lang, _ in valid_rows} | {
        key: "de" for key, *_ in mislabelled_rows
    }
    default_profiles = train_language_profiles(docs_df)
    assert len(default_profiles.languages) == 256 and {*SYLLABLES} < {
        *default_profiles.languages
    }
    default_predictions = dict(
        collect_tuples(
            keep_identified(docs_df, default_profiles).select("doc_id", "lang")
        )
    )
    assert all(default_predictions[key] == lang for key, _, lang, _ in valid_rows)
