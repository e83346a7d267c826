"""Tests for quality filtering: exact text statistics, outlier-robust estimates and per-source baselines."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlore.llm.corpus import read_corpus_table
from cartlore.llm.quality import evaluate_quality, quality_outliers_query
from cartlore.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from cartlore.llm.text_statistics import text_statistics
from cartlore.operators.lineage import materialize
from cartlore.sql import load_statement
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.usefixtures("without_python")

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a", "b", "ab", "#", "🙂", " ", " ", "\n", "\r"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual_df = df.select(
        "text", F.inline(F.array(text_statistics(F.col("text"))))
    ).select("text", *COUNT_COLUMNS)
    assert to_multiset(actual_df) == to_multiset(
        (text, *reference_counts(text)) for text in texts
    )


@pytest.mark.parametrize(
    ("level", "freedom", "value"),
    [(0.5, 2, 1.3863), (0.975, 1, 5.0239), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles_match_published_values(level, freedom, value):
    assert chi_square_quantile(level, freedom) == pytest.approx(value, abs=1e-3)


def test_mcd_is_robust_and_detects_clustered_outliers_at_one_third_contamination(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    centres = {1: np.array([0, 0]), 2: np.array([500, -300])}
    rows = []
    for group, centre in centres.items():
        # The outliers are within the normal range in each dimension; they only violate the correlation.
        inliers = rng.multivariate_normal(centre, covariance, 2000)
        outlier_noise = rng.normal(0, 4, (1000, 2))
        points = [*inliers, *(outlier_noise + centre + [45, -45])]
        rows += [(group, index, point.tolist()) for index, point in enumerate(points)]
    points = materialize(
        spark.createDataFrame(rows, "peer_group long, number long, point array<double>")
    )
    estimator = MinimumCovarianceDeterminant(2)
    fits_df = estimator.fit(points, "number")

    for group, fit in fits_df.collect():
        cholesky = np.array([[fit.factor[0], 0], fit.factor[1:]])
        assert fit.centre == pytest.approx(centres[group], abs=1.5)
        assert cholesky @ cholesky.T == pytest.approx(covariance, rel=0.2)
    for row in estimator.with_distance(points.join(fits_df, "peer_group")).collect():
        cholesky = np.array([[row.fit.factor[0], 0], row.fit.factor[1:]])
        delta = np.subtract(row.point, row.fit.centre)
        assert row.squared_distance == pytest.approx(
            delta @ np.linalg.solve(cholesky @ cholesky.T, delta)
        )
        assert (row.squared_distance > 25) == (row.number >= 2000)


@pytest.mark.usefixtures("as_if_large")
def test_outliers_are_detected_per_source(spark):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed).replace(" ", "| ")

    rows = [(doc_id, generate_text(doc_id), "en", "essays") for doc_id in range(120)]
    rows += [
        (doc_id, generate_tabular_text(doc_id), "en", "tables")
        for doc_id in range(200, 240)
    ]
    outliers = [
        (300, generate_tabular_text(0), "en", "essays"),
        (301, generate_text(1).upper(), "en", "essays"),
    ]
    outliers += [
        (302, generate_text(2), "en", "tables"),
        (303, generate_text(3).upper(), "en", "lone"),
        (304, generate_tabular_text(4), "xx", None),
    ]
    rows += outliers + make_edge_case_rows()
    expected = []
    for doc_id, text, *_ in rows:
        counts = reference_counts(text)
        base_failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append(
            (
                doc_id,
                *counts,
                base_failed,
                not base_failed and doc_id not in range(300, 305),
            )
        )
    assert to_multiset(
        evaluate_quality(documents(spark, rows)).drop("distance")
    ) == to_multiset(expected)


def test_quality_filter_agrees_with_sample_corpus_labels(spark, medium_dir):
    quality_df = quality_outliers_query(spark, medium_dir)
    assert quality_df.dtypes[:8] == [
        (name, "bigint") for name in ["doc_id", *COUNT_COLUMNS]
    ] + [
        ("base_failed", "boolean"),
        ("kept", "boolean"),
    ]
    assert_matches_sql(
        quality_df.drop("kept", "distance"),
        medium_dir,
        load_statement("base_quality_counts"),
    )
    labelled_df = quality_df.where("NOT base_failed").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rate = labelled_df.toPandas().groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05


def test_empty_input_returns_no_rows(no_documents):
    assert evaluate_quality(no_documents).collect() == []
