"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds only suit one kind of text. Instead, each language and source gets its own baseline, estimated
robustly so that low-quality documents do not skew it, and each document is scored by its Mahalanobis distance
from that baseline. Only Spark's built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.corpus import (
    read_corpus_table,
    row_key,
    sanitize_text,
    join_row_results,
)
from cartlore.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from cartlore.llm.text_statistics import text_statistics
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, scratch_scope

_HARD_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Maps each feature expression to its noise floor: a difference too small to matter, even in a very uniform source.
# The arcsine square root transform stabilises the variance of proportions, including those near 0.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.035,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}

# Grouping columns for peer groups, from most to least specific.
_PEER_LEVELS = (("lang", "source"), ("lang",), ())

_INPUT_COLUMNS = ("text", "lang", "source")


def evaluate_quality(
    documents: DataFrame,
    support: float = 0.6,
    false_alarm_rate: float = 1e-5,
    min_peers: int = 30,
) -> DataFrame:
    """Compute statistics over each document's full ``text`` and flag whether to keep it.

    A document fails the hard filter if it has under 50 words or over half of its words are in repeated windows.
    All other documents are used to fit the baselines, and are kept unless they are outliers. Null text has zero
    words, and a null ``lang`` or ``source`` is treated as a regular value. Every input row gets one result.
    Duplicate rows and rows with a null id also count towards the baselines, and peers with equal statistics get
    the same result. Other columns are ignored, and empty input returns no rows.

    Args:
        support: fraction of documents in each language and source that are assumed to be inliers.
        false_alarm_rate: probability of rejecting an inlier, assuming normally distributed features.
        min_peers: minimum documents a language and source needs for its own baseline. Smaller groups fall back
            to the language baseline or, if that group is also too small, to the corpus baseline.

    Returns:
        ``doc_id``, the base counts from ``text_statistics``, ``base_failed``, ``kept``, and ``distance``,
        which is null for documents that failed the hard filter.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = _compute_quality_results(documents, support, false_alarm_rate, min_peers)
    return results.select(
        "row_key.doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame,
    support: float = 0.6,
    false_alarm_rate: float = 1e-5,
    min_peers: int = 30,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    rejected = (
        _compute_quality_results(documents, support, false_alarm_rate, min_peers)
        .filter("NOT kept")
        .select("row_key")
    )
    return join_row_results(
        documents, row_key(*_INPUT_COLUMNS), rejected.distinct(), "left_anti"
    ).select("document.*")


def _compute_quality_results(
    documents: DataFrame, support: float, false_alarm_rate: float, min_peers: int
) -> DataFrame:
    estimator = MinimumCovarianceDeterminant(len(FEATURES), support)
    cutoff = chi_square_quantile(1 - false_alarm_rate, len(FEATURES))
    feature_vector = F.array(
        *(F.expr(feature) / scale for feature, scale in FEATURES.items())
    )
    group_keys = F.array(*map(_peer_group_key, _PEER_LEVELS)).alias("peer_groups")
    with scratch_scope(documents.sparkSession) as retain:
        stats = materialize(
            documents.select(row_key(*_INPUT_COLUMNS), group_keys, sanitize_text())
            .select(
                "row_key",
                "peer_groups",
                F.inline(F.array(text_statistics(F.col("text")))),
            )
            .withColumn("base_failed", F.expr(_HARD_FAILURE_CONDITION))
        )
        candidates = stats.filter("NOT base_failed").withColumn("point", feature_vector)
        baselines = materialize(_select_peer_groups(candidates, min_peers))
        members = candidates.select(
            "row_key", "point", F.explode("peer_groups").alias("peer_group")
        )
        members = join_lookup(
            members,
            baselines.select("peer_group").distinct(),
            "peer_group",
            spread_by="row_key",
        )
        estimates = estimator.fit(materialize(members), spread_by="row_key")

        baselines = materialize(
            join_lookup(baselines, estimates, "peer_group", spread_by="peer_groups")
        )
        scored = estimator.with_distance(
            join_lookup(candidates, baselines, "peer_groups", spread_by="row_key")
        )
        result_cols = (F.col("squared_distance") <= cutoff).alias("kept"), F.sqrt(
            "squared_distance"
        ).alias("distance")
        failed = stats.filter("base_failed").withColumn("kept", F.lit(False))
        return retain(
            scored.select(*stats.columns, *result_cols).unionByName(
                failed, allowMissingColumns=True
            )
        )


def _peer_group_key(columns: tuple[str, ...]) -> Column:
    values = (F.col(name).cast("string") for name in columns)
    return F.xxhash64(F.to_json(F.array(*values).cast("array<string>")))


def _select_peer_groups(candidates: DataFrame, min_peers: int) -> DataFrame:
    """For each ``peer_groups`` list, select the most specific ``peer_group`` that is large enough, else the corpus."""
    group_levels = (
        candidates.groupBy("peer_groups")
        .count()
        .select("*", F.posexplode("peer_groups").alias("level", "peer_group"))
    )
    group_levels = materialize(group_levels)
    group_sizes = group_levels.groupBy("peer_group").agg(F.sum("count").alias("peers"))
    return (
        join_lookup(group_levels, group_sizes, "peer_group", spread_by="peer_groups")
        .filter(
            (F.col("peers") >= min_peers) | (F.col("level") == len(_PEER_LEVELS) - 1)
        )
        .groupBy("peer_groups")
        .agg(F.min_by("peer_group", "level").alias("peer_group"))
    )


def quality_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers within its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir))
