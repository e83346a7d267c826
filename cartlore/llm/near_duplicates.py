"""Find near-duplicate documents by exact Jaccard similarity of word n-grams, without an all-pairs comparison.

Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width
yields one shingle; a null or blank text yields none and never matches. Texts are never truncated.
Shingles are compared by 64-bit hash, so the result is exact except for hash collisions.

Documents with identical shingle sets are deduplicated into one node. Nodes with too many unique shingles to reach
the threshold are pruned, which cheaply eliminates most of a corpus. The remaining sets go through the vertically
partitioned ``SetJoin``.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.corpus import (
    apply_bloom_filter,
    read_corpus_table,
    row_key,
    sanitize_text,
    join_row_results,
)
from cartlore.llm.set_join import SetJoin
from cartlore.llm.shingles import (
    count_unique_shingles,
    build_segmented_sets,
    summarise_sets,
)
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, scratch_scope, transient_shuffles

# Search for unique shingles in a fraction of the shingle ordering equal to this factor times (1 - threshold).
_UNIQUE_SEARCH_FACTOR = 3
_MIN_UNIQUE_SEARCH_FRACTION = 0.05


class SimilarPairs(NamedTuple):
    """Result of a similarity join, with exact duplicates collapsed rather than expanded into pairs.

    Attributes:
        members: each row's ``doc_id`` and ``representative``, the smallest id with the same non-empty set.
        pairs: matching representatives ``doc_id`` and ``other_id`` (the larger), their ``overlap`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


class _PreparedJoin(NamedTuple):
    rows: DataFrame
    nodes: DataFrame
    join: SetJoin


def _min_id_row_key() -> Column:
    """Aggregate to the row key with the smallest ``doc_id``, ordering nulls last."""
    return F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"]


def _prepare_join(documents: DataFrame, width: int, threshold: float) -> _PreparedJoin:
    """Summarise each row, create one node per distinct non-empty set, and build full sets for join candidates."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie above 0 and up to 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(row_key("text"), sanitize_text())
    rows = materialize(summarise_sets(texts, width))
    nodes = materialize(
        rows.filter("size > 0")
        .groupBy("fingerprint", "tag", "size")
        .agg(_min_id_row_key().alias("row_key"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    search_fraction = min(
        max(_UNIQUE_SEARCH_FACTOR * (1 - threshold), _MIN_UNIQUE_SEARCH_FRACTION), 1
    )
    unique_counts = count_unique_shingles(
        texts, width, search_fraction, nodes.agg(F.sum("size")).first()[0] or 0
    )
    is_candidate = (
        f"{ratio.denominator} * (size - coalesce(lone, 0)) >= {ratio.numerator} * size"
    )
    candidates = materialize(
        nodes.join(unique_counts, "tag", "left")
        .filter(is_candidate)
        .select("row_key", "node")
    )
    candidate_texts = (
        apply_bloom_filter(texts, candidates)
        .join(candidates, "row_key")
        .dropDuplicates(["row_key"])
    )
    sets = materialize(
        build_segmented_sets(candidate_texts.select("node", "text"), width)
    )
    return _PreparedJoin(rows, nodes, SetJoin(sets, ratio))


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    The pair count is quadratic in the group size. If only the groups are needed, use ``find_near_duplicate_groups``.
    """
    with transient_shuffles(documents.sparkSession), scratch_scope(
        documents.sparkSession
    ) as retain:
        rows, nodes, join = _prepare_join(documents, width, threshold)
        id_lookup = nodes.select(
            "fingerprint", "node", F.col("row_key.doc_id").alias("representative")
        )
        members = join_lookup(
            rows, id_lookup, "fingerprint", "left", spread_by="row_key"
        )
        edges, id_lookup = materialize(join.links()), id_lookup.drop("fingerprint")
        edges_with_ids = join_lookup(
            edges, id_lookup.toDF("pivot", "other"), "pivot", spread_by="node"
        )
        pairs = join_lookup(
            edges_with_ids, id_lookup, "node", spread_by="pivot", keys_like=edges
        ).selectExpr(
            "sort_array(array(representative, other))[0] AS doc_id",
            "sort_array(array(representative, other))[1] AS other_id",
            "overlap",
            "overlap / (combined_size - overlap) AS jaccard",
        )
        return SimilarPairs(
            retain(members.select("row_key.doc_id", "representative")), retain(pairs)
        )


def _assign_duplicate_groups(
    documents: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each ``row_key`` with its set ``size`` and its group's representative key, ``first_row``."""
    with transient_shuffles(documents.sparkSession), scratch_scope(
        documents.sparkSession
    ) as retain:
        rows, nodes, join = _prepare_join(documents, width, threshold)
        labelled = nodes.join(join.components(), "node", "left")
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        first_rows = labelled.groupBy("component").agg(
            _min_id_row_key().alias("first_row")
        )
        groups = join_lookup(
            labelled, first_rows, "component", spread_by="node"
        ).select("fingerprint", "first_row")
        grouped = join_lookup(rows, groups, "fingerprint", "left", spread_by="row_key")
        return retain(
            grouped.select(
                "row_key", "size", F.coalesce("first_row", "row_key").alias("first_row")
            )
        )


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components, where an edge is a Jaccard similarity of at least ``threshold``.

    Returns one row per input row, including duplicate rows and rows with a null id. The threshold is
    inclusive. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``n_shingles``, and ``component_id``: the smallest id in the group, null only if all ids are null.
    """
    return _assign_duplicate_groups(documents, width, threshold).selectExpr(
        "row_key.doc_id", "size AS n_shingles", "first_row.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Repeated rows are deduplicated."""
    first_rows = (
        _assign_duplicate_groups(documents, width, threshold)
        .filter("row_key = first_row")
        .select("row_key")
    )
    representatives = join_row_results(
        documents, row_key("text"), first_rows, "left_semi"
    )
    return representatives.dropDuplicates(["row_key"]).select("document.*")


def near_duplicate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), width=3, threshold=0.9
    )
