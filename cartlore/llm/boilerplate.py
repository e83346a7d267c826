"""Remove boilerplate lines shared across many sites, using only Spark's built-in functions.

A line repeated within one site may be real content, while a line found on many sites is typically a
cookie notice, licence or menu. Distinct sites per line are estimated with a bounded-size HyperLogLog
sketch, and exact counts are computed only for lines near the threshold.

Text is split on ``\\n`` and lines are matched exactly. Blank lines are never boilerplate, and
null sites are not counted.
"""

from __future__ import annotations

from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.corpus import (
    WORD_PATTERN,
    read_corpus_table,
    row_key,
    join_row_results,
)
from cartlore.operators.joins import join_lookup
from cartlore.operators.lineage import materialize, scratch_scope

_SKETCH_BITS = 12

# Accept an estimate only if it differs from the threshold by more than six standard errors plus two sites.
_RELATIVE_MARGIN = 6 * 1.04 / sqrt(2**_SKETCH_BITS)
_ABSOLUTE_MARGIN = 2


def _hash_lines(documents: DataFrame, site: str, *extra_columns: Column) -> DataFrame:
    """Return the ``position``, ``line_hash`` and hashed ``site`` of every non-blank line."""
    site_hash = F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site")
    lines = documents.select(*extra_columns, site_hash, "text").select(
        "*", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return (
        lines.filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("line_hash", F.unhex(F.md5("line")))
        .drop("text", "line")
    )


def _materialize_hashed_lines(
    documents: DataFrame, site: str, *extra_columns: Column
) -> DataFrame:
    """Materialize the hashed lines with a unique ``serial`` id, used to salt joins on frequent lines."""
    return materialize(
        _hash_lines(documents, site, *extra_columns).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )


def _build_site_sketches(lines: DataFrame) -> DataFrame:
    """Build a sketch of sites per line. Partial aggregation reduces a frequent line to one row per task."""
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", _SKETCH_BITS).alias("sites")
    )


def site_sketches(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return one row per ``line_hash`` (the line's MD5) with a HyperLogLog sketch of its ``sites``."""
    return _build_site_sketches(_hash_lines(documents, site))


def merge_site_sketches(*tables: DataFrame) -> DataFrame:
    """Merge sketches from multiple crawls to track site counts incrementally, without rereading old text."""
    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy("line_hash")
        .agg(F.hll_union_agg("sites").alias("sites"))
    )


def find_boilerplate_lines(
    documents: DataFrame, min_sites: int = 10, site: str = "source"
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and an ``exact`` count flag for lines on at least ``min_sites`` sites."""
    with scratch_scope(documents.sparkSession) as retain:
        return retain(
            _find_frequent_lines(_materialize_hashed_lines(documents, site), min_sites)
        )


def _find_frequent_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    margin = _RELATIVE_MARGIN * min_sites + _ABSOLUTE_MARGIN
    estimates = _build_site_sketches(lines).select(
        "line_hash", F.hll_sketch_estimate("sites").alias("n_sites")
    )
    estimates = materialize(estimates.filter(F.col("n_sites") >= min_sites - margin))
    exceeds_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        join_lookup(
            lines,
            estimates.filter(~exceeds_margin).select("line_hash"),
            "line_hash",
            spread_by="serial",
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        estimates.filter(exceeds_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _find_canonical_documents(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return the ``row_key`` with the lowest id for each text duplicated in full on at least ``min_sites`` sites."""
    content_stats = lines.groupBy("row_key.content").agg(
        F.min("row_key.doc_id").alias("doc_id"),
        F.count_distinct("site").alias("n_sites"),
    )
    return content_stats.filter(F.col("n_sites") >= min_sites).select(
        F.struct("doc_id", "content").alias("row_key")
    )


def _filter_boilerplate_lines(
    documents: DataFrame, min_sites: int, site: str, keep_originals: bool = False
) -> DataFrame:
    """Return each ``document`` with its cleaned ``text``, original ``n_lines`` and ``removed_lines`` positions."""
    key = row_key("text")
    with scratch_scope(documents.sparkSession) as retain:
        lines = _materialize_hashed_lines(documents, site, key)
        boilerplate_hashes = materialize(
            _find_frequent_lines(lines, min_sites).select("line_hash")
        )
        removals = (
            join_lookup(lines, boilerplate_hashes, "line_hash", spread_by="serial")
            .groupBy("row_key")
            .agg(F.sort_array(F.collect_set("position")).alias("removed_lines"))
        )
        if keep_originals:
            removals = removals.join(
                _find_canonical_documents(lines, min_sites), "row_key", "left_anti"
            )
        removals = retain(removals)
    # Exploding a single-element array prevents Spark from re-evaluating the split for every line lookup.
    split_lines = F.explode(F.array(F.split("document.text", "\n")))
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), position -> lines[position])"
    return (
        # Most pages have some boilerplate, so the removals grow with the corpus and are never broadcast.
        join_row_results(documents, key, removals.hint("merge"))
        .withColumn("lines", split_lines)
        .selectExpr(
            "document",
            f"if(removed_lines IS NULL, document.text, array_join({remaining_lines_sql}, '\\n')) AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "coalesce(removed_lines, array()) AS removed_lines",
        )
    )


def remove_boilerplate(
    documents: DataFrame, min_sites: int = 10, site: str = "source"
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from each ``text``.

    Each input row yields one output row, including duplicates and rows with a null id. Null text stays null
    and has zero lines. Text is never truncated, other columns are ignored, and empty input yields no rows.

    Returns:
        ``doc_id``, the cleaned ``text``, the original ``n_lines``, ``n_removed``, and the zero-based
        positions of the ``removed_lines``.
    """
    return _filter_boilerplate_lines(documents, min_sites, site).selectExpr(
        "document.doc_id",
        "text",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def strip_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    keep_originals: bool = False,
) -> DataFrame:
    """Clean ``text`` as in ``remove_boilerplate``, preserving all input columns.

    ``n_chars``, if present, is updated when the text changes. Documents containing only boilerplate are
    dropped; documents that were already blank are kept.

    Args:
        keep_originals: leave the lowest-id copy (and duplicates of that row) unchanged when an article appears in
            full on at least ``min_sites`` sites. Otherwise all its lines are boilerplate and every copy is dropped.
    """
    cleaned = _filter_boilerplate_lines(documents, min_sites, site, keep_originals)
    changed = F.size("removed_lines") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.when(changed, F.length("text")).otherwise(F.col("document.n_chars"))
        document = document.withField("n_chars", length)
    return (
        cleaned.filter(~changed | F.col("text").rlike(WORD_PATTERN))
        .select(document.alias("document"))
        .select("document.*")
    )


def boilerplate_removal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from every document."""
    return remove_boilerplate(read_corpus_table(spark, data_dir)).drop("removed_lines")
