"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last
preserve their input columns, whatever their names. Null texts, ids, languages and sources, duplicate rows
and empty input are all supported; see each stage's operator for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlore.llm.boilerplate import strip_boilerplate
from cartlore.llm.corpus import read_corpus_table
from cartlore.llm.language_id import keep_identified
from cartlore.llm.language_profiles import train_language_profiles
from cartlore.llm.near_duplicates import drop_near_duplicates
from cartlore.llm.packing import pack_documents
from cartlore.llm.quality import drop_low_quality
from cartlore.operators.lineage import release, scratch_scope, transient_shuffles


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their detected language and drop unidentified ones. Trains on the existing labels."""
    return keep_identified(docs, train_language_profiles(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by ten or more sources, and drop documents left empty.

    If an entire text appears in that many sources, one copy is kept.
    """
    return strip_boilerplate(docs, keep_originals=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 similarity over five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with transient_shuffles(spark), scratch_scope(spark) as materialize_output:
            stage_input, docs = docs, materialize_output(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs
