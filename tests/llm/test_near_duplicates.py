"""Test that the set similarity join finds exactly the same pairs and groups as a brute-force comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from cartlore.llm import set_join
from cartlore.llm.near_duplicates import (
    find_near_duplicate_groups,
    near_duplicate_groups_query,
    find_similar_pairs,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    split_words,
)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(
    shingle_sets: list[frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    non_empty = [
        (index, shingles) for index, shingles in enumerate(shingle_sets) if shingles
    ]
    return [
        (i, j)
        for (i, left), (j, right) in combinations(non_empty, 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def reference_groups(rows: list[tuple], width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = [reference_shingles(row[1], width) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in all_links(shingle_sets, threshold):
        if groups[i] is not groups[j]:
            groups[i] |= groups[j]
            for index in groups[j]:
                groups[index] = groups[i]
    component_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build transitive chains, clusters near the threshold, shared passages, and pairs at and just below the threshold."""
    rng = Random(0)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[start : start + 60]) for start in range(0, 120, 3)]
    texts += [
        apply_random_edits(generate_text("cloud", 100), rng.randint(1, 4), rng)
        for _ in range(70)
    ]
    texts += [
        f"{generate_text('passage', 90)} {generate_text(seed, rng.randint(0, 25))}"
        for seed in range(50)
    ]
    texts += [
        " ".join(generate_text(seed, 12) for seed in sorted(rng.sample(range(16), 15)))
        for _ in range(40)
    ]
    texts += [
        " ".join(words[start:end])
        for start, end in ((200, 212), (200, 210), (300, 316), (300, 313))
    ]
    texts += ["Two Words", "two \n words", "É", "é"]
    return [
        (key, text, None, None)
        for key, text in zip(rng.sample(range(5000), len(texts)), texts)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_join, "_TILE_MEMBERS", 8)
    monkeypatch.setattr(set_join, "_PIVOT_GROWTH", 10)
    rows = (
        make_near_duplicate_rows()
        + make_edge_case_rows()
        + [(None, generate_text("twice"), None, None)]
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), width=3, threshold=0.8
    )
    assert to_multiset(groups_df) == to_multiset(
        reference_groups(rows, 3, Fraction(4, 5))
    )


def test_pairs_of_distinct_shingle_sets_match_brute_force(spark):
    rows = sorted(make_near_duplicate_rows())
    min_id_by_set = {
        reference_shingles(text, 3): key for key, text, *_ in reversed(rows)
    }
    shingle_sets = sorted(min_id_by_set, key=min_id_by_set.get)
    expected_pairs = [
        (shingle_sets[i], shingle_sets[j])
        for i, j in all_links(shingle_sets, Fraction(4, 5))
    ]
    members_df, pairs_df = find_similar_pairs(
        documents(spark, rows), width=3, threshold=0.8
    )

    assert to_multiset(members_df) == to_multiset(
        (key, min_id_by_set[reference_shingles(text, 3)]) for key, text, *_ in rows
    )
    assert to_multiset(pairs_df) == to_multiset(
        (min_id_by_set[a], min_id_by_set[b], len(a & b), len(a & b) / len(a | b))
        for a, b in expected_pairs
    )


def test_connects_large_group_without_comparing_all_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = set_join.SetJoin._verified

    def count_and_verify(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(set_join.SetJoin, "_verified", count_and_verify)
    rng = Random(0)
    rows = [
        (
            key,
            apply_random_edits(generate_text("popular", 150), key % 2, rng),
            None,
            None,
        )
        for key in range(2000)
    ]
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows)).select("component_id")
    ) == {(0,): 2000}
    assert sum(candidate_counts) < 2000


def test_skips_comparison_of_documents_sharing_only_a_long_passage(spark, monkeypatch):
    monkeypatch.delattr(set_join.SetJoin, "_candidates")
    unique_suffixes = (
        " ".join(f"own{key}x{i}" for i in range(18)) for key in range(500)
    )
    rows = [
        (key, f"{generate_text('licence', 100)} {suffix}", None, None)
        for key, suffix in enumerate(unique_suffixes)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, rows))
        .filter("doc_id = component_id")
        .count()
        == 500
    )


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    ]
    groups_df = near_duplicate_groups_query(spark, medium_dir)
    assert groups_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert to_multiset(groups_df) == to_multiset(
        reference_groups(rows, 3, Fraction(9, 10))
    )


def test_handles_empty_input_and_rejects_zero_threshold(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(no_documents, threshold=0)
