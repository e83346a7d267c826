"""Test that nearest neighbour search meets its target recall against brute force and returns exact, sorted distances."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlore.llm import neighbours
from cartlore.llm.kmeans_tree import KMeansTree
from cartlore.llm.neighbours import (
    VectorIndex,
    find_nearest_neighbours,
    nearest_neighbours_query,
    get_valid_vectors,
)
from cartlore.operators.lineage import materialize
from tests.comparison import collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    vectors: dict[int, np.ndarray], query_id: int, k: int = 10
) -> list[int]:
    ids = np.array([key for key in vectors if key != query_id])
    distances = np.linalg.norm(
        np.stack([vectors[key] for key in ids]) - vectors[query_id], axis=1
    )
    return ids[np.lexsort((ids, distances))[:k]].tolist()


def validate_and_compute_recall(
    neighbours_df, vectors: dict[int, np.ndarray], query_ids: list[int]
) -> float:
    results = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(
        collect_tuples(neighbours_df.select("query_id", "rank", "vec_id", "score"))
    ):
        results[query_id].append((score, vec_id))
        assert rank == len(results[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            np.linalg.norm(vectors[vec_id] - vectors[query_id]), rel=1e-12
        )
    assert sorted(results) == sorted(query_ids)
    assert all(
        len(set(rows)) == 10 and rows == sorted(rows) for rows in results.values()
    )
    hits = (
        len(
            {vec_id for _, vec_id in results[key]}
            & set(find_exact_neighbours(vectors, key))
        )
        for key in query_ids
    )
    return sum(hits) / (10 * len(query_ids))


def make_clustered_vectors(n_vectors: int) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 5, (40, 12))
    return dict(enumerate(rng.normal(centres[rng.integers(40, size=n_vectors)])))


def test_traversal_yields_every_leaf_once():
    points = np.stack(list(make_clustered_vectors(1000).values()))
    tree = KMeansTree.fit(points, branching=4, leaf_size=10, seed=0)
    leaves = np.flatnonzero(np.diff(tree.first_child) == 0).tolist()
    assert len(leaves) >= 100 and sorted(tree.best_bins(points[0])) == leaves
    assert set(tree.leaves_of(points)) <= set(leaves)


def test_calibration_generalizes_to_held_out_queries_and_visits_few_leaves(spark):
    vectors = make_clustered_vectors(4000)
    vectors_df = materialize(
        get_valid_vectors(
            spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], SCHEMA)
        )
    )
    index = VectorIndex(vectors_df, sample_size=1500, leaf_size=8, cell_rows=500)
    n_probes, recall = index.calibrate(vectors_df.filter("vec_id % 20 = 1"), 10, 0.96)
    neighbours_df = index.search(vectors_df.filter("vec_id % 20 = 0"), 10, n_probes)

    assert index.rows.count() == 4000
    assert recall >= 0.96 and 1 < n_probes < 40
    assert (
        validate_and_compute_recall(neighbours_df, vectors, list(range(0, 4000, 20)))
        > 0.92
    )


@pytest.mark.usefixtures("as_if_large")
def test_full_recall_search_is_exact_with_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 8)
    vectors = make_clustered_vectors(900)
    vectors |= {key: vectors[0] for key in range(0, 900, 3)}
    vectors_df = spark.createDataFrame(
        [(key, vector.tolist()) for key, vector in vectors.items()], SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), target_recall=1, cell_rows=64
    )
    assert (
        validate_and_compute_recall(neighbours_df, vectors, list(range(0, 900, 20)))
        == 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (9, [4.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS vector", "'x' AS leaf", "'x' AS score"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    ).drop("calibrated_recall")
    assert sorted(collect_tuples(neighbours_df)) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 9, 5.0),
    ]


@pytest.mark.parametrize(("indexed", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, indexed, asking):
    vectors_df = spark.range(1).selectExpr("id AS vec_id", "array(1F) AS embedding")
    assert (
        find_nearest_neighbours(
            vectors_df.limit(indexed), vectors_df.limit(asking)
        ).collect()
        == []
    )


def test_meets_target_recall_on_sample_embeddings(spark, medium_dir):
    rows = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    neighbours_df = nearest_neighbours_query(spark, medium_dir)
    assert neighbours_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            neighbours_df, vectors, [key for key in vectors if key % 100 == 0]
        )
        >= 0.96
    )
