"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe leaves in
best-bin-first order. The number of probes needed depends on the data, so it is increased until a sample of
the queries reaches the target recall against brute-force search. Distances within the leaves are exact.

Adjacent leaves are grouped into cells of bounded size, and oversized leaves are split across tasks. Each task
holds one cell and a bounded block of the queries that probe it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.llm.corpus import read_corpus_table
from cartlore.llm.kmeans_tree import KMeansTree, squared_distances
from cartlore.llm.workers import to_list_array
from cartlore.operators.lineage import materialize
from cartlore.operators.sizing import get_shuffle_partitions

_log = logging.getLogger(__name__)

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_PROBE_GROWTH_FACTOR = 1.1
_QUERY_BATCH_SIZE = 256
_QUERIES_PER_BLOCK = 4096

# Tolerance relative to the squared norms, set well above the rounding error of ``squared_distances``.
_ROUNDING_TOLERANCE = 1e-10


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall measured at that setting."""

    visits: int
    recall: float


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one finite, non-zero ``vector`` of doubles per non-null ``vec_id``, taking the minimum of duplicates."""
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    """Sample up to ``size`` rows by id hash, so the result is independent of partitioning."""
    bucket = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(vectors.count(), 1)))
    return vectors.filter(bucket < size).orderBy(bucket, "vec_id").limit(size).toArrow()


def _search_nearest(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """Find each query's nearest rows, excluding itself. If the queries have ``leaves``, search only those.

    Matrix products produce a shortlist of candidates, which are then reranked by exact distance.
    """
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _matrix(rows["vector"])
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        points = _matrix(batch["vector"])
        if "leaves" in batch.column_names:
            approx_distances = _distances_in_probed_leaves(
                batch["leaves"], points, leaves, vectors
            )
        else:
            approx_distances = squared_distances(points, vectors)
        for query_id, point, distances in zip(
            batch["vec_id"].to_pylist(), points, approx_distances
        ):
            candidates = np.flatnonzero((distances < np.inf) & (ids != query_id))
            if len(candidates) > count:
                cutoff = np.partition(distances[candidates], count - 1)[count - 1]
                candidates = candidates[
                    distances[candidates]
                    <= cutoff + _ROUNDING_TOLERANCE * (point @ point + abs(cutoff))
                ]
            scores = np.sqrt(np.square(vectors[candidates] - point).sum(axis=1))
            top_k = np.lexsort((ids[candidates], scores))[:count]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    scores[top_k],
                    leaves[candidates[top_k]],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "leaf"],
    )


def _distances_in_probed_leaves(
    probes: pa.ListArray, points: np.ndarray, leaves: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute squared distances from each point to the vectors in its probed leaves, with infinity elsewhere."""
    distances = np.full((len(points), len(vectors)), np.inf)
    probed_leaves = probes.flatten().to_numpy()
    leaf_order = np.argsort(probed_leaves)
    query_idx = np.repeat(np.arange(len(points)), probes.value_lengths().to_numpy())[
        leaf_order
    ]
    unique_leaves, starts = np.unique(probed_leaves[leaf_order], return_index=True)
    for leaf, (start, end) in zip(
        unique_leaves, pairwise([*starts, len(probed_leaves)])
    ):
        members = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        distances[query_idx[start:end], members] = squared_distances(
            points[query_idx[start:end]], vectors[members]
        )
    return distances


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` nearest rows per query. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= count)


class VectorIndex:
    """An index that assigns vectors to the leaves of a k-means tree.

    Args:
        vectors: materialized output of ``get_valid_vectors``. Must be non-empty, with vectors of equal dimension.
        sample_size: maximum number of training vectors, which also bounds the tree size. All vectors are indexed.
        leaf_size: nodes with more distinct sample vectors than this are split into at most ``branching`` children.
        cell_rows: approximate number of vectors a task holds at a time.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_size: int = 32768,
        branching: int = 16,
        leaf_size: int = 32,
        cell_rows: int = 4096,
        seed: int = 0,
    ):
        sample = np.unique(
            _matrix(_sample_vectors(vectors, sample_size, seed)["vector"]), axis=0
        )
        self.tree = tree = KMeansTree.fit(sample, branching, leaf_size, seed)
        self._seed = seed

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                yield rows.append_column(
                    "leaf", pa.array(tree.leaves_of(_matrix(rows["vector"])))
                )

        self.rows = materialize(
            vectors.mapInArrow(
                assign_leaves, "vec_id bigint, vector array<double>, leaf int"
            )
        )
        counts = self.rows.groupBy("leaf").count().toArrow()
        self._leaf_sizes = np.zeros(len(tree.centres), np.int64)
        self._leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        self._cell_of = (np.cumsum(self._leaf_sizes) - self._leaf_sizes) // cell_rows
        self._cell_parts = np.maximum(
            np.bincount(self._cell_of, self._leaf_sizes).astype(np.int64) // cell_rows,
            1,
        )

    def exact_search(self, queries: pa.Table, count: int) -> DataFrame:
        """Find exact nearest neighbours for a small query table with a batched brute-force scan."""

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                yield from _search_nearest(queries, pa.table(rows), count).to_batches()

        return _select_top_k(self.rows.mapInArrow(scan, _NEIGHBOURS_SCHEMA), count)

    def calibrate(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float,
        max_queries: int = 256,
    ) -> Calibration:
        """Increase the number of probed leaves until a sample of up to ``max_queries`` reaches ``target_recall``."""
        sample = _sample_vectors(queries, max_queries, self._seed + 1)
        if not len(sample) or not len(
            ground_truth := self.exact_search(sample, count).toArrow()
        ):
            return Calibration(1, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        required_visits = []
        for query_id, point in zip(
            sample["vec_id"].to_pylist(), _matrix(sample["vector"])
        ):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(point), 1)
            }
            required_visits += [
                leaf_ranks[leaf] for leaf in true_leaves[query_ids == query_id]
            ]
        visits = 1
        while (recall := np.mean(np.array(required_visits) <= visits)) < min(
            target_recall, 1
        ):
            visits = ceil(visits * _PROBE_GROWTH_FACTOR)
        _log.info(
            "visiting %d leaves gives %d queries a recall of %.3f",
            visits,
            len(sample),
            recall,
        )
        return Calibration(visits, float(recall))

    def search(self, queries: DataFrame, count: int, visits: int) -> DataFrame:
        """Find each query's nearest rows in its first ``visits`` leaves, probing more if they hold too few rows."""
        routes = materialize(self._route(queries, count, visits))
        # Both tables are safe to broadcast: they have at most one row per tree node.
        leaves = {"leaf": np.arange(len(self._cell_of)), "cell": self._cell_of}
        cells = self.rows.sparkSession.createDataFrame(
            pa.table(leaves | {"parts": self._cell_parts[self._cell_of]})
        )
        blocks = routes.groupBy("cell").agg(
            F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        )
        blocks = F.broadcast(materialize(blocks))
        keys = ["cell", "part", "block"]
        query_rows = (
            routes.join(blocks, "cell")
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
            .select(*keys, "vec_id", "vector", "leaves")
        )
        index_rows = (
            self.rows.join(F.broadcast(cells), "leaf")
            .join(blocks, "cell")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
            .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
            .select(*keys, "vec_id", "vector", "leaf")
        )

        def search_cell(cell_queries: pa.Table, rows: pa.Table) -> pa.Table:
            return (
                _search_nearest(cell_queries, rows, count)
                if len(cell_queries) and len(rows)
                else pa.table({})
            )

        return _select_top_k(
            query_rows.groupBy(keys)
            .cogroup(index_rows.groupBy(keys))
            .applyInArrow(search_cell, _NEIGHBOURS_SCHEMA),
            count,
        )

    def _route(self, queries: DataFrame, count: int, visits: int) -> DataFrame:
        """Return one row per query and cell, with the ``leaves`` to probe in that cell."""
        tree = self.tree
        leaf_sizes = self._leaf_sizes.tolist()
        cell_of = self._cell_of
        cell_parts = self._cell_parts

        def select_leaves(point: np.ndarray) -> np.ndarray:
            leaves, row_count = [], 0
            for leaf in tree.best_bins(point):
                leaves.append(leaf)
                row_count += leaf_sizes[leaf]
                if len(leaves) >= visits and row_count > count:
                    break
            return np.sort(leaves)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in pa.table(batch).to_batches(_QUERY_BATCH_SIZE):
                    leaves = [select_leaves(point) for point in _matrix(rows["vector"])]
                    cells, sizes = zip(
                        *(
                            np.unique(cell_of[leaf_ids], return_counts=True)
                            for leaf_ids in leaves
                        )
                    )
                    query_rows = rows.take(
                        np.repeat(
                            np.arange(len(rows)), [len(cell_ids) for cell_ids in cells]
                        )
                    )
                    cell = np.concatenate(cells)
                    cell_leaves = to_list_array(
                        np.concatenate(leaves), np.concatenate(sizes)
                    )
                    names = [*query_rows.column_names, "cell", "parts", "leaves"]
                    yield pa.record_batch(
                        [*query_rows.columns, cell, cell_parts[cell], cell_leaves],
                        names,
                    )

        schema = "vec_id bigint, vector array<double>, cell bigint, parts bigint, leaves array<bigint>"
        # Repartition because queries are small but compute-heavy, so file-based splits would yield too few tasks.
        return queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        ).mapInArrow(route_queries, schema)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 10,
    target_recall: float = 0.96,
    **index_options: int,
) -> DataFrame:
    """Find each query's nearest neighbours, excluding its own id. Both inputs need ``vec_id`` and ``embedding``.

    A row is dropped if its id is null, or if its vector is null, all zeros, has a null or non-finite component, or
    differs from the most common embedding dimension. Rows are deduplicated, and ties are broken by the smaller id.
    A query returns all candidates if there are fewer than ``count``. Other columns are ignored, and the result is
    empty if either input is. ``index_options`` are passed to ``VectorIndex``.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id``, the exact distance as ``score``, and ``calibrated_recall``.
    """
    vectors = materialize(get_valid_vectors(embeddings))
    dimension = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if dimension is None:
        neighbours = _select_top_k(
            embeddings.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA), count
        )
        recall = 1.0
    else:
        matches_dimension = F.size("vector") == dimension
        index = VectorIndex(vectors.filter(matches_dimension), **index_options)
        valid_queries = materialize(
            get_valid_vectors(queries).filter(matches_dimension)
        )
        visits, recall = index.calibrate(valid_queries, count, target_recall)
        neighbours = index.search(valid_queries, count, visits)
    return neighbours.select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("calibrated_recall")
    )


def nearest_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))
