"""Check pointer jumping and connected components against plain Python, on graphs far deeper than any catalogue."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from cartlore.operators.components import connected_components
from cartlore.operators.forest import (
    CYCLE,
    MISSING,
    ROOT,
    find_unrooted_nodes,
    resolve_roots,
)
from cartlore.operators.lineage import materialize, scratch_scope
from tests.comparison import LARGE_DATA_SETTINGS, session_settings, collect_tuples


@pytest.fixture(
    autouse=True, params=[{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def each_join_strategy(request, spark):
    """Run each test with broadcast joins (several hops per iteration) and shuffle joins (one hop per iteration)."""
    with session_settings(spark, request.param):
        yield


def make_parent_chain(keys: list[int], top_parent: int | None) -> dict[int, int | None]:
    return dict(zip(keys, [top_parent, *keys]))


def make_hierarchy_df(spark, parents: dict):
    return materialize(
        spark.createDataFrame(list(parents.items()), "id long, parent long")
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 15, 16, 17])
@pytest.mark.parametrize(("top_parent", "ending"), [(None, ROOT), (-1, MISSING)])
def test_cycle_does_not_stop_traversal_before_chain_is_resolved(
    spark, length, top_parent, ending
):
    nodes_df = make_hierarchy_df(
        spark, make_parent_chain(list(range(length)), top_parent) | {100: 100}
    )
    resolved_df = (
        resolve_roots(nodes_df, "id", "parent")
        .filter("node != 100")
        .select("node", "top", "depth", "ending")
    )
    assert sorted(collect_tuples(resolved_df)) == [
        (node, 0, node + 1, ending) for node in range(length)
    ]


def test_resolve_roots_has_no_depth_limit(spark):
    keys = Random(0).sample(range(10**6), 5000)
    resolved_df = resolve_roots(
        make_hierarchy_df(spark, make_parent_chain(keys, None)), "id", "parent"
    )
    assert dict(collect_tuples(resolved_df.select("node", "depth"))) == {
        key: depth for depth, key in enumerate(keys, 1)
    }


def test_distinguishes_members_of_long_cycles_from_their_descendants(spark):
    keys = Random(0).sample(range(10**6), 700)
    odd_cycle = keys[:301]
    even_cycle = keys[301:365]
    tail = keys[365:697]
    orphans = keys[697:]
    parents = (
        make_parent_chain(odd_cycle, odd_cycle[-1])
        | make_parent_chain(even_cycle, even_cycle[-1])
        | make_parent_chain(tail, even_cycle[5])
        | make_parent_chain(orphans, -9)
    )
    expected = [
        (key, CYCLE, True, min(cycle))
        for cycle in (odd_cycle, even_cycle)
        for key in cycle
    ]
    expected += [(key, CYCLE, False, min(even_cycle)) for key in tail] + [
        (key, MISSING, False, -9) for key in orphans
    ]
    assert sorted(
        collect_tuples(
            find_unrooted_nodes(
                make_hierarchy_df(spark, parents | {-1: None}), "id", "parent"
            )
        )
    ) == sorted(expected)


def test_connected_components_of_long_path_star_and_pair(spark):
    keys = Random(0).sample(range(10**6), 902)
    path = keys[:600]
    star = sorted(keys[600:900])
    pair = keys[900:]
    edges = [*pairwise(path), *((star[-1], leaf) for leaf in star[:-1]), tuple(pair)]
    actual_df = connected_components(
        materialize(spark.createDataFrame(edges, "x long, y long")), "x", "y"
    )
    assert sorted(collect_tuples(actual_df)) == sorted(
        (key, min(component)) for component in (path, star, pair) for key in component
    )


def test_deep_traversal_cleans_up_intermediate_files(spark):
    nodes_df = make_hierarchy_df(spark, make_parent_chain(list(range(40)), None))
    with scratch_scope(spark):
        result_dir = Path(
            urlparse(resolve_roots(nodes_df, "id", "parent").inputFiles()[0]).path
        ).parent
        assert list(result_dir.parent.iterdir()) == [result_dir]
