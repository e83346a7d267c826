"""Test that packing preserves every token, respects sequence capacity, and uses a near-minimal number of sequences."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlore.llm.packing import (
    assemble_sequences,
    pack_documents,
    sequence_packing_query,
)
from cartlore.llm.packing_plan import SequenceRun, plan_sequences
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    plain_ids,
    generate_text,
)
from tests.stops import losing_shuffles


def count_valid_sequences(
    runs: list[SequenceRun], histogram: dict[int, int], capacity: int
) -> int:
    assigned_counts = Counter()
    for run in runs:
        assert run.sequences > 0 and 0 < run.used <= capacity
        for length, count in run.contents:
            assigned_counts[length] += run.sequences * count
    assert assigned_counts == histogram
    return sum(run.sequences for run in runs)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 30),
)
def test_plan_assigns_every_piece_exactly_once(histogram, n_groups):
    count_valid_sequences(plan_sequences(histogram, 40, n_groups, 6), histogram, 40)


def test_configurations_reach_optimum_where_best_fit_is_suboptimal():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert (
        count_valid_sequences(plan_sequences(histogram, 100, 5, 10), histogram, 100)
        == 9000
    )
    assert (
        count_valid_sequences(plan_sequences(histogram, 100, 5, 100), histogram, 100)
        == 11000
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = Random(0)
    length_counts = Counter(
        min(int(rng.lognormvariate(6.2, 0.9)) + 1, 2048) for _ in range(20_000)
    )
    histogram = {length: count * 10**6 for length, count in length_counts.items()}
    runs = plan_sequences(histogram, 2048, 256, 512)
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert count_valid_sequences(runs, histogram, 2048) < 1.003 * lower_bound
    assert len(runs) < 3 * 2048


@pytest.mark.usefixtures("as_if_large")
def test_packed_tokens_and_offsets_are_correct_after_shuffle_loss(spark):
    rows = [
        *make_edge_case_rows(),
        *((key, generate_text(key, key), None, None) for key in range(150)),
    ]
    rows += [
        (500 + count, " the" * count, None, None)
        for count in (126, 127, 128, 255, *[9] * 70)
    ]
    expected = []
    for key, text, *_ in rows:
        token_ids = np.array([*plain_ids(text), 0], "<u4")
        starts = [0, *sorted(range(len(token_ids) - 128, 0, -128))]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append(
                (
                    key,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece),
                    piece.tobytes(),
                )
            )

    with losing_shuffles(spark):
        packed_df = pack_documents(documents(spark, rows), capacity=128, groups=16)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert to_multiset((*piece[:5], piece.ids) for piece in pieces) == to_multiset(
        expected
    )
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert max(row.n_tokens for row in sequences.values()) == 128
    assert len(sequences) < 1.01 * sum(piece.length for piece in pieces) / 128


def test_sample_corpus_packing_is_near_optimal(spark, small_dir):
    packed_df = sequence_packing_query(spark, small_dir)
    pieces = packed_df.toPandas()
    bigint_columns = ("doc_id", "start", "length", "ids_crc32", "sequence_id", "offset")
    assert dict(packed_df.dtypes) == {
        "piece": "int",
        **dict.fromkeys(bigint_columns, "bigint"),
    }
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 2048 + 2


def test_empty_input_returns_no_rows(no_documents):
    assert pack_documents(no_documents).collect() == []
