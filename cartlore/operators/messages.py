"""Reconcile a batch of incoming rows with a much larger stored table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.joins import join_lookup
from cartlore.operators.sizing import fits_broadcast

# Target number of buckets used to locate keys, and the maximum number of ranges they are merged into.
_GRID_CELLS = 4096
_KEY_RANGES = 64


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Drop redelivered messages. Map-side partial aggregation keeps heavy duplication from causing skew."""
    return feed.dropDuplicates(["message_id"])


def get_latest_versions(feed: DataFrame, key: str) -> DataFrame:
    """Return the most recently sent record for each non-null key, breaking ties by highest message id."""
    payload_cols = [
        name for name in feed.columns if name not in (key, "message_id", "sent_at")
    ]
    return (
        feed.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*payload_cols), F.struct("sent_at", "message_id")).alias(
                "latest"
            )
        )
        .select(key, "latest.*")
    )


def _find_covering_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return up to ``_KEY_RANGES`` ranges that cover all non-null integer keys and exclude the widest gaps.

    The non-empty buckets are re-bucketed as long as that shrinks the bucket width at least fourfold, so
    a few outliers do not force the remaining keys into coarse ranges.
    """
    keys_df = keys_df.toDF("key").dropna()
    min_key, max_key = keys_df.agg(F.min("key"), F.max("key")).first()
    if min_key is None:
        return []
    ranges, width = [(min_key, max_key)], max_key - min_key + 1
    while (
        4 * (next_width := sum(high - low for low, high in ranges) // _GRID_CELLS + 1)
        <= width
    ):
        width = next_width
        buckets = (
            keys_df.groupBy(F.expr(f"key DIV {width}"))
            .agg(F.min("key"), F.max("key"))
            .collect()
        )
        ranges = sorted((low, high) for _, low, high in buckets)
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    widest_first = sorted((i for i in gaps if gaps[i] > 1), key=gaps.get, reverse=True)
    split_indices = [0, *sorted(widest_first[: _KEY_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_indices)
    ]


def near_keys(stored: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prune a stored table to the key ranges covering ``wanted``, unless it is small enough to broadcast.

    The range predicates are pushed down to the Parquet reader, which skips row groups and pages outside them.
    Ids increase over time, so a batch reads the tail of a sorted table plus about one page per older key.
    ``wanted`` is evaluated several times to find the ranges, so it should be cheap to compute.
    """
    if fits_broadcast(stored):
        return stored
    predicates = [
        f"{key} BETWEEN {low}L AND {high}L"
        for low, high in _find_covering_ranges(wanted.select(key))
    ]
    return stored.filter(" OR ".join(predicates) or "false")


def near_days(stored: DataFrame, wanted: DataFrame, day: str) -> DataFrame:
    """Prune a stored table by date range, like ``near_keys``. Null dates are kept if ``wanted`` has any."""
    if fits_broadcast(stored):
        return stored
    predicates = [
        f"{day} BETWEEN date_from_unix_date({low}) AND date_from_unix_date({high})"
        for low, high in _find_covering_ranges(
            wanted.select(F.unix_date(day).cast("long"))
        )
    ]
    if not wanted.filter(F.isnull(day)).isEmpty():
        predicates.append(f"{day} IS NULL")
    return stored.filter(" OR ".join(predicates) or "false")


def filter_by_keys(
    stored: DataFrame, wanted: DataFrame, key: str, spread_by: str | None = None
) -> DataFrame:
    """Return the stored rows whose key appears in ``wanted``.

    If the key is not unique in ``stored``, set ``spread_by`` to a column that varies within a key to handle skew.
    """
    pruned_df = near_keys(stored, wanted, key)
    keys_df = wanted.select(key).distinct()
    if spread_by is None:
        return pruned_df.join(keys_df, key, "left_semi")
    return join_lookup(pruned_df, keys_df, key, "left_semi", spread_by=spread_by)


def filter_new_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not stored yet. The key must be unique on both sides.

    A direct anti join would shuffle a large stored table. Finding the existing keys with a semi join
    first avoids that, because the incoming side can be broadcast.
    """
    existing_keys = stored.select(key)
    if not fits_broadcast(existing_keys):
        existing_keys = near_keys(existing_keys, incoming, key).join(
            incoming.select(key), key, "left_semi"
        )
    return incoming.join(existing_keys, key, "left_anti")
