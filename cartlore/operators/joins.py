"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# Sample size for key columns: target bytes per shuffle task, subject to a minimum sampling fraction.
_SAMPLE_BYTES_PER_TASK = 4096
_MIN_SAMPLE_FRACTION = 0.001

# Salts can hash to the same partition, so a key gets several for each task's worth of rows.
_SALTS_PER_TASK = 8


class SkewProfile:
    """Lazily detects hot values for multiple join keys of a stored table in a single pass.

    Frequencies are estimated from a sample, so they are only used for partitioning and never affect results.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self.rows = df
        self._keys = [list(key) for key in keys]

    def hot_shares(self, key: Sequence[str]) -> dict[int, float]:
        """Map the hash of each value filling over half an average partition to the number of partitions it would fill."""
        return self._hot[self._keys.index(list(key))]

    @cached_property
    def _hot(self) -> list[dict[int, float]]:
        """Hot values for each key. A key has fewer than two per shuffle partition, regardless of data size."""
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        size_bytes = min(
            estimate_size_bytes(self.rows.select(*key)) for key in self._keys
        )
        fraction = max(
            _SAMPLE_BYTES_PER_TASK * num_partitions / max(size_bytes, 1),
            _MIN_SAMPLE_FRACTION,
        )
        hashes = {
            f"hash_{index}": F.xxhash64(*key) for index, key in enumerate(self._keys)
        }
        sample = self.rows.sample(min(fraction, 1.0), seed=0).withColumns(hashes)
        # The empty grouping set gives the total sample size, which is always the highest count.
        counts = (
            sample.groupingSets([*([name] for name in hashes), []], *hashes)
            .count()
            .orderBy(F.desc("count"))
        )
        top_counts = counts.limit(2 * num_partitions * len(hashes) + 1).collect()
        shares = [
            (row, num_partitions * row["count"] / top_counts[0]["count"])
            for row in top_counts
        ]
        return [
            {
                row[name]: share
                for row, share in shares
                if row[name] is not None and share > 0.5
            }
            for name in hashes
        ]


def _salt_count(join_keys: Sequence[str], shares: Mapping[int, float]) -> Column:
    """Return the salt count for each row's key, rounded up to a power of two to limit the number of set lookups."""
    hashes_by_count = defaultdict(list)
    for key_hash, share in shares.items():
        hashes_by_count[2 ** ceil(log2(_SALTS_PER_TASK * share))].append(key_hash)
    counts = (
        F.when(F.xxhash64(*join_keys).isin(hashes), count)
        for count, hashes in hashes_by_count.items()
    )
    return F.coalesce(*counts, F.lit(1))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | SkewProfile | None = None,
    null_matches: bool = False,
) -> DataFrame:
    """Join facts to a lookup table with one or a few rows per key. ``how`` must be inner or a left join type.

    A lookup under Spark's broadcast threshold needs no shuffle. Otherwise, fact rows with hot keys are
    salted across partitions, and only the lookup rows for those keys are replicated.

    Args:
        spread_by: a fact column that varies within a key. Its hash gives a deterministic salt, so a
            task retried after executor loss sends every row to the same partition.
        keys_like: a stored table containing all fact keys with a similar distribution, or its profile.
            Used instead of ``facts`` to analyze keys when ``facts`` is itself the result of a join.
        null_matches: whether to compare keys with null-safe equality.
    """
    join_keys = [on] if isinstance(on, str) else list(on)

    def join(
        left: DataFrame, right: DataFrame, columns: list[str], join_type: str
    ) -> DataFrame:
        return (
            null_safe_join(left, right, columns, join_type)
            if null_matches
            else left.join(right, columns, join_type)
        )

    if fits_broadcast(lookup):
        return join(facts, lookup, join_keys, how)

    if not isinstance(keys_like, SkewProfile):
        keys_like = SkewProfile(facts if keys_like is None else keys_like, join_keys)
    fact_keys = keys_like.rows.select(*join_keys)
    if how != "inner" and fits_broadcast(fact_keys):
        # Spark cannot broadcast the left side of a left join, so prefilter the lookup to avoid shuffling all of it.
        lookup = join(lookup, fact_keys.distinct(), join_keys, "left_semi")
    hot_keys = keys_like.hot_shares(join_keys)
    if not hot_keys:
        return join(facts, lookup, join_keys, how)

    num_salts = _salt_count(join_keys, hot_keys)
    salted = facts.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted, replicated, [*join_keys, "_salt"], how).drop("_salt")


def flag_matched_keys(
    facts: DataFrame,
    parents: DataFrame,
    join_key: str,
    flag_col: str,
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether the join key exists in ``parents``, whose keys must be unique."""
    parent_keys = parents.select(join_key, F.lit(True).alias(flag_col))
    joined = join_lookup(
        facts, parent_keys, join_key, "left", spread_by=spread_by, keys_like=keys_like
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
