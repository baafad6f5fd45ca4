"""Partition rows into contiguous shards that minimise the maximum shard size, using only DataFrame functions.

Groups are sorted by key, and shards can only be split at group boundaries. Binary search finds the minimum
capacity; a capacity is feasible if greedy packing needs no more than the available number of shards.

The full boundary table stays in Spark. The driver holds a bounded subset and runs each greedy check twice:
conservatively, cutting only at collected boundaries, and optimistically, assuming uncollected ones fall exactly where
needed. The checks usually agree. Otherwise it collects more boundaries near the uncertain cuts, so the result is exact.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.operators.ordering import Running, number_rows, with_running_aggregates
from firmbell.sources.scratch import checkpoint_as_table

# Each Spark query collects the first and last group boundary in this many ranges, or eight per shard if that is more.
NUM_KEY_RANGES = 2**14
_GAPS_PER_CUT = 8


class _CumulativeCounts(NamedTuple):
    """Cumulative counts of positive-size groups and of all rows up to a group boundary."""

    groups: int
    rows: int


def _create_broadcast_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], *column_names: str
) -> DataFrame:
    """Create a DataFrame of integers with a broadcast hint. Intended for a few rows per shard."""
    exploded = spark.range(0, 1, 1, 1).select(
        F.explode(F.from_json(F.lit(json.dumps(rows)), "array<array<bigint>>"))
    )
    return F.broadcast(
        exploded.select(
            *(F.col("col")[i].alias(name) for i, name in enumerate(column_names))
        )
    )


class _GroupBoundaryIndex:
    """A sparse driver-side index over a (group_end, groups_passed, rows_passed) table, refined on demand."""

    def __init__(self, table: DataFrame, total: int, num_shards: int, num_ranges: int):
        self._table = table
        self._total = total
        self._shards = num_shards
        self._stretches = max(num_ranges, _GAPS_PER_CUT * num_shards)
        self._first_step = total // self._stretches + 1
        self.passed = {0: _CumulativeCounts(0, 0)}
        self.known = [0]
        self._learn(table, F.expr(f"group_end div {self._first_step}"))

    def fits(self, capacity: int) -> bool:
        """Return whether all groups fit without any shard exceeding ``capacity``."""
        while True:
            conservative, optimistic = self._greedy_cuts(
                capacity, hopeful=False
            ), self._greedy_cuts(capacity, hopeful=True)
            if conservative[-1] == self._total or optimistic[-1] < self._total:
                return conservative[-1] == self._total
            cut_indices = (
                [bisect_left(self.known, cut) for cut in cuts]
                for cuts in (conservative, optimistic)
            )
            uncertain_gaps = map(range, *cut_indices)
            self._explore(
                {
                    gap
                    for gaps in uncertain_gaps
                    for gap in gaps[:_GAPS_PER_CUT]
                    if self._hides_ends(gap)
                }
            )

    def even_cuts(self, capacity: int) -> list[int]:
        """Return each shard's start offset for a feasible capacity. Greedy cuts would underfill the last shards, so
        each cut is the collected boundary closest to an even split that keeps every shard within capacity.
        """
        earliest_cuts = [self._total]
        for _ in range(self._shards - 1):
            earliest_cuts.append(
                self.known[bisect_left(self.known, earliest_cuts[-1] - capacity)]
            )
        cuts = [0]
        for remaining in range(self._shards, 1, -1):
            low = max(earliest_cuts[remaining - 1], cuts[-1] + 1)
            candidates = self.known[
                bisect_left(self.known, low) : bisect_right(
                    self.known, cuts[-1] + capacity
                )
            ]
            target = cuts[-1] + (self._total - cuts[-1]) // remaining
            cuts.append(
                min(candidates, key=lambda end: abs(end - target), default=self._total)
            )
        return cuts

    def _greedy_cuts(self, capacity: int, hopeful: bool) -> list[int]:
        cuts = [0]
        for _ in range(self._shards):
            gap = bisect_right(self.known, cuts[-1] + capacity) - 1
            cuts.append(
                cuts[-1] + capacity
                if hopeful and self._hides_ends(gap)
                else self.known[gap]
            )
        return cuts

    def _hides_ends(self, gap: int) -> bool:
        """Return whether uncollected boundaries lie between ``known[gap]`` and the next collected boundary."""
        group_counts = [self.passed[end].groups for end in self.known[gap : gap + 2]]
        return group_counts[-1] - group_counts[0] > 1

    def _explore(self, gaps: set[int]) -> None:
        """Collect more boundaries in ``gaps``. Each lies within one range of the initial query, used as the join key."""
        ranges_per_gap = self._stretches // len(gaps)
        spans = [self.known[gap : gap + 2] for gap in gaps]
        rows = [
            (low // self._first_step, low, high, (high - low) // ranges_per_gap + 1)
            for low, high in spans
        ]
        gaps_df = _create_broadcast_df(
            self._table.sparkSession, rows, "stretch", "low", "high", "step"
        )
        join_condition = F.expr(
            f"group_end div {self._first_step} = stretch AND group_end > low AND group_end < high"
        )
        self._learn(
            self._table.join(gaps_df, join_condition),
            F.expr("group_end - (group_end - low) % step"),
        )

    def _learn(self, boundaries: DataFrame, range_key: Column) -> None:
        boundary = F.struct("group_end", "groups_passed", "rows_passed")
        for _, *min_max in (
            boundaries.groupBy(range_key)
            .agg(F.min(boundary), F.max(boundary))
            .collect()
        ):
            self.passed.update(
                {
                    group_end: _CumulativeCounts(*counts)
                    for group_end, *counts in min_max
                }
            )
        self.known = sorted(self.passed)


def _compute_shard_offsets(
    keyed_df: DataFrame, num_shards: int, num_ranges: int
) -> list[int]:
    """Return each shard's starting row offset, followed by the total row count."""
    group_totals = keyed_df.groupBy("group_key").agg(
        F.sum("size").alias("size"), F.count("*").alias("members")
    )
    groups = checkpoint_as_table(group_totals.withColumn("everything", F.lit(0)))
    total_size, max_group_size, num_rows = groups.agg(
        F.sum("size"), F.max("size"), F.sum("members")
    ).first()
    if not total_size:
        return [0, num_rows or 0]
    running_totals = {
        "size_before": Running("sum", "size"),
        "groups_before": Running("sum", "if(size > 0, 1, 0)"),
        "rows_before": Running("sum", "members"),
    }
    boundaries = with_running_aggregates(
        groups, "everything", ["group_key"], running_totals
    ).filter("size > 0")
    boundaries = boundaries.selectExpr(
        "coalesce(size_before, 0) + size AS group_end",
        "coalesce(groups_before, 0) + 1 AS groups_passed",
        "coalesce(rows_before, 0) + members AS rows_passed",
    )
    boundary_index = _GroupBoundaryIndex(
        checkpoint_as_table(boundaries), total_size, num_shards, num_ranges
    )
    avg_shard_size = -(-total_size // num_shards)
    capacities = range(
        max(avg_shard_size, max_group_size), avg_shard_size + max_group_size + 1
    )
    min_capacity = capacities[bisect_left(capacities, True, key=boundary_index.fits)]
    return [
        *(
            boundary_index.passed[cut].rows
            for cut in boundary_index.even_cuts(min_capacity)
        ),
        num_rows,
    ]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: str,
    size: str,
    order: Sequence[str] = (),
    num_ranges: int = NUM_KEY_RANGES,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, minimising the maximum shard size.

    Rows are sorted by ``group``, then ``order``. Rows with the same group key, including null, share a shard. A null
    or negative ``size`` is treated as 0. Duplicate rows get adjacent slots. Only trailing shards can be empty, when
    there are too few groups. Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty
    input gives empty output. This sorts the rows once, so drop unneeded wide columns first.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = checkpoint_as_table(
        df.select(
            F.col(group).alias("group_key"),
            F.greatest(F.col(size).cast("bigint"), F.lit(0)).alias("size"),
            F.struct(*order, F.monotonically_increasing_id()).alias("place"),
            F.struct("*").alias("original"),
        )
    )
    offsets = _compute_shard_offsets(keyed_df, num_shards, num_ranges)

    # Bin row positions into equal-width bands so shard lookup is an equi-join, with at most 2 * num_shards lookup rows.
    band_width = offsets[-1] // num_shards + 1
    lookup_rows = [
        (band, shard, start, end)
        for shard, (start, end) in enumerate(zip(offsets, offsets[1:]))
        for band in range(start // band_width, end // band_width + 1)
    ]
    shard_lookup = _create_broadcast_df(
        df.sparkSession, lookup_rows, "band", "shard", "rows_before", "rows_through"
    )
    join_condition = F.expr(
        f"position div {band_width} = band AND position > rows_before AND position <= rows_through"
    )
    sharded = number_rows(keyed_df, ["group_key", "place"], "position").join(
        shard_lookup, join_condition
    )
    original_columns = [
        F.col("original")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return sharded.select(
        *original_columns,
        F.col("shard").cast("int"),
        F.expr("position - rows_before - 1 AS slot"),
    )
