"""Logs that are hash-partitioned on ``filed_under`` to enable partition pruning.

Each run picks a power-of-two shard count based on its row count. A count of n uses the shard ids in [n, 2n). These
ranges never overlap, so a single filter on ``shard`` works across the output of all runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ROWS_PER_SHARD = 2**10
_SHARD_COUNTS = tuple(2**bits for bits in range(11))

IS_FIRST_SHARD = f"shard IN {_SHARD_COUNTS}"


def _shard_index(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("filed_under"), F.lit(num_shards)).cast("int")


def assign_shards(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Add the ``shard`` partition column, choosing the shard count from the estimated row count."""
    num_shards = max(
        n for n in _SHARD_COUNTS if n == 1 or n * MIN_ROWS_PER_SHARD <= estimated_rows
    )
    return df.withColumn("shard", num_shards + _shard_index(num_shards))


def shard_predicate(lookup_df: DataFrame) -> str:
    """Return a SQL predicate that selects the shards for the ``filed_under`` values in ``lookup_df``."""
    indices = [
        index
        for (index,) in lookup_df.select(_shard_index(_SHARD_COUNTS[-1]))
        .distinct()
        .collect()
    ]
    shards = sorted(
        {
            num_shards + index % num_shards
            for num_shards in _SHARD_COUNTS
            for index in indices
        }
    )
    return f"shard IN ({', '.join(map(str, shards))})" if shards else "false"


def estimate_row_count(first_shards: DataFrame) -> int:
    """Estimate the total row count from rows matching ``IS_FIRST_SHARD``, whose shard id equals the shard count."""
    return first_shards.agg(F.sum("shard")).first()[0] or 0
