"""Row numbers, nth values and running aggregates that never send a whole table or a whole hot key to one task.

Rows are range-partitioned or salted, each partition is processed locally, and only partial aggregates are merged.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import lookup_join
from firmbell.sources.scratch import checkpoint

# Approximate row count at which a key is split across multiple tasks.
HOT_KEY_SETTING = "spark.firmbell.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
# Maximum number of values merged across the salt buckets of one key, unless a single bucket needs more.
_MERGED_VALUES = 2**20
# Number of low bits in which monotonically_increasing_id() stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. The ordering must have no ties. The result is checkpointed and cheap to reuse."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_col}, {_ROW_OFFSET_BITS}))"
    row_counts = dict(
        sorted_df.groupBy(F.expr(partition_id)).count().collect()
    )  # One row per partition.
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_expr = (
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {partition_id})"
    )
    return sorted_df.withColumn(
        output_col,
        F.expr(f"{offset_expr} + ({output_col} & {(1 << _ROW_OFFSET_BITS) - 1}L)"),
    )


def number_rows_in_groups(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    size_col: str,
) -> DataFrame:
    """Add a 1-based row number within each of a few large groups, and the group's row count as ``size_col``."""
    numbered = number_rows(df, [group_col, *order_by], output_col)
    group_stats = numbered.groupBy(group_col).agg(
        F.expr(f"min({output_col}) - 1 AS _before"), F.expr(f"count(*) AS {size_col}")
    )
    return (
        lookup_join(numbered, group_stats, group_col)
        .withColumn(output_col, F.expr(f"{output_col} - _before"))
        .drop("_before")
    )


def nth_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    n: int,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Return the ``nth`` smallest non-null value (1-based) of a SQL expression per key, or null if there are fewer.

    Each of the ``aggregates`` pairs a function ('min', 'max' or 'sum') with a SQL expression to aggregate per key.
    Rows are salted by their hash, and each salt bucket contributes only its n smallest values to the final merge.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(1, min(num_partitions, _MERGED_VALUES // max(n, 1)))
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)}, _lane ORDER BY {value} NULLS LAST)"
    return (
        df.selectExpr("*", f"pmod(xxhash64(*), {num_buckets}) AS _lane")
        .selectExpr("*", f"if({row_number} <= {n}, {value}, NULL) AS _early")
        .groupBy(*keys, "_lane")
        .agg(
            F.expr("collect_list(_early) AS _early"),
            *(
                F.expr(f"{function}({expr}) AS {name}")
                for name, (function, expr) in aggregates.items()
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"get(sort_array(flatten(collect_list(_early))), {n - 1}) AS nth"),
            *(
                F.expr(f"{function}({name}) AS {name}")
                for name, (function, _) in aggregates.items()
            ),
        )
    )


class Running(NamedTuple):
    """An aggregate of the SQL expression ``value`` over the key's rows strictly before or after each row."""

    function: Literal["min", "max", "sum"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Build the window expression. 'after' sorts descending because Spark rescans UNBOUNDED FOLLOWING frames."""
        order_clause = ", ".join(
            f"{name} {'ASC' if self.side == 'before' else 'DESC'}" for name in order_by
        )
        return (
            f"{self.function}({self.value}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_clause} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    def combine(self, left: str, right: str) -> str:
        """Build the SQL expression that merges two partial aggregates, treating null as an empty set of rows."""
        if self.function == "sum":
            return f"coalesce({left} + {right}, {left}, {right})"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the hot keys from a sample. A wrong estimate affects performance but never correctness.

    At most one key per shuffle partition is returned: any further key is smaller than an average partition.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(f"count >= {threshold * fraction}")
    )
    top_keys = counts.orderBy(F.desc("count")).limit(
        int(conf.get("spark.sql.shuffle.partitions"))
    )
    return [row[key] for row in top_keys.collect()]


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
    detect_skew: bool = True,
) -> DataFrame:
    """Add running aggregates over each key's ordered rows. Keys must not be null.

    Non-skewed keys use a regular window. Hot keys are range-partitioned evenly, however their rows cluster in time,
    and each partition's result is merged with the totals of the partitions before or after it. ``df`` is read more
    than once, so checkpoint it if it is expensive. Disable ``detect_skew`` to skip sampling when no key is hot.
    """
    hot_keys = find_hot_keys(df, key) if detect_skew else []
    if not hot_keys:
        return df.selectExpr(
            "*",
            *(
                f"{agg.over([key], order_by)} AS {name}"
                for name, agg in aggregates.items()
            ),
        )

    is_hot = F.col(key).isin(hot_keys)
    hot_rows = checkpoint(
        df.filter(is_hot)
        .repartitionByRange(key, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    partition_totals = hot_rows.groupBy(key, "_range").agg(
        *(
            F.expr(f"{agg.function}({agg.value}) AS {name}")
            for name, agg in aggregates.items()
        )
    )
    running_totals = partition_totals.selectExpr(
        key,
        "_range",
        *(
            f"{agg._replace(value=name).over([key], ['_range'])} AS _{name}"
            for name, agg in aggregates.items()
        ),
    )
    # Safe to broadcast: ranges are contiguous, so ``running_totals`` has fewer rows than hot keys plus shuffle partitions.
    hot_with_totals = hot_rows.join(F.broadcast(running_totals), [key, "_range"])
    combined = df.filter(~is_hot).unionByName(hot_with_totals, allowMissingColumns=True)
    combined = combined.selectExpr(
        "*",
        *(
            f"{agg.over([key, '_range'], order_by)} AS {name}"
            for name, agg in aggregates.items()
        ),
    )
    return combined.selectExpr(
        *df.columns,
        *(
            f"{agg.combine(name, f'_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )
