"""Choosing one row per key, and merging changed rows into a table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps some rows, each by its own values, with all their columns.
Pick = Callable[[DataFrame], DataFrame]


def _one_per_key(
    pick: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict
) -> DataFrame:
    values = ", ".join(name for name in rows.columns if name not in keys)
    chosen = F.expr(f"{pick}(struct({values}), struct({', '.join(order)})) AS _chosen")
    grouped = rows.groupBy(*keys).agg(
        chosen, *(total.alias(name) for name, total in totals.items())
    )
    return grouped.select(*keys, "_chosen.*", *totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """The first row of each key by the SQL expressions in ``order``, plus any ``totals`` over all its rows.

    An aggregate rather than a window, so each task sends one row per key into the shuffle.
    """
    return _one_per_key("min_by", rows, keys, order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Like ``first_per_key``, for the last row."""
    return _one_per_key("max_by", rows, keys, order, totals)


def insert_missing(
    table: DataFrame, offered: DataFrame, key: str, order: Sequence[str], flag: str
) -> DataFrame:
    """The table plus the first offered row of each key that it lacks. Column ``flag`` is true for those."""
    inserted = (
        first_per_key(offered, [key], order)
        .join(table.select(key), key, "left_anti")
        .select(*table.columns)
    )
    return table.withColumn(flag, F.lit(False)).unionByName(
        inserted.withColumn(flag, F.lit(True))
    )


def changes_between(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that are new or differ and, flagged as ``removed``, those whose unique key is gone. Null keys match."""
    keyed = (F.struct(*keys).alias("_key"), F.struct(*old.columns).alias("_row"))
    paired = (
        old.select(*keyed)
        .withColumnRenamed("_row", "_old")
        .join(new.select(*keyed), "_key", "full")
    )
    differing = paired.filter("_old IS DISTINCT FROM _row")
    return differing.selectExpr(
        "coalesce(_row, _old) AS row", "_row IS NULL AS removed"
    ).select("row.*", "removed")


def apply_changes(
    table: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    pick: Pick | None = None,
) -> DataFrame:
    """A table, or nothing, after changes: whole rows with ``removed`` and ``run_number``. Null keys match.

    With ``pick``, only the rows that it keeps. The rest of the table is then not joined with the changes.
    """
    columns = changes.drop("removed", "run_number").columns
    changed = (
        last_per_key(changes, keys, ["run_number", "NOT removed"])
        .filter("NOT removed")
        .select(*columns)
    )
    if table is None:
        return pick(changed) if pick else changed
    named = changes.selectExpr(*(f"{key} AS _changed_{key}" for key in keys))
    same_key = [F.expr(f"{key} <=> _changed_{key}") for key in keys]
    if not pick:
        return changed.unionByName(table.join(named, same_key, "left_anti"))
    both = changed.withColumn("_is_old", F.lit(False)).unionByName(
        table.withColumn("_is_old", F.lit(True))
    )
    return (
        pick(both)
        .join(named.hint("merge"), [F.col("_is_old"), *same_key], "left_anti")
        .drop("_is_old")
    )
