"""Derive initial and final row states, the rows affected by each step, and the audit trail from transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.ordering import Running, find_hot_keys, with_running_aggregates
from firmbell.plans.steps import BEGINNING, TableSpec, StepPriority
from firmbell.sources.scratch import checkpoint

# When a step replaces a row, the end of the old version sorts before the start of the new one.
_ORDER = "struct(position, after IS NOT NULL)"


def initial_transitions(table: TableSpec, df: DataFrame) -> DataFrame:
    """Convert a table's existing rows into insert transitions at the initial position."""
    metadata_exprs = (
        f"{BEGINNING} AS position",
        "'stored' AS cause",
        "'put' AS action",
    )
    return df.selectExpr(
        *metadata_exprs,
        f"if(false, {table.row()}, NULL) AS before",
        f"{table.whole_row()} AS after",
    )


def first_and_last_states(
    table: TableSpec, transitions: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the initial, final and current state of each row in ``transitions`` or ``current.row``.

    ``first`` is the initial state, ``left`` the state after the last transition (at ``position``), and ``now`` the
    current state. Each is null if the row does not exist at that point.
    """
    combined = transitions.unionByName(current.select("row"), allowMissingColumns=True)
    return combined.groupBy(F.expr(table.key("coalesce(row, after, before)"))).agg(
        F.expr(
            f"if(count(position) > 0, min_by(before, {_ORDER}) FILTER (WHERE row IS NULL), max(row)) AS first"
        ),
        F.expr(f"max_by(after, {_ORDER}) FILTER (WHERE row IS NULL) AS left"),
        F.expr("max(position) AS position"),
        F.expr("max(row) AS now"),
    )


def transitions_caused_by(
    transitions: DataFrame, priority: StepPriority, id_col: str
) -> DataFrame:
    """Return the transitions caused by the log with the given priority, adding the log's row id as ``id_col``."""
    log_transitions = transitions.filter(
        f"position.turn = {priority} AND position.run = 0"
    )
    return log_transitions.withColumn(id_col, F.col("position.serial"))


def _changes(table: TableSpec, keyed: DataFrame) -> DataFrame:
    """Merge transitions with a nonzero net weight into one change per step and row, dropping no-ops."""
    net = (
        keyed.groupBy(*keyed.drop("weight").columns)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight <> 0")
    )
    row_key = F.expr(f"{table.key('coalesce(after, before)')} AS row_key")
    merged = net.groupBy("owner", row_key, "position", "cause", "action").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return merged.filter("before IS DISTINCT FROM after").drop("before")


def _row_versions(table: TableSpec, transitions: DataFrame) -> DataFrame:
    """Return non-delete changes, each with the row's ``next`` change and the count of ``earlier`` versions of its id.

    This takes a single shuffle by id. Only hot keys are split to handle skew, which takes several shuffles.
    """
    keyed = transitions.selectExpr(
        "*", "coalesce('id ' || coalesce(after, before).id, '') AS owner"
    )
    is_hot = F.col("owner").isin(hot_keys := find_hot_keys(keyed, "owner"))
    next_change = Running("min", "struct(position, action)", "after")
    prior_count = Running("sum", "1L")
    versions = (
        _changes(table, keyed.filter(~is_hot).repartition("owner"))
        .selectExpr(
            "*", f"{next_change.over(['owner', 'row_key'], ['position'])} AS next"
        )
        .filter("after IS NOT NULL")
        .selectExpr(
            "*", f"{prior_count.over(['owner'], ['position', 'row_key'])} AS earlier"
        )
    )
    if not hot_keys:
        return versions
    hot_changes = checkpoint(_changes(table, keyed.filter(is_hot)))
    hot_versions = checkpoint(
        with_running_aggregates(
            hot_changes, "row_key", ["position"], {"next": next_change}
        ).filter("after IS NOT NULL")
    )
    return versions.unionByName(
        with_running_aggregates(
            hot_versions, "owner", ["position", "row_key"], {"earlier": prior_count}
        )
    )


def revisions(table: TableSpec, transitions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of a table, with one record per row version.

    Each record has a ``revision`` (starting at 1 per id), the table's columns, ``cause``, ``valid_from``,
    ``valid_until``, and a ``deleted`` flag for versions ended by a delete. No-op steps and identical transitions
    whose ``weight`` sums to zero produce no revision.
    """
    return _row_versions(table, transitions).selectExpr(
        "after.id",
        "coalesce(earlier, 0) + 1 AS revision",
        *(f"after.{name}" for name in table.fields if name != "id"),
        "cause",
        "if(cause = 'stored', NULL, timestamp_micros(position.micros)) AS valid_from",
        "timestamp_micros(next.position.micros) AS valid_until",
        "coalesce(next.action IN ('delete', 'remove'), false) AS deleted",
    )
