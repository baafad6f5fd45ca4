"""Per-table change journal that applies late-arriving changes from any job in event-time order.

The journal stores every applied step and the row transitions it caused, including timestamped deletes and partial
updates. To apply new steps, a run

1. finds the affected rows and their journal entries since the earliest new step;
2. rolls these rows back using their transitions;
3. replays existing and new steps together in event-time order;
4. writes the changed rows and corrects the journal. An entry is retracted by appending a copy with ``weight`` -1.

In-order steps have no entries to replay and apply directly to the current rows. Jobs that compute their own changes,
such as the notification run, ``record`` them so that their order is preserved when a row is rolled back and replayed.
"""

from collections.abc import Mapping
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import selective_semi_join, lookup_join
from firmbell.operators.merge import apply_changes
from firmbell.plans.revisions import first_and_last_states, initial_transitions
from firmbell.plans.steps import STEP_COLUMNS, TableSpec, edit_steps, position
from firmbell.plans.time_order import TRANSITION_COLUMNS, apply_in_time_order
from firmbell.sources import shards
from firmbell.sources.ledger import MAX_PARTS, publish_with_ledgers
from firmbell.sources.schemas import TABLE_KEYS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import read_table
from firmbell.sources.warehouse import Warehouse, get_changes_table_name

# Ids and addresses are linked transitively. After this many hops, fall back to all entries since the earliest step.
MAX_HOPS = 4
# Also replay all recent entries if their estimated count is at most this multiple of the new entry count.
_WORTH_REPLAYING = 2
# From this entry count on, a full replay costs more than the extra Spark jobs for key lookups, so use a lower ratio.
MANY_ENTRIES = 2**17
_WORTH_REPLAYING_IF_MANY = 0.2

UNKNOWN_CAUSE = "other_job"

_ENTRY_COLUMNS = (*STEP_COLUMNS, "before", "after")
_IS_STEP = "target IS NOT NULL"
# A step and its transitions are each indexed by two lookup keys: an id, and an address or name.
_ENTRIES_PER_STEP = 4


class ChangeSet(NamedTuple):
    """Result of applying steps: the ``transitions`` since the earliest step, a (before, after) pair per changed row in
    ``differences``, and the journal ``entries`` to publish."""

    transitions: DataFrame
    differences: DataFrame
    entries: Mapping[str, DataFrame]

    def changes(self) -> DataFrame:
        """Return the changed table rows, with a ``removed`` flag marking deletes."""
        changes_df = self.differences.selectExpr(
            "coalesce(after, before) AS row", "after IS NULL AS removed"
        )
        return changes_df.select("row.*", "removed")


def _with_weight(df: DataFrame, weight: int = 1) -> DataFrame:
    return df.withColumn("weight", F.lit(weight))


def _consolidate_entries(entries: DataFrame) -> DataFrame:
    """Sum the weights of identical entries and drop those that net to zero."""
    summed = entries.groupBy(*entries.drop("weight").columns).agg(
        F.sum("weight").cast("int").alias("weight")
    )
    return summed.filter("weight <> 0")


class Journal:
    """Change journal for a table in an output directory. Changes are persisted only when the caller publishes them."""

    def __init__(self, warehouse: Warehouse, table: TableSpec):
        self.warehouse = warehouse
        self.table = table
        self.name = f"{table.name}_journal"
        self._filed_under = table.targets("coalesce(row, after, before)", "target")
        # Cache reads: listing a part takes one task per shard, and parts are immutable.
        self._read_parts = cache(partial(warehouse.read_versions, self.name))

    def apply(
        self, steps: DataFrame, retracted_steps: DataFrame | None = None
    ) -> ChangeSet:
        """Apply new steps in event-time order. ``retracted_steps`` are previously applied steps to undo."""
        new_steps = (
            _with_weight(steps)
            if retracted_steps is None
            else _with_weight(steps).union(_with_weight(retracted_steps, -1))
        )
        new_steps = checkpoint(new_steps)
        since, count, actions = new_steps.selectExpr(
            "min(position.micros)", "count(*)", "collect_set(action)"
        ).first()
        if not count:
            empty_df = initial_transitions(
                self.table, new_steps.select("row.*").limit(0)
            )
            return ChangeSet(empty_df, empty_df.select("before", "after"), {})

        current, history = self._concerned(new_steps, count, since)
        if history is None:
            transitions = apply_in_time_order(
                self.table, current, new_steps, set(actions)
            )
            corrections = _with_weight(transitions)
        else:
            old_transitions = history.filter(f"NOT {_IS_STEP}").select(
                *TRANSITION_COLUMNS
            )
            boundary_states = checkpoint(
                first_and_last_states(self.table, old_transitions, current)
            )
            unrecorded = self._edit_steps(
                UNKNOWN_CAUSE,
                _find_unrecorded_changes(
                    boundary_states.filter("position IS NOT NULL")
                ),
            )
            new_steps = new_steps.union(_with_weight(unrecorded.select(*STEP_COLUMNS)))
            replay_steps = checkpoint(
                _consolidate_entries(
                    new_steps.union(
                        _with_weight(history.filter(_IS_STEP).select(*STEP_COLUMNS))
                    )
                )
            )
            actions = replay_steps.agg(F.collect_set("action")).first()[0]
            initial_rows = boundary_states.selectExpr("first AS row").dropna()
            transitions = apply_in_time_order(
                self.table, initial_rows, replay_steps, set(actions)
            )
            corrections = _consolidate_entries(
                _with_weight(transitions).union(_with_weight(old_transitions, -1))
            )

        differences = first_and_last_states(
            self.table, transitions, current
        ).selectExpr("now AS before", "left AS after")
        entries = self._filed(count, new_steps, corrections.filter("cause <> 'stored'"))
        return ChangeSet(
            transitions, differences.filter("before IS DISTINCT FROM after"), entries
        )

    def record(self, cause: str, edits: DataFrame) -> ChangeSet:
        """Record changes that a job computed itself, given as ``before``, ``after`` and the timestamp ``at``.

        An edit applies to the current row, so it is ordered after the row's known steps even if its time is earlier.
        Without ``at``, the latest journal timestamp is used. Multiple edits to one row need an increasing ``serial``
        to preserve their order, and the job must then publish the final state of that row itself.
        """
        micros = "unix_micros(at)" if "at" in edits.columns else f"{self.latest()}L"
        position_expr = position(
            micros, serial="bigint(serial)" if "serial" in edits.columns else "0L"
        )
        edits = checkpoint(
            edits.selectExpr(f"{position_expr} AS position", "before", "after")
        )
        since, count = edits.selectExpr("min(position.micros)", "count(*)").first()
        if count and self.warehouse.holds(self.name):
            keyed_edits = edits.selectExpr(
                "*",
                f"explode({self.table.targets('coalesce(after, before)')}) AS filed_under",
            )
            latest_positions = (
                self.scan(since, shards.shard_predicate(keyed_edits))
                .groupBy("filed_under")
                .agg(F.max("position").alias("known"))
            )
            next_position = F.col("known").withField(
                "serial", F.expr("known.serial + position.serial")
            )
            max_position = F.max(F.greatest("position", next_position)).alias(
                "position"
            )
            edits = checkpoint(
                lookup_join(keyed_edits, latest_positions, "filed_under")
                .groupBy("before", "after")
                .agg(max_position)
            )
        edit_entries = self._edit_steps(cause, edits)
        steps = edit_entries.select(*STEP_COLUMNS)
        transitions = edit_entries.select(*TRANSITION_COLUMNS)
        entries = (
            self._filed(count, _with_weight(steps), _with_weight(transitions))
            if count
            else {}
        )
        return ChangeSet(transitions, edits.select("before", "after"), entries)

    def record_additions(self, cause: str, inserted_df: DataFrame) -> ChangeSet:
        """Record rows inserted by a job that has no event time; see ``record``."""
        return self.record(cause, initial_transitions(self.table, inserted_df))

    def explains_writes_after(self, folder: str) -> bool:
        """Return whether every run that wrote the table after the given run folder also wrote to the journal."""
        table_names = (
            self.table.name,
            get_changes_table_name(self.table.name),
            self.name,
        )
        snapshot_versions, change_versions, journal_versions = (
            set(self.warehouse.versions_after(name, folder)) for name in table_names
        )
        return snapshot_versions | change_versions <= journal_versions

    def news_after(self, folder: str) -> DataFrame | None:
        """Return a superset, with duplicates, of the transitions later runs added or retracted; None if no such run."""
        parts = self.warehouse.versions_after(self.name, folder)
        return (
            self.warehouse.read_versions(self.name, parts).filter(f"NOT {_IS_STEP}")
            if parts
            else None
        )

    def unrecorded_edits(self) -> DataFrame:
        """Return (before, after) for rows that have drifted from the journal, for example after a manual fix."""
        return _find_unrecorded_changes(
            first_and_last_states(self.table, self.transitions(), self._current())
        ).drop("position")

    def transitions(
        self, ids: DataFrame | None = None, weighted: bool = False
    ) -> DataFrame:
        """Return the unretracted transitions, starting from the input table's rows, optionally filtered to ``ids``.

        If ``weighted``, keep the ``weight`` column and leave retractions unconsolidated, which avoids a shuffle.
        """
        input_df = read_table(
            self.warehouse.spark, self.warehouse.data_dir, self.table.name
        )
        initial = initial_transitions(
            self.table,
            input_df if ids is None else selective_semi_join(input_df, ids, "id"),
        )
        initial = _with_weight(initial) if weighted else initial
        if not self.warehouse.holds(self.name):
            return initial
        entries = (
            self.scan()
            if ids is None
            else self._entries_under(ids.selectExpr("'id ' || id AS filed_under"))
        )
        deduplicate = self._first_copies if weighted else self._standing
        return initial.union(
            deduplicate(entries.filter(f"NOT {_IS_STEP}")).select(*initial.columns)
        )

    def caused_by(self, steps: DataFrame) -> DataFrame:
        """Return the unretracted transitions of applied steps on their target rows, reading only those shards."""
        keys = steps.selectExpr("target AS filed_under", "position")
        entries = selective_semi_join(
            self.scan(None, shards.shard_predicate(keys)).filter(f"NOT {_IS_STEP}"),
            keys,
            *keys.columns,
        )
        return _consolidate_entries(entries.select(*TRANSITION_COLUMNS, "weight")).drop(
            "weight"
        )

    def preview(self, change_set: ChangeSet) -> tuple[DataFrame, DataFrame]:
        """Return the table and the journal's transitions as they would be after publishing, for read-only jobs."""
        changes = self.warehouse.as_changes(checkpoint(change_set.changes()))
        table = apply_changes(
            self.warehouse.read(self.table.name), changes, TABLE_KEYS[self.table.name]
        )
        if not self.warehouse.holds(self.name):
            return table, change_set.transitions.filter("cause <> 'stored'")
        entries = reduce(
            DataFrame.unionByName, change_set.entries.values(), self.scan()
        )
        return table, self._standing(entries.filter(f"NOT {_IS_STEP}")).select(
            *TRANSITION_COLUMNS
        )

    def latest(self) -> int:
        """Return the latest entry's timestamp in epoch microseconds, or 0 if the journal is empty."""
        exists = self.warehouse.holds(self.name)
        return (
            self.scan().selectExpr("coalesce(max(position.micros), 0)").first()[0]
            if exists
            else 0
        )

    def scan(self, since: int | None = None, shard_filter: str = "true") -> DataFrame:
        """Read the entries at or after ``since`` from the shards matching the SQL predicate ``shard_filter``."""
        entries = self._read_parts(tuple(self.warehouse.versions(self.name))).filter(
            shard_filter
        )
        return (
            entries
            if since is None
            else entries.filter(F.col("position.micros") >= since)
        )

    def to_publish(self, change_set: ChangeSet) -> dict[str, DataFrame]:
        """Return the changed rows and the new journal entries, keyed by output table name."""
        changes = {
            get_changes_table_name(self.table.name): self.warehouse.as_changes(
                change_set.changes()
            )
        }
        return {**changes, **change_set.entries} if change_set.entries else {}

    def _entries_under(self, keys: DataFrame, since: int | None = None) -> DataFrame:
        return selective_semi_join(
            self.scan(since, shards.shard_predicate(keys)), keys, "filed_under"
        )

    def _current(self) -> DataFrame:
        return self.warehouse.read(self.table.name).selectExpr(
            f"{self.table.whole_row()} AS row"
        )

    def _rows_under(self, keys: DataFrame) -> DataFrame:
        row_expr = self.table.whole_row()

        def filter_by_keys(df: DataFrame) -> DataFrame:
            keyed_df = df.selectExpr(
                "*", f"explode({self.table.targets(row_expr)}) AS filed_under"
            )
            return selective_semi_join(keyed_df, keys, "filed_under").drop(
                "filed_under"
            )

        return checkpoint(
            self.warehouse.read(self.table.name, pick=filter_by_keys)
            .selectExpr(f"{row_expr} AS row")
            .distinct()
        )

    def _named_by(self, *dfs: DataFrame) -> DataFrame:
        """Extract the lookup keys (``filed_under``) from steps, entries or rows."""
        targets = (
            self._as_entries(df).selectExpr(f"{self._filed_under} AS targets")
            for df in dfs
        )
        return reduce(DataFrame.union, targets).selectExpr(
            "explode(targets) AS filed_under"
        )

    def _first_copies(self, entries: DataFrame) -> DataFrame:
        return entries.filter(f"filed_under = get({self._filed_under}, 0)")

    def _standing(self, entries: DataFrame) -> DataFrame:
        """Deduplicate entries across lookup keys and drop retracted ones. Expects all copies of each entry."""
        return _consolidate_entries(
            self._first_copies(entries).select(*_ENTRY_COLUMNS, "weight")
        ).drop("weight")

    def _concerned(
        self, new_steps: DataFrame, count: int, since: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the current rows that new steps can affect, and any entries from ``since`` on that can affect them."""
        if not self.warehouse.holds(self.name):
            return self._rows_under(self._named_by(new_steps)), None
        recent_count = shards.estimate_row_count(
            self.scan(since, shards.IS_FIRST_SHARD)
        )
        replay_ratio = (
            _WORTH_REPLAYING
            if recent_count < MANY_ENTRIES
            else _WORTH_REPLAYING_IF_MANY
        )
        replay_threshold = max(
            replay_ratio * _ENTRIES_PER_STEP * count, shards.MIN_ROWS_PER_SHARD
        )
        if recent_count > replay_threshold and (
            linked := self._linked_with(new_steps, since)
        ):
            return linked
        history = checkpoint(self._standing(self.scan(since)))
        return self._rows_under(self._named_by(new_steps, history)), (
            None if history.isEmpty() else history
        )

    def _linked_with(
        self, new_steps: DataFrame, since: int
    ) -> tuple[DataFrame, DataFrame | None] | None:
        """Like ``_concerned``, but read only the shards of linked keys. Return None if ``MAX_HOPS`` is exceeded.

        Each key is looked up once in the journal and once in the table, so the cost of a hop scales with its matches.
        """
        visited_table_keys = self._named_by(new_steps)
        row_dfs = [self._rows_under(visited_table_keys)]
        entry_dfs = []
        pending_keys = visited_journal_keys = self._named_by(new_steps, *row_dfs)
        for _ in range(MAX_HOPS):
            if (
                matched_entries := checkpoint(self._entries_under(pending_keys, since))
            ).isEmpty():
                break
            entry_dfs.append(matched_entries)
            if (
                new_keys := _find_unknown_keys(
                    self._named_by(matched_entries), visited_table_keys
                )
            ).isEmpty():
                break
            row_dfs.append(self._rows_under(new_keys))
            if (
                pending_keys := _find_unknown_keys(
                    new_keys.union(self._named_by(row_dfs[-1])), visited_journal_keys
                )
            ).isEmpty():
                break
            visited_table_keys = visited_table_keys.union(new_keys)
            visited_journal_keys = visited_journal_keys.union(pending_keys)
        else:
            return None
        current = (
            row_dfs[0]
            if len(row_dfs) == 1
            else checkpoint(reduce(DataFrame.union, row_dfs).distinct())
        )
        if (
            not entry_dfs
            or (
                history := checkpoint(
                    self._standing(reduce(DataFrame.union, entry_dfs))
                )
            ).isEmpty()
        ):
            return current, None
        return current, history

    def _edit_steps(self, cause: str, edits: DataFrame) -> DataFrame:
        run_position = F.col("position").withField(
            "run", F.lit(self.warehouse.run_number)
        )
        return edit_steps(
            self.table,
            edits.withColumns({"position": run_position, "cause": F.lit(cause)}),
        )

    def _as_entries(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Align steps, transitions or rows to the journal entry schema, filling missing columns with nulls."""
        null_row = f"if(false, {self.table.row()}, NULL)"
        typed_nulls = dict.fromkeys(["cause", "action", "target"], "string(NULL)") | {
            "sets": "CAST(NULL AS array<string>)"
        }
        columns = (
            (
                name
                if name in df.columns
                else f"{typed_nulls.get(name, null_row)} AS {name}"
            )
            for name in _ENTRY_COLUMNS
        )
        return df.selectExpr(*columns, *extra_columns)

    def _filed(
        self, count: int, steps: DataFrame, transitions: DataFrame
    ) -> dict[str, DataFrame]:
        entries = self._as_entries(steps, "weight").union(
            self._as_entries(transitions, "weight")
        )
        keyed_entries = entries.selectExpr(
            "*", f"explode({self._filed_under}) AS filed_under"
        )
        return {
            self.name: shards.assign_shards(keyed_entries, _ENTRIES_PER_STEP * count)
        }


def _find_unknown_keys(keys: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the distinct ``filed_under`` keys not in ``known_keys``, which may be much larger and is not shuffled."""
    flagged_keys = keys.withColumn("known", F.lit(False)).union(
        selective_semi_join(known_keys, keys, "filed_under").select("*", F.lit(True))
    )
    return checkpoint(
        flagged_keys.groupBy("filed_under")
        .agg(F.max("known").alias("known"))
        .filter("NOT known")
        .drop("known")
    )


def _find_unrecorded_changes(ends: DataFrame) -> DataFrame:
    return ends.filter("left IS DISTINCT FROM now").selectExpr(
        "position", "left AS before", "now AS after"
    )


def publish_changes(
    warehouse: Warehouse,
    run: str,
    tables: Mapping[str, DataFrame],
    options: Mapping | None = None,
) -> None:
    """Publish a run's output, if any, then compact each changed table with at least ``MAX_PARTS`` change parts."""
    if tables:
        publish_with_ledgers(warehouse, run, tables, options)
    changed_tables = [
        name for name in TABLE_KEYS if get_changes_table_name(name) in tables
    ]
    if tables_to_compact := [
        name
        for name in changed_tables
        if len(warehouse.versions(get_changes_table_name(name))) >= MAX_PARTS
    ]:
        warehouse.publish(
            f"{run}_copy", {name: warehouse.read(name) for name in tables_to_compact}
        )
