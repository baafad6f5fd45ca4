"""Apply steps to rows in global time order without iterating over them sequentially.

Every stored, saved or signed-up row is a *version*. Patches never change a row's id or email, so a version matches
the same targets until it is replaced or deleted. This allows the work to be partitioned into running aggregates:

1. Partitioned by target, a version ends at the next save of its id or the next deletion.
2. A patch applies to the version if it falls within the version's validity interval.
3. Partitioned by version, each column takes its most recently set value.

The result is one *transition* for each row a step matches: position, cause, action, and the row ``before`` and
``after``. One of the two is null where a version starts or ends, and they are equal when the step is a no-op.
"""

from collections.abc import Mapping, Set
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import parse_date
from firmbell.operators.ordering import Running, find_hot_keys, with_running_aggregates
from firmbell.operators.spans import join_points_to_spans
from firmbell.plans.signup_order import resolve_signups
from firmbell.plans.steps import NEVER, STEP_COLUMNS, TableSpec, initial_steps
from firmbell.sources.scratch import checkpoint

TRANSITION_COLUMNS = ("position", "cause", "action", "before", "after")

_SIGNUP_ACTIONS = {"signup", "claim"}
_DELETE_ACTIONS = {"delete", "remove"}
_STEP_STRUCT = f"struct({', '.join(STEP_COLUMNS)})"


def _last_set_value(column: str, condition: str = "true") -> Running:
    sets_column = f"(starts OR (array_contains(sets, '{column}') AND {condition}))"
    return Running(
        "max", f"if({sets_column}, struct(position, row.{column} AS value), NULL)"
    )


class _Timelines:
    """Compute the transitions for one set of steps, skipping passes that its ``actions`` do not require."""

    def __init__(self, table: TableSpec, steps: DataFrame, actions: Set[str]):
        self._table = table
        self._steps = steps
        self._actions = actions
        targets = steps.selectExpr(
            f"explode({table.targets('row', 'target')}) AS target"
        )
        self._hot_targets = find_hot_keys(targets, "target")
        # Checking targets for skew is enough: no window partition is more than a few times the size of a target's.
        self._may_be_hot = bool(self._hot_targets)

    def transitions(self) -> DataFrame:
        """Return all transitions, including the initial one for each stored row."""
        versions = self._lives(self._with_action("put", *_SIGNUP_ACTIONS))
        patches = self._steps.filter(
            ~F.col("action").isin("put", *_SIGNUP_ACTIONS, *_DELETE_ACTIONS)
        )
        if self._actions & _SIGNUP_ACTIONS:
            candidates, has_conflicts = resolve_signups(
                checkpoint(versions), self._may_be_hot
            )
            repeat_signups = candidates.filter("NOT adds").withColumn(
                "action", F.lit("switch")
            )
            patches = patches.union(repeat_signups.select(*STEP_COLUMNS))
            versions = candidates.filter("adds")
            if has_conflicts:
                versions = checkpoint(
                    self._lives(versions.replace("claim", "put", "action"))
                )
        elif self._actions <= {"put", *_DELETE_ACTIONS}:
            start_and_end_expr = """stack(2, position, cause, 'put', if(false, row, NULL), row,
                                    ending.position, ending.cause, ending.action, row, NULL)"""
            return (
                versions.selectExpr(start_and_end_expr)
                .toDF(*TRANSITION_COLUMNS)
                .filter("position IS NOT NULL")
            )
        else:
            versions = checkpoint(versions)

        entries = self._entries(versions, patches)
        # The remaining windows partition by version, so they stay small even if a target is often deleted and re-added.
        self._may_be_hot = self._may_be_hot and bool(find_hot_keys(entries, "version"))
        if self._actions & {"switch", *_SIGNUP_ACTIONS}:
            entries = self._without_unverified_switches(entries)
        if "offer" in self._actions:
            entries = self._without_stale_offers(entries)
        return self._before_and_after(entries)

    def _with_action(self, *actions: str) -> DataFrame:
        return self._steps.filter(F.col("action").isin(*actions))

    def _running(
        self, rows: DataFrame, key: str, aggregates: Mapping[str, Running]
    ) -> DataFrame:
        return with_running_aggregates(
            rows, key, ["position"], aggregates, self._may_be_hot
        )

    def _lives(self, start_steps: DataFrame) -> DataFrame:
        """Return the steps that start a ``version``, with its ``ending`` and the bounds ``resolve_signups`` needs.

        If there are only saves, partitioning by id is sufficient and only the ending is computed.
        """
        if self._actions == {"put"}:
            next_save = Running(
                "min",
                "if(cause = 'stored', NULL, struct(position, cause, action))",
                "after",
            )
            return self._running(
                start_steps.fillna("", "target"), "target", {"ending": next_save}
            )
        row_key_targets = [self._table.key("row")] if "remove" in self._actions else []
        versions = start_steps.filter(
            f"size({self._table.targets('row', *row_key_targets)}) > 0"
        ).selectExpr(
            *STEP_COLUMNS,
            "if(false, struct(position, cause, action), NULL) AS ending",
            *(f"if(false, position, NULL) AS {name}" for name in ("claimed", "leaves")),
        )
        # Splitting skewed partitions scans the input several times, so process them first, while it is cheap to read.
        for i, (prefix, target_expr) in enumerate(
            sorted(self._ended_by.items(), key=lambda kv: not self._is_hot(kv[0]))
        ):
            versions = self._with_endings(
                checkpoint(versions) if i and self._is_hot(prefix) else versions,
                prefix,
                target_expr,
            )
        return versions.selectExpr(
            *STEP_COLUMNS,
            "ending",
            f"coalesce(ending.position, {NEVER}) AS ends",
            f"least(ending.position, claimed, {NEVER}) AS may_end",
            "leaves",
            "monotonically_increasing_id() AS version",
        )

    @cached_property
    def _ended_by(self) -> dict[str, str]:
        """Map the prefix of each target type that can end a version to the SQL expression for a row's target."""
        delete_target_types = self._with_action("delete").selectExpr(
            "collect_set(substring_index(target, ' ', 1))"
        )
        target_types = set(
            delete_target_types.first()[0] if "delete" in self._actions else ()
        )
        if self._actions & {"put", "claim"}:
            target_types.add("id")
        target_exprs = {
            f"{name} ": f"'{name} ' || row.{name}"
            for name in self._table.identifiers
            if name in target_types
        }
        return target_exprs | (
            {"[": self._table.key("row")} if "remove" in self._actions else {}
        )

    def _is_hot(self, prefix: str) -> bool:
        return any(target.startswith(prefix) for target in self._hot_targets)

    def _with_endings(
        self, versions: DataFrame, prefix: str, target_expr: str
    ) -> DataFrame:
        """Narrow each version's validity interval using the subsequent steps for one target type."""
        # Salt null targets to spread their rows across partitions that contain no ending steps.
        keyed = versions.selectExpr(
            "*", f"coalesce({target_expr}, string(xxhash64(position, row))) AS timeline"
        )
        deletes = self._with_action(*_DELETE_ACTIONS).filter(
            F.col("target").startswith(prefix)
        )
        deletes = deletes.selectExpr(
            "position", "cause", "action", "target AS timeline"
        )
        targets_id = "startswith(timeline, 'id ') AND cause <> 'stored'"
        is_ending = f"row IS NULL OR (action = 'put' AND {targets_id})"
        is_claim = f"action = 'claim' AND {targets_id}"
        aggregates = {
            "next_ending": Running(
                "min",
                f"if({is_ending}, struct(position, cause, action), NULL)",
                "after",
            )
        }
        updates = {"ending": "least(ending, next_ending)"}
        if prefix == "email ":
            updates["leaves"] = "next_ending.position"
        if prefix == "id " and "claim" in self._actions:
            aggregates["next_claim"] = Running(
                "min", f"if({is_claim}, position, NULL)", "after"
            )
            for agg_func in ("min", "max"):
                aggregates[f"{agg_func}_claimant"] = Running(
                    agg_func, f"if({is_claim}, row.email, NULL)", "after"
                )
            # A claim with the row's own email cannot replace it, because that address is already in use.
            updates["claimed"] = (
                "if(min_claimant = max_claimant AND min_claimant = row.email, NULL, next_claim)"
            )
        timelines = keyed.unionByName(deletes, allowMissingColumns=True)
        windowed = with_running_aggregates(
            timelines, "timeline", ["position"], aggregates, self._is_hot(prefix)
        ).filter("row IS NOT NULL")
        return windowed.selectExpr(
            *(f"{updates.get(name, name)} AS {name}" for name in versions.columns)
        )

    def _entries(self, versions: DataFrame, patches: DataFrame) -> DataFrame:
        """Return each version's start entry, matching patches and end entry. The end entry has a null ``row``."""
        switch_targets = (
            ["'switch email ' || row.email"]
            if self._actions & {"switch", *_SIGNUP_ACTIONS}
            else []
        )
        row_key = self._table.key("row") if "edit" in self._actions else "string(NULL)"
        spans = versions.selectExpr(
            f"explode({self._table.targets('row', *switch_targets)}) AS key",
            "position AS start",
            "ends AS stop",
            f"struct(row.id, version, if(cause = 'save', NULL, {row_key}) AS row_key) AS span",
        )
        join_key = "if(action = 'switch', 'switch ' || target, target) AS key"
        points = patches.selectExpr(join_key, "position", f"{_STEP_STRUCT} AS point")
        matched = join_points_to_spans(
            spans, points, "startswith(key, 'switch ')", self._may_be_hot
        )
        # Signups may share an id, but an edit targets only one of them. A late save of the id inherits the edit.
        applies_to_row = f"point.action <> 'edit' OR coalesce(span.row_key = {self._table.key('point.row')}, true)"
        start_entries = versions.selectExpr(
            "version", "position", "cause", "'put' AS action", "row", "true AS starts"
        )
        return (
            matched.filter(applies_to_row)
            .select("span.version", "point.*")
            .unionByName(start_entries, allowMissingColumns=True)
            .unionByName(
                versions.filter("ending IS NOT NULL").select("version", "ending.*"),
                allowMissingColumns=True,
            )
            .drop("target")
        )

    def _without_unverified_switches(self, entries: DataFrame) -> DataFrame:
        with_verified = self._running(
            entries, "version", {"verified": _last_set_value("verified")}
        )
        return with_verified.filter("action <> 'switch' OR verified.value").drop(
            "verified"
        )

    def _without_stale_offers(self, entries: DataFrame) -> DataFrame:
        """Drop offers that neither fill in a missing held date nor advance it.

        Offers only advance the date, so it is a running maximum since it was last set explicitly. The initial value is
        that date or, if missing, the first offer's. An unparseable initial value is never superseded. A product gets
        at most one offer per run, which bounds the window partition size.
        """
        with_held_date = self._running(
            entries,
            "version",
            {"held": _last_set_value("helddate", "action <> 'offer'")},
        )
        window = "PARTITION BY version, held ORDER BY position"
        preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        accepted_offers = (
            with_held_date.filter("action = 'offer'")
            .withColumn(
                "start",
                F.expr(
                    f"coalesce(nullif(held.value, ''), first(row.helddate) OVER ({window}))"
                ),
            )
            .withColumns(
                {
                    "start_day": parse_date("start"),
                    "found_day": parse_date("row.helddate"),
                }
            )
            .selectExpr(
                "*",
                f"coalesce(held.value, '') = '' AND row_number() OVER ({window}) = 1 AS fills_gap",
                f"greatest(start_day, max(found_day) OVER ({preceding_window})) AS held_day",
            )
            .filter("fills_gap OR (start_day IS NOT NULL AND found_day > held_day)")
        )
        return entries.filter("action <> 'offer'").union(
            accepted_offers.select(*entries.columns)
        )

    def _before_and_after(self, entries: DataFrame) -> DataFrame:
        fields = self._table.fields
        before = self._table.row(**{name: f"last_{name}.value" for name in fields})
        after = self._table.row(
            **{
                name: f"if(array_contains(sets, '{name}'), row.{name}, last_{name}.value)"
                for name in fields
            }
        )
        return self._running(
            entries,
            "version",
            {f"last_{name}": _last_set_value(name) for name in fields},
        ).selectExpr(
            "position",
            "cause",
            "action",
            f"if(starts, NULL, {before}) AS before",
            f"if(starts OR row IS NULL, row, {after}) AS after",
        )


def apply_in_time_order(
    table: TableSpec, rows: DataFrame, steps: DataFrame, actions: Set[str]
) -> DataFrame:
    """Return the transitions from applying ``steps`` to each stored ``row`` and to the rows they insert.

    ``actions`` must list every action in ``steps``. Both inputs are read several times, so checkpoint them.
    """
    return checkpoint(
        _Timelines(
            table, initial_steps(rows).union(steps.select(*STEP_COLUMNS)), actions
        ).transitions()
    )
