"""Normalise every change to a stored table into a *step*: a time-ordered change event with a common schema.

A step has a ``position`` (its sort key), a ``cause``, an ``action``, a ``target`` key to match on, such as 'id u1' or
'email a@b.example', a ``row`` of values, and ``sets``, the names of the columns to update in the matching rows.

======  =================================================================================================
put     upserts its row, replacing all rows with the same id
delete  deletes the rows matching its target
patch   updates columns in the rows matching its target; a lookup is a patch with no columns
signup  inserts its row if no row has that email, and otherwise acts as a switch
claim   acts as a signup, but on insert also replaces any rows with the same id
switch  updates columns in the email's row with the smallest id, if that row is verified
offer   updates a product's release, if it is newer than the stored one
edit    updates columns in the single row that another job changed
remove  deletes the single row that another job removed
======  =================================================================================================
"""

from collections.abc import Mapping, Sequence
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import format_date, is_newer, to_utc_date
from firmbell.operators.joins import lookup_join
from firmbell.plans.catalogue import product_per_name
from firmbell.plans.commands import PRODUCT_COMMANDS, SUBSCRIBER_COMMANDS, Command
from firmbell.plans.signups import IS_ACCEPTED_SUBMIT
from firmbell.plans.subscriptions import IS_ID_EVENT
from firmbell.sources.schemas import PRODUCT_FIELDS, SUBSCRIBER_FIELDS, TABLE_KEYS

STEP_COLUMNS = ("position", "cause", "action", "target", "row", "sets")

_RELEASE_COLUMNS = "array('heldversion', 'helddate')"
_NO_COLUMNS = "CAST(array() AS array<string>)"


class StepPriority(IntEnum):
    """Tie-breaking order for steps with the same timestamp."""

    EDIT = 0
    SAVE = 1
    COMMAND = 2
    REQUEST = 3
    READING = 4


def position(
    micros: str, priority: StepPriority = StepPriority.EDIT, serial: str = "0L"
) -> str:
    """Build a step's sort key as SQL. ``serial`` is its id in the source log; ``run`` can sort an edit just after it."""
    return (
        f"struct({micros} AS micros, {priority} AS turn, {serial} AS serial, 0 AS run)"
    )


BEGINNING = position(f"{-(2**63)}L")
NEVER = position(f"{2**63 - 1}L")


class TableSpec(NamedTuple):
    """A table that steps apply to: its schema, identifier columns, save log and commands."""

    name: str
    fields: Mapping[str, str]
    identifiers: Sequence[str]
    saves: str
    commands: Mapping[str, Command]

    def row(self, **values: str) -> str:
        """Build a row as a SQL struct from the given values, defaulting other fields to null."""
        fields = (
            f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in self.fields.items()
        )
        return f"struct({', '.join(fields)})"

    def whole_row(self, **values: str) -> str:
        """Build a row as a SQL struct from the given values, defaulting other fields to the column of the same name."""
        return self.row(**{name: name for name in self.fields} | values)

    def key(self, row: str) -> str:
        """Build the SQL for the target that uniquely identifies a row."""
        return f"to_json(array({', '.join(f'{row}.{name}' for name in TABLE_KEYS[self.name])}))"

    def targets(self, row: str, *extra_targets: str) -> str:
        """Build a SQL array of the distinct, non-null targets that match a row, including any ``extra_targets``."""
        # Deduplicate with explicit conditions, since Spark's set functions would build a hash table for every row.
        skip_conditions = {
            f"concat('{name} ', {row}.{name})": f"{row}.{name} IS NULL"
            for name in self.identifiers
        }
        for target in extra_targets:
            skip_conditions[target] = " OR ".join(
                [
                    f"{target} IS NULL",
                    *(f"{target} <=> {seen}" for seen in skip_conditions),
                ]
            )
        return f"concat({', '.join(f'if({skip}, array(), array({target}))' for target, skip in skip_conditions.items())})"


PRODUCTS = TableSpec(
    "products", PRODUCT_FIELDS, ("id", "model"), "product_saves", PRODUCT_COMMANDS
)
SUBSCRIBERS = TableSpec(
    "subscribers",
    SUBSCRIBER_FIELDS,
    ("id", "email"),
    "subscriber_saves",
    SUBSCRIBER_COMMANDS,
)


def _steps(df: DataFrame, sets: str = _NO_COLUMNS, **columns: str) -> DataFrame:
    return df.selectExpr(
        *(f"{columns.get(name, sets)} AS {name}" for name in STEP_COLUMNS)
    )


def initial_steps(df: DataFrame) -> DataFrame:
    """Convert each ``row`` of the initial snapshot to a put step at ``BEGINNING``."""
    return _steps(
        df,
        position=BEGINNING,
        cause="'stored'",
        action="'put'",
        target="'id ' || row.id",
        row="row",
    )


def save_steps(table: TableSpec, saves: DataFrame) -> DataFrame:
    """Convert the table's deduplicated save log to put steps."""
    sort_key = position("unix_micros(saved_at)", StepPriority.SAVE, "save_id")
    return _steps(
        saves,
        position=sort_key,
        cause="'save'",
        action="'put'",
        target="'id ' || id",
        row=table.whole_row(),
    )


def command_steps(table: TableSpec, commands: DataFrame) -> DataFrame:
    """Convert the output of ``validate_commands`` to steps, keeping only the accepted commands for this table."""

    def case_by_command(values: Mapping[str, str]) -> str:
        return f"CASE command {' '.join(f"WHEN '{name}' THEN {value}" for name, value in values.items())} END"

    rules = table.commands.items()
    update_columns = case_by_command(
        {
            name: f"array('{rule.column}')" if rule.column else _NO_COLUMNS
            for name, rule in rules
        }
    )
    return _steps(
        commands.filter(F.col("command").isin(*table.commands) & F.isnull("refusal")),
        position=position("unix_micros(issued_at)", StepPriority.COMMAND, "command_id"),
        cause="command",
        action=case_by_command({name: f"'{rule.action}'" for name, rule in rules}),
        target=f"concat({case_by_command({name: rule.matched_by for name, rule in rules})}, ' ', argument)",
        row=table.row(**{rule.column: rule.value for _, rule in rules if rule.column}),
        sets=update_columns,
    )


def request_steps(
    requests: DataFrame,
    products: DataFrame,
    unique_ids: bool = False,
    reset_date_on_switch: bool = False,
) -> DataFrame:
    """Convert deduplicated ``subscription_requests`` to steps, keeping only those that can change a subscriber.

    A new row is initialised with the current release in ``products``. A switch copies that version but keeps the old
    date, unless ``reset_date_on_switch`` is set. With ``unique_ids``, a new row requires an id and replaces any rows
    with that id.
    """
    sort_key = position("unix_micros(ts)", StepPriority.REQUEST, "event_id")
    submits = requests.filter(IS_ACCEPTED_SUBMIT).withColumns(
        {"mobo": F.col("product"), "day": format_date(to_utc_date("ts"))}
    )
    signup_fields = {
        "id": "subscriber_id",
        "email": "address",
        "mobo": "mobo",
        "signupdate": "day",
    }
    signups = _steps(
        lookup_join(
            submits, product_per_name(products, "heldversion", "helddate"), "mobo"
        ),
        position=sort_key,
        cause="kind",
        action=(
            "if(subscriber_id IS NULL, 'switch', 'claim')" if unique_ids else "'signup'"
        ),
        target="'email ' || address",
        row=SUBSCRIBERS.row(
            **signup_fields,
            givenversion="heldversion",
            givendate="helddate",
            verified="false",
            donator="false",
        ),
        sets=(
            "array('mobo', 'givenversion', 'givendate')"
            if reset_date_on_switch
            else "array('mobo', 'givenversion')"
        ),
    )
    clicks = _steps(
        requests.filter(f"{IS_ID_EVENT} OR (kind = 'unsubscribe' AND address <> '')"),
        position=sort_key,
        cause="kind",
        action="if(kind = 'confirm', 'patch', 'delete')",
        target="if(kind = 'confirm', 'id ' || subscriber_id, 'email ' || address)",
        row=SUBSCRIBERS.row(verified="true"),
        sets="array('verified')",
    )
    return signups.union(clicks)


def crawl_result_steps(results: DataFrame) -> DataFrame:
    """Convert successful crawl results to offer steps, positioned by fetch time."""
    return _steps(
        results,
        position=position("unix_micros(fetched_at)", StepPriority.READING, "fetch_id"),
        cause="'crawl'",
        action="'offer'",
        target="'id ' || product_id",
        row=PRODUCTS.row(heldversion="foundversion", helddate="founddate"),
        sets=_RELEASE_COLUMNS,
    )


def edit_steps(table: TableSpec, edits: DataFrame) -> DataFrame:
    """Add the step columns needed to replay a job's change records (position, cause, before, after).

    Only changed columns are set. An update to a newer release becomes an offer, so it never overwrites a later one.
    """
    diff_exprs = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')" for name in table.fields
    )
    diffs = edits.selectExpr(
        "*",
        "coalesce(after, before) AS row",
        f"array_compact(array({diff_exprs})) AS changed",
    )
    is_upgrade = F.lit(False)
    if table is PRODUCTS:
        release_only = F.expr(
            f"array_contains(changed, 'helddate') AND size(array_except(changed, {_RELEASE_COLUMNS})) = 0"
        )
        is_upgrade = release_only & is_newer("after.helddate", "before.helddate")
    return diffs.withColumn("raised", is_upgrade).selectExpr(
        *edits.columns,
        "CASE WHEN before IS NULL THEN 'put' WHEN after IS NULL THEN 'remove' WHEN raised THEN 'offer' ELSE 'edit' END"
        " AS action",
        f"if(after IS NULL, {table.key('row')}, get({table.targets('row')}, 0)) AS target",
        "row",
        f"if(raised, {_RELEASE_COLUMNS}, changed) AS sets",
    )
