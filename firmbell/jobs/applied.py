"""Track which log rows have been applied. Jobs publish this state with their changes for exactly-once processing."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import DAY, epoch_micros
from firmbell.jobs.journal import Journal
from firmbell.plans.commands import validate_commands
from firmbell.plans.steps import TableSpec
from firmbell.sources.ledger import Ledger, time_bucket
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse

APPLIED_COMMANDS_LEDGER = Ledger("applied_commands", time_bucket("issued_at", DAY))

# The source logs that update each table, mapped to their timestamp columns.
_SOURCE_LOGS_BY_TABLE = {
    "products": {
        "product_saves": "saved_at",
        "admin_commands": "issued_at",
        "crawl_pages": "fetched_at",
    },
    "subscribers": {
        "subscriber_saves": "saved_at",
        "admin_commands": "issued_at",
        "subscription_events": "ts",
    },
}


class PendingBatch(NamedTuple):
    """Deduplicated ``rows`` that no run has applied yet.

    ``receipt`` holds the ledger entries to publish once they are applied, and is empty if there are no rows.
    """

    rows: DataFrame
    receipt: Mapping[str, DataFrame]


def get_pending_batch(
    warehouse: Warehouse, ledger: Ledger, log_df: DataFrame, *ledger_cols: str
) -> PendingBatch:
    """Return the rows not yet in the ledger. The ledger stores ``ledger_cols``, the first of which is the log's id."""
    pending_df = checkpoint(ledger.unseen(warehouse, log_df, ledger_cols[0]).distinct())
    return PendingBatch(
        pending_df,
        {} if pending_df.isEmpty() else ledger.entries(pending_df.select(*ledger_cols)),
    )


def applied_saves_ledger(table: TableSpec) -> Ledger:
    """Return the ledger of saves applied to a table."""
    return Ledger(f"applied_{table.saves}", time_bucket("saved_at", DAY))


def new_saves(
    warehouse: Warehouse, table: TableSpec, saves: DataFrame | None = None
) -> PendingBatch:
    """Return the unapplied rows of ``saves``, which defaults to the table's save log."""
    saves = warehouse.read(table.saves) if saves is None else saves
    return get_pending_batch(
        warehouse, applied_saves_ledger(table), saves, "save_id", "saved_at", "id"
    )


def get_pending_commands(warehouse: Warehouse, commands_df: DataFrame) -> PendingBatch:
    """Run ``validate_commands`` and return the commands that have not been applied yet."""
    validated_df = validate_commands(commands_df)
    return get_pending_batch(
        warehouse, APPLIED_COMMANDS_LEDGER, validated_df, *validated_df.columns
    )


class AdHocCommand(NamedTuple):
    """A command that is not in the log. It takes effect at ``issued_at`` or, by default, after all logged events."""

    command: str | None
    argument: str | None
    issued_at: datetime | None = None

    def as_logged(self, journal: Journal, allowed_commands: Sequence[str]) -> DataFrame:
        """Build the equivalent command log row. Its id is a content hash, so resubmitting it is a no-op."""
        if self.command not in allowed_commands or not self.argument:
            raise ValueError(
                f"a command needs an argument, and must be one of {', '.join(allowed_commands)}"
            )
        issued_micros = (
            _get_latest_log_micros(journal) + 1
            if self.issued_at is None
            else epoch_micros(self.issued_at)
        )
        columns = {
            "issued_at": F.timestamp_micros(F.lit(issued_micros)),
            "command": F.lit(self.command),
        }
        command_df = (
            journal.warehouse.spark.range(1)
            .withColumns(columns | {"argument": F.lit(self.argument)})
            .drop("id")
        )
        return command_df.selectExpr("xxhash64(*) AS command_id", "*")


def _get_latest_log_micros(journal: Journal) -> int:
    logs = _SOURCE_LOGS_BY_TABLE[journal.table.name].items()
    timestamps_df = reduce(
        DataFrame.union,
        (
            journal.warehouse.read(log).select(F.unix_micros(timestamp_col))
            for log, timestamp_col in logs
        ),
    )
    return max(
        timestamps_df.toDF("micros").agg(F.max("micros")).first()[0] or 0,
        journal.latest(),
    )
