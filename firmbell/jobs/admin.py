"""Apply pending admin commands in bulk, each exactly once and at its event time; see ``jobs.journal``.

A newer save therefore overrides a late-arriving command, and a newer command overrides a late-arriving save. Only
changed rows are written. The command-specific jobs write failed commands to ``command_errors``. When passed an
identifier, they run an ad hoc command instead of the pending ones, effective at ``issued_at`` or, by default, after
all logged events.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.jobs.applied import AdHocCommand, get_pending_commands, new_saves
from firmbell.jobs.command_results import refresh_command_results
from firmbell.jobs.journal import ChangeSet, Journal, publish_changes
from firmbell.operators.joins import anti_join, flag_matching, semi_join, lookup_join
from firmbell.plans.catalogue import product_per_name, with_subscriber_count
from firmbell.plans.commands import command_errors
from firmbell.plans.revisions import transitions_caused_by
from firmbell.plans.steps import (
    PRODUCTS,
    SUBSCRIBERS,
    TableSpec,
    StepPriority,
    command_steps,
    save_steps,
)
from firmbell.session import run_concurrently
from firmbell.sources.schemas import PRODUCT_COLUMNS
from firmbell.sources.warehouse import Warehouse


def _execute_commands(
    warehouse: Warehouse,
    table: TableSpec,
    command_names: Sequence[str],
    ad_hoc: AdHocCommand,
    no_match_error: str | None = None,
) -> ChangeSet:
    """Apply the ad hoc command, or else the pending commands in ``command_names``, and publish the changes.

    The result includes only the transitions caused by these commands. If set, ``no_match_error`` is the error
    reported for commands that match no row.
    """
    journal = Journal(warehouse, table)
    requested_df = warehouse.read("admin_commands").filter(
        F.col("command").isin(command_names)
    )
    if ad_hoc.command is not None or ad_hoc.argument is not None:
        requested_df = ad_hoc.as_logged(journal, command_names)
    commands = get_pending_commands(warehouse, requested_df)
    change_set = journal.apply(command_steps(table, commands.rows))
    matched_df = semi_join(
        transitions_caused_by(
            change_set.transitions, StepPriority.COMMAND, "command_id"
        ),
        commands.rows,
        "command_id",
    )
    if commands.receipt:
        errors_df = command_errors(commands.rows.filter("refusal IS NOT NULL"))
        if no_match_error:
            errors_df = command_errors(
                anti_join(commands.rows, matched_df, "command_id"), no_match_error
            )
        tables = {
            **journal.to_publish(change_set),
            **commands.receipt,
            "command_errors": errors_df,
        }
        publish_changes(warehouse, f"commands_for_{table.name}", tables)
    return change_set._replace(transitions=matched_df)


def _build_command_selection(
    name: str, argument: str | None, issued_at: datetime | None
) -> tuple[list[str], AdHocCommand]:
    return [name], AdHocCommand(None if argument is None else name, argument, issued_at)


def delete_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    identifier: str | None = None,
    issued_at: datetime | None = None,
) -> DataFrame:
    """Delete subscribers by id or email, rejecting the test id, and return the remaining subscribers."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _execute_commands(
        warehouse,
        SUBSCRIBERS,
        *_build_command_selection("delete_subscriber", identifier, issued_at),
    )
    return warehouse.read("subscribers")


def delete_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    product_id: str | None = None,
    issued_at: datetime | None = None,
) -> DataFrame:
    """Delete products by id, and return the deleted rows with their orphaned subscriber counts."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    change_set = _execute_commands(
        warehouse,
        PRODUCTS,
        *_build_command_selection("delete_product", product_id, issued_at),
        "no such product",
    )
    deleted_df = flag_matching(
        change_set.changes().filter("removed"),
        warehouse.read("products"),
        "model",
        "name_remains",
    )
    with_counts_df = with_subscriber_count(deleted_df, warehouse.read("subscribers"))
    return with_counts_df.selectExpr(
        *PRODUCT_COLUMNS, "if(name_remains, 0, subscribers) AS orphaned"
    )


def clear_held_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    product_id: str | None = None,
    issued_at: datetime | None = None,
) -> DataFrame:
    """Clear the stored version of products by id, and return the affected rows with their previous version."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    change_set = _execute_commands(
        warehouse,
        PRODUCTS,
        *_build_command_selection("clear_version", product_id, issued_at),
        "no such product",
    )
    old_version = F.expr("min_by(before.heldversion, position) AS old_version")
    return warehouse.read("products").join(
        change_set.transitions.groupBy("before.id").agg(old_version), "id"
    )


def patch_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    command: str | None = None,
    identifier: str | None = None,
    issued_at: datetime | None = None,
) -> DataFrame:
    """Verify subscribers, mark donors and reset acknowledged releases, and return the affected rows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ad_hoc = AdHocCommand(command, identifier, issued_at)
    patch_commands = [
        name for name, rule in SUBSCRIBERS.commands.items() if rule.column
    ]
    matched_df = _execute_commands(
        warehouse, SUBSCRIBERS, patch_commands, ad_hoc, "no such subscriber"
    ).transitions
    counts_df = matched_df.groupBy(
        F.expr("struct(before.id, before.email) AS row_key")
    ).agg(F.count("*").alias("commands"))
    subscribers_df = warehouse.read("subscribers").withColumn(
        "row_key", F.struct("id", "email")
    )
    return subscribers_df.join(counts_df, "row_key").drop("row_key")


def _with_deleted_subscribers(journal: Journal) -> DataFrame:
    """Return the latest values of all current and past ids, with a ``deleted`` flag and mutating ``commands`` count."""
    mutating_commands = ", ".join(
        f"'{name}'"
        for name, rule in SUBSCRIBERS.commands.items()
        if rule.changes_rows()
    )
    history = journal.transitions().filter("before.id IS NOT NULL").groupBy("before.id")
    history = history.agg(
        F.expr("max_by(before, position) AS last"),
        F.expr(f"count_if(cause IN ({mutating_commands})) AS commands"),
    )
    current_df = journal.warehouse.read("subscribers").selectExpr(
        "id", f"{SUBSCRIBERS.whole_row()} AS row"
    )
    select_exprs = (
        "coalesce(row, last) AS known",
        "row IS NULL AS deleted",
        "coalesce(commands, 0) AS commands",
    )
    return (
        current_df.join(history, "id", "full")
        .selectExpr(*select_exprs)
        .select("known.*", "deleted", "commands")
    )


def pending_changes_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending saves and commands to products and subscribers in event-time order, each exactly once.

    The resulting tables do not depend on how the logs are batched into runs. A command applies to the rows that exist
    at its timestamp, which are listed in ``command_results``. Returns the latest values of every subscriber, with a
    ``deleted`` flag, the number of ``commands`` that affected them, and their product's release. For point lookups
    on the output tables, use the ``product_by_name`` and ``subscribers_by_identifier`` reports.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    commands = get_pending_commands(warehouse, warehouse.read("admin_commands"))
    journals = [
        Journal(warehouse, PRODUCTS),
        subscriber_journal := Journal(warehouse, SUBSCRIBERS),
    ]

    def apply_pending(journal: Journal) -> dict[str, DataFrame]:
        saves = new_saves(warehouse, journal.table)
        steps_df = save_steps(journal.table, saves.rows).union(
            command_steps(journal.table, commands.rows)
        )
        return {**journal.to_publish(journal.apply(steps_df)), **saves.receipt}

    product_tables, subscriber_tables = run_concurrently(
        spark, [partial(apply_pending, journal) for journal in journals]
    )
    publish_changes(
        warehouse,
        "pending_changes",
        {**product_tables, **subscriber_tables, **commands.receipt},
    )
    refresh_command_results(warehouse, journals)
    releases_df = product_per_name(
        warehouse.read("products"), "id AS product_id", "heldversion", "helddate"
    )
    return lookup_join(
        _with_deleted_subscribers(subscriber_journal), releases_df, "mobo"
    )
