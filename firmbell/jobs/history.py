"""Apply changes from all sources to each stored table and maintain a history (SCD Type 2) of every row state.

The first run writes the full history table. Later runs are incremental: they recompute only the ids with new journal
entries and write the revisions that changed.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.jobs.applied import (
    AdHocCommand,
    PendingBatch,
    get_pending_commands,
    new_saves,
    get_pending_batch,
)
from firmbell.jobs.journal import UNKNOWN_CAUSE, ChangeSet, Journal, publish_changes
from firmbell.jobs.readings import page_readings
from firmbell.jobs.subscriptions import build_request_logs, new_requests
from firmbell.operators.joins import selective_semi_join, semi_join
from firmbell.operators.merge import diff_tables, first_per_key
from firmbell.plans.revisions import revisions
from firmbell.plans.steps import (
    PRODUCTS,
    SUBSCRIBERS,
    TableSpec,
    command_steps,
    crawl_result_steps,
    request_steps,
    save_steps,
)
from firmbell.plans.subscriptions import subscription_requests
from firmbell.session import run_concurrently
from firmbell.sources.ledger import Ledger
from firmbell.sources.schemas import TABLE_KEYS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse, get_changes_table_name

_HISTORY_TABLES = {
    SUBSCRIBERS.name: "subscriber_history",
    PRODUCTS.name: "catalogue_history",
}

_APPLIED_RESULTS_LEDGER = Ledger("applied_crawl_results", "unix_date(run_date)")
_RESULT_COLUMNS = (
    "fetch_id",
    "product_id",
    "run_date",
    "attempt",
    "fetched_at",
    "foundversion",
    "founddate",
)


def _open_reconciled_journal(warehouse: Warehouse, table: TableSpec) -> Journal:
    """Return the table's journal after recording any writes to the table that bypassed it."""
    journal = Journal(warehouse, table)
    if not journal.explains_writes_after(
        warehouse.last_written(_HISTORY_TABLES[table.name])
    ):
        unrecorded_changes = journal.record(UNKNOWN_CAUSE, journal.unrecorded_edits())
        publish_changes(warehouse, f"audit_{table.name}", unrecorded_changes.entries)
    return journal


def _get_pending_table_commands(journal: Journal, given: AdHocCommand) -> PendingBatch:
    """Return pending commands that modify the journal's table, including the ad hoc command ``given``, if any."""
    command_names = [
        name for name, rule in journal.table.commands.items() if rule.changes_rows()
    ]
    commands_df = journal.warehouse.read("admin_commands").filter(
        F.col("command").isin(command_names)
    )
    if given.command is not None or given.argument is not None:
        commands_df = commands_df.union(given.as_logged(journal, command_names))
    return get_pending_commands(journal.warehouse, commands_df)


def _build_history_updates(
    journal: Journal, history_table: str
) -> dict[str, DataFrame]:
    """Build the tables to publish to bring the history table up to date with the journal."""
    warehouse = journal.warehouse
    if last_write := warehouse.last_written(history_table):
        if (new_entries_df := journal.news_after(last_write)) is None:
            return {}
        affected_ids_df = checkpoint(
            new_entries_df.selectExpr("coalesce(after.id, before.id) AS id").distinct()
        )
    # Rows with a null id share one revision sequence and cannot be looked up by id, so they need a full rebuild.
    if not last_write or not affected_ids_df.filter("id IS NULL").isEmpty():
        return {
            history_table: revisions(journal.table, journal.transitions(weighted=True))
        }
    existing_df = selective_semi_join(
        warehouse.read(history_table), affected_ids_df, "id"
    )
    recomputed_df = revisions(
        journal.table, journal.transitions(affected_ids_df, weighted=True)
    )
    return {
        get_changes_table_name(history_table): warehouse.as_changes(
            diff_tables(existing_df, recomputed_df, TABLE_KEYS[history_table])
        )
    }


def _publish_history(journal: Journal, tables: Mapping[str, DataFrame]) -> DataFrame:
    warehouse = journal.warehouse
    history_table = _HISTORY_TABLES[journal.table.name]
    publish_changes(warehouse, f"{history_table}_steps", tables)
    publish_changes(
        warehouse, history_table, _build_history_updates(journal, history_table)
    )
    return warehouse.read(history_table)


def compute_pending_subscriber_changes(
    journal: Journal, given: AdHocCommand = AdHocCommand(None, None)
) -> tuple[ChangeSet, dict[str, DataFrame]]:
    """Return the change set for all pending saves, commands and site requests, and the logs to publish with it."""
    warehouse = journal.warehouse
    batch_loaders = [
        partial(new_saves, warehouse, SUBSCRIBERS),
        partial(_get_pending_table_commands, journal, given),
        partial(
            new_requests,
            warehouse,
            subscription_requests(warehouse.read("subscription_events")),
        ),
    ]
    saves, commands, requests = run_concurrently(warehouse.spark, batch_loaders)
    steps_df = save_steps(SUBSCRIBERS, saves.rows).union(
        command_steps(SUBSCRIBERS, commands.rows)
    )
    changes = journal.apply(
        steps_df.union(
            request_steps(requests.rows, warehouse.read("products"), unique_ids=True)
        )
    )
    return changes, {
        **saves.receipt,
        **commands.receipt,
        **build_request_logs(warehouse, requests, changes),
    }


def subscriber_history_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    command: str | None = None,
    argument: str | None = None,
    issued_at: datetime | None = None,
) -> DataFrame:
    """Apply saves, commands and site requests to the subscribers, and record every row state in the history table.

    Changes are applied in event-time order, however late they arrive; on ties, saves come first, then commands, then
    requests. A signup that inserts a row requires an id and overwrites any row with that id. Returns the history: one
    row per ``revision``, with its ``cause`` and validity interval. The open revisions match the current subscriber
    table, and changes made by other jobs are also recorded.

    Pass ``command`` and ``argument`` to delete or patch one subscriber without an entry in the command log. The command
    takes effect at ``issued_at``, or by default after all known events.
    """
    journal = _open_reconciled_journal(
        Warehouse(spark, data_dir, output_dir), SUBSCRIBERS
    )
    changes, logs = compute_pending_subscriber_changes(
        journal, AdHocCommand(command, argument, issued_at)
    )
    return _publish_history(journal, {**journal.to_publish(changes), **logs})


def _deduplicate_fetches(fetches_df: DataFrame) -> DataFrame:
    return first_per_key(
        fetches_df.select(*_RESULT_COLUMNS),
        ["product_id", "run_date"],
        ["attempt", "fetch_id"],
    )


def catalogue_history_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    command: str | None = None,
    argument: str | None = None,
    issued_at: datetime | None = None,
) -> DataFrame:
    """Apply saves, commands and daily crawl results to the products, and record every row state in the history table.

    Each run's first successful fetch of a product is compared with that product's row as of the fetch time. An earlier
    successful fetch that arrives late supersedes it. Otherwise this behaves like ``subscriber_history_job``; an ad hoc
    ``command`` deletes one product or clears its version.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    journal = _open_reconciled_journal(warehouse, PRODUCTS)
    saves = new_saves(warehouse, PRODUCTS)
    successful_df = page_readings(spark, warehouse).filter(
        "status = 'ok' AND product_id IS NOT NULL"
    )
    results = get_pending_batch(
        warehouse,
        _APPLIED_RESULTS_LEDGER,
        _deduplicate_fetches(successful_df),
        *_RESULT_COLUMNS,
    )
    superseded_df = None
    if (
        applied_df := _APPLIED_RESULTS_LEDGER.near(warehouse, results.rows)
    ) is not None:
        superseded_df = crawl_result_steps(
            _deduplicate_fetches(
                semi_join(applied_df, results.rows, "product_id", "run_date")
            )
        )
    steps_df = save_steps(PRODUCTS, saves.rows).union(crawl_result_steps(results.rows))
    commands = _get_pending_table_commands(
        journal, AdHocCommand(command, argument, issued_at)
    )
    changes = journal.apply(
        steps_df.union(command_steps(PRODUCTS, commands.rows)), superseded_df
    )
    ledger_updates = {**saves.receipt, **commands.receipt, **results.receipt}
    return _publish_history(journal, {**journal.to_publish(changes), **ledger_updates})
