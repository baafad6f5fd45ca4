"""Daily jobs: check for new releases, then notify subscribers.

Runs are idempotent: rerunning a completed run returns its stored output, and rerunning it with different options
raises an error. A scheduler can therefore retry any of these entry points at any time. A run writes only the changed
rows of the products and subscribers tables.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import as_utc, epoch_micros
from firmbell.jobs.journal import ChangeSet, Journal, publish_changes
from firmbell.jobs.readings import page_readings
from firmbell.operators.joins import flag_matching
from firmbell.operators.merge import last_per_key
from firmbell.plans.catalogue import IS_REAL_SUBSCRIBER
from firmbell.plans.notifications import (
    assess_subscribers,
    plan_run,
    recover_sends,
    update_mails,
    with_removals,
)
from firmbell.plans.releases import check_releases, replay_runs
from firmbell.plans.run_reports import notify_report, release_report
from firmbell.plans.steps import PRODUCTS, SUBSCRIBERS
from firmbell.settings import AS_OF, EXPIRY_HOURS, RUN_DATE, SEND_CAP
from firmbell.sources.schemas import PRODUCT_COLUMNS, SUBSCRIBER_COLUMNS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import (
    SNAPSHOT,
    Warehouse,
    get_changes_table_name,
    get_run_name,
)

OUTBOX = "update_outbox"
UNCAPPED_OUTBOX = "notification_outbox"

ACKNOWLEDGEMENT_COLUMNS = ("givenversion", "givendate", "lastcontacted")

_RUN_TIME_FORMAT = "%Y-%m-%dT%H%M%S"


def _build_release_changes(
    journal: Journal, updated_df: DataFrame, serial_expr: str = "0"
) -> ChangeSet:
    """Build the change set for updated products, using ``replaced`` as the old release and ``fetched_at`` as the time."""
    before_expr = PRODUCTS.whole_row(
        heldversion="replaced.heldversion", helddate="replaced.helddate"
    )
    row_exprs = (f"{before_expr} AS before", f"{PRODUCTS.whole_row()} AS after")
    return journal.record(
        "crawl",
        updated_df.selectExpr(
            "fetched_at AS at", f"{serial_expr} AS serial", *row_exprs
        ),
    )


def _with_acknowledgement_snapshot(subscribers_df: DataFrame) -> DataFrame:
    return subscribers_df.withColumn("acknowledged", F.struct(*ACKNOWLEDGEMENT_COLUMNS))


def _build_notification_changes(
    warehouse: Warehouse, cause: str, as_of: datetime, changed_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the tables to publish for subscribers that are ``removed`` or differ from their ``acknowledged`` snapshot."""
    edits_df = changed_df.selectExpr(
        f"timestamp_micros({epoch_micros(as_of)}L) AS at",
        f"{SUBSCRIBERS.whole_row(**{name: f'acknowledged.{name}' for name in ACKNOWLEDGEMENT_COLUMNS})} AS before",
        f"if(removed, NULL, {SUBSCRIBERS.whole_row()}) AS after",
    )
    journal = Journal(warehouse, SUBSCRIBERS)
    return journal.to_publish(journal.record(cause, edits_df))


def _check_releases(warehouse: Warehouse, run_date: date) -> DataFrame:
    run_name = f"release_update_{run_date}"
    if not warehouse.has_finished(run_name):
        readings_df = page_readings(warehouse.spark, warehouse, run_date)
        checked_df = checkpoint(check_releases(warehouse.read("products"), readings_df))
        tables = release_report(checked_df).tables(run_name, run_date)
        tables["release_outcomes"] = checked_df.select(
            "id",
            "model",
            "outcome",
            "heldversion",
            "helddate",
            "old_version",
            "error_class",
        )
        journal = Journal(warehouse, PRODUCTS)
        if changes := journal.to_publish(
            _build_release_changes(journal, checked_df.filter("outcome = 'updated'"))
        ):
            tables[SNAPSHOT] = checked_df.select(*PRODUCT_COLUMNS)
        publish_changes(warehouse, run_name, tables | changes)
    return warehouse.read("release_outcomes", run_name)


def get_mail_queued_on_day(warehouse: Warehouse, as_of: datetime) -> DataFrame | None:
    """Return (subscriber_id, queued_at) for emails queued by that UTC day's completed runs, or None if no outbox exists."""
    outbox_dfs = []
    for version_dir in warehouse.versions(OUTBOX):
        run_time = as_utc(
            datetime.strptime(get_run_name(version_dir).split("_")[1], _RUN_TIME_FORMAT)
        )
        if run_time.date() == as_utc(as_of).date():
            queued_at = f"timestamp_micros({epoch_micros(run_time)}L) AS queued_at"
            outbox_dfs.append(
                warehouse.read_versions(OUTBOX, [version_dir]).selectExpr(
                    "id AS subscriber_id", queued_at
                )
            )
    return reduce(DataFrame.union, outbox_dfs) if outbox_dfs else None


def notify(
    warehouse: Warehouse,
    as_of: datetime,
    cap: int,
    run_number: int = 1,
    expiry_hours: int = EXPIRY_HOURS,
    require_verified: bool = False,
    evaluate_all: bool = False,
) -> DataFrame:
    """Run notifications for ``as_of`` and ``run_number`` unless already completed, and return the stored outcomes."""
    run_name = f"notify_{as_utc(as_of):{_RUN_TIME_FORMAT}}_{run_number}"
    options = dict(
        cap=cap,
        expiry_hours=expiry_hours,
        require_verified=require_verified,
        evaluate_all=evaluate_all,
    )
    if not warehouse.has_finished(run_name, options):
        subscribers_df, products_df, send_log_df = map(
            warehouse.read, ("subscribers", "products", "send_log")
        )
        assessed_df = assess_subscribers(
            _with_acknowledgement_snapshot(subscribers_df),
            products_df,
            as_of,
            expiry_hours,
            require_verified,
        )
        planned_df = plan_run(assessed_df, send_log_df, as_of, cap, evaluate_all)
        outcomes_df = with_removals(planned_df)
        # An empty table indicates a failed load, not that every subscription is invalid.
        is_empty = products_df.isEmpty() or planned_df.isEmpty()
        reported_df = planned_df.limit(0) if is_empty else planned_df
        queued_df = get_mail_queued_on_day(warehouse, as_of)
        tables = notify_report(reported_df, send_log_df, as_of, queued_df).tables(
            run_name, as_utc(as_of).date()
        )
        tables["notify_outcomes"] = outcomes_df.filter(IS_REAL_SUBSCRIBER).select(
            "id",
            "email",
            "mobo",
            "product_id",
            "outcome",
            *ACKNOWLEDGEMENT_COLUMNS,
            "removed",
            "was_due",
            "still_due",
        )
        if not is_empty:
            tables[OUTBOX] = update_mails(planned_df.filter("outcome = 'sent'"))
            tables |= _build_notification_changes(
                warehouse,
                "notify",
                as_of,
                outcomes_df.filter("removed OR outcome = 'sent'"),
            )
        publish_changes(warehouse, run_name, tables, options)
    return warehouse.read("notify_outcomes", run_name)


def release_update_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update products from one crawl run's pages, and publish a snapshot and a run report.

    Returns each product's outcome. The table and snapshot are written only if a product changed. Pages that arrive
    after the run for their date has completed are ingested by ``release_backfill``.
    """
    return _check_releases(Warehouse(spark, data_dir, output_dir), run_date)


def notify_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cap: int = SEND_CAP,
    run_number: int = 1,
    already_sent: int = 0,
    expiry_hours: int = EXPIRY_HOURS,
    require_verified: bool = False,
    evaluate_all: bool = False,
) -> DataFrame:
    """Queue emails for subscribers due an update, donors first and up to the cap, and remove expired signups.

    Returns each subscriber's outcome. Emails are written to the outbox table, not sent. Another run for the same
    ``as_of`` needs the next ``run_number``; ``already_sent`` counts against its cap. See ``assess_subscribers`` and
    ``plan_run`` for the other options.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    outcomes_df = notify(
        warehouse,
        as_of,
        cap - already_sent,
        run_number,
        expiry_hours,
        require_verified,
        evaluate_all,
    )
    return outcomes_df.select("id", "outcome", *ACKNOWLEDGEMENT_COLUMNS, "removed")


def daily_tasks_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cap: int = SEND_CAP,
) -> DataFrame:
    """Check for new releases, then notify subscribers using the updated catalogue.

    Returns each subscriber's outcome, whether their product was updated today, and whether they are still due.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    checked_df = _check_releases(warehouse, as_utc(as_of).date())
    outcomes_df = notify(warehouse, as_of, cap)
    updated_ids_df = checked_df.filter("outcome = 'updated'").selectExpr(
        "id AS product_id"
    )
    return flag_matching(
        outcomes_df, updated_ids_df, "product_id", "product_updated"
    ).select(
        "id",
        "product_id",
        "product_updated",
        "outcome",
        *ACKNOWLEDGEMENT_COLUMNS,
        "removed",
        "still_due",
    )


def notify_rerun_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cap: int = SEND_CAP,
) -> DataFrame:
    """Run notifications twice, so the second run picks up the next subscribers without queuing duplicate emails.

    Returns both outcomes for each subscriber; the second is null for subscribers removed by the first run.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    first_run_df = notify(warehouse, as_of, cap, run_number=1).selectExpr(
        "id", "struct(*) AS first"
    )
    second_run_df = notify(warehouse, as_of, cap, run_number=2).selectExpr(
        "id", "struct(*) AS second"
    )
    return first_run_df.join(second_run_df, "id", "left").selectExpr(
        "id",
        "first.outcome AS first_outcome",
        "second.outcome AS second_outcome",
        *(
            f"coalesce(second, first).{name} AS {name}"
            for name in (*ACKNOWLEDGEMENT_COLUMNS, "removed")
        ),
    )


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build an update email for every due subscriber, without applying a cap or modifying subscribers.

    Returns all of these emails. They use a separate outbox, and only those not already in it are appended.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    assessed_df = assess_subscribers(
        warehouse.read("subscribers"), warehouse.read("products"), as_of
    )
    emails_df = checkpoint(update_mails(assessed_df.filter("outcome = 'due'")))
    new_emails_df = warehouse.not_yet_logged(
        UNCAPPED_OUTBOX, emails_df, "id", "product", "release_date"
    )
    warehouse.publish("notification_outbox", {UNCAPPED_OUTBOX: new_emails_df})
    return emails_df.drop("release_date")


def send_recovery_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Restore acknowledged releases from the send log after a run sent emails but stopped before committing.

    This prevents duplicate emails. Returns the subscriber table with restored rows flagged as ``recovered``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    assessed_df = assess_subscribers(
        _with_acknowledgement_snapshot(warehouse.read("subscribers")),
        warehouse.read("products"),
        as_of,
    )
    restored_df = recover_sends(assessed_df, warehouse.read("send_log"), as_of)
    restored_df = checkpoint(
        restored_df.selectExpr(
            *SUBSCRIBER_COLUMNS, "recovered", "acknowledged", "false AS removed"
        )
    )
    changes = _build_notification_changes(
        warehouse, "send_recovery", as_of, restored_df.filter("recovered")
    )
    publish_changes(warehouse, "send_recovery", changes)
    return restored_df.drop("acknowledged", "removed")


def release_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missed days by replaying all stored crawl runs in order and logging each update.

    Returns the updates. The products and the log are published together, so a rerun produces no further updates.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    journal = Journal(warehouse, PRODUCTS)
    products_df = warehouse.read("products")
    replayed_df = checkpoint(replay_runs(products_df, page_readings(spark, warehouse)))
    release_log_df = replayed_df.drop("replaced", "fetched_at")
    releases_df = replayed_df.drop("model").withColumnsRenamed(
        {"new_version": "heldversion", "new_date": "helddate"}
    )
    updated_df = products_df.drop("heldversion", "helddate").join(releases_df, "id")
    tables = {"release_log": release_log_df}
    if entries := _build_release_changes(
        journal, updated_df, "unix_date(run_date)"
    ).entries:
        latest_df = last_per_key(updated_df, ["id"], ["run_date"]).select(
            *PRODUCT_COLUMNS
        )
        tables |= {
            get_changes_table_name("products"): warehouse.as_changes(latest_df),
            **entries,
        }
    publish_changes(warehouse, "release_backfill", tables)
    return release_log_df
