"""Operational counters and messages: a preview of the three scheduled runs, and reports on completed runs."""

import logging
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import as_utc, date_literal
from firmbell.jobs.daily import get_mail_queued_on_day
from firmbell.jobs.readings import page_readings, readings_at
from firmbell.plans.catalogue import file_entries, merge_by_name, unpack_snapshot
from firmbell.plans.discovery import (
    discover,
    listed_products,
    unknown_products,
    unpack_listings,
)
from firmbell.plans.notifications import assess_subscribers, plan_run
from firmbell.plans.releases import check_releases
from firmbell.plans.report_messages import message_texts, build_report_lines
from firmbell.plans.run_reports import (
    RunReport,
    combine_reports,
    discovery_report,
    notify_report,
    release_report,
)
from firmbell.session import run_concurrently
from firmbell.settings import AS_OF, SEND_CAP
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse, get_run_name

_PREVIEW_PREFIX = "preview_"
_LINES_TABLE = "finished_run_lines"
_LINE_SCHEMA = (
    "run_number int, job string, section string, line bigint, message bigint, "
    "item string, model string, outcome string, old_version string, value string"
)

log = logging.getLogger(__name__)


def _publish_preview(warehouse: Warehouse, as_of: datetime, cap: int) -> RunReport:
    """Publish a dry-run report for the scheduled runs and return the persisted report."""
    run_date = as_utc(as_of).date()
    products = warehouse.read("products")

    def preview_release_check() -> RunReport:
        return release_report(
            checkpoint(
                check_releases(
                    products, page_readings(warehouse.spark, warehouse, run_date)
                )
            )
        )

    def preview_notifications() -> RunReport:
        subscribers = warehouse.read("subscribers")
        send_log = warehouse.read("send_log")
        assessed_subscribers = assess_subscribers(
            subscribers.limit(0) if products.isEmpty() else subscribers, products, as_of
        )
        notification_plan = plan_run(assessed_subscribers, send_log, as_of, cap)
        return notify_report(
            notification_plan, send_log, as_of, get_mail_queued_on_day(warehouse, as_of)
        )

    def preview_discovery() -> RunReport:
        snapshot = checkpoint(
            file_entries(unpack_snapshot(warehouse.read("json_files")))
        )
        vendor_products = listed_products(
            unpack_listings(warehouse.read("listing_pages"))
        )
        outcomes = discover(
            unknown_products(vendor_products, products, snapshot),
            partial(readings_at, warehouse),
            products,
        )
        return discovery_report(checkpoint(outcomes), merge_by_name(snapshot, products))

    report = combine_reports(
        *run_concurrently(
            warehouse.spark,
            [preview_release_check, preview_notifications, preview_discovery],
        )
    )
    run = f"{_PREVIEW_PREFIX}{run_date}"
    warehouse.publish(run, report.tables(run, run_date))
    return RunReport(warehouse.read("run_summary"), warehouse.read("run_details"))


def run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cap: int = SEND_CAP,
) -> DataFrame:
    """Return dry-run counters for the release check, the notification run and discovery.

    All three read the current tables without modifying them. Counters and detail rows are saved by run date, and a
    rerun overwrites that date's output.
    """
    return _publish_preview(
        Warehouse(spark, data_dir, output_dir), as_of, cap
    ).summary.drop("usage", "run", "run_date")


def run_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cap: int = SEND_CAP,
) -> DataFrame:
    """Build operator messages for the three runs of ``run_summary``: counters, details in batches of ten, and errors.

    Returns all message lines. Message texts are saved by run date, overwritten on rerun, and not sent. A failure to
    build or save them is logged, and the counters and details remain published.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    run_date = as_utc(as_of).date()
    report = _publish_preview(warehouse, as_of, cap)
    lines = spark.createDataFrame([], _LINE_SCHEMA).drop("run_number")
    try:
        lines = build_report_lines(report)
        messages = message_texts(lines).withColumn("run_date", date_literal(run_date))
        warehouse.publish(f"report_{run_date}", {"report_messages": messages})
    except (OSError, Py4JJavaError, PySparkException):
        log.exception("the report messages of %s could not be saved", run_date)
    return lines.drop("run")


def finished_runs_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build operator messages for completed release check, notification and discovery runs.

    Messages use only the counters and rows that each run wrote, so they reflect actual product updates and email
    recipients. Runs are numbered from 1 in completion order, and each is reported once; a notification run with
    nothing to process has no message. Returns all report lines to date. Message texts are appended to
    ``finished_run_messages`` and are not sent. This is a separate run, so a failure does not affect other runs.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    finished_runs = [
        folder
        for folder in warehouse.versions("run_summary")
        if not get_run_name(folder).startswith(_PREVIEW_PREFIX)
    ]
    watermark = max(warehouse.versions(_LINES_TABLE), default="")
    if unreported_runs := {
        folder: number
        for number, folder in enumerate(finished_runs, 1)
        if folder > watermark
    }:
        run_numbers = F.create_map(
            *(
                F.lit(value)
                for folder in unreported_runs
                for value in (get_run_name(folder), unreported_runs[folder])
            )
        )
        summary, details = (
            warehouse.read_versions(table, list(unreported_runs)).withColumn(
                "run", run_numbers[F.col("run")]
            )
            for table in ("run_summary", "run_details")
        )
        lines = build_report_lines(
            RunReport(summary.filter("job <> 'notify' OR total > 0"), details)
        )
        tables = {_LINES_TABLE: lines, "finished_run_messages": message_texts(lines)}
        output_tables = {
            name: df.withColumnRenamed("run", "run_number")
            for name, df in tables.items()
        }
        warehouse.publish("finished_runs_report", output_tables)
    return (
        warehouse.read_log(_LINES_TABLE)
        if finished_runs
        else spark.createDataFrame([], _LINE_SCHEMA)
    )
