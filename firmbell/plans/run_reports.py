"""Run reports for operators: one summary row of counters, plus one detail row per change or error."""

import logging
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import date_literal, epoch_micros
from firmbell.plans.deliveries import sent_earlier_that_day, usage_line
from firmbell.settings import DAILY_SEND_LIMIT

_COUNTERS = ("total", "success", "errors", "deleted", "found")
SUMMARY_ITEMS = (*_COUNTERS, "usage")

log = logging.getLogger(__name__)


class RunReport(NamedTuple):
    """The summary and detail rows of a run. ``summary`` has job and the ``SUMMARY_ITEMS``. ``details`` has job, status,
    id, model and detail, plus is_error, old_version, value and donor, which are used to build report messages.
    """

    summary: DataFrame
    details: DataFrame

    def tables(self, run: str, run_date: date) -> dict[str, DataFrame]:
        """Return both DataFrames keyed by output table name, with the run and run_date columns added."""
        run_metadata = {"run": F.lit(run), "run_date": date_literal(run_date)}
        return {
            "run_summary": self.summary.withColumns(run_metadata),
            "run_details": self.details.withColumns(run_metadata),
        }


def combine_reports(*reports: RunReport) -> RunReport:
    """Union the reports of several jobs into one."""
    return RunReport(*(reduce(DataFrame.unionByName, dfs) for dfs in zip(*reports)))


def _build_summary(df: DataFrame, job: str, **counters: str) -> DataFrame:
    counter_exprs = (
        f"bigint({counters.get(name, 'NULL')}) AS {name}" for name in _COUNTERS
    )
    return df.selectExpr(f"'{job}' AS job", *counter_exprs, "string(NULL) AS usage")


def _build_details(df: DataFrame, job: str, **columns: str) -> DataFrame:
    columns = {
        "model": "model",
        "old_version": "string(NULL)",
        "donor": "false",
        **columns,
    }
    column_names = ("model", "detail", "is_error", "old_version", "value", "donor")
    detail_exprs = (f"{columns[name]} AS {name}" for name in column_names)
    return df.selectExpr(f"'{job}' AS job", "outcome AS status", "id", *detail_exprs)


def _daily_usage(
    send_log: DataFrame, as_of: datetime, queued: DataFrame | None
) -> Column:
    """Return the daily send quota usage, including this run's ``success``. Best effort: null if counting fails."""
    try:
        already_sent = sent_earlier_that_day(send_log, as_of, queued)
    except (Py4JJavaError, PySparkException):
        log.exception(
            "the mail already sent on the day of %s could not be counted", as_of
        )
        return F.expr("string(NULL)")
    return usage_line(
        f"success + {already_sent}", DAILY_SEND_LIMIT, f"{epoch_micros(as_of)}L"
    )


def release_report(results: DataFrame) -> RunReport:
    """Build the report for the output of ``check_releases``."""
    job = "release_update"
    updated = "outcome = 'updated'"
    failed = "outcome = 'error'"
    return RunReport(
        _build_summary(
            results,
            job,
            total="count(*)",
            success=f"count_if({updated})",
            errors=f"count_if({failed})",
        ),
        _build_details(
            results.filter(f"{updated} OR {failed}"),
            job,
            detail="coalesce(error_class, concat(old_version, ' -> ', heldversion))",
            is_error=failed,
            old_version="old_version",
            value=f"if({failed}, error_class, heldversion)",
        ),
    )


def notify_report(
    results: DataFrame, send_log: DataFrame, as_of: datetime, queued: DataFrame | None
) -> RunReport:
    """Build the report for the output of ``plan_run``. Usage includes emails ``queued`` by earlier runs that day."""
    job = "notify"
    sent = "outcome = 'sent'"
    expired = "outcome = 'expired'"
    failed = "outcome IN ('product_not_found', 'send_failed')"
    counters = {
        "success": f"count_if({sent})",
        "errors": f"count_if({failed})",
        "deleted": f"count_if({expired})",
    }
    return RunReport(
        _build_summary(results, job, total="count(*)", **counters).withColumn(
            "usage", _daily_usage(send_log, as_of, queued)
        ),
        _build_details(
            results.filter(f"{sent} OR {expired} OR {failed}"),
            job,
            model="mobo",
            detail="CASE outcome WHEN 'sent' THEN givenversion WHEN 'send_failed' THEN send_error END",
            is_error=failed,
            value=f"if({sent}, givenversion, NULL)",
            donor="donor",
        ),
    )


def discovery_report(results: DataFrame, known_products: DataFrame) -> RunReport:
    """Build the report for the output of ``discover``. The total is the count of ``known_products`` before the run."""
    job, failed = "discovery", "outcome <> 'added'"
    counters = {
        "success": f"count_if(NOT {failed})",
        "errors": f"count_if({failed})",
        "found": "count(*)",
    }
    detail_exprs = {
        "detail": "coalesce(heldversion, biospage)",
        "is_error": failed,
        "value": f"if({failed}, NULL, maker)",
    }
    return RunReport(
        _build_summary(results, job, **counters).withColumn(
            "total", known_products.selectExpr("count(*)").scalar()
        ),
        _build_details(results, job, **detail_exprs),
    )
