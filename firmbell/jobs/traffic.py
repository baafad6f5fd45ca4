"""Simulate the rate limiter against the request log."""

from pyspark.sql import DataFrame, SparkSession

from firmbell.functions.dates import SECOND, to_utc_date
from firmbell.operators.rate_windows import find_windows_over_limit
from firmbell.plans.traffic import with_request_key
from firmbell.settings import REQUEST_LIMIT, REQUEST_WINDOW_SECONDS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse


def request_limit_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = REQUEST_LIMIT,
    window_seconds: int = REQUEST_WINDOW_SECONDS,
) -> DataFrame:
    """Report, by day, the windows in which the rate limiter would reject a client's requests.

    Windows start at a client's request and are not aligned to the clock. Requests without an IP address cannot be
    attributed to a client and are quarantined.
    """
    if limit < 0 or window_seconds <= 0:
        raise ValueError(
            "the limit must not be negative and the window must not be empty"
        )
    warehouse = Warehouse(spark, data_dir, output_dir)
    request_log = warehouse.read("request_log")
    windows = checkpoint(
        find_windows_over_limit(
            with_request_key(request_log), limit, window_seconds * SECOND
        )
    )
    warehouse.publish(
        "request_limit",
        {
            "refused_requests": windows.withColumn(
                "request_date", to_utc_date("window_start")
            ),
            "requests_without_ip": request_log.filter("ip IS NULL").distinct(),
        },
    )
    return windows
