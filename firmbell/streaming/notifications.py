"""Notification job that runs on the stream-maintained tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmbell.jobs.daily import ACKNOWLEDGEMENT_COLUMNS, notify
from firmbell.operators.joins import flag_matching
from firmbell.settings import AS_OF, SEND_CAP
from firmbell.sources.warehouse import Warehouse
from firmbell.streaming.arrivals import DEFAULT_NUM_BATCHES
from firmbell.streaming.releases import release_stream
from firmbell.streaming.subscriptions import subscription_state_stream


def live_notify_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    cap: int = SEND_CAP,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Process pending subscription requests and release sightings, then notify from the updated tables.

    Users who just unsubscribed get no email, and a newly sighted release makes its subscribers due. Returns
    each subscriber's outcome, whether they were ``due``, and whether the stream changed their product.
    """
    output_dir = Warehouse(spark, data_dir, output_dir).output_dir
    subscription_state_stream(spark, data_dir, output_dir, batches)
    changed_products = (
        release_stream(spark, data_dir, output_dir, batches)
        .filter("changed")
        .selectExpr("id AS product_id")
    )
    outcomes = notify(Warehouse(spark, data_dir, output_dir), as_of, cap)
    return flag_matching(
        outcomes, changed_products, "product_id", "product_changed"
    ).selectExpr(
        "id",
        "email",
        "mobo",
        "product_changed",
        "was_due AS due",
        "outcome",
        *ACKNOWLEDGEMENT_COLUMNS,
        "removed"
    )
