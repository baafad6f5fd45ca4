"""Email usage metrics derived from the send log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import (
    DAY,
    MINUTE,
    epoch_micros,
    to_utc_date,
    format_wait_time,
)
from firmbell.operators.joins import lookup_join

SEND_COLUMNS = ("send_id", "sent_at", "mail_kind", "ok")
DELIVERED_UPDATE = (
    "mail_kind = 'update' AND ok AND product IS NOT NULL AND sentversion IS NOT NULL"
)


def distinct_sends(send_log: DataFrame) -> DataFrame:
    """Deduplicate send attempts and add their UTC ``send_date``."""
    return (
        send_log.select(*SEND_COLUMNS)
        .distinct()
        .withColumn("send_date", to_utc_date("sent_at"))
    )


def sent_earlier_that_day(
    send_log: DataFrame, as_of: datetime, queued: DataFrame | None = None
) -> int:
    """Count the emails accepted from the start of the UTC day up to, but excluding, ``as_of``.

    Updates in ``queued``, given as (subscriber_id, queued_at), are also counted until they appear in the log.
    """
    cutoff = epoch_micros(as_of)
    since_midnight = f"sent_at >= timestamp_micros({cutoff - cutoff % DAY}L) AND sent_at < timestamp_micros({cutoff}L)"
    accepted = send_log.filter(f"ok AND {since_midnight}")
    logged_count = accepted.select("send_id").distinct().count()
    if queued is None:
        return logged_count
    last_updates = (
        accepted.filter("mail_kind = 'update'")
        .groupBy("subscriber_id")
        .agg(F.max("sent_at").alias("last"))
    )
    return (
        logged_count
        + lookup_join(queued, last_updates, "subscriber_id")
        .filter("last IS NULL OR last < queued_at")
        .count()
    )


def usage_line(used_expr: str, limit: int, micros_expr: str) -> Column:
    """Format the operator message showing daily email usage at a given time and how long until the limit resets."""
    minutes_left = (
        f"(({DAY}L - pmod({micros_expr}, {DAY}L) + {MINUTE // 2}) div {MINUTE})"
    )
    return F.concat(
        F.expr(used_expr),
        F.lit(f"/{limit} daily emails used (resets "),
        format_wait_time(minutes_left),
        F.lit(")"),
    )
