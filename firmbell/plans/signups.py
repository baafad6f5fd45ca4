"""Validate signup requests and match them to their confirmation clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.addresses import is_email
from firmbell.functions.dates import HOUR
from firmbell.operators.ordering import Running, with_running_aggregates

IS_ACCEPTED_SUBMIT = "kind = 'submit' AND reject_reason IS NULL"


def validate(events: DataFrame, check_address: bool = True) -> DataFrame:
    """Add ``reject_reason`` ('spam', 'missing', 'bad_address' or null) and drop the honeypot column.

    Only submits can be rejected. Rows are not deduplicated.
    """
    reason_expr = f"""CASE WHEN kind <> 'submit' THEN NULL
                      WHEN honeypot <> '' THEN 'spam'
                      WHEN coalesce(address, '') = '' OR coalesce(product, '') = '' THEN 'missing'
                      WHEN {check_address} AND NOT well_formed THEN 'bad_address' END"""
    validated = events.withColumn("well_formed", is_email("address")).withColumn(
        "reject_reason", F.expr(reason_expr)
    )
    return validated.drop("well_formed", "honeypot")


def rejected_submits(validated: DataFrame) -> DataFrame:
    """Return the events that failed validation, with their rejection reason."""
    return validated.filter("reject_reason IS NOT NULL").select(
        "event_id", "ts", "address", "product", "reject_reason"
    )


def submits_and_confirms(events: DataFrame) -> DataFrame:
    """Select the events and columns that ``match_confirmations`` needs. Rows are not deduplicated."""
    relevant = validate(events).filter(
        f"({IS_ACCEPTED_SUBMIT}) OR (kind = 'confirm' AND subscriber_id IS NOT NULL)"
    )
    return relevant.select("event_id", "ts", "kind", "subscriber_id")


def match_confirmations(events: DataFrame, window_hours: int) -> DataFrame:
    """For each submit, return the number of confirms for its id within ``window_hours`` and the time of the first.

    ``events`` must be deduplicated. Each submit emits a start and an end marker on its id's timeline, and its count
    is the confirms after the start minus the confirms after the end. This avoids joining submits to confirms, so the
    cost of a hot key stays proportional to its row count.
    """
    window_bounds = f"array(struct(unix_micros(ts), 0), struct(unix_micros(ts) + {window_hours * HOUR}L, 2))"
    markers = events.filter("subscriber_id IS NOT NULL").selectExpr(
        "*",
        f"inline(if(kind = 'submit', {window_bounds}, array(struct(unix_micros(ts), 1)))) AS (instant, mark)",
    )
    aggregates = {
        "confirms_ahead": Running("sum", "if(kind = 'confirm', 1, 0)", "after"),
        "next_confirm": Running("min", "if(kind = 'confirm', ts, NULL)", "after"),
    }
    matched = (
        with_running_aggregates(
            markers, "subscriber_id", ["instant", "mark", "event_id"], aggregates
        )
        .filter("kind = 'submit'")
        .groupBy("event_id", "subscriber_id", "ts")
        .agg(
            F.expr("sum(if(mark = 0, confirms_ahead, -confirms_ahead)) AS confirms"),
            F.expr("min(next_confirm) AS next_confirm"),
        )
    )
    submits_without_id = events.filter("kind = 'submit' AND subscriber_id IS NULL")
    return matched.unionByName(submits_without_id, allowMissingColumns=True).selectExpr(
        "event_id",
        "subscriber_id",
        "ts AS submitted_at",
        "coalesce(confirms, 0) AS confirms",
        "if(confirms > 0, next_confirm, NULL) AS confirmed_at",
    )
