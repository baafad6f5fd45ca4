"""Rebuild subscriptions from the request log alone, simulating the daily run that expires unconfirmed signups."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import DAY, HOUR, epoch_micros, period_index
from firmbell.operators.joins import flag_matching
from firmbell.operators.ordering import Running, with_running_aggregates
from firmbell.plans.subscriptions import (
    IS_ADDRESS_EVENT,
    IS_ID_EVENT,
    NEXT_CONFIRM,
    NEXT_UNSUBSCRIBE,
    POSITION,
    subscription_requests,
)
from firmbell.sources.scratch import checkpoint


def _with_expiry(
    events: DataFrame, products: DataFrame, as_of: datetime, expiry_hours: int
) -> DataFrame:
    """Add each submit's ``expires`` timestamp, or null if it has not expired by ``as_of``.

    Assumes that the submit opens a subscription and that no unsubscribe follows.
    """
    as_of_micros = epoch_micros(as_of)
    run_offset = as_of_micros % DAY
    expiry_offset = ((expiry_hours * HOUR - run_offset) // DAY + 1) * DAY + run_offset
    deadline = f"timestamp_micros(day * {DAY}L + {expiry_offset}L)"
    is_expired = f"known AND {deadline} <= timestamp_micros({as_of_micros}L) AND coalesce(confirmed.ts >= {deadline}, true)"
    return (
        flag_matching(
            events, products.selectExpr("model AS product"), "product", "known"
        )
        .withColumn("day", period_index("position.ts", DAY))
        .withColumn("runs_so_far", period_index("position.ts", DAY, run_offset))
        .selectExpr(
            *events.columns,
            "runs_so_far",
            f"if({is_expired}, {deadline}, NULL) AS expires",
        )
    )


def rebuild_subscriptions(
    events: DataFrame, products: DataFrame, as_of: datetime, expiry_hours: int
) -> DataFrame:
    """Return one row per subscription: its opening submit, latest product, verification time, end time and reason.

    The daily run is scheduled at the time of day of ``as_of``, with the last run at ``as_of`` itself. An expired
    address can subscribe again, so whether a submit opens a subscription depends on the previous one. However,
    between two unsubscribes of an address, only the first submit after each daily run can open one. This leaves at
    most one candidate per day regardless of event volume, and these few candidates are processed sequentially.
    """
    requests = subscription_requests(events).filter(
        f"{IS_ADDRESS_EVENT} OR {IS_ID_EVENT}"
    )
    deduped = checkpoint(
        requests.selectExpr(
            POSITION, "kind", "address", "subscriber_id", "product"
        ).distinct()
    )

    has_id = "kind <> 'unsubscribe' AND subscriber_id IS NOT NULL"
    by_id = with_running_aggregates(
        deduped.filter(has_id),
        "subscriber_id",
        ["position"],
        {"confirmed": NEXT_CONFIRM},
    )
    by_id = by_id.filter("kind = 'submit'").unionByName(
        deduped.filter(f"NOT ({has_id})"), allowMissingColumns=True
    )
    aggregates = {
        "ends": NEXT_UNSUBSCRIBE,
        "previous": Running("max", "struct(position, kind, runs_so_far)"),
    }
    with_expiry = checkpoint(_with_expiry(by_id, products, as_of, expiry_hours))
    submits = with_running_aggregates(
        with_expiry, "address", ["position"], aggregates
    ).filter("kind = 'submit'")

    is_candidate = "previous IS NULL OR previous.kind = 'unsubscribe' OR previous.runs_so_far < runs_so_far"
    candidate = "struct(position, subscriber_id, product, confirmed, expires)"
    opening_submits = """aggregate(candidates, slice(candidates, 1, 0), (opened, submit) ->
                     if(size(opened) = 0 OR try_element_at(opened, -1).expires <= submit.position.ts,
                        concat(opened, array(submit)), opened))"""
    return (
        submits.groupBy("address", "ends")
        .agg(
            F.expr(
                f"sort_array(collect_list({candidate}) FILTER (WHERE {is_candidate})) AS candidates"
            ),
            F.expr("max(struct(position, product)) AS last_submit"),
        )
        .selectExpr("address", "ends", "last_submit", f"inline({opening_submits})")
        .selectExpr(
            "*",
            "expires <= coalesce(ends.ts, expires) AS expired",
            "expires IS NULL AND confirmed IS NOT NULL AND (ends IS NULL OR confirmed < ends) AS verified",
        )
        .selectExpr(
            "position.event_id",
            "subscriber_id",
            "address",
            "position.ts AS opened_at",
            "if(verified AND last_submit.position > confirmed, last_submit.product, product) AS product",
            "if(verified, confirmed.ts, NULL) AS verified_at",
            "if(expired, expires, ends.ts) AS ended_at",
            "CASE WHEN expired THEN 'expired' WHEN ends IS NOT NULL THEN 'unsubscribed' END AS end_reason",
        )
    )
