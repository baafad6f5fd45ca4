"""Select and prioritize the recipients of update emails, and expire unconfirmed signups."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import (
    DAY,
    HOUR,
    as_utc,
    date_literal,
    format_date,
    epoch_micros,
    parse_date,
    to_utc_date,
)
from firmbell.functions.links import unsubscribe_link
from firmbell.operators.joins import (
    broadcast_if_small,
    selective_semi_join,
    lookup_join,
)
from firmbell.operators.merge import last_per_key
from firmbell.plans.catalogue import IS_REAL_SUBSCRIBER, product_per_name
from firmbell.plans.deliveries import DELIVERED_UPDATE
from firmbell.settings import EXPIRY_HOURS, TEST_ROW_MARKER
from firmbell.sources.scratch import checkpoint

UPDATE_SUBJECT = "New BIOS Update Available"

# Sort donors first, then by id and email, with nulls last.
_QUEUE = (
    "NOT donor",
    "id IS NULL",
    "coalesce(id, '')",
    "email IS NULL",
    "coalesce(email, '')",
)


def queue_order() -> list[Column]:
    """Return the sort keys that define the processing order of assessed subscribers."""
    return [F.expr(key) for key in _QUEUE]


def with_signup_age(
    subscribers: DataFrame, as_of: datetime, expiry_hours: int
) -> DataFrame:
    """Add signup_date, age_hours and ``overdue`` to unconfirmed signups. Age starts at midnight on the signup date."""
    age_micros = f"({epoch_micros(as_of)}L - unix_date(signup_date) * {DAY}L)"
    df = subscribers.withColumn(
        "signup_date", F.when(F.expr("NOT verified"), parse_date("signupdate"))
    )
    return df.selectExpr(
        "*",
        f"{age_micros} div {HOUR}L AS age_hours",
        f"{age_micros} > {expiry_hours * HOUR}L AS overdue",
    )


def assess_subscribers(
    subscribers: DataFrame,
    products: DataFrame,
    as_of: datetime,
    expiry_hours: int = EXPIRY_HOURS,
    require_verified: bool = False,
) -> DataFrame:
    """Enrich each subscriber with product_id, heldversion, helddate and biospage, and assign an ``outcome``.

    Unconfirmed signups that have not expired are eligible for emails. If ``require_verified`` is set, they are
    marked 'unconfirmed' instead.
    """
    releases = product_per_name(
        products, "id AS product_id", "heldversion", "helddate", "biospage"
    )
    joined = lookup_join(
        subscribers, releases.withColumn("held_day", parse_date("helddate")), "mobo"
    )
    return (
        with_signup_age(joined, as_of, expiry_hours)
        .withColumn("given_day", parse_date("givendate"))
        .selectExpr(
            *subscribers.columns,
            "product_id",
            "heldversion",
            "helddate",
            "biospage",
            "donator IS TRUE AS donor",
            f"""CASE WHEN id = '{TEST_ROW_MARKER}' THEN 'test_row'
                     WHEN product_id IS NULL THEN 'product_not_found'
                     WHEN overdue THEN 'expired'
                     WHEN {require_verified} AND verified IS NOT TRUE THEN 'unconfirmed'
                     WHEN held_day IS NULL THEN 'no_release'
                     WHEN coalesce(givendate, '') = '' OR given_day < held_day THEN 'due'
                     ELSE 'up_to_date' END AS outcome""",
        )
    )


def _exceeds_cap(attempted: DataFrame, cap: int) -> Column:
    """Return a predicate for subscribers queued after the send cap is reached. Uses top-k to avoid a full sort."""
    if cap <= 0:
        return F.lit(True)
    sort_key = F.struct(*queue_order())
    top_sends = (
        attempted.filter("outcome = 'sent'")
        .select(sort_key.alias("place"))
        .orderBy("place")
        .limit(cap)
    )
    send_count, cutoff_key = top_sends.selectExpr("count(*)", "max(place)").first()
    return (
        F.lit(False)
        if send_count < cap
        else sort_key > F.struct(*map(F.lit, cutoff_key))
    )


def plan_run(
    assessed: DataFrame,
    send_log: DataFrame,
    as_of: datetime,
    cap: int,
    evaluate_all: bool = False,
) -> DataFrame:
    """Compute each assessed subscriber's ``outcome`` for one capped run, recording the new release on 'sent' rows.

    Delivery is simulated from each recipient's latest logged send: if it failed, this one fails too. Failures do
    not count towards the cap. The run stops at the cap and marks the remaining subscribers 'not_reached'. With
    ``evaluate_all``, only sending stops, while expiry and reporting continue.
    """
    sends = send_log.selectExpr(
        "subscriber_id AS id", "sent_at", "send_id", "ok", "error AS send_error"
    )
    ever_failed = selective_semi_join(sends, sends.filter("NOT ok"), "id")
    failing = (
        last_per_key(ever_failed, ["id"], ["sent_at", "send_id"])
        .filter("NOT ok")
        .select("id", "ok", "send_error")
    )
    outcome_expr = "CASE WHEN outcome <> 'due' THEN outcome WHEN NOT ok THEN 'send_failed' ELSE 'sent' END"
    attempted = checkpoint(
        lookup_join(assessed, broadcast_if_small(checkpoint(failing)), "id")
        .withColumns(
            {"was_due": F.expr("outcome = 'due'"), "outcome": F.expr(outcome_expr)}
        )
        .drop("ok")
    )

    is_over_cap = _exceeds_cap(attempted, cap)
    if evaluate_all:
        is_over_cap &= F.expr("was_due")
    processed = attempted.withColumn(
        "outcome", F.coalesce(F.when(is_over_cap, "not_reached"), "outcome")
    )
    run_date = format_date(date_literal(as_utc(as_of).date()))
    return processed.withColumns(
        {
            "givenversion": F.expr("if(outcome = 'sent', heldversion, givenversion)"),
            "givendate": F.expr("if(outcome = 'sent', helddate, givendate)"),
            "lastcontacted": F.coalesce(
                F.when(F.expr("outcome = 'sent'"), run_date), "lastcontacted"
            ),
        }
    )


def with_removals(processed: DataFrame) -> DataFrame:
    """Add the ``removed`` and ``still_due`` flags to the output of ``plan_run``.

    Expiry deletes by email address, so other rows with that address are also removed unless emailed in this run.
    """
    expired = processed.filter("outcome = 'expired' AND email <> ''").selectExpr(
        "email", "true AS address_expired"
    )
    return lookup_join(
        processed, broadcast_if_small(checkpoint(expired.distinct())), "email"
    ).selectExpr(
        *processed.columns,
        f"outcome = 'expired' OR (address_expired IS TRUE AND outcome <> 'sent' AND {IS_REAL_SUBSCRIBER}) AS removed",
        "was_due AND outcome <> 'sent' AND NOT removed AS still_due",
    )


def recover_sends(
    assessed: DataFrame, send_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconcile assessed subscribers with the send log, recording the release for due rows that already received it.

    A match is an accepted update email for the same product and version, sent between the release date and ``as_of``.
    Matching rows are flagged as ``recovered``, and ``lastcontacted`` is set to the send date unless already later.
    """
    delivered = send_log.filter(
        f"{DELIVERED_UPDATE} AND sent_at <= timestamp_micros({epoch_micros(as_of)}L)"
    )
    join_keys = {
        "id": "subscriber_id",
        "mobo": "product",
        "heldversion": "nullif(sentversion, '')",
    }
    grouped = delivered.groupBy(
        *(F.expr(f"{log_expr} AS {name}") for name, log_expr in join_keys.items())
    )
    joined = lookup_join(
        assessed,
        grouped.agg(F.max(to_utc_date("sent_at")).alias("mailed_on")),
        list(join_keys),
    )
    recovered = F.coalesce(
        (F.col("outcome") == "due") & (F.col("mailed_on") >= parse_date("helddate")),
        F.lit(False),
    )
    contacted_since = F.coalesce(
        parse_date("lastcontacted") > F.col("mailed_on"), F.lit(False)
    )
    return joined.withColumns(
        {"recovered": recovered, "contacted_since": contacted_since}
    ).withColumns(
        {
            "givenversion": F.expr("if(recovered, heldversion, givenversion)"),
            "givendate": F.expr("if(recovered, helddate, givendate)"),
            "lastcontacted": F.coalesce(
                F.when(
                    F.expr("recovered AND NOT contacted_since"),
                    format_date(F.col("mailed_on")),
                ),
                "lastcontacted",
            ),
        }
    )


def update_mails(recipients: DataFrame) -> DataFrame:
    """Build the update email payload for each assessed subscriber, keyed by (id, product, release_date)."""
    return recipients.withColumns(
        {
            "unsubscribe_link": unsubscribe_link("email"),
            "release_date": parse_date("helddate"),
        }
    ).selectExpr(
        "id",
        "email AS recipient",
        f"'{UPDATE_SUBJECT}' AS subject",
        "mobo AS product",
        "heldversion",
        "biospage",
        "donor",
        "unsubscribe_link",
        "release_date",
    )
