"""Jobs that process the log of signup, confirmation and unsubscribe requests."""

from pyspark.sql import DataFrame, SparkSession

from firmbell.functions.dates import DAY
from firmbell.jobs.applied import PendingBatch, get_pending_batch
from firmbell.jobs.journal import ChangeSet, Journal, publish_changes
from firmbell.operators.joins import anti_join, semi_join
from firmbell.plans.revisions import transitions_caused_by
from firmbell.plans.signups import rejected_submits
from firmbell.plans.steps import SUBSCRIBERS, StepPriority, request_steps
from firmbell.plans.subscriptions import (
    confirmation_mails,
    request_errors,
    subscription_requests,
)
from firmbell.sources.ledger import Ledger, time_bucket, publish_with_ledgers
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse

OUTBOX = "confirmation_outbox"

_OUTBOX_LEDGER = Ledger(OUTBOX, time_bucket("created_at", DAY))
_REJECTED_SIGNUPS_LEDGER = Ledger("rejected_signups", time_bucket("ts", DAY))
_REQUEST_ERRORS_LEDGER = Ledger("request_errors", time_bucket("ts", DAY))
_ANSWERED_REQUESTS_LEDGER = Ledger("answered_requests", time_bucket("ts", DAY))


def new_requests(warehouse: Warehouse, requests: DataFrame) -> PendingBatch:
    """Return the ``subscription_requests`` that no run has processed yet."""
    return get_pending_batch(
        warehouse, _ANSWERED_REQUESTS_LEDGER, requests, "event_id", "ts"
    )


def _build_confirmation_emails(change_set: ChangeSet) -> DataFrame:
    """Build an email for each signup that inserts a row, including old signups that now do so because of late data."""
    inserts = transitions_caused_by(
        change_set.transitions, StepPriority.REQUEST, "event_id"
    ).filter("before IS NULL")
    signup_exprs = (
        "timestamp_micros(position.micros) AS ts",
        "after.email AS address",
        "after.id AS subscriber_id",
    )
    return confirmation_mails(inserts.selectExpr("event_id", *signup_exprs))


def build_request_logs(
    warehouse: Warehouse, requests: PendingBatch, change_set: ChangeSet
) -> dict[str, DataFrame]:
    """Build the logs to publish after applying new requests: rejections, errors, emails and processed requests."""
    if not change_set.entries and not requests.receipt:
        return {}
    unmatched_requests = anti_join(
        requests.rows,
        transitions_caused_by(change_set.transitions, StepPriority.REQUEST, "event_id"),
        "event_id",
    )
    return {
        **_REJECTED_SIGNUPS_LEDGER.entries(rejected_submits(requests.rows)),
        **_REQUEST_ERRORS_LEDGER.entries(request_errors(unmatched_requests)),
        **_OUTBOX_LEDGER.entries(
            _OUTBOX_LEDGER.unseen(
                warehouse, _build_confirmation_emails(change_set), "event_id"
            )
        ),
        **requests.receipt,
    }


def subscription_state_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_address: bool = True,
    reset_date_on_switch: bool = False,
) -> DataFrame:
    """Apply signup, confirmation and unsubscribe requests to the subscriber table, and return the updated table.

    Processed requests are published together with the changed rows, so no request is applied twice. Late-arriving
    requests are applied in event-time order, including relative to changes from other jobs; see ``jobs.journal``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    journal = Journal(warehouse, SUBSCRIBERS)
    products = warehouse.read("products")
    requests = new_requests(
        warehouse,
        subscription_requests(warehouse.read("subscription_events"), check_address),
    )
    change_set = journal.apply(
        request_steps(
            requests.rows, products, reset_date_on_switch=reset_date_on_switch
        )
    )
    tables = {
        **journal.to_publish(change_set),
        **build_request_logs(warehouse, requests, change_set),
    }
    publish_changes(warehouse, "subscription_state", tables)
    return warehouse.read("subscribers")


def signup_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_address: bool = True,
) -> DataFrame:
    """Validate signups (spam honeypot, required fields, address format) and write valid and invalid ones separately."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    signups = warehouse.read("subscription_events").filter("kind = 'submit'")
    validated_df = checkpoint(subscription_requests(signups, check_address).distinct())
    accepted_df = validated_df.filter("reject_reason IS NULL").drop(
        "kind", "reject_reason"
    )
    warehouse.publish(
        "signup_validation",
        {
            "valid_signups": accepted_df,
            "invalid_signups": rejected_submits(validated_df),
        },
    )
    return validated_df.selectExpr(
        "event_id",
        "address",
        "product",
        "reject_reason IS NULL AS accepted",
        "reject_reason",
    )


def confirmation_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a confirmation email for each pending signup that would create a subscriber, without updating subscribers.

    Returns all of these emails. Only those not already in the outbox are appended to it.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    events = warehouse.read("subscription_events").filter("kind <> 'confirm'")
    requests = new_requests(warehouse, subscription_requests(events)).rows
    change_set = Journal(warehouse, SUBSCRIBERS).apply(
        request_steps(requests, warehouse.read("products"))
    )
    emails = semi_join(_build_confirmation_emails(change_set), requests, "event_id")
    publish_with_ledgers(
        warehouse,
        "confirmation_outbox",
        _OUTBOX_LEDGER.entries(_OUTBOX_LEDGER.unseen(warehouse, emails, "event_id")),
    )
    return emails
