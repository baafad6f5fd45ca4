"""Email delivery reports: daily quota usage, duplicates, delays, failures and emails sent without consent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import DAY, HOUR, parse_date, to_utc_date
from firmbell.operators.joins import flag_matching, lookup_join
from firmbell.operators.ordering import Running, nth_per_key, with_running_aggregates
from firmbell.plans.catalogue import IS_REAL_SUBSCRIBER
from firmbell.plans.deliveries import DELIVERED_UPDATE, distinct_sends, usage_line
from firmbell.plans.subscriptions import Replay
from firmbell.settings import DAILY_SEND_LIMIT, EXPIRY_HOURS, NOTIFICATION_SLA_HOURS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table, read_tables

_NOTIFICATION_KEYS = ("subscriber_id", "product", "sentversion")


def daily_send_usage(
    spark: SparkSession, source: Source, limit: int = DAILY_SEND_LIMIT
) -> DataFrame:
    """Compare daily send counts with the limit, including when it was reached and the usage line for the report."""
    sends = distinct_sends(read_table(spark, source, "send_log"))
    aggregates = {
        "used": ("sum", "int(ok)"),
        "failed": ("sum", "int(NOT ok)"),
        "last": ("max", "unix_micros(sent_at)"),
    }
    daily_usage = nth_per_key(
        sends, ["send_date"], "if(ok, sent_at, NULL)", limit, **aggregates
    )
    return daily_usage.withColumn(
        "usage_line", usage_line("used", limit, "last")
    ).selectExpr(
        "send_date",
        "used",
        "failed",
        f"{limit} - used AS remaining",
        "nth AS limit_reached_at",
        "usage_line",
    )


def repeated_notifications(spark: SparkSession, source: Source) -> DataFrame:
    """Find subscribers notified of the same release more than once, as happens when a run stops before saving."""
    deliveries = (
        read_table(spark, source, "send_log")
        .filter(DELIVERED_UPDATE)
        .select(*_NOTIFICATION_KEYS, "send_id", "sent_at")
    )
    return (
        deliveries.distinct()
        .groupBy(*_NOTIFICATION_KEYS)
        .agg(
            F.expr("count(*) AS mails"),
            F.expr("min(sent_at) AS first_sent_at"),
            F.expr("max(sent_at) AS last_sent_at"),
        )
        .filter("mails > 1")
    )


def notification_delay(
    spark: SparkSession, source: Source, sla_hours: int = NOTIFICATION_SLA_HOURS
) -> DataFrame:
    """Measure the delay from release detection to notification against the SLA, by day and donor status."""
    send_log, sightings, subscribers = read_tables(
        spark, source, "send_log", "release_sightings", "subscribers"
    )
    notifications = (
        send_log.filter(DELIVERED_UPDATE)
        .groupBy(*_NOTIFICATION_KEYS)
        .agg(F.expr("min(sent_at) AS sent_at"))
    )
    releases = sightings.groupBy(
        F.expr("model AS product"), F.expr("foundversion AS sentversion")
    ).agg(F.expr("min(seen_at) AS seen_at"))
    with_seen_at = lookup_join(
        notifications, releases, ["product", "sentversion"], "inner"
    ).filter("sent_at >= seen_at")
    donors = subscribers.filter("donator").selectExpr("id AS subscriber_id", "donator")
    return (
        lookup_join(with_seen_at, donors, "subscriber_id")
        .withColumn("seen_date", to_utc_date("seen_at"))
        .selectExpr(
            "seen_date",
            "donator IS TRUE AS donor",
            "unix_micros(sent_at) - unix_micros(seen_at) AS delay",
        )
        .groupBy("seen_date", "donor")
        .agg(
            F.expr("count(*) AS notices"),
            F.expr(f"count_if(delay > {sla_hours * HOUR}L) AS overdue"),
            F.expr(f"avg(delay) / {HOUR} AS mean_hours"),
            F.expr(f"max(delay) / {HOUR} AS max_hours"),
        )
    )


def failing_recipients(spark: SparkSession, source: Source) -> DataFrame:
    """List subscribers whose sends have all failed since their last success, and who are retried on every run."""
    send_log, subscribers = read_tables(spark, source, "send_log", "subscribers")
    sends = send_log.selectExpr(
        "subscriber_id", "struct(sent_at, send_id) AS position", "ok", "error"
    )
    last_successes = (
        sends.filter("ok")
        .groupBy("subscriber_id")
        .agg(F.expr("max(position) AS last_success"))
    )
    failure_streaks = (
        lookup_join(sends.filter("NOT ok").distinct(), last_successes, "subscriber_id")
        .filter("last_success IS NULL OR position > last_success")
        .groupBy("subscriber_id")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("min(position.sent_at) AS failing_since"),
            F.expr("max_by(error, position) AS last_error"),
            F.expr("max(last_success.sent_at) AS last_success_at"),
        )
    )
    return failure_streaks.join(
        subscribers.selectExpr("id AS subscriber_id", "email"), "subscriber_id", "left"
    ).select(
        "subscriber_id",
        "email",
        "failures",
        "failing_since",
        "last_error",
        "last_success_at",
    )


def unmailed_signups(
    spark: SparkSession, source: Source, expiry_hours: int = EXPIRY_HOURS
) -> DataFrame:
    """List unconfirmed signups that never received a link because all their confirmation emails failed.

    The first notification run after ``expires_at`` removes them. ``expires_at`` is null for signups that never
    expire because their product is unknown or their signup date cannot be parsed.
    """
    send_log, subscribers, products = read_tables(
        spark, source, "send_log", "subscribers", "products"
    )
    undelivered = (
        send_log.filter("mail_kind = 'confirm'")
        .selectExpr("subscriber_id AS id", "send_id", "sent_at", "ok", "error")
        .distinct()
        .groupBy("id")
        .agg(
            F.expr("bool_or(ok) AS delivered"),
            F.expr("count(*) AS attempts"),
            F.expr("max(sent_at) AS last_attempt_at"),
            F.expr("max_by(error, struct(sent_at, send_id)) AS last_error"),
        )
        .filter("NOT delivered")
    )
    pending_signups = subscribers.filter(f"{IS_REAL_SUBSCRIBER} AND NOT verified").join(
        undelivered, "id"
    )
    expires_at = F.timestamp_micros(
        F.unix_date(parse_date("signupdate")).cast("bigint") * DAY + expiry_hours * HOUR
    )
    return (
        flag_matching(
            pending_signups,
            products.selectExpr("model AS mobo"),
            "mobo",
            "product_known",
        )
        .withColumn("expires_at", F.when(F.col("product_known"), expires_at))
        .select(
            "id",
            "email",
            "signupdate",
            "attempts",
            "last_attempt_at",
            "last_error",
            "expires_at",
        )
    )


def unconsented_mail(spark: SparkSession, source: Source) -> DataFrame:
    """List update emails delivered to ids that were 'unknown', 'unsubscribed' or 'unconfirmed' at send time.

    The request log is replayed over the subscriber table, and each email is checked against the requests strictly
    before it. ``left_at`` is when an unsubscribed recipient's last row was deleted.
    """
    send_log, subscribers, events = read_tables(
        spark, source, "send_log", "subscribers", "subscription_events"
    )
    delivered = send_log.filter("mail_kind = 'update' AND ok")
    sends = delivered.selectExpr(
        "send_id", "subscriber_id", "sent_at AS ts", "product"
    ).distinct()
    entries = sends.unionByName(
        Replay.of_log(subscribers, events).consent_changes(), allowMissingColumns=True
    )
    timeline = checkpoint(entries.withColumn("is_change", F.isnull("send_id")))
    aggregates = {
        "rows_left": Running("sum", "present"),
        "rows_unconfirmed": Running("sum", "unconfirmed"),
        "last_left": Running("max", "if(present < 0, ts, NULL)"),
    }
    consent_at_send = with_running_aggregates(
        timeline, "subscriber_id", ["ts", "is_change", "send_id"], aggregates
    ).filter("NOT is_change")
    return consent_at_send.selectExpr(
        "send_id",
        "subscriber_id",
        "ts AS sent_at",
        "product",
        """CASE WHEN rows_left IS NULL THEN 'unknown' WHEN rows_left = 0 THEN 'unsubscribed'
                WHEN rows_left = rows_unconfirmed THEN 'unconfirmed' END AS reason""",
        "if(rows_left = 0, last_left, NULL) AS left_at",
    ).filter("reason IS NOT NULL")
