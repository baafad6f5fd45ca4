"""Reports on the log of signup, confirmation and unsubscribe requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import SECOND, utc_week_start
from firmbell.operators.ordering import (
    Running,
    number_rows_in_groups,
    with_running_aggregates,
)
from firmbell.plans.lifetimes import rebuild_subscriptions
from firmbell.plans.releases import first_sightings
from firmbell.plans.signups import IS_ACCEPTED_SUBMIT, validate
from firmbell.plans.subscriptions import Replay
from firmbell.settings import AS_OF, EXPIRY_HOURS, TEST_ROW_MARKER
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_tables


def subscription_event_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outcome of each request, given the state of the subscriber table at request time."""
    return Replay.of_log(
        *read_tables(spark, source, "subscribers", "subscription_events")
    ).outcomes()


def asof_release(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each signup to the release it acknowledged: its product's current release at request time."""
    events, sightings = read_tables(
        spark, source, "subscription_events", "release_sightings"
    )
    submits = (
        validate(events)
        .filter(IS_ACCEPTED_SUBMIT)
        .select("event_id", "ts", "product")
        .distinct()
    )
    releases = first_sightings(
        sightings.filter("model IS NOT NULL"), "model"
    ).selectExpr(
        "seen_at AS ts",
        "model AS product",
        "struct(release_date, foundversion, seen_at) AS release",
    )
    # Releases have a null event_id, so they sort before requests with the same timestamp.
    timeline = checkpoint(submits.unionByName(releases, allowMissingColumns=True))
    return (
        with_running_aggregates(
            timeline, "product", ["ts", "event_id"], {"held": Running("max", "release")}
        )
        .filter("event_id IS NOT NULL")
        .selectExpr(
            "event_id",
            "ts",
            "product",
            "held.foundversion AS givenversion",
            "held.release_date AS givendate",
            "held.seen_at AS held_from",
        )
    )


def subscription_lifetimes(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    expiry_hours: int = EXPIRY_HOURS,
) -> DataFrame:
    """Rebuild every subscription from the request log alone, with daily expiry of unconfirmed signups."""
    return rebuild_subscriptions(
        *read_tables(spark, source, "subscription_events", "products"),
        as_of,
        expiry_hours,
    )


def weekly_signup_funnel(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute confirmation, expiry and unsubscribe metrics for each weekly signup cohort.

    The median uses a distributed ranking because Spark's exact median collects a whole week in one task.
    """
    signups = checkpoint(
        subscription_lifetimes(spark, source, as_of)
        .withColumn("week_start", utc_week_start("opened_at"))
        .selectExpr(
            "week_start",
            "event_id",
            "end_reason",
            "unix_micros(verified_at) - unix_micros(opened_at) AS wait",
        )
    )
    medians = (
        number_rows_in_groups(
            signups.filter("wait IS NOT NULL"),
            "week_start",
            ["wait", "event_id"],
            "place",
            "waits",
        )
        .filter("place IN ((waits + 1) div 2, waits div 2 + 1)")
        .groupBy("week_start")
        .agg(F.expr(f"avg(wait) / {SECOND} AS median_confirm_seconds"))
    )
    weekly_metrics = signups.groupBy("week_start").agg(
        F.expr("count(*) AS opened"),
        F.expr("count(wait) AS confirmed"),
        F.expr("count_if(end_reason = 'expired') AS expired"),
        F.expr("count_if(end_reason = 'unsubscribed') AS unsubscribed"),
        F.expr("count_if(end_reason IS NULL) AS still_open"),
        F.expr("count(wait) / count(*) AS confirm_rate"),
    )
    return weekly_metrics.join(medians, "week_start", "left")


def weekly_subscriber_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each product's subscriber count at the end of every week that the request log covers."""
    replay = Replay.of_log(
        *read_tables(spark, source, "subscribers", "subscription_events")
    )
    # A subscriber counts toward its initial product, and a switch transfers that count. Both last until it is removed.
    switch_deltas_expr = "stack(2, product, 1, previous_product, -1) AS (mobo, count)"
    intervals = (
        replay.rows_ever()
        .selectExpr("position", "ends", "product AS mobo", "1 AS count")
        .union(
            replay.repeat_submits()
            .filter("switched")
            .selectExpr("position", "ends", switch_deltas_expr)
        )
        .unionByName(
            replay.bystanders.selectExpr("mobo", "1 AS count"), allowMissingColumns=True
        )
    )
    # Pre-existing rows have no position, so their delta gets a null week, which sorts first.
    weekly_deltas = (
        intervals.filter(f"mobo <> '{TEST_ROW_MARKER}'")
        .selectExpr(
            "mobo",
            "stack(2, position.ts, count, ends.ts, if(ends IS NULL, 0, -count)) AS (ts, change)",
        )
        .withColumn("week", utc_week_start("ts"))
        .groupBy("mobo", "week")
        .agg(F.expr("sum(change) AS change"))
    )
    request_weeks = replay.requests.withColumn("week", utc_week_start("ts"))
    week_bounds = request_weeks.selectExpr(
        "struct(min(week) AS first_week, max(week) AS last_week)"
    ).scalar()
    window_clause = "OVER (PARTITION BY mobo ORDER BY week)"
    return (
        weekly_deltas.withColumn("log", week_bounds)
        .selectExpr(
            "*",
            f"sum(change) {window_clause} AS subscribers",
            "coalesce(week, log.first_week) AS holds_from",
            f"coalesce(date_sub(lead(week) {window_clause}, 7), log.last_week) AS holds_until",
        )
        .filter("holds_from <= holds_until")
        .withColumn(
            "weeks_on",
            F.expr(
                "explode(sequence(0, int(datediff(holds_until, holds_from) div 7)))"
            ),
        )
        .selectExpr(
            "date_add(holds_from, 7 * weeks_on) AS week_start",
            "mobo",
            "subscribers",
            "if(week_start = week, change, 0) AS net_change",
        )
        .filter("subscribers <> 0 OR net_change <> 0")
    )
