"""Reports on subscriber status before a notification run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import as_utc, parse_date
from firmbell.operators.joins import flag_matching, lookup_join
from firmbell.operators.ordering import number_rows
from firmbell.plans.catalogue import IS_REAL_SUBSCRIBER
from firmbell.plans.notifications import (
    assess_subscribers,
    queue_order,
    with_signup_age,
)
from firmbell.settings import AS_OF, EXPIRY_HOURS, SEND_CAP
from firmbell.sources.tables import Source, read_tables


def notify_outcomes(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each subscriber as due, up to date, expired or missing a product, ignoring the send cap."""
    subscribers, products = read_tables(spark, source, "subscribers", "products")
    outcomes = assess_subscribers(
        subscribers.filter(IS_REAL_SUBSCRIBER), products, as_of
    )
    return outcomes.select("id", "outcome", "product_id", "heldversion", "helddate")


def notify_schedule(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, cap: int = SEND_CAP
) -> DataFrame:
    """Queue all due subscribers, donors first, and assign each a send date assuming one capped run per day."""
    outcomes = assess_subscribers(
        *read_tables(spark, source, "subscribers", "products"), as_of
    )
    due_subscribers = outcomes.filter("outcome = 'due'").select(
        "id", "mobo", "donor", "email"
    )
    run_offset_expr = f"(queue_position - 1) div {cap}"
    return number_rows(due_subscribers, queue_order(), "queue_position").selectExpr(
        "* EXCEPT (email)",
        f"{run_offset_expr} + 1 AS run_number",
        f"date_add(DATE'{as_utc(as_of).date()}', int({run_offset_expr})) AS mail_date",
    )


def expired_unverified(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    expiry_hours: int = EXPIRY_HOURS,
) -> DataFrame:
    """List expired unverified signups, with the number of other rows that deleting by email would also remove."""
    subscribers, products = read_tables(spark, source, "subscribers", "products")
    unverified = with_signup_age(
        subscribers.filter(f"{IS_REAL_SUBSCRIBER} AND NOT verified"),
        as_of,
        expiry_hours,
    )
    expired = flag_matching(
        unverified.filter("overdue"),
        products.selectExpr("model AS mobo"),
        "mobo",
        "product_known",
    )
    duplicate_emails = (
        subscribers.filter("email <> ''").groupBy("email").count().filter("count > 1")
    )
    return lookup_join(expired, duplicate_emails, "email").selectExpr(
        "id",
        "email",
        "signup_date",
        "age_hours",
        "product_known",
        "coalesce(count - 1, 0) AS same_email",
    )


def suppressed_subscribers(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Find subscribers classified as up to date who may be missing notifications, with the ``reason``.

    'unreadable_date' blocks all notifications permanently. 'date_ahead' blocks them until the product's release date
    passes the acknowledged date, e.g. after switching to a product with an older release. 'other_version' means
    a different version was released on the acknowledged date.
    """
    outcomes = assess_subscribers(
        *read_tables(spark, source, "subscribers", "products"), as_of
    )
    return (
        outcomes.filter("outcome = 'up_to_date'")
        .withColumn(
            "days_ahead", F.datediff(parse_date("givendate"), parse_date("helddate"))
        )
        .selectExpr(
            "id",
            "mobo",
            """CASE WHEN days_ahead IS NULL THEN 'unreadable_date'
                    WHEN days_ahead > 0 THEN 'date_ahead'
                    WHEN heldversion <> '' AND givenversion <> heldversion THEN 'other_version' END AS reason""",
            "givenversion",
            "givendate",
            "heldversion",
            "helddate",
            "days_ahead",
        )
        .filter("reason IS NOT NULL")
    )
