"""Subscription statistics by product and category. The weekly job saves the same metrics by snapshot date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.operators.joins import anti_join, skew_safe_left_join
from firmbell.plans.catalogue import (
    IS_REAL_PRODUCT,
    IS_REAL_SUBSCRIBER,
    with_subscriber_count,
)
from firmbell.plans.statistics import (
    bar_chart,
    pie_chart,
    compute_product_metrics,
    recent_updates,
)
from firmbell.settings import RUN_DATE, TEST_ROW_MARKER
from firmbell.sources.tables import Source, read_tables


def _load_product_metrics(
    spark: SparkSession, source: Source, snapshot_date: date
) -> DataFrame:
    return compute_product_metrics(
        *read_tables(spark, source, "subscribers", "products"), snapshot_date
    )


def unsubscribed_products(spark: SparkSession, source: Source) -> DataFrame:
    """List products that have a stored release but no subscribers."""
    subscribers, products = read_tables(spark, source, "subscribers", "products")
    released_products = products.filter(f"{IS_REAL_PRODUCT} AND helddate IS NOT NULL")
    unmatched_products = anti_join(
        released_products, subscribers.selectExpr("mobo AS model"), "model"
    )
    return unmatched_products.select(
        "id", "model", "socket", "maker", "heldversion", "helddate"
    )


def stats_base(spark: SparkSession, source: Source) -> DataFrame:
    """Build the statistics base table: subscribers joined to products, plus released products with no subscribers."""
    subscribers, products = read_tables(spark, source, "subscribers", "products")
    product_columns = (
        "id AS product_id",
        "model AS mobo",
        "socket",
        "maker",
        "helddate",
        "heldversion",
    )
    date_columns = ("signupdate", "lastcontacted", "givendate")
    subscriptions = subscribers.filter(f"mobo <> '{TEST_ROW_MARKER}'").selectExpr(
        "id AS subscriber_id", "mobo", *date_columns
    )
    return (
        skew_safe_left_join(
            subscriptions, products.selectExpr(*product_columns), "mobo"
        )
        .unionByName(
            unsubscribed_products(spark, source).selectExpr(*product_columns),
            allowMissingColumns=True,
        )
        .select(
            "subscriber_id",
            "product_id",
            "mobo",
            *date_columns,
            "socket",
            "maker",
            "helddate",
            "heldversion",
        )
    )


def product_distribution(
    spark: SparkSession, source: Source, snapshot_date: date = RUN_DATE
) -> DataFrame:
    """Rank the products with at least two subscribers for the bar chart, with recent signups and colours."""
    return bar_chart(_load_product_metrics(spark, source, snapshot_date))


def category_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's subscriber count and share for the pie chart."""
    return pie_chart(_load_product_metrics(spark, source, RUN_DATE))


def weekly_updates(
    spark: SparkSession, source: Source, snapshot_date: date = RUN_DATE
) -> DataFrame:
    """List products with a release in the last week, even those without subscribers, and their notified counts."""
    return recent_updates(_load_product_metrics(spark, source, snapshot_date))


def category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions per category directly from the source tables, as a sanity check for operators."""
    subscribers, products = read_tables(spark, source, "subscribers", "products")
    subscriber_counts = with_subscriber_count(
        products, subscribers.filter(IS_REAL_SUBSCRIBER)
    ).filter("subscribers > 0")
    return subscriber_counts.groupBy("socket").agg(
        F.expr("sum(subscribers) AS subscribers")
    )
