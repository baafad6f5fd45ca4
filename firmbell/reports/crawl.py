"""Crawl reports: extracted releases, failed fetches and their causes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import date_literal, parse_date
from firmbell.functions.errors import error_class
from firmbell.jobs.readings import page_readings
from firmbell.operators.joins import lookup_join
from firmbell.operators.merge import last_per_key
from firmbell.operators.ordering import number_rows
from firmbell.plans.catalogue import IS_REAL_SUBSCRIBER, with_subscriber_count
from firmbell.plans.crawl import (
    FETCH_PRIORITY_ORDER,
    crawl_results_with_counts,
    crawl_results,
)
from firmbell.settings import RUN_DATE
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table, read_tables


def extract_release(spark: SparkSession, source: Source) -> DataFrame:
    """Read the current version and its date from the release table of every crawled page."""
    return (
        page_readings(spark, source)
        .select("fetch_id", "status", "foundversion", "founddate")
        .distinct()
    )


def resolve_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Reduce the fetches of each product and run to one result: the first success, or else the last failure."""
    return crawl_results_with_counts(page_readings(spark, source))


def page_has_table(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each fetched URL ever returned a release table containing a version."""
    fetches = page_readings(spark, source).filter("url <> ''")
    return (
        fetches.select("url", "fetch_id", "fetched_at", "shows_table")
        .distinct()
        .groupBy("url")
        .agg(
            F.expr("count(*) AS fetches"),
            F.expr("count_if(shows_table) AS table_fetches"),
            F.expr("bool_or(shows_table) AS has_release_table"),
            F.expr("max(if(shows_table, fetched_at, NULL)) AS last_table_at"),
        )
    )


def classify_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed fetches per run and error class, along with the final failures that no retry resolved."""
    fetches = checkpoint(
        page_readings(spark, source)
        .withColumn("error_class", error_class("status", "error"))
        .select(
            "run_date", "product_id", "attempt", "fetch_id", "status", "error_class"
        )
        .distinct()
    )
    final_results = (
        fetches.filter("product_id IS NOT NULL")
        .groupBy("run_date", "product_id")
        .agg(
            F.expr(
                f"min_by(error_class, struct({', '.join(FETCH_PRIORITY_ORDER)})) AS error_class"
            )
        )
    )
    return (
        fetches.selectExpr("run_date", "error_class", "false AS final")
        .union(final_results.selectExpr("run_date", "error_class", "true AS final"))
        .filter("error_class IS NOT NULL")
        .groupBy("run_date", "error_class")
        .agg(
            F.expr("count_if(NOT final) AS failed_fetches"),
            F.expr("count_if(final) AS final_failures"),
        )
    )


def crawl_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count products per run and category that succeeded on the first try, on retry or in the retry pass, or failed."""
    products = read_table(spark, source, "products")
    return (
        crawl_results_with_counts(page_readings(spark, source))
        .join(products.selectExpr("id AS product_id", "socket"), "product_id")
        .groupBy("run_date", "socket")
        .agg(
            F.expr("count(*) AS crawled"),
            F.expr("count_if(status = 'ok' AND attempt <= 1) AS first_try"),
            F.expr("count_if(status = 'ok' AND attempt IN (2, 3)) AS retried"),
            F.expr("count_if(status = 'ok' AND attempt >= 4) AS retry_pass"),
            F.expr("count_if(status <> 'ok') AS failed"),
            F.expr("sum(fetches) AS fetches"),
        )
        .selectExpr("*", "(crawled - failed) / crawled AS success_rate")
    )


def dead_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Find products whose latest crawl failed, with counts of consecutive failed runs and affected subscribers."""
    products, subscribers = read_tables(spark, source, "products", "subscribers")
    # A product has one result per run date, which bounds the window partition size.
    still_failing = (
        crawl_results(page_readings(spark, source))
        .selectExpr(
            "*",
            "max(if(status = 'ok', run_date, NULL)) OVER (PARTITION BY product_id) AS last_success",
        )
        .filter("last_success IS NULL OR run_date > last_success")
        .selectExpr("product_id AS id", "run_date", "status", "error")
    )
    failure_streaks = last_per_key(
        still_failing,
        ["id"],
        ["run_date"],
        failed_runs=F.expr("count(*)"),
        failing_since=F.min("run_date"),
    ).withColumn("error_class", error_class("status", "error"))
    failing_pages = products.join(failure_streaks, "id").select(
        "id", "model", "biospage", "failed_runs", "failing_since", "error_class"
    )
    return with_subscriber_count(failing_pages, subscribers.filter(IS_REAL_SUBSCRIBER))


def withdrawn_releases(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Find products whose page has reverted to a release older than the stored one.

    The daily check ignores these, but the vendor may have withdrawn a faulty release. ``runs`` counts the latest
    consecutive readings that were older, which distinguishes a withdrawal from a stale cache. ``subscribers`` counts
    those who have acknowledged the stored version. A stored date after ``run_date`` is a catalogue error rather
    than a withdrawal; ``blocked_products`` reports those.
    """
    products, subscribers = read_tables(spark, source, "products", "subscribers")
    readings = (
        crawl_results(page_readings(spark, source))
        .filter("status = 'ok'")
        .withColumnRenamed("product_id", "id")
    )
    # The same version with an earlier date is a date correction, not a withdrawal.
    is_older = (parse_date("founddate") < parse_date("helddate")) & F.expr(
        "foundversion IS DISTINCT FROM heldversion"
    )
    reverted_readings = (
        readings.join(
            products.filter(parse_date("helddate") <= date_literal(run_date)), "id"
        )
        .withColumn("older", is_older)
        .selectExpr(
            "*",
            "max(if(NOT older, run_date, NULL)) OVER (PARTITION BY id) AS last_current",
        )
        .filter("older AND (last_current IS NULL OR run_date > last_current)")
        .select(
            "id",
            "model",
            "heldversion",
            "helddate",
            "foundversion",
            "founddate",
            "run_date",
        )
    )
    withdrawn = last_per_key(
        reverted_readings, ["id"], ["run_date"], runs=F.expr("count(*)")
    ).drop("run_date")
    subscribers_by_release = subscribers.filter(IS_REAL_SUBSCRIBER).groupBy(
        F.expr("mobo AS model"), F.expr("givenversion AS heldversion")
    )
    with_counts = lookup_join(
        withdrawn, subscribers_by_release.count(), ["model", "heldversion"]
    )
    return with_counts.selectExpr(
        *withdrawn.columns, "coalesce(count, 0) AS subscribers"
    )


def crawl_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Order the distinct release pages for the next crawl by descending subscriber count.

    Products without a page are excluded because their fetches always fail. The ordering ensures that an
    interrupted crawl covers as many subscribers as possible.
    """
    products, subscribers = read_tables(spark, source, "products", "subscribers")
    product_counts = (
        products.filter("biospage <> ''")
        .groupBy(F.expr("biospage AS url"), "model")
        .count()
    )
    pages = (
        with_subscriber_count(product_counts, subscribers.filter(IS_REAL_SUBSCRIBER))
        .groupBy("url")
        .agg(
            F.expr("sum(count) AS products"), F.expr("sum(subscribers) AS subscribers")
        )
    )
    return number_rows(pages, [F.desc("subscribers"), "url"], "crawl_position")
