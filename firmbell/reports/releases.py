"""Reports on crawled releases over time: release history, missed updates and email volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import parse_date, to_utc_date
from firmbell.jobs.readings import page_readings
from firmbell.operators.joins import semi_join, lookup_join
from firmbell.operators.merge import first_per_key
from firmbell.operators.ordering import (
    Running,
    number_rows_in_groups,
    with_running_aggregates,
)
from firmbell.plans.catalogue import (
    IS_REAL_PRODUCT,
    IS_REAL_SUBSCRIBER,
    with_subscriber_count,
)
from firmbell.plans.releases import (
    SIGHTING_ORDER,
    dated_sightings,
    held_releases,
    replay_runs,
)
from firmbell.settings import REPORT_PAGE_LINES, RUN_DATE, SEND_CAP
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table, read_tables


def newer_release(spark: SparkSession, source: Source) -> DataFrame:
    """Find sightings newer than the product's stored release, which indicate lost catalogue updates."""
    sightings, products = read_tables(spark, source, "release_sightings", "products")
    stored_releases = products.selectExpr("id AS product_id", "heldversion", "helddate")
    return (
        lookup_join(
            sightings,
            stored_releases.withColumn("held_day", parse_date("helddate")),
            "product_id",
            "inner",
        )
        .withColumn("days_ahead", F.datediff(parse_date("founddate"), "held_day"))
        .filter("coalesce(helddate, '') = '' OR days_ahead > 0")
        .select(
            "sighting_id",
            "product_id",
            "foundversion",
            "founddate",
            "heldversion",
            "helddate",
            "days_ahead",
        )
        .distinct()
    )


def blocked_products(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Find products whose updates are blocked by an 'unreadable' or 'future' stored release date, and propose a fix.

    The proposal is the latest observed release dated on or before ``run_date``, or null if there is none.
    """
    products, sightings, subscribers = read_tables(
        spark, source, "products", "release_sightings", "subscribers"
    )
    run_date_expr = f"DATE'{run_date}'"
    blocked = (
        products.filter("helddate <> ''")
        .withColumn("held_day", parse_date("helddate"))
        .filter(f"held_day IS NULL OR held_day > {run_date_expr}")
        .selectExpr(
            "id",
            "model",
            "helddate",
            "if(held_day IS NULL, 'unreadable', 'future') AS reason",
        )
    )
    candidates = dated_sightings(
        semi_join(sightings.withColumnRenamed("product_id", "id"), blocked, "id")
    )
    proposals = first_per_key(
        candidates.filter(f"release_date <= {run_date_expr}"),
        ["id"],
        ["-unix_date(release_date)", *SIGHTING_ORDER],
    ).selectExpr(
        "id", "foundversion AS proposed_version", "release_date AS proposed_date"
    )
    return with_subscriber_count(
        blocked.join(proposals, "id", "left"), subscribers.filter(IS_REAL_SUBSCRIBER)
    )


def release_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each product's release history with validity intervals, days between releases and detection lag."""
    releases = held_releases(read_table(spark, source, "release_sightings"))
    return releases.selectExpr(
        "product_id",
        "release_date",
        "foundversion",
        "seen_at AS held_from",
        "held_until",
        "gap_days",
    ).withColumn("lag_days", F.datediff(to_utc_date("held_from"), "release_date"))


def missed_releases(spark: SparkSession, source: Source) -> DataFrame:
    """List crawled versions that were never accepted because their date was not later than the stored release date."""
    sightings = read_table(spark, source, "release_sightings")
    columns = ["product_id", "foundversion", "release_date", *SIGHTING_ORDER]
    versioned = (
        dated_sightings(sightings.filter("foundversion <> ''"))
        .select(*columns)
        .distinct()
    )
    versions = first_per_key(
        versioned,
        ["product_id", "foundversion"],
        SIGHTING_ORDER,
        sightings=F.expr("count(*)"),
    )
    accepted_releases = checkpoint(held_releases(sightings).select(*columns))
    missed_versions = versions.join(
        accepted_releases, ["product_id", "foundversion"], "left_anti"
    )

    timeline = checkpoint(
        missed_versions.unionByName(accepted_releases, allowMissingColumns=True)
    )
    latest_accepted = Running(
        "max", "if(sightings IS NULL, struct(release_date, foundversion), NULL)"
    )
    return (
        with_running_aggregates(
            timeline, "product_id", SIGHTING_ORDER, {"held": latest_accepted}
        )
        .filter("sightings IS NOT NULL")
        .selectExpr(
            "product_id",
            "foundversion",
            "seen_at AS first_seen_at",
            "release_date",
            "sightings",
            "held.foundversion AS heldversion",
            "if(release_date = held.release_date, 'same_date', 'older_date') AS reason",
        )
    )


def bulk_release_days(
    spark: SparkSession, source: Source, cap: int = SEND_CAP
) -> DataFrame:
    """Compute the email volume triggered by each day's releases, to show when bulk updates exceed the send cap."""
    sightings, products, subscribers = read_tables(
        spark, source, "release_sightings", "products", "subscribers"
    )
    recipient_counts = (
        subscribers.filter(IS_REAL_SUBSCRIBER)
        .groupBy(F.expr("mobo AS model"))
        .agg(F.expr("count(*) AS mails"), F.expr("count_if(donator) AS donor_mails"))
    )
    release_counts = (
        held_releases(sightings)
        .filter("gap_days IS NOT NULL")
        .join(
            products.filter(IS_REAL_PRODUCT).selectExpr("id AS product_id", "model"),
            "product_id",
        )
        .withColumn("seen_date", to_utc_date("seen_at"))
        .groupBy("seen_date", "model")
        .count()
    )
    return (
        lookup_join(release_counts, recipient_counts, "model")
        .groupBy("seen_date")
        .agg(
            F.expr("sum(count) AS releases"),
            F.expr("count(*) AS models"),
            F.expr("coalesce(sum(mails), 0) AS mails"),
            F.expr("coalesce(sum(donor_mails), 0) AS donor_mails"),
        )
        .selectExpr("*", f"(mails + {cap - 1}) div {cap} AS runs_needed")
    )


def send_backlog(spark: SparkSession, source: Source, cap: int = SEND_CAP) -> DataFrame:
    """Compute the email backlog left after each release day's capped run, to help size the cap.

    The backlog cannot be negative, so it equals the cumulative excess of emails over capacity minus the running
    minimum of that excess. The unpartitioned windows process at most one row per calendar day.
    """
    running_window = "OVER (ORDER BY seen_date)"
    capacity_expr = (
        f"{cap}L * (datediff(seen_date, min(seen_date) {running_window}) + 1)"
    )
    return (
        bulk_release_days(spark, source, cap)
        .selectExpr(
            "seen_date",
            "mails",
            f"sum(mails) {running_window} - {capacity_expr} AS excess",
        )
        .selectExpr(
            "seen_date",
            "mails",
            f"excess - min(least(excess, excess - mails + {cap})) {running_window} AS backlog",
        )
        .selectExpr("*", f"(backlog + {cap - 1}) div {cap} AS days_to_clear")
    )


def report_pages(
    spark: SparkSession, source: Source, page_lines: int = REPORT_PAGE_LINES
) -> DataFrame:
    """Paginate each run's release updates into report messages of at most ``page_lines`` lines."""
    products = read_table(spark, source, "products")
    updates = replay_runs(products, page_readings(spark, source)).drop(
        "old_date", "new_date"
    )
    return number_rows_in_groups(
        updates, "run_date", ["id"], "place", "details"
    ).selectExpr(
        "run_date",
        f"(place - 1) div {page_lines} + 1 AS page",
        f"int((place - 1) % {page_lines} + 1) AS line",
        "id",
        "coalesce(model, 'N/A') AS model",
        "old_version",
        "new_version",
        f"(details - 1) div {page_lines} + 1 AS pages",
        "details",
    )
