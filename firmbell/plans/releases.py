"""Detect when a crawled release supersedes the stored one. Only dates are compared, as versions are free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import is_newer, parse_date
from firmbell.functions.errors import error_class
from firmbell.functions.text import text_or_placeholder
from firmbell.operators.merge import first_per_key
from firmbell.plans.crawl import crawl_results

SIGHTING_ORDER = ("seen_at", "sighting_id")


def check_releases(products: DataFrame, run_fetches: DataFrame) -> DataFrame:
    """Apply one run's crawl results to all products, adding ``outcome``, ``old_version`` and ``error_class``.

    The outcome is 'not_crawled', 'error', 'updated' or 'unchanged'. For updated products, ``replaced`` holds the
    previous release and ``fetched_at`` is the time the new one was fetched.
    """
    results = crawl_results(run_fetches).withColumnRenamed("product_id", "id")
    return (
        products.join(results, "id", "left")
        .withColumn("is_newer", is_newer("founddate", "helddate"))
        .selectExpr(
            "*",
            """CASE WHEN status IS NULL THEN 'not_crawled'
                    WHEN status <> 'ok' THEN 'error'
                    WHEN is_newer THEN 'updated'
                    ELSE 'unchanged' END AS outcome""",
        )
        .withColumns(
            {
                "replaced": F.struct("heldversion", "helddate"),
                "old_version": F.when(
                    F.expr("outcome = 'updated'"), text_or_placeholder("heldversion")
                ),
                "heldversion": F.expr(
                    "if(outcome = 'updated', foundversion, heldversion)"
                ),
                "helddate": F.expr("if(outcome = 'updated', founddate, helddate)"),
                "error_class": error_class("status", "error"),
            }
        )
        .select(
            *products.columns,
            "outcome",
            "old_version",
            "error_class",
            "replaced",
            "fetched_at",
        )
    )


def replay_runs(products: DataFrame, fetches: DataFrame) -> DataFrame:
    """Replay all runs in date order and return one row per update, with the previous release in ``replaced``.

    The stored release date never decreases, so it is computed as a running maximum instead of looping over runs.
    The initial value is the stored date or, if that is missing, the first crawled date. An unparseable initial
    value is never superseded. Each product's window partition has one row per run date.
    """
    results = (
        crawl_results(fetches)
        .filter("status = 'ok'")
        .withColumnRenamed("product_id", "id")
    )
    run_window = "PARTITION BY id ORDER BY run_date"
    prior_runs_window = f"{run_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        products.join(results, "id")
        .withColumn(
            "start",
            F.expr(
                f"coalesce(nullif(helddate, ''), first(founddate) OVER ({run_window}))"
            ),
        )
        .withColumns(
            {"start_day": parse_date("start"), "found_day": parse_date("founddate")}
        )
        .selectExpr(
            "*",
            f"coalesce(helddate, '') = '' AND row_number() OVER ({run_window}) = 1 AS fills_gap",
            f"greatest(start_day, max(found_day) OVER ({prior_runs_window})) AS held_day",
        )
        .filter("fills_gap OR (start_day IS NOT NULL AND found_day > held_day)")
        .selectExpr(
            "id",
            "run_date",
            "model",
            f"coalesce(lag(foundversion) OVER ({run_window}), heldversion) AS old_version",
            f"coalesce(lag(founddate) OVER ({run_window}), helddate) AS old_date",
            "foundversion AS new_version",
            "founddate AS new_date",
            "fetched_at",
        )
        .withColumn(
            "replaced",
            F.expr("struct(old_version AS heldversion, old_date AS helddate)"),
        )
        .withColumns(
            {
                "old_version": text_or_placeholder("old_version"),
                "old_date": text_or_placeholder("old_date"),
            }
        )
    )


def dated_sightings(sightings: DataFrame) -> DataFrame:
    """Parse each sighting's date into ``release_date`` and drop rows where it is missing or invalid."""
    return sightings.withColumn("release_date", parse_date("founddate")).filter(
        "release_date IS NOT NULL"
    )


def first_sightings(sightings: DataFrame, product_col: str) -> DataFrame:
    """Return the earliest sighting for each ``product_col`` value and release date."""
    parsed = dated_sightings(sightings).select(
        product_col, "release_date", *SIGHTING_ORDER, "foundversion"
    )
    return first_per_key(parsed, [product_col, "release_date"], SIGHTING_ORDER)


def held_releases(sightings: DataFrame) -> DataFrame:
    """Return the sightings that advanced a product's release date.

    Adds ``held_until`` (when the release was superseded) and ``gap_days`` (days since the previous release).
    Only the first sighting of a release date can qualify, so the windows process one row per release date
    regardless of how often a page was crawled.
    """
    sighting_window = "PARTITION BY product_id ORDER BY seen_at, sighting_id"
    return (
        first_sightings(sightings, "product_id")
        .selectExpr("*", f"max(release_date) OVER ({sighting_window}) AS held_day")
        .filter("release_date = held_day")
        .drop("held_day")
        .selectExpr(
            "*",
            f"lead(seen_at) OVER ({sighting_window}) AS held_until",
            f"datediff(release_date, lag(release_date) OVER ({sighting_window})) AS gap_days",
        )
    )
