"""Parses fetched pages and selects one crawl result per product and run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.release_table import release_row
from firmbell.operators.merge import first_per_key

# Sort successes (earliest first) before failures (latest first).
FETCH_PRIORITY_ORDER = (
    "status <> 'ok'",
    "if(status = 'ok', attempt, ~attempt)",
    "if(status = 'ok', fetch_id, ~fetch_id)",
)


def parse_fetches(crawl_pages: DataFrame) -> DataFrame:
    """Replace each fetch's HTML with the fields parsed from it. Duplicate rows are not removed.

    ``status`` is 'fetch_error', 'no_table', 'empty_cell' or 'ok', and only 'ok' has a foundversion and founddate.
    ``shows_table`` requires only a non-empty version. Parsing runs before any aggregation to avoid shuffling HTML.
    """
    passthrough_cols = [name for name in crawl_pages.columns if name != "html"]
    return (
        crawl_pages.withColumn(
            "cells", release_row(F.expr("if(error IS NULL, html, NULL)"))
        )
        .selectExpr(
            "*",
            """CASE WHEN error IS NOT NULL THEN 'fetch_error'
                    WHEN cells IS NULL THEN 'no_table'
                    WHEN get(cells, 0) <> '' AND get(cells, 1) <> '' THEN 'ok'
                    ELSE 'empty_cell' END AS status""",
        )
        .selectExpr(
            *passthrough_cols,
            "status",
            "if(status = 'ok', get(cells, 0), NULL) AS foundversion",
            "if(status = 'ok', get(cells, 1), NULL) AS founddate",
            "coalesce(get(cells, 0) <> '', false) AS shows_table",
        )
    )


def product_attempts(fetches: DataFrame) -> DataFrame:
    """Filter the output of ``parse_fetches`` to product fetches, excluding discovery probes."""
    return fetches.filter("product_id IS NOT NULL").select(
        "product_id",
        "run_date",
        "fetch_id",
        "attempt",
        "status",
        "foundversion",
        "founddate",
        "error",
        "fetched_at",
    )


def crawl_results(fetches: DataFrame) -> DataFrame:
    """Return one fetch per product and run: the first success, or the last failure if none succeeded."""
    return first_per_key(
        product_attempts(fetches), ["product_id", "run_date"], FETCH_PRIORITY_ORDER
    )


def crawl_results_with_counts(fetches: DataFrame) -> DataFrame:
    """Return ``crawl_results`` with the count of distinct ``fetches`` per result, at the cost of one extra shuffle."""
    attempts = product_attempts(fetches).drop("fetched_at").distinct()
    return first_per_key(
        attempts,
        ["product_id", "run_date"],
        FETCH_PRIORITY_ORDER,
        fetches=F.expr("count(*)"),
    )
