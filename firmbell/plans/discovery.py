"""Discover new products in the vendor's listings and build catalogue rows for them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.embedded import extract_vendor_list
from firmbell.functions.links import product_url, release_page_urls
from firmbell.operators.joins import lookup_join
from firmbell.operators.merge import first_per_key, last_per_key
from firmbell.plans.catalogue import IS_ENTRY
from firmbell.settings import SUPPORTED_SOCKETS
from firmbell.sources.schemas import PRODUCT_COLUMNS
from firmbell.sources.scratch import checkpoint


def unpack_listings(listing_pages: DataFrame) -> DataFrame:
    """Explode listing pages into one row per product, numbered by ``entry_number`` within each page.

    A page without products keeps one row with a null entry_number. ``readable`` distinguishes an empty list from
    one that is missing or cannot be parsed.
    """
    return (
        listing_pages.withColumn("entries", extract_vendor_list("html"))
        .selectExpr("listing_id", "url", "entries IS NOT NULL AS readable", "entries")
        .selectExpr(
            "listing_id",
            "url",
            "readable",
            "posexplode_outer(entries) AS (place, entry)",
        )
        .selectExpr(
            "listing_id",
            "url",
            "readable",
            "place + 1 AS entry_number",
            "get(entry, 0) AS model",
            "get(entry, 1) AS socket",
            "get(entry, 2) AS vendor_text",
            "CASE WHEN vendor_text ILIKE '%intel%' THEN 'Intel' WHEN vendor_text IS NOT NULL THEN 'AMD' END AS maker",
        )
    )


def listed_products(listings: DataFrame) -> DataFrame:
    """Return the product rows from the output of ``unpack_listings``."""
    return listings.filter(IS_ENTRY).drop("url", "readable")


def unreadable_listings(listings: DataFrame) -> DataFrame:
    """Return an error row for each unpacked page without a parseable product list."""
    return listings.filter("NOT readable").selectExpr(
        "listing_id", "url", "'no readable product list' AS error"
    )


def filter_supported_categories(listing_entries: DataFrame) -> DataFrame:
    """Keep complete entries with a supported socket (case-insensitive)."""
    return listing_entries.filter("vendor_text IS NOT NULL").filter(
        F.lower("socket").isin(*SUPPORTED_SOCKETS)
    )


def unknown_products(
    listing_entries: DataFrame, products: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return the last listing entry for each supported model missing from both the products table and the snapshot."""
    supported = filter_supported_categories(listing_entries).drop("vendor_text")
    latest = last_per_key(
        supported,
        ["model"],
        ["listing_id", "entry_number"],
        times_listed=F.expr("count(*)"),
    )
    known_models = products.select("model").union(snapshot.select("model")).distinct()
    return lookup_join(latest, known_models, "model", "left_anti").select(
        "model", "socket", "maker", "times_listed"
    )


def with_candidate_pages(new_products: DataFrame) -> DataFrame:
    """Return one row per product and ``url`` to probe, with ``candidate`` as its 1-based preference rank."""
    return (
        new_products.withColumn("urls", release_page_urls("maker", "model"))
        .selectExpr(*new_products.columns, "posexplode_outer(urls) AS (place, url)")
        .selectExpr(*new_products.columns, "place + 1 AS candidate", "url")
    )


def discover(
    new_products: DataFrame,
    load_fetches: Callable[[DataFrame], DataFrame],
    products: DataFrame,
) -> DataFrame:
    """For each unknown product its ``outcome``, 'no_page', 'scrape_failed' or 'added', and the row to add.

    ``readings_at`` gives the ``read_fetches`` of the pages at each ``url`` that it is asked about.

    An id is a hash of the name and of all ids stored so far. Repeating the run repeats it, yet a name that comes
    back after its product was renamed does not get that product's id.
    """
    candidates = checkpoint(
        with_candidate_pages(new_products.select("model", "socket", "maker"))
    )
    first_success = "min_by(struct(foundversion, founddate), struct(fetched_at, fetch_id)) FILTER (WHERE status = 'ok')"
    pages = (
        load_fetches(candidates)
        .groupBy("url")
        .agg(
            F.expr("bool_or(shows_table) AS shows_table"),
            F.expr(f"{first_success} AS reading"),
        )
    )
    best = first_per_key(
        lookup_join(candidates, pages, "url"),
        ["model"],
        ["shows_table IS NOT TRUE", "candidate"],
    )
    existing_ids_hash = products.selectExpr(
        "string(coalesce(bit_xor(xxhash64(id)), 0))"
    ).scalar()
    return best.withColumns(
        {"stored_ids": existing_ids_hash, "link": product_url("maker", "model")}
    ).selectExpr(
        "model",
        "socket",
        "maker",
        "if(reading IS NOT NULL, 'added', if(shows_table, 'scrape_failed', 'no_page')) AS outcome",
        "if(reading IS NULL, NULL, concat('mobo_', left(sha2(concat(stored_ids, ' ', model), 256), 24))) AS id",
        "if(reading IS NULL, NULL, link) AS link",
        "if(shows_table, url, NULL) AS biospage",
        "reading.foundversion AS heldversion",
        "reading.founddate AS helddate",
    )


def added_products(discovered: DataFrame) -> DataFrame:
    """Build catalogue rows for added products, using the scraped release date as the initial ``releasedate``."""
    return (
        discovered.filter("outcome = 'added'")
        .selectExpr("*", "helddate AS releasedate")
        .select(*PRODUCT_COLUMNS)
    )
