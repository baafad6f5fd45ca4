"""Parse results for crawled pages, cached in the output directory so that each page is parsed only once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import date_literal
from firmbell.operators.joins import (
    broadcast_if_small,
    selective_semi_join,
    lookup_join,
)
from firmbell.plans.crawl import parse_fetches
from firmbell.sources.ledger import Ledger, publish_with_ledgers
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table
from firmbell.sources.warehouse import Warehouse

_PARSED_PAGES_LEDGER = Ledger("page_readings", "unix_date(run_date)")


def _get_parse_cache(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.data_dir, warehouse.path("_readings"))


def _find_unparsed_pages(parse_cache: Warehouse, pages: DataFrame) -> DataFrame | None:
    """Return the pages with no cached parse result, if any. The lookup reads only ids and dates, not page content.

    A join is needed only to select late-arriving pages from runs that are already partially cached.
    """
    cached_df = _PARSED_PAGES_LEDGER.near(parse_cache, pages)
    if cached_df is None:
        return pages
    missing_df = checkpoint(
        pages.select("fetch_id", "run_date").join(cached_df, "fetch_id", "left_anti")
    )
    # Collects only one row per run date.
    missing_dates, cached_dates = (
        {day for (day,) in df.select("run_date").distinct().collect()}
        for df in (missing_df, cached_df)
    )
    if not missing_dates:
        return None
    is_late = F.col("run_date").isin(missing_dates & cached_dates)
    late_pages = selective_semi_join(
        pages.filter(is_late), missing_df.filter(is_late), "fetch_id"
    )
    return pages.filter(F.col("run_date").isin(missing_dates - cached_dates)).union(
        late_pages
    )


def page_readings(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Return the ``parse_fetches`` results for all crawled pages, or for a single run.

    If ``source`` has an output directory, new pages are parsed and appended to the cache, and results are read from it.
    Raw pages can therefore be deleted once parsed. The cache has its own commit markers, so a report that appends to
    it causes no write conflict with another job.
    """
    run_filter = (
        F.lit(True) if run_date is None else F.col("run_date") == date_literal(run_date)
    )
    pages = read_table(spark, source, "crawl_pages").filter(run_filter)
    if not isinstance(source, Warehouse):
        return parse_fetches(pages)
    parse_cache = _get_parse_cache(source)
    if (unparsed_pages := _find_unparsed_pages(parse_cache, pages)) is not None:
        publish_with_ledgers(
            parse_cache,
            "read_pages",
            _PARSED_PAGES_LEDGER.entries(parse_fetches(unparsed_pages)),
        )
    return parse_cache.read_log(_PARSED_PAGES_LEDGER.name).filter(run_filter)


def readings_at(warehouse: Warehouse, wanted: DataFrame) -> DataFrame:
    """Return ``parse_fetches`` results for error-free fetches of each ``url`` in ``wanted``, reusing cached results.

    Cache misses are parsed but not cached, since finding the rest of their run would then require a join on all pages.
    """

    def filter_fetches(fetches: DataFrame) -> DataFrame:
        return selective_semi_join(fetches.filter("error IS NULL"), wanted, "url")

    parse_cache = _get_parse_cache(warehouse)
    pages = filter_fetches(warehouse.read("crawl_pages"))
    if not parse_cache.holds(_PARSED_PAGES_LEDGER.name):
        return parse_fetches(pages)
    cached_df = checkpoint(
        filter_fetches(parse_cache.read_log(_PARSED_PAGES_LEDGER.name))
    )
    unparsed_pages = lookup_join(
        pages, broadcast_if_small(cached_df.select("fetch_id")), "fetch_id", "left_anti"
    )
    return cached_df.unionByName(parse_fetches(unparsed_pages))
