"""Weekly jobs: discover new products, then compute statistics."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmbell.functions.dates import date_literal
from firmbell.jobs.catalogue import CORRUPT_SNAPSHOT_FILES
from firmbell.jobs.journal import Journal, publish_changes
from firmbell.jobs.readings import readings_at
from firmbell.operators.joins import flag_matching
from firmbell.plans.catalogue import (
    corrupt_files,
    file_entries,
    merge_by_name,
    unpack_snapshot,
)
from firmbell.plans.discovery import (
    added_products,
    discover,
    listed_products,
    unknown_products,
    unpack_listings,
    unreadable_listings,
    with_candidate_pages,
)
from firmbell.plans.run_reports import discovery_report
from firmbell.plans.statistics import (
    bar_chart,
    pie_chart,
    compute_product_metrics,
    recent_updates,
    find_duplicate_names,
)
from firmbell.plans.steps import PRODUCTS
from firmbell.session import run_concurrently
from firmbell.settings import RUN_DATE
from firmbell.sources.schemas import PRODUCT_COLUMNS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import InvalidInputError, read_table
from firmbell.sources.warehouse import SNAPSHOT, Warehouse

log = logging.getLogger(__name__)


def _discover_products(
    warehouse: Warehouse, run_date: date, input_snapshot: bool = False
) -> DataFrame:
    run = f"discovery_{run_date}"
    options = {"input_snapshot": input_snapshot}
    if not warehouse.has_finished(run, options):
        listings = checkpoint(unpack_listings(warehouse.read("listing_pages")))
        if listings.filter("readable").isEmpty():
            raise InvalidInputError("no listing page holds a readable product list")
        files = read_table(
            warehouse.spark,
            warehouse.data_dir if input_snapshot else warehouse,
            "json_files",
        )
        parsed_files = checkpoint(unpack_snapshot(files))
        if corrupt_count := corrupt_files(parsed_files).count():
            log.warning(
                "skipping %d corrupt snapshot files; table %s names them",
                corrupt_count,
                CORRUPT_SNAPSHOT_FILES,
            )
        products = warehouse.read("products")
        snapshot = file_entries(parsed_files)

        candidates = unknown_products(listed_products(listings), products, snapshot)
        outcomes = checkpoint(
            discover(candidates, partial(readings_at, warehouse), products)
        )
        known_products = merge_by_name(snapshot, products)
        new_products = added_products(outcomes)
        tables = {
            **discovery_report(outcomes, known_products).tables(run, run_date),
            "discovery_outcomes": outcomes,
            "listing_errors": unreadable_listings(listings),
            CORRUPT_SNAPSHOT_FILES: corrupt_files(parsed_files),
        }
        journal = Journal(warehouse, PRODUCTS)
        if changes := journal.to_publish(
            journal.record_additions("discovery", new_products)
        ):
            tables[SNAPSHOT] = known_products.select(*PRODUCT_COLUMNS).unionByName(
                new_products
            )
        publish_changes(warehouse, run, tables | changes, options)
    return warehouse.read("discovery_outcomes", run)


def _compute_statistics(warehouse: Warehouse, snapshot_date: date) -> DataFrame:
    subscribers = warehouse.read("subscribers")
    products = warehouse.read("products")
    # Duplicate names inflate the counts. Publish them first so they are available even if the aggregation fails.
    warehouse.publish(
        f"name_check_{snapshot_date}",
        {"repeated_product_names": find_duplicate_names(products, subscribers)},
    )
    metrics = checkpoint(compute_product_metrics(subscribers, products, snapshot_date))
    bar_chart_df, pie_chart_df = run_concurrently(
        warehouse.spark, [partial(bar_chart, metrics), partial(pie_chart, metrics)]
    )
    views = {
        "weekly_updates": recent_updates(metrics),
        "product_distribution": bar_chart_df,
        "category_distribution": pie_chart_df,
    }
    tables = {
        name: view.withColumn("snapshot_date", date_literal(snapshot_date))
        for name, view in views.items()
    }
    warehouse.publish(
        f"weekly_stats_{snapshot_date}", {"product_stats": metrics, **tables}
    )
    return metrics


def catalogue_discovery_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    input_snapshot: bool = False,
) -> DataFrame:
    """Add vendor-listed products that are missing from the catalogue, if their release page can be found and parsed.

    Returns the outcome for each candidate product. Fails if no listing page can be parsed, rather than falsely
    reporting no new products. Idempotent: rerunning a completed run returns its saved output.

    Names in the last published snapshot count as known. With ``input_snapshot``, the input files are used instead.
    """
    return _discover_products(
        Warehouse(spark, data_dir, output_dir), run_date, input_snapshot
    )


def weekly_stats_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = RUN_DATE,
) -> DataFrame:
    """Write per-product metrics (subscribers, recent signups, recent releases, notified subscribers) and chart data.

    Returns the metrics per product name. A rerun overwrites only the output for its snapshot date.
    """
    return _compute_statistics(Warehouse(spark, data_dir, output_dir), snapshot_date)


def weekly_tasks_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Discover new products, then compute statistics from the updated catalogue.

    Returns the metrics per product name, with ``is_new`` flagging the names added by this run.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    new_products = added_products(_discover_products(warehouse, run_date))
    return flag_matching(
        _compute_statistics(warehouse, run_date), new_products, "model", "is_new"
    )


def parse_vendor_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract products from the vendor's listing pages, and write an error row for each page without a product list."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    listings = checkpoint(unpack_listings(warehouse.read("listing_pages")))
    warehouse.publish(
        "parse_vendor_list", {"listing_errors": unreadable_listings(listings)}
    )
    return listed_products(listings)


def candidate_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the crawl queue: candidate release page URLs for each new product, in priority order."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    vendor_products = listed_products(unpack_listings(warehouse.read("listing_pages")))
    snapshot = file_entries(unpack_snapshot(warehouse.read("json_files")))
    candidate_urls = with_candidate_pages(
        unknown_products(vendor_products, warehouse.read("products"), snapshot)
    )
    warehouse.publish(
        "candidate_pages",
        {"candidate_pages": candidate_urls.select("model", "candidate", "url")},
    )
    return warehouse.read("candidate_pages")
