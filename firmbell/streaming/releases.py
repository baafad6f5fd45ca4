"""Streaming jobs for crawl results and release sightings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import DAY, is_newer, parse_date
from firmbell.functions.errors import error_class
from firmbell.jobs.journal import Journal, publish_changes
from firmbell.operators.joins import lookup_join
from firmbell.operators.merge import first_per_key
from firmbell.plans.catalogue import IS_REAL_SUBSCRIBER
from firmbell.plans.crawl import FETCH_PRIORITY_ORDER, product_attempts, parse_fetches
from firmbell.plans.releases import SIGHTING_ORDER, dated_sightings
from firmbell.plans.steps import PRODUCTS
from firmbell.sources.ledger import Ledger, time_bucket
from firmbell.sources.schemas import SCHEMAS, TABLE_KEYS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse, get_changes_table_name
from firmbell.streaming.arrivals import DEFAULT_NUM_BATCHES, read_log_stream
from firmbell.streaming.live_table import (
    materialize_batch,
    materialize_and_coalesce_batch,
    run_upsert_stream,
)

_UNDATED_SIGHTINGS = Ledger("undated_sightings", time_bucket("seen_at", DAY))

# Best sighting per product id, including ids not in the products table. ``taken`` marks those applied to a product.
_BEST_SIGHTINGS_TABLE = "best_sightings"
_BEST_SIGHTINGS_SCHEMA = (
    "id string, seen_at timestamp, foundversion string, founddate string, taken boolean"
)
_SIGHTING_COLUMNS = ("id", "seen_at", "foundversion", "founddate")


def _stream_first_per_key(
    stream_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key`` to a stream, emitting a key only when its first row changes.

    State holds one row per key. Update mode alone would emit every key present in a batch, so each row is
    tagged with its batch timestamp and rows from earlier batches are filtered out.
    """
    first_rows = first_per_key(
        stream_df.withColumn("batch_time", F.current_timestamp()),
        keys,
        [*order_by, "batch_time"],
    )
    return first_rows.filter("batch_time = current_timestamp()").drop("batch_time")


def crawl_result_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert one crawl result per product and run as fetches arrive, replacing a failure when a retry succeeds."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = "live_crawl_results"
    attempts = product_attempts(
        parse_fetches(read_log_stream(warehouse, "crawl_pages", batches))
    ).drop("fetched_at")
    best_attempts = _stream_first_per_key(
        attempts, TABLE_KEYS[table], FETCH_PRIORITY_ORDER
    )
    results = best_attempts.withColumn(
        "error_class", error_class("status", "error")
    ).drop("attempt", "error")
    table_schemas = {table: results.schema}
    run_upsert_stream(
        warehouse,
        "crawl_results",
        results,
        lambda batch_df: {table: materialize_and_coalesce_batch(spark, batch_df)},
        table_schemas,
    )
    return warehouse.read(table)


def _read_products_with_streamed_flag(warehouse: Warehouse) -> DataFrame:
    """Read products with a ``changed`` flag marking those whose current release was written by the stream."""
    products = warehouse.read("products")
    if not warehouse.holds(_BEST_SIGHTINGS_TABLE):
        return products.withColumn("changed", F.lit(False))
    changed_expr = "taken IS TRUE AND heldversion <=> foundversion AND helddate <=> founddate AS changed"
    return products.join(
        warehouse.read(_BEST_SIGHTINGS_TABLE), "id", "left"
    ).selectExpr(*products.columns, changed_expr)


def _compare_with_products(warehouse: Warehouse, sightings: DataFrame) -> DataFrame:
    """Join best sightings to products, adding whether each applies (``taken``) and the row ``before`` and ``after``.

    A release written by the stream can also be replaced by an earlier sighting with the same release date.
    """
    products = _read_products_with_streamed_flag(warehouse).selectExpr(
        "id", "changed", f"{PRODUCTS.whole_row()} AS before"
    )
    after = (
        F.col("before")
        .withField("heldversion", F.col("foundversion"))
        .withField("helddate", F.col("founddate"))
    )
    should_apply = F.isnotnull("before") & (
        is_newer("founddate", "before.helddate") | F.col("changed")
    )
    joined_df = sightings.select(*_SIGHTING_COLUMNS).join(products, "id", "left")
    return joined_df.select(
        *_SIGHTING_COLUMNS, should_apply.alias("taken"), "before", after.alias("after")
    )


def _build_release_changes(
    warehouse: Warehouse, comparison_df: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the changed rows for the products and best sightings tables, along with any journal entries."""
    updates = comparison_df.filter(
        "taken AND before IS DISTINCT FROM after"
    ).withColumnRenamed("seen_at", "at")
    upserts = {
        "products": updates.select("after.*"),
        _BEST_SIGHTINGS_TABLE: comparison_df.drop("before", "after"),
    }
    return upserts, Journal(warehouse, PRODUCTS).record("sighting", updates).entries


def _reconcile_products(warehouse: Warehouse) -> None:
    """Apply the best sighting to products that other jobs have added or reverted since the stream last ran."""
    stale_df = _compare_with_products(
        warehouse, warehouse.read(_BEST_SIGHTINGS_TABLE)
    ).filter("taken AND before IS DISTINCT FROM after")
    upserts, journal_entries = _build_release_changes(warehouse, checkpoint(stale_df))
    if journal_entries:
        changes = {
            get_changes_table_name(table): warehouse.as_changes(df)
            for table, df in upserts.items()
        }
        publish_changes(warehouse, "reconcile_releases", changes | journal_entries)


def release_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each product's current release from sightings, quarantining those with an unparseable date.

    The best sighting per id is retained, so a product added or overwritten later is reconciled on the next run.
    Returns each product's release, with a ``changed`` flag marking releases written by this stream.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if warehouse.holds(_BEST_SIGHTINGS_TABLE):
        _reconcile_products(warehouse)
    # Give each undated sighting its own grouping key, so it is emitted once even if it is redelivered.
    sightings = (
        read_log_stream(warehouse, "release_sightings", batches)
        .withColumn("release_date", parse_date("founddate"))
        .selectExpr("*", "if(release_date IS NULL, sighting_id, NULL) AS undated_id")
    )
    best_sightings = _stream_first_per_key(
        sightings,
        ["product_id", "undated_id"],
        ["-unix_date(release_date)", *SIGHTING_ORDER],
    )

    def process_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_df = materialize_and_coalesce_batch(spark, batch_df)
        dated_df = batch_df.filter("undated_id IS NULL").withColumnRenamed(
            "product_id", "id"
        )
        upserts, journal_entries = _build_release_changes(
            warehouse, checkpoint(_compare_with_products(warehouse, dated_df))
        )
        undated_df = batch_df.filter("undated_id IS NOT NULL").drop(
            "undated_id", "release_date"
        )
        return {**upserts, **journal_entries, **_UNDATED_SIGHTINGS.entries(undated_df)}

    run_upsert_stream(
        warehouse,
        "releases",
        best_sightings,
        process_batch,
        {
            "products": SCHEMAS["products"],
            _BEST_SIGHTINGS_TABLE: _BEST_SIGHTINGS_SCHEMA,
        },
    )
    return _read_products_with_streamed_flag(warehouse).select(
        "id", "heldversion", "helddate", "changed"
    )


def release_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Create one alert per newly sighted release for each subscriber on an older or no release. No email is sent."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    subscribers = (
        warehouse.read("subscribers")
        .filter(IS_REAL_SUBSCRIBER)
        .withColumn("given_day", parse_date("givendate"))
        .selectExpr(
            "id AS subscriber_id",
            "mobo AS model",
            "coalesce(givendate, '') = '' AS knows_none",
            "given_day",
        )
    )
    sightings = dated_sightings(
        read_log_stream(warehouse, "release_sightings", batches).filter(
            "model IS NOT NULL"
        )
    )
    releases = _stream_first_per_key(
        sightings.drop("product_id", "founddate"),
        ["model", "release_date"],
        SIGHTING_ORDER,
    )

    def build_alerts(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_df = materialize_batch(spark, batch_df).withColumnRenamed(
            "seen_at", "first_seen_at"
        )
        alerts = lookup_join(subscribers, batch_df, "model", "inner")
        return {"live_alerts": alerts.filter("knows_none OR given_day < release_date")}

    schema = "subscriber_id string, release_date date, model string, foundversion string, first_seen_at timestamp"
    run_upsert_stream(
        warehouse, "release_alerts", releases, build_alerts, {"live_alerts": schema}
    )
    return warehouse.read("live_alerts")
