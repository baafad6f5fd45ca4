"""Reports comparing the catalogue with its snapshot and the vendor's listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.links import image_link, product_url, slug
from firmbell.operators.joins import anti_join, flag_matching
from firmbell.operators.merge import last_per_key
from firmbell.plans.catalogue import (
    IS_REAL_PRODUCT,
    IS_REAL_SUBSCRIBER,
    file_entries,
    merge_by_name,
    unpack_snapshot,
    with_subscriber_count,
)
from firmbell.plans.discovery import listed_products, unknown_products, unpack_listings
from firmbell.settings import SUPPORTED_SOCKETS
from firmbell.sources.schemas import PRODUCT_COLUMNS
from firmbell.sources.tables import Source, read_table, read_tables


def _read_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    return file_entries(unpack_snapshot(read_table(spark, source, "json_files")))


def _read_listed_products(spark: SparkSession, source: Source) -> DataFrame:
    return listed_products(unpack_listings(read_table(spark, source, "listing_pages")))


def merge_catalogues(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the JSON snapshot and the product table into one catalogue by name, the snapshot taking precedence."""
    return merge_by_name(
        _read_snapshot(spark, source), read_table(spark, source, "products")
    )


def new_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find listed products in a supported category that are missing from both the table and the snapshot."""
    products = read_table(spark, source, "products")
    return unknown_products(
        _read_listed_products(spark, source), products, _read_snapshot(spark, source)
    )


def unlisted_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find deletion candidates: stored products that the vendor no longer lists, with their subscriber counts."""
    products, subscribers = read_tables(spark, source, "products", "subscribers")
    stored = products.filter(IS_REAL_PRODUCT).select(
        "id", "model", "socket", "helddate"
    )
    unlisted = anti_join(stored, _read_listed_products(spark, source), "model")
    return with_subscriber_count(unlisted, subscribers.filter(IS_REAL_SUBSCRIBER))


def category_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count listed and stored models per vendor category, to identify categories worth tracking."""
    models = (
        _read_listed_products(spark, source)
        .filter("vendor_text IS NOT NULL")
        .selectExpr("lower(socket) AS socket", "model")
    )
    return (
        flag_matching(
            models.distinct(),
            read_table(spark, source, "products"),
            "model",
            "is_stored",
        )
        .groupBy("socket")
        .agg(F.expr("count(*) AS listed"), F.expr("count_if(is_stored) AS stored"))
        .withColumn("supported", F.col("socket").isin(*SUPPORTED_SOCKETS))
    )


def snapshot_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List ids whose rows differ between the published snapshot and the table, to decide whether to republish."""
    compared_columns = PRODUCT_COLUMNS[1:]
    row_struct = f"struct({', '.join(compared_columns)})"
    latest_entries = last_per_key(
        _read_snapshot(spark, source).filter("id IS NOT NULL"),
        ["id"],
        ["file_id", "entry_number"],
    )
    stored = read_table(spark, source, "products").selectExpr(
        "id", f"{row_struct} AS stored"
    )
    diff_exprs = ", ".join(
        f"if(stored.{name} <=> published.{name}, NULL, '{name}')"
        for name in compared_columns
    )
    return (
        stored.join(
            latest_entries.selectExpr("id", f"{row_struct} AS published"), "id", "full"
        )
        .filter("stored IS DISTINCT FROM published")
        .selectExpr(
            "id",
            """CASE WHEN published IS NULL THEN 'only_table'
                    WHEN stored IS NULL THEN 'only_snapshot'
                    ELSE 'different' END AS drift""",
            f"if(drift = 'different', concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
        )
    )


def product_links(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each product's page link and image link from its name, and flag stored links that differ."""
    derived_columns = {
        "slug": slug("model"),
        "built_link": product_url("maker", "model"),
        "image_link": image_link("model"),
    }
    products = read_table(spark, source, "products").withColumns(derived_columns)
    return products.selectExpr(
        "id", *derived_columns, "(link = built_link) IS TRUE AS link_matches"
    )
