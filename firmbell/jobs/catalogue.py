"""Jobs that export the catalogue as JSON, read it back, and build the public product list from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmbell.plans.catalogue import (
    corrupt_files,
    file_entries,
    public_list,
    unpack_snapshot,
)
from firmbell.settings import RUN_DATE
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import InvalidInputError
from firmbell.sources.warehouse import SNAPSHOT, Warehouse

CORRUPT_SNAPSHOT_FILES = "corrupt_snapshot_files"


def catalogue_export_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the product table as a dated JSON snapshot, then read it back and return it."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.publish(
        f"catalogue_export_{run_date}", {SNAPSHOT: warehouse.read("products")}
    )
    return warehouse.read(SNAPSHOT)


def read_catalogue_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the entries of the published catalogue, and quarantine corrupt files by name."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed_df = checkpoint(unpack_snapshot(warehouse.read("json_files")))
    warehouse.publish(
        "read_snapshot", {CORRUPT_SNAPSHOT_FILES: corrupt_files(parsed_df)}
    )
    return file_entries(parsed_df)


def browse_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: str | None = "AM5",
    term: str | None = "WiFi amd",
) -> DataFrame:
    """Build the public product list from the snapshot, marking rows that match the category and search term as visible.

    Pass None to disable either filter. Raises if no snapshot file is readable, to avoid publishing an empty list.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed_df = checkpoint(unpack_snapshot(warehouse.read("json_files")))
    if parsed_df.filter("readable").isEmpty():
        raise InvalidInputError("no file of the catalogue snapshot is readable")
    public_list_df = public_list(file_entries(parsed_df), category, term)
    warehouse.publish(
        "browse",
        {
            "public_list": public_list_df,
            CORRUPT_SNAPSHOT_FILES: corrupt_files(parsed_df),
        },
    )
    return public_list_df
