"""Load jobs for the products and subscribers tables: typed ingestion, imports and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.addresses import is_email
from firmbell.functions.dates import parse_date
from firmbell.jobs.applied import new_saves
from firmbell.jobs.journal import Journal, publish_changes
from firmbell.operators.merge import insert_missing
from firmbell.plans.catalogue import (
    IS_PUBLISHABLE,
    corrupt_files,
    file_entries,
    unpack_json_files,
)
from firmbell.plans.steps import PRODUCTS, SUBSCRIBERS, TableSpec, save_steps
from firmbell.sources.schemas import PRODUCT_DATES, SUBSCRIBER_DATES, SUBSCRIBER_FIELDS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import read_checked_table
from firmbell.sources.warehouse import Warehouse, get_changes_table_name


def _ingest(
    warehouse: Warehouse,
    table_name: str,
    date_columns: Sequence[str],
    flags: dict[str, Column],
) -> DataFrame:
    raw_df = read_checked_table(warehouse.spark, warehouse.data_dir, table_name)
    parsed_df = raw_df.withColumns(
        {f"{column}_day": parse_date(column) for column in date_columns}
    )
    bad_date_predicates = {
        column: f"coalesce({column} <> '' AND {column}_day IS NULL, false)"
        for column in date_columns
    }
    typed_df = parsed_df.selectExpr(
        *(
            f"{column}_day AS {column}" if column in date_columns else column
            for column in raw_df.columns
        ),
        " + ".join(f"int({predicate})" for predicate in bad_date_predicates.values())
        + " AS bad_dates",
    ).withColumns(flags)
    stack_args = ", ".join(
        f"'{column}', if({predicate}, {column}, NULL)"
        for column, predicate in bad_date_predicates.items()
    )
    bad_dates = parsed_df.selectExpr(
        "id", f"stack({len(date_columns)}, {stack_args}) AS (column_name, date_text)"
    )
    warehouse.publish(
        f"ingest_{table_name}",
        {
            f"typed_{table_name}": typed_df,
            f"bad_dates_of_{table_name}": bad_dates.filter("date_text IS NOT NULL"),
        },
    )
    return warehouse.read(f"typed_{table_name}")


def _apply_saves(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Apply pending saves in event-time order and write only the changed rows."""
    journal = Journal(warehouse, table)
    saves = new_saves(warehouse, table)
    change_set = journal.apply(save_steps(table, saves.rows))
    publish_changes(
        warehouse,
        f"upsert_{table.name}",
        {**journal.to_publish(change_set), **saves.receipt},
    )
    changes_by_id = change_set.differences.groupBy(
        F.expr("coalesce(after, before).id AS id")
    )
    change_types = changes_by_id.agg(
        F.expr("if(count(before) = 0, 'inserted', 'updated') AS change")
    )
    return (
        warehouse.read(table.name)
        .join(change_types, "id", "left")
        .fillna({"change": "unchanged"})
    )


def ingest_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the input catalogue with typed date columns, and write unparseable dates to a separate table."""
    flags = {"publishable": F.expr(f"({IS_PUBLISHABLE}) IS TRUE")}
    return _ingest(
        Warehouse(spark, data_dir, output_dir), "products", PRODUCT_DATES, flags
    )


def ingest_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the input subscribers with typed dates, flag invalid addresses, and write unparseable dates separately."""
    flags = {"email_ok": is_email("email")}
    return _ingest(
        Warehouse(spark, data_dir, output_dir), "subscribers", SUBSCRIBER_DATES, flags
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert saved products by id (last write wins) and return the catalogue with each row's change type."""
    return _apply_saves(Warehouse(spark, data_dir, output_dir), PRODUCTS)


def upsert_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert saved subscribers by id (last write wins) and return the table with each row's change type."""
    return _apply_saves(Warehouse(spark, data_dir, output_dir), SUBSCRIBERS)


def import_subscribers_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import subscribers from JSON files, inserting the first entry for each new id.

    Returns the full table, with new rows flagged as ``imported``. Corrupt files and entries without an id are
    quarantined.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed_files = checkpoint(
        unpack_json_files(
            warehouse.read("json_files"), "subscribers", SUBSCRIBER_FIELDS
        )
    )
    entries = file_entries(parsed_files)
    existing_df = warehouse.read("subscribers")
    incoming_df = entries.filter("id IS NOT NULL")
    merged_df = checkpoint(
        insert_missing(
            existing_df, incoming_df, "id", ["file_id", "entry_number"], "imported"
        )
    )
    imported_df = merged_df.filter("imported").drop("imported")
    publish_changes(
        warehouse,
        "import_subscribers",
        {
            get_changes_table_name("subscribers"): warehouse.as_changes(imported_df),
            **Journal(warehouse, SUBSCRIBERS)
            .record_additions("import", imported_df)
            .entries,
            "corrupt_import_files": corrupt_files(parsed_files),
            "imports_without_id": entries.filter("id IS NULL"),
        },
    )
    return merged_df
