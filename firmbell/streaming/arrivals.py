"""File stream sources for the input logs."""

import math

from pyspark.sql import DataFrame

from firmbell.sources.files import FileSystemClient
from firmbell.sources.schemas import SCHEMAS
from firmbell.sources.tables import table_path
from firmbell.sources.warehouse import Warehouse

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 2000


def _stage_new_rows(warehouse: Warehouse, table: str, num_batches: int) -> str:
    """Stage the new rows of a single-file log as multiple files, and return the staging table name.

    A file stream consumes whole files and never rereads them. New rows are detected by the log's id column, so
    it does not matter whether the file was appended to or replaced.
    """
    staging_table = f"{table}_arrivals"
    df = warehouse.read(table)
    new_rows = warehouse.not_yet_logged(staging_table, df, df.columns[0])
    if (row_count := new_rows.count()) or not warehouse.versions(staging_table):
        warehouse.publish(
            staging_table,
            {staging_table: new_rows},
            rows_per_file=math.ceil(row_count / num_batches),
        )
    return staging_table


def read_log_stream(
    warehouse: Warehouse, table: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream an input log with its declared schema, splitting the full log into about ``num_batches`` micro-batches.

    A log stored as a directory is read in place, and files added later are picked up by the next run.
    """
    path = stream_path = table_path(warehouse.data_dir, table)
    if not FileSystemClient(warehouse.spark, path).is_folder(path):
        versions = warehouse.versions(
            staging_table := _stage_new_rows(warehouse, table, num_batches)
        )
        path = warehouse.path(staging_table, versions[-1])
        stream_path = warehouse.path(staging_table, f"{{{','.join(versions)}}}")
    num_files = len(
        warehouse.spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    )
    max_files = min(max(1, math.ceil(num_files / num_batches)), MAX_FILES_PER_BATCH)
    return (
        warehouse.spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files)
        .parquet(stream_path)
    )
