"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession

from firmbell.sources.schemas import SCHEMAS


class InvalidInputError(ValueError):
    """Raised when an input is invalid and continuing would publish incorrect results."""


@runtime_checkable
class CurrentTables(Protocol):
    """Provides the latest published state of each table; see ``Warehouse``."""

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table."""


Source = str | CurrentTables


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table from a data directory or warehouse, using its declared schema to avoid a schema inference job."""
    if isinstance(source, CurrentTables):
        return source.read(name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, source, name) for name in names]


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but fails on a missing column, which a declared schema would fill with nulls."""
    df = read_table(spark, data_dir, name)
    actual_columns = {
        column.lower()
        for column in spark.read.parquet(table_path(data_dir, name)).columns
    }
    missing_columns = [column for column in df.columns if column not in actual_columns]
    if missing_columns:
        raise InvalidInputError(
            f"table {name} lacks the columns {', '.join(missing_columns)}"
        )
    return df
