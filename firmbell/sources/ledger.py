"""Append-only logs laid out so that a selective lookup scans only a small part of the history.

Each row is assigned a time bucket, and files are sorted by it. Lookups filter on the bucket, using Parquet statistics
for data skipping. Small versions are compacted as they accumulate, to keep their number low.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import lookup_join
from firmbell.sources.shards import assign_shards
from firmbell.sources.warehouse import Warehouse

MAX_PARTS = 24

# Above this many buckets, a lookup uses a min/max range predicate instead of an IN list.
_MOST_NAMED_BUCKETS = 2**12


def time_bucket(timestamp_col: str, width_micros: int) -> str:
    """Return a SQL expression that maps a timestamp to a fixed-width bucket."""
    return f"unix_micros({timestamp_col}) div {width_micros}L"


class Ledger(NamedTuple):
    """An append-only table in the output directory, with the SQL expression for a row's bucket."""

    name: str
    bucket: str

    def entries(self, df: DataFrame) -> dict[str, DataFrame]:
        """Bucket and sort rows for publishing, and return them keyed by table name."""
        return {
            self.name: df.withColumn(
                "bucket", F.expr(self.bucket)
            ).sortWithinPartitions("bucket")
        }

    def near(self, warehouse: Warehouse, lookup_df: DataFrame) -> DataFrame | None:
        """Return a superset of the logged rows in the buckets of ``lookup_df``, or None before the first write."""
        if not (versions := warehouse.versions(self.name)):
            return None
        buckets = lookup_df.selectExpr(f"{self.bucket} AS bucket").dropna().distinct()
        literals = [
            f"{row.bucket}L"
            for row in buckets.orderBy("bucket").take(_MOST_NAMED_BUCKETS + 1)
        ]
        if len(literals) > _MOST_NAMED_BUCKETS:
            predicate = f"bucket BETWEEN {literals[0]} AND {buckets.agg(F.max('bucket')).first()[0]}L"
        else:
            predicate = f"bucket IN ({', '.join(literals)})" if literals else "false"
        return (
            warehouse.read_versions(self.name, versions)
            .filter(predicate)
            .drop("bucket")
        )

    def unseen(self, warehouse: Warehouse, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key has not been logged. Rows with the same key must map to the same bucket."""
        existing = self.near(warehouse, df)
        return (
            df
            if existing is None
            else lookup_join(df, existing.select(key), key, "left_anti")
        )


def _compact_newest_parts(warehouse: Warehouse, table: str) -> None:
    """Compact recent versions, stopping at one larger than all later ones combined to limit write amplification."""
    versions = warehouse.versions(table)
    sizes = [warehouse.size(table, [version]) for version in versions]
    start = next(
        (
            i + 1
            for i in reversed(range(len(versions) - 2))
            if sizes[i] > sum(sizes[i + 1 :])
        ),
        0,
    )
    df = warehouse.read_versions(table, versions[start:])
    if "shard" in df.columns:
        compacted = assign_shards(df, df.count())
    else:
        compacted = df.repartitionByRange(
            "bucket", F.xxhash64(*df.columns)
        ).sortWithinPartitions("bucket")
    warehouse.publish(
        f"merge_{table}", {table: compacted}, replaces={table: versions[start:]}
    )


def publish_with_ledgers(
    warehouse: Warehouse,
    run_name: str,
    tables: Mapping[str, DataFrame],
    options: Mapping | None = None,
) -> None:
    """Publish tables, first compacting any ledger or sharded table that has reached ``MAX_PARTS`` versions."""
    for table, df in tables.items():
        if len(warehouse.versions(table)) >= MAX_PARTS and {
            "bucket",
            "shard",
        }.intersection(df.columns):
            _compact_newest_parts(warehouse, table)
    warehouse.publish(run_name, tables, options)
