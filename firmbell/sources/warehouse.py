"""Versioned table storage in the jobs' output directory.

A run writes each of its tables to a new version directory and then writes a single commit marker::

    <output>/products/00000003-5f2c81d0-release_update_2025-10-06/part-....parquet
    <output>/run_summary/00000003-5f2c81d0-release_update_2025-10-06/part-....parquet
    <output>/_finished/00000003

The latest marker holds a manifest of the active versions, so a run's tables are published atomically and nothing is
ever overwritten or deleted. A run may write only its changed rows, to ``<table>_changes``; these are merged on read
until the next full write of the table. Runs that share an output directory must not run concurrently.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmbell.operators.joins import lookup_join
from firmbell.operators.merge import RowFilter, apply_changes
from firmbell.session import run_concurrently
from firmbell.sources.files import FileSystemClient
from firmbell.sources.schemas import SCHEMAS, TABLE_KEYS
from firmbell.sources.scratch import new_scratch_path
from firmbell.sources.tables import read_table

SNAPSHOT = "catalogue_snapshot"

# Tables written as JSON Lines, and the partition column of each partitioned table.
_JSON_TABLES = {SNAPSHOT}
_PARTITION_COLUMNS = {"refused_requests": "request_date", "release_log": "run_date"}
_PARTITION_COLUMNS |= dict.fromkeys(
    ["products_journal", "subscribers_journal"], "shard"
)

# A page is the smallest unit that Parquet can skip, so tables sorted by bucket use small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}
# Journals consist mostly of repeated random ids, which the default codec fails to compress.
_ZSTD_OPTIONS = {"compression": "zstd"}

_FINISHED_MARKER = "_finished"
_SCHEMA_FILE = "_schema.json"

log = logging.getLogger(__name__)


def get_run_name(version: str) -> str:
    """Extract the run name from a version directory name."""
    return version.split("-", 2)[2]


def get_changes_table_name(table: str) -> str:
    """Return the name of the table that stores a table's change records."""
    return f"{table}_changes"


class Warehouse:
    """The input tables under ``data_dir``, overlaid with the output of committed runs under ``output_dir``.

    Without ``output_dir``, output goes to a new scratch directory, making the run a dry run.
    An instance sees the runs committed before it was created, plus its own; create a new one to see later runs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = (
            str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark)
        )
        self._files = FileSystemClient(spark, self.output_dir)
        markers = self._files.names_in(self.path(_FINISHED_MARKER))
        self.run_number = int(markers[-1]) + 1 if markers else 1
        self._runs = self._last_listing(markers)

    def path(self, *segments: str) -> str:
        """Build a path under the output directory."""
        return "/".join((self.output_dir, *segments))

    def has_finished(self, run_name: str, options: Mapping | None = None) -> bool:
        """Return whether a run with this name has been published and can be skipped.

        Raises ValueError if it was published with different options, since its result would not match the request.
        """
        past_options = [
            entry["options"]
            for version, entry in self._runs.items()
            if get_run_name(version) == run_name
        ]
        if past_options and past_options[-1] != options:
            raise ValueError(
                f"{run_name} has already finished with the options {past_options[-1]}, not {options}"
            )
        if past_options:
            log.info("%s has already finished under %s", run_name, self.output_dir)
        return bool(past_options)

    def versions(self, table: str, run_name: str | None = None) -> list[str]:
        """Return a table's active versions, oldest first, optionally filtered by ``run_name``."""
        active_versions = (
            version for version, entry in self._runs.items() if table in entry["tables"]
        )
        return [
            version
            for version in active_versions
            if run_name in (None, get_run_name(version))
        ]

    def versions_after(self, table: str, base_version: str) -> list[str]:
        """Return the versions of a table written after ``base_version``."""
        return [version for version in self.versions(table) if version > base_version]

    def last_written(self, table: str) -> str:
        """Return the version of the table's latest full or incremental write, or '' if there is none."""
        return max(
            self.versions(table) + self.versions(get_changes_table_name(table)),
            default="",
        )

    def holds(self, table: str) -> bool:
        """Return whether any run has written the table, in full or incrementally."""
        return bool(
            self.versions(table) or self.versions(get_changes_table_name(table))
        )

    def size(self, table: str, versions: Sequence[str]) -> int:
        """Return the total size in bytes of the given versions of a table."""
        return sum(self._files.size(self.path(table, version)) for version in versions)

    def read(
        self, table: str, run_name: str | None = None, pick: RowFilter | None = None
    ) -> DataFrame:
        """Read the current table, or the version written by ``run_name``. Input tables need no prior run.

        ``pick`` filters rows before pending changes are merged, which is cheaper than filtering afterwards.
        """
        if run_name is None and (
            pending := self.versions(get_changes_table_name(table))
        ):
            base = (
                self._read_whole(table)
                if self.versions(table) or table in SCHEMAS
                else None
            )
            return apply_changes(
                base,
                self.read_versions(get_changes_table_name(table), pending),
                TABLE_KEYS[table],
                pick,
            )
        base = self._read_whole(table, run_name)
        return pick(base) if pick else base

    def read_log(self, table: str) -> DataFrame:
        """Read an append-only table, such as an outbox, dropping the ledger ``bucket`` column if present."""
        return self.read_versions(table, self.versions(table)).drop("bucket")

    def not_yet_logged(self, table: str, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key is not yet in the log. Appending only these makes reruns idempotent."""
        return (
            lookup_join(df, self.read_log(table).select(*keys), keys, "left_anti")
            if self.versions(table)
            else df
        )

    def read_history(self, table: str) -> DataFrame:
        """Read the rows of all runs, using only the latest version per run name so that reruns replace earlier rows."""
        latest_by_run = {
            get_run_name(version): version for version in self.versions(table)
        }
        return self.read_versions(table, sorted(latest_by_run.values()))

    def read_versions(self, table: str, versions: Sequence[str]) -> DataFrame:
        """Read the union of the given versions of a table."""
        if not versions:
            raise FileNotFoundError(
                f"no finished run has written {table} under {self.output_dir}"
            )
        schema = StructType.fromJson(
            json.loads(self._files.read(self.path(table, versions[-1], _SCHEMA_FILE)))
        )
        reader = self.spark.read.schema(schema)
        paths = [self.path(table, version) for version in versions]
        if table in _JSON_TABLES:
            return reader.json(paths, mode="FAILFAST")
        if table in _PARTITION_COLUMNS:
            # Partition discovery supports only one root path at a time.
            return reduce(DataFrame.union, map(reader.parquet, paths)).select(
                *schema.names
            )
        return reader.parquet(*paths)

    def as_changes(self, df: DataFrame) -> DataFrame:
        """Convert full rows to change records for the next commit. An optional ``removed`` column marks deletes."""
        removed = F.col("removed") if "removed" in df.columns else F.lit(False)
        return df.withColumns(
            {"removed": removed, "run_number": F.lit(self.run_number)}
        )

    def publish(
        self,
        run_name: str,
        tables: Mapping[str, DataFrame],
        options: Mapping | None = None,
        replaces: Mapping[str, Sequence[str]] | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Write the tables concurrently, then commit the run. A failed write fails the run.

        ``replaces`` lists the table versions that this run supersedes. Earlier versions and changes of a keyed
        table are superseded automatically, so the manifest stays small however long a stream runs.
        """
        version = f"{self.run_number:08d}-{uuid.uuid4().hex[:8]}-{run_name}"
        writes = [
            partial(self._write, table, version, df, rows_per_file)
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

        outdated = [
            name
            for table in tables.keys() & TABLE_KEYS.keys()
            for name in (table, get_changes_table_name(table))
        ]
        superseded = {
            **{table: self.versions(table) for table in outdated},
            **(replaces or {}),
        }
        manifest = {
            prior_version: entry | {"tables": active_tables}
            for prior_version, entry in self._runs.items()
            if (
                active_tables := [
                    table
                    for table in entry["tables"]
                    if prior_version not in superseded.get(table, ())
                ]
            )
        }
        manifest[version] = {"tables": list(tables), "options": options}
        if self._files.exists(
            marker := self.path(_FINISHED_MARKER, f"{self.run_number:08d}")
        ):
            raise RuntimeError(
                f"another run finished under {self.output_dir} meanwhile; start {run_name} again"
            )
        self._files.create(marker, json.dumps(manifest))
        self._runs, self.run_number = manifest, self.run_number + 1
        log.info(
            "%s published %s under %s", run_name, ", ".join(tables), self.output_dir
        )

    def _last_listing(self, markers: Sequence[str]) -> dict[str, dict]:
        for marker in reversed(markers):
            try:
                return json.loads(self._files.read(self.path(_FINISHED_MARKER, marker)))
            except json.JSONDecodeError:
                log.warning(
                    "run %s under %s stopped while leaving its marker",
                    marker,
                    self.output_dir,
                )
        return {}

    def _read_whole(self, table: str, run_name: str | None = None) -> DataFrame:
        versions = self.versions(table, run_name)
        if versions or table not in SCHEMAS:
            return self.read_versions(table, versions[-1:])
        df = read_table(self.spark, self.data_dir, table)
        return self._with_published_snapshot(df) if table == "json_files" else df

    def _with_published_snapshot(self, json_files: DataFrame) -> DataFrame:
        """Replace the input catalogue files with the lines of the latest published snapshot, if any."""
        if not (snapshots := self.versions(SNAPSHOT)):
            return json_files
        lines = self.spark.read.text(self.path(SNAPSHOT, snapshots[-1])).selectExpr(
            "bigint(regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1)) AS file_id",
            "'catalogue' AS file_kind",
            "_metadata.file_name",
            "concat('[', value, ']') AS body",
            "int(get_json_object(value, '$.entry_number')) AS first_entry",
        )
        return json_files.filter("file_kind <> 'catalogue'").unionByName(
            lines, allowMissingColumns=True
        )

    def _write(
        self, table: str, version: str, df: DataFrame, rows_per_file: int | None
    ) -> None:
        path = self.path(table, version)
        if table in _JSON_TABLES:
            row_index_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
            df.selectExpr(f"{row_index_expr} + 1 AS entry_number", "*").write.json(
                path, ignoreNullFields=False
            )
        elif column := _PARTITION_COLUMNS.get(table):
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            sorted_df = df.hint("rebalance", column).sortWithinPartitions(
                column, df.columns[0]
            )
            sorted_df.write.options(
                **(_ZSTD_OPTIONS if column == "shard" else {})
            ).parquet(path, partitionBy=column)
        elif rows_per_file:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        else:
            df.write.options(
                **(_SMALL_PAGE_OPTIONS if "bucket" in df.columns else {})
            ).parquet(path)
        self._files.create(f"{path}/{_SCHEMA_FILE}", df.schema.json())
