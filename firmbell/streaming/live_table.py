"""Keyed Parquet tables maintained by streaming upserts.

Each micro-batch writes only its changed rows, so write cost scales with batch size rather than table size. Changes
are immediately visible through ``Warehouse.read`` and are compacted into a full snapshot once enough accumulate.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmbell.sources.files import FileSystemClient
from firmbell.sources.ledger import publish_with_ledgers
from firmbell.sources.schemas import SCHEMAS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse, get_changes_table_name

# Compact after this many batches, or when a stream has caught up and its changes exceed this fraction of the snapshot.
MAX_PENDING_BATCHES = 64
MIN_COMPACTION_RATIO = 0.1

STATE_PARTITIONS_SETTING = "spark.firmbell.statePartitions"

CHANGES_PER_TASK = 250_000

# State has one row per product or release. RocksDB keeps it on disk and uploads only each batch's changelog.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame], Mapping[str, DataFrame]]

_stream_start_lock = Lock()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks are scheduled."""
    return spark.createDataFrame([], schema).limit(0)


def materialize_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Checkpoint a micro-batch and rebind it to ``spark``, for handlers that join it or read it more than once.

    This updates the stream's state exactly once and lets joins use adaptive query execution, which streams disable.
    """
    checkpointed_df = checkpoint(batch_df)
    return create_empty_df(spark, checkpointed_df.schema).union(checkpointed_df)


def materialize_and_coalesce_batch(
    spark: SparkSession, batch_df: DataFrame
) -> DataFrame:
    """Apply ``materialize_batch`` to a stateful stream's micro-batch and coalesce it based on row count.

    Such a batch has one partition per state partition however few rows changed, and each would be written as a file.
    """
    changes = materialize_batch(spark, batch_df)
    return changes.coalesce(changes.count() // CHANGES_PER_TASK + 1)


def _get_state_partition_count(spark: SparkSession) -> str:
    """Return the configured number of state partitions.

    Defaults to one per core, since every batch commits every partition. With dynamic allocation the core count can
    change, so the default is the session's shuffle partition count instead.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    default_count = (
        spark.conf.get("spark.sql.shuffle.partitions")
        if dynamic_allocation
        else str(spark.sparkContext.defaultParallelism)
    )
    return spark.conf.get(STATE_PARTITIONS_SETTING, default_count)


@contextmanager
def _override_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings that a stream copies at startup, restoring the session's values on exit."""
    settings = {
        name: spark.conf.get(name, default)
        for name, default in _STATE_STORE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = _get_state_partition_count(spark)
    with _stream_start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _get_stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return the shortened query id from the checkpoint metadata. Resetting the checkpoint produces a new id."""
    return json.loads(
        FileSystemClient(spark, checkpoint_dir).read(f"{checkpoint_dir}/metadata")
    )["id"][:8]


def _should_compact(warehouse: Warehouse, table: str) -> bool:
    pending_size = warehouse.size(
        get_changes_table_name(table), warehouse.versions(get_changes_table_name(table))
    )
    return not warehouse.holds(
        table
    ) or pending_size > MIN_COMPACTION_RATIO * warehouse.size(
        table, warehouse.versions(table)
    )


def run_upsert_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    table_schemas: Mapping[str, StructType | str],
) -> None:
    """Process all available data on the named stream, upserting into the keyed tables in ``table_schemas``.

    ``handler`` maps a micro-batch to the DataFrames to publish atomically. For each keyed table it returns the changed
    rows, with a ``removed`` column if rows can be deleted. A batch replayed after a restart is not republished while
    its run is still listed. Once later runs have replaced all of its output it is, so it must be idempotent.
    """
    empty_dfs = {
        table: create_empty_df(warehouse.spark, schema)
        for table, schema in table_schemas.items()
    }
    checkpoint_dir = warehouse.path("_streams", name)

    def read_table(table: str) -> DataFrame:
        return (
            warehouse.read(table)
            if warehouse.holds(table) or table in SCHEMAS
            else empty_dfs[table]
        )

    def compact_tables(tables: list[str]) -> None:
        if tables:
            warehouse.publish(
                f"{name}_copy", {table: read_table(table) for table in tables}
            )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_finished(
            run_name := f"{name}_{_get_stream_id(warehouse.spark, checkpoint_dir)}_batch_{batch_id}"
        ):
            # Consume the batch anyway, since the state store is only updated when the batch is read.
            batch_df.write.format("noop").mode("append").save()
            return
        outputs = dict(handler(batch_df))
        for table in table_schemas:
            changes = warehouse.as_changes(outputs.pop(table))
            outputs[get_changes_table_name(table)] = changes.select(
                *empty_dfs[table].columns, "removed", "run_number"
            )
        publish_with_ledgers(warehouse, run_name, outputs)
        compact_tables(
            [
                table
                for table in table_schemas
                if len(warehouse.versions(get_changes_table_name(table)))
                >= MAX_PENDING_BATCHES
            ]
        )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(availableNow=True)
    )
    with _override_stream_settings(warehouse.spark):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    compact_tables(
        [table for table in table_schemas if _should_compact(warehouse, table)]
    )
