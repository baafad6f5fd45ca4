"""Running counts of requests and emails.

To deduplicate rows and count late data in its event-time window, the streams log seen ids by time bucket. Each
micro-batch looks up its ids in the matching buckets and adds only new rows to the stored counts. There is therefore
no lateness cutoff and no growing state on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import HOUR, MINUTE
from firmbell.operators.joins import semi_join
from firmbell.plans.deliveries import SEND_COLUMNS, distinct_sends
from firmbell.plans.traffic import CLIENT_MINUTE_KEYS, bucket_by_minute, over_limit
from firmbell.settings import DAILY_SEND_LIMIT, REQUEST_LIMIT
from firmbell.sources.ledger import Ledger, time_bucket
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse
from firmbell.streaming.arrivals import DEFAULT_NUM_BATCHES, read_log_stream
from firmbell.streaming.live_table import materialize_batch, run_upsert_stream

SEEN_REQUESTS = Ledger("seen_requests", time_bucket("window_start", MINUTE))
ADDED_REQUESTS = Ledger("added_requests", time_bucket("window_start", MINUTE))
SEEN_SENDS = Ledger("seen_sends", time_bucket("sent_at", HOUR))

_SEND_COUNT_CONDITIONS = {
    "used": "ok",
    "updates": "ok AND mail_kind = 'update'",
    "confirmations": "ok AND mail_kind = 'confirm'",
    "failed": "NOT ok",
}


def over_limit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    limit: int = REQUEST_LIMIT,
) -> DataFrame:
    """Monitor the request stream for clients that exceed the rate limit within a clock minute."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = "live_over_limit"

    def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
        new_rows = checkpoint(
            SEEN_REQUESTS.unseen(
                warehouse, materialize_batch(spark, batch), "request_id"
            ).distinct()
        )
        counts = deltas = checkpoint(
            new_rows.groupBy(*CLIENT_MINUTE_KEYS).agg(F.count("*").alias("requests"))
        )
        if (prior_deltas := ADDED_REQUESTS.near(warehouse, deltas)) is not None:
            all_deltas = deltas.union(
                semi_join(prior_deltas, deltas, *CLIENT_MINUTE_KEYS)
            )
            counts = all_deltas.groupBy(*CLIENT_MINUTE_KEYS).agg(
                F.sum("requests").alias("requests")
            )
        ledger_entries = {
            **SEEN_REQUESTS.entries(new_rows.drop("request_key")),
            **ADDED_REQUESTS.entries(deltas),
        }
        return {table: over_limit(counts, limit), **ledger_entries}

    schema = (
        "request_key string, window_start timestamp, requests bigint, excess bigint"
    )
    request_stream = bucket_by_minute(
        read_log_stream(warehouse, "request_log", batches)
    )
    run_upsert_stream(
        warehouse, "over_limit", request_stream, process_batch, {table: schema}
    )
    return warehouse.read(table)


def send_usage_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    limit: int = DAILY_SEND_LIMIT,
) -> DataFrame:
    """Track daily email counts against the send limit as delivery results arrive."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = "live_send_usage"

    def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
        new_rows = checkpoint(
            SEEN_SENDS.unseen(
                warehouse, distinct_sends(materialize_batch(spark, batch)), "send_id"
            )
        )
        counts = new_rows.selectExpr(
            "send_date",
            *(
                f"bigint({condition}) AS {name}"
                for name, condition in _SEND_COUNT_CONDITIONS.items()
            ),
        )
        if warehouse.holds(table):
            counts = counts.union(
                semi_join(warehouse.read(table), new_rows, "send_date").select(
                    *counts.columns
                )
            )
        daily_totals = counts.groupBy("send_date").agg(
            *(F.sum(name).alias(name) for name in _SEND_COUNT_CONDITIONS)
        )
        ledger_entries = SEEN_SENDS.entries(new_rows.select("send_id", "sent_at"))
        return {
            table: daily_totals.withColumn("over_limit", F.col("used") > limit),
            **ledger_entries,
        }

    schema = f"send_date date, {', '.join(f'{name} bigint' for name in _SEND_COUNT_CONDITIONS)}, over_limit boolean"
    send_stream = read_log_stream(warehouse, "send_log", batches).select(*SEND_COLUMNS)
    run_upsert_stream(
        warehouse, "send_usage", send_stream, process_batch, {table: schema}
    )
    return warehouse.read(table)
