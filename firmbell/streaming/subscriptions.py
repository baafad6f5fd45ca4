"""Streaming jobs for subscription requests and subscriber saves.

Requests are applied in event-time order rather than arrival order, so a late request can invalidate later results.
These streams therefore persist past events in the output directory and replay the history of only the addresses
and ids affected by a batch. Unlike per-key state, this work can be split across tasks when there is a hot key.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import DAY
from firmbell.jobs.applied import applied_saves_ledger, new_saves
from firmbell.jobs.journal import Journal
from firmbell.jobs.subscriptions import build_request_logs, new_requests
from firmbell.operators.joins import lookup_join, prefilter_by_keys
from firmbell.operators.merge import last_per_key
from firmbell.plans.signups import match_confirmations, submits_and_confirms
from firmbell.plans.steps import SUBSCRIBERS, request_steps, save_steps
from firmbell.plans.subscriptions import subscription_requests
from firmbell.settings import CONFIRM_HOURS
from firmbell.sources.ledger import Ledger, time_bucket
from firmbell.sources.schemas import SAVE_ORDER, SCHEMAS, SUBSCRIBER_COLUMNS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse
from firmbell.streaming.arrivals import DEFAULT_NUM_BATCHES, read_log_stream
from firmbell.streaming.live_table import (
    materialize_batch,
    run_upsert_stream,
    create_empty_df,
)

SEEN_SIGNUPS = Ledger("seen_signups", time_bucket("ts", DAY))


def _get_affected_signup_events(
    warehouse: Warehouse, batch_df: DataFrame, hours: int
) -> DataFrame:
    """Return the submits and confirms to rematch: those for the batch's subscriber ids on nearby days."""
    window_days = math.ceil(hours / 24)
    day_col = F.expr(f"{SEEN_SIGNUPS.bucket} AS day")
    shifted_df = batch_df.selectExpr(
        "*", f"explode(sequence(-{window_days}, {window_days})) AS shift"
    ).withColumn("ts", F.expr(f"timestamp_micros(unix_micros(ts) + shift * {DAY}L)"))
    affected_keys = shifted_df.groupBy("subscriber_id", day_col).agg(
        F.expr("min(shift) <= 0 AS takes_submits")
    )
    history_df = SEEN_SIGNUPS.near(warehouse, shifted_df)
    candidate_events = (
        batch_df
        if history_df is None
        else batch_df.unionByName(
            prefilter_by_keys(history_df, batch_df, "subscriber_id")
        )
    )
    # Hint a sort-merge join so Spark does not broadcast this side based on its pre-explode size estimate.
    nearby_events = lookup_join(
        candidate_events.select("*", day_col),
        affected_keys.hint("merge"),
        ["subscriber_id", "day"],
        "inner",
    )
    affected_events = nearby_events.filter("takes_submits OR kind = 'confirm'").select(
        *batch_df.columns
    )
    return affected_events.union(batch_df.filter("subscriber_id IS NULL")).distinct()


def subscription_state_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the subscriber table from signup, confirmation and unsubscribe requests as they arrive.

    Each batch acts as a run of ``subscription_state_job``, so the two share the table without applying a request twice.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def process_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        pending = new_requests(warehouse, materialize_batch(spark, batch_df))
        result = Journal(warehouse, SUBSCRIBERS).apply(
            request_steps(pending.rows, warehouse.read("products"))
        )
        return {
            "subscribers": result.changes(),
            **result.entries,
            **build_request_logs(warehouse, pending, result),
        }

    requests = subscription_requests(
        read_log_stream(warehouse, "subscription_events", batches)
    )
    run_upsert_stream(
        warehouse,
        "subscription_state",
        requests,
        process_batch,
        {"subscribers": SCHEMAS["subscribers"]},
    )
    return warehouse.read("subscribers")


def confirmation_match_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    hours: int = CONFIRM_HOURS,
) -> DataFrame:
    """Match signups to confirmation clicks within the confirmation window, regardless of arrival order."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = "live_confirmations"

    def process_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_df = materialize_batch(spark, batch_df)
        matches = match_confirmations(
            checkpoint(_get_affected_signup_events(warehouse, batch_df, hours)), hours
        )
        return {table: matches, **SEEN_SIGNUPS.entries(batch_df)}

    schema = "event_id bigint, subscriber_id string, submitted_at timestamp, confirms bigint, confirmed_at timestamp"
    events = submits_and_confirms(
        read_log_stream(warehouse, "subscription_events", batches)
    )
    run_upsert_stream(
        warehouse, "confirmation_match", events, process_batch, {table: schema}
    )
    return warehouse.read(table)


def subscriber_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert subscriber saves as they arrive. A late-arriving save never overwrites a newer one.

    Returns the subscriber table, with the id of the last save applied to each row.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger_name = applied_saves_ledger(SUBSCRIBERS).name

    def process_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        pending = new_saves(warehouse, SUBSCRIBERS, materialize_batch(spark, batch_df))
        result = Journal(warehouse, SUBSCRIBERS).apply(
            save_steps(SUBSCRIBERS, pending.rows)
        )
        return {"subscribers": result.changes(), **result.entries, **pending.receipt}

    saves = read_log_stream(warehouse, "subscriber_saves", batches)
    run_upsert_stream(
        warehouse,
        "subscriber_upsert",
        saves,
        process_batch,
        {"subscribers": SCHEMAS["subscribers"]},
    )
    applied_saves = (
        warehouse.read_log(ledger_name)
        if warehouse.holds(ledger_name)
        else create_empty_df(spark, saves.schema).select("id", *SAVE_ORDER)
    )
    joined_df = lookup_join(
        warehouse.read("subscribers"),
        last_per_key(applied_saves, ["id"], SAVE_ORDER),
        "id",
    )
    return joined_df.selectExpr(*SUBSCRIBER_COLUMNS, "save_id AS last_save_id")
