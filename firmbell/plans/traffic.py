"""Per-client web request counts and rate limit checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.functions.addresses import request_key
from firmbell.functions.dates import MINUTE, period_index
from firmbell.operators.joins import selective_semi_join
from firmbell.sources.scratch import checkpoint

CLIENT_MINUTE_KEYS = ("request_key", "window_start")


def with_request_key(df: DataFrame) -> DataFrame:
    """Drop rows with a null ip and add the ``request_key`` that identifies the client."""
    return df.filter("ip IS NOT NULL").withColumn("request_key", request_key("ip"))


def distinct_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate the requests that have an ip, returning request_id, ts and request_key."""
    return with_request_key(
        request_log.filter("ip IS NOT NULL").select("request_id", "ts", "ip").distinct()
    ).drop("ip")


def bucket_by_minute(request_log: DataFrame) -> DataFrame:
    """Return request_id, request_key and the minute's window_start for requests with an ip, keeping duplicates."""
    window_start = F.timestamp_micros(period_index("ts", MINUTE) * MINUTE)
    return with_request_key(request_log).select(
        "request_id", "request_key", window_start.alias("window_start")
    )


def minute_rates(requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per client and minute from the output of ``bucket_by_minute``."""
    return (
        requests.distinct()
        .groupBy(*CLIENT_MINUTE_KEYS)
        .agg(F.expr("count(*) AS requests"))
    )


def over_limit(rates: DataFrame, limit: int) -> DataFrame:
    """Filter ``minute_rates`` to rows above the limit and add their ``excess``."""
    return rates.filter(f"requests > {limit}").selectExpr(
        "*", f"requests - {limit} AS excess"
    )


def minutes_over_limit(request_log: DataFrame, limit: int) -> DataFrame:
    """Apply ``over_limit`` to a whole log, deduplicating only the client minutes whose raw count exceeds the limit."""
    requests = bucket_by_minute(request_log)
    candidate_minutes = checkpoint(
        requests.groupBy(*CLIENT_MINUTE_KEYS).count().filter(f"count > {limit}")
    )
    return over_limit(
        minute_rates(
            selective_semi_join(requests, candidate_minutes, *CLIENT_MINUTE_KEYS)
        ),
        limit,
    )
