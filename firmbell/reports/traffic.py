"""Exact and approximate reports on request volume per client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import to_utc_date, utc_week_start
from firmbell.operators.joins import selective_semi_join
from firmbell.plans.signups import validate
from firmbell.plans.traffic import (
    bucket_by_minute,
    distinct_requests,
    minute_rates,
    minutes_over_limit,
    with_request_key,
)
from firmbell.settings import REQUEST_LIMIT
from firmbell.sources.scratch import checkpoint
from firmbell.sources.tables import Source, read_table, read_tables

# 2**14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# This many counters keep the count error below 0.1% of weekly requests. A 0.375% threshold therefore includes
# every key with at least 0.5% and none with less than 0.25%.
_HEAVY_KEY_COUNTERS = 3000
_HEAVY_KEY_SHARE = 0.00375
_MAX_HEAVY_KEYS = 400

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def over_limit_keys(
    spark: SparkSession, source: Source, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Report the clients that exceed the rate limit within a clock minute."""
    return minutes_over_limit(read_table(spark, source, "request_log"), limit)


def signup_abuse_keys(
    spark: SparkSession, source: Source, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Profile the clients that trigger the honeypot: their signups, accepted signups and over-limit minutes."""
    events, request_log = read_tables(
        spark, source, "subscription_events", "request_log"
    )
    submits = with_request_key(validate(events.filter("kind = 'submit'")))
    spammers = checkpoint(
        submits.select("request_key", "event_id", "address", "reject_reason")
        .distinct()
        .groupBy("request_key")
        .agg(
            F.expr("count(*) AS submits"),
            F.expr("count_if(reject_reason = 'spam') AS spam_submits"),
            F.expr("count_if(reject_reason IS NULL) AS accepted_submits"),
            F.expr("count(DISTINCT address) AS addresses"),
        )
        .filter("spam_submits > 0")
    )
    spammer_requests = selective_semi_join(
        with_request_key(request_log), spammers, "request_key"
    )
    over_limit_counts = (
        minutes_over_limit(spammer_requests, limit).groupBy("request_key").count()
    )
    profiles = spammers.join(over_limit_counts, "request_key", "left")
    return profiles.selectExpr(
        *spammers.columns, "coalesce(count, 0) AS over_limit_minutes"
    )


def approx_daily_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct clients per day and per trailing week, within 5%, to size the rate limiter.

    The log is read once and only one sketch per task and day is shuffled. Weekly estimates union the daily sketches.
    """
    requests = with_request_key(read_table(spark, source, "request_log")).withColumn(
        "day", to_utc_date("ts")
    )
    sketches = requests.groupBy("day").agg(
        F.hll_sketch_agg(F.xxhash64("request_key"), _DISTINCT_SKETCH_BITS).alias("keys")
    )
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(day, age) AS request_date"))
        .agg(
            F.expr("max(if(age = 0, hll_sketch_estimate(keys), NULL)) AS clients"),
            F.expr("hll_sketch_estimate(hll_union_agg(keys)) AS week"),
        )
        .filter("clients IS NOT NULL")
        .selectExpr("request_date", "clients", "greatest(clients, week) AS clients_7d")
    )


def approx_heavy_request_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters, clients with at least 0.5% of a week's requests, as candidates for blocking."""
    requests = distinct_requests(read_table(spark, source, "request_log"))
    return (
        requests.withColumn("week_start", utc_week_start("ts"))
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS week_requests"),
            F.expr(
                f"approx_top_k(request_key, {_MAX_HEAVY_KEYS}, {_HEAVY_KEY_COUNTERS}) AS heaviest"
            ),
        )
        .selectExpr(
            "week_start", "inline(heaviest) AS (request_key, requests)", "week_requests"
        )
        .filter(f"requests >= {_HEAVY_KEY_SHARE} * week_requests")
    )


def approx_request_rate_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily quantiles of requests per client per minute, to help tune the rate limit."""
    return (
        minute_rates(bucket_by_minute(read_table(spark, source, "request_log")))
        .withColumn("request_date", to_utc_date("window_start"))
        .groupBy("request_date")
        .agg(
            F.expr("count(*) AS key_minutes"),
            F.expr(
                f"percentile_approx(requests, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS rates"
            ),
            F.expr("max(requests) AS max_rate"),
        )
        .selectExpr(
            "request_date",
            "key_minutes",
            "rates[0] AS p50",
            "rates[1] AS p90",
            "rates[2] AS p99",
            "max_rate",
        )
    )
