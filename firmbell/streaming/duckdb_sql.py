"""DuckDB reference queries for each stream's final table, named after the stream. See ``firmbell.plans.duckdb_sql``."""

from firmbell.plans import duckdb_sql as rules
from firmbell.plans.duckdb_sql import SUBSCRIBER, day, utc_sql

CRAWL_RESULT_STREAM = f"""
SELECT product_id, run_date, fetch_id, status, foundversion, founddate, error_class FROM ({rules.CRAWL_RESULTS})"""

RELEASE_STREAM = f"""
SELECT id, if(changed, foundversion, heldversion) AS heldversion, if(changed, founddate, helddate) AS helddate, changed
FROM (
    SELECT *, release_date IS NOT NULL
        AND coalesce(coalesce(helddate, '') = '' OR {day("helddate")} < release_date, false) AS changed
    FROM products LEFT JOIN (
        SELECT DISTINCT ON (product_id) * FROM ({rules.DATED_SIGHTINGS})
        ORDER BY release_date DESC, seen_at, sighting_id) ON product_id = id)"""

RELEASE_ALERT_STREAM = f"""
SELECT id AS subscriber_id, release_date, model, foundversion, seen_at AS first_seen_at
FROM subscribers
JOIN (SELECT DISTINCT ON (model, release_date) * FROM ({rules.DATED_SIGHTINGS}) ORDER BY seen_at, sighting_id)
    ON model = mobo
WHERE id <> 'dummy' AND (coalesce(givendate, '') = '' OR {day("givendate")} < release_date)"""

OVER_LIMIT_STREAM = rules.MINUTES_OVER_LIMIT

SEND_USAGE_STREAM = f"""
SELECT {utc_sql("sent_at")}::DATE AS send_date, count(*) FILTER (ok) AS used,
    count(*) FILTER (ok AND mail_kind = 'update') AS updates,
    count(*) FILTER (ok AND mail_kind = 'confirm') AS confirmations, count(*) FILTER (NOT ok) AS failed,
    used > 200 AS over_limit
FROM (SELECT DISTINCT * FROM send_log) GROUP BY 1"""

CONFIRMATION_MATCH_STREAM = f"""
SELECT s.event_id, s.subscriber_id, s.ts AS submitted_at, count(DISTINCT c.event_id) AS confirms,
    min(c.ts) AS confirmed_at
FROM ({rules.SUBMITS}) s LEFT JOIN subscription_events c
    ON c.kind = 'confirm' AND c.subscriber_id = s.subscriber_id AND c.ts BETWEEN s.ts AND s.ts + INTERVAL 48 HOUR
WHERE s.reject_reason IS NULL GROUP BY ALL"""

SUBSCRIBER_UPSERT_STREAM = f"""
SELECT *, NULL::BIGINT AS last_save_id FROM subscribers ANTI JOIN subscriber_saves USING (id)
UNION ALL
(SELECT DISTINCT ON (id) {SUBSCRIBER}, save_id FROM subscriber_saves ORDER BY saved_at DESC, save_id DESC)"""
