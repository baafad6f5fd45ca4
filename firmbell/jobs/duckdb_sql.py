"""DuckDB SQL equivalents of each job's output, named after the job. See ``firmbell.plans.duckdb_sql``."""

from firmbell.plans import duckdb_sql as rules
from firmbell.plans.duckdb_sql import PRODUCT, SUBSCRIBER, day

RELEASE_UPDATE_JOB = f"""
SELECT id, model, outcome, heldversion, helddate, old_version, error_class FROM ({rules.CHECKED_PRODUCTS})"""

RELEASE_BACKFILL = rules.REPLAYED_UPDATES

NOTIFY_JOB = f"SELECT id, outcome, givenversion, givendate, lastcontacted, removed FROM ({rules.notified()})"

DAILY_TASKS_JOB = f"""
WITH checked AS ({rules.CHECKED_PRODUCTS})
SELECT n.id, product_id, coalesce(p.outcome = 'updated', false) AS product_updated, n.outcome, givenversion,
    givendate, lastcontacted, removed, was_due AND n.outcome <> 'sent' AND NOT removed AS still_due
FROM ({rules.notified(products="checked")}) n LEFT JOIN checked p ON p.id = product_id"""

NOTIFY_RERUN_JOB = f"""
WITH one AS ({rules.notified()}),
two AS ({rules.notified(subscribers=f"(SELECT {SUBSCRIBER} FROM one WHERE NOT removed)")})
SELECT id, one.outcome AS first_outcome, two.outcome AS second_outcome,
    if(one.removed, one.givenversion, two.givenversion) AS givenversion,
    if(one.removed, one.givendate, two.givendate) AS givendate,
    if(one.removed, one.lastcontacted, two.lastcontacted) AS lastcontacted, one.removed OR two.removed AS removed
FROM one LEFT JOIN two USING (id)"""

NOTIFICATION_OUTBOX = f"""
SELECT id, email AS recipient, 'New BIOS Update Available' AS subject, mobo AS product, heldversion, biospage, donor,
    'https://alerts.example/unsubscribe?email=' || {rules.url_encode_sql("email")} AS unsubscribe_link
FROM ({rules.assessed_subscribers_sql()}) WHERE outcome = 'due'"""

CATALOGUE_EXPORT_JOB = "SELECT * FROM products"

READ_CATALOGUE_SNAPSHOT = rules.SNAPSHOT

BROWSE_JOB = f"""
SELECT file_id, entry_number, model, maker, socket, link, biospage,
    row_number() OVER (ORDER BY lower(socket) NULLS LAST, socket DESC, file_id, entry_number) AS list_position,
    coalesce(socket = 'AM5' AND contains(lower(concat(model, ' ', maker, ' ', socket)), 'wifi amd'), false) AS visible
FROM ({rules.SNAPSHOT}) WHERE link <> '' AND biospage <> ''"""

PARSE_VENDOR_LIST = rules.LISTED

CANDIDATE_PAGES = rules.CANDIDATES

# Output of catalogue_discovery_job without the generated ids, which only need to be unique.
DISCOVERED_WITHOUT_IDS = f"""
WITH fetches AS ({rules.FETCHES}),
found AS (
    SELECT model, min_by(url, candidate) AS url
    FROM ({rules.CANDIDATES}) WHERE url IN (SELECT url FROM fetches WHERE shows_table) GROUP BY model),
readings AS (SELECT DISTINCT ON (url) * FROM fetches WHERE status = 'ok' ORDER BY fetched_at, fetch_id)
SELECT model, socket, maker,
    CASE WHEN url IS NULL THEN 'no_page' WHEN status IS NULL THEN 'scrape_failed' ELSE 'added' END AS outcome,
    if(outcome = 'added', 'https://boards.example/mb/' || lower(maker) || '/' || {rules.SLUG}, NULL) AS link,
    url AS biospage, foundversion AS heldversion, founddate AS helddate
FROM ({rules.UNKNOWN_PRODUCTS}) LEFT JOIN found USING (model) LEFT JOIN readings USING (url)"""

WEEKLY_STATS_JOB = rules.product_metrics_sql()

WEEKLY_TASKS_JOB = f"""
WITH added AS (SELECT *, 'new ' || model AS id FROM ({DISCOVERED_WITHOUT_IDS}) WHERE outcome = 'added')
SELECT *, model IN (SELECT model FROM added) AS is_new
FROM ({rules.product_metrics_sql("(FROM products UNION ALL BY NAME FROM added)")})"""

RUN_SUMMARY = f"""
SELECT 'release_update' AS job, count(*) AS total, count(*) FILTER (outcome = 'updated') AS success,
    count(*) FILTER (outcome = 'error') AS errors, NULL::BIGINT AS deleted, NULL::BIGINT AS found
FROM ({RELEASE_UPDATE_JOB})
UNION ALL
SELECT 'notify', (SELECT count(*) FROM subscribers WHERE EXISTS (FROM products)), count(*) FILTER (outcome = 'sent'),
    count(*) FILTER (outcome IN ('product_not_found', 'send_failed')), count(*) FILTER (outcome = 'expired'), NULL
FROM ({NOTIFY_JOB}) WHERE EXISTS (FROM products)
UNION ALL
SELECT 'discovery', (SELECT count(*) FROM ({rules.MERGED_CATALOGUE})), count(*) FILTER (outcome = 'added'),
    count(*) FILTER (outcome <> 'added'), NULL, count(*)
FROM ({DISCOVERED_WITHOUT_IDS})"""

SIGNUP_VALIDATION = f"""
SELECT event_id, address, product, reject_reason IS NULL AS accepted, reject_reason FROM ({rules.SUBMITS})"""


def _typed_table_sql(table: str, date_columns: list[str], flag_expr: str) -> str:
    parsed_dates_sql = ", ".join(
        f"{day(f't.{name}')} AS {name}" for name in date_columns
    )
    invalid_count_sql = " + ".join(
        f"(coalesce(t.{name}, '') <> '' AND {day(f't.{name}')} IS NULL)::INT"
        for name in date_columns
    )
    return f"SELECT * REPLACE ({parsed_dates_sql}), {invalid_count_sql} AS bad_dates, {flag_expr} FROM {table} t"


INGEST_PRODUCTS = _typed_table_sql(
    "products",
    ["helddate", "releasedate"],
    "coalesce(link <> '' AND biospage <> '', false) AS publishable",
)

INGEST_SUBSCRIBERS = _typed_table_sql(
    "subscribers",
    ["givendate", "lastcontacted", "signupdate"],
    f"{rules.well_formed('email')} AS email_ok",
)


def _upsert_sql(table: str, saves_table: str, columns: str) -> str:
    return f"""
    WITH saved AS (SELECT DISTINCT ON (id) {columns} FROM {saves_table} ORDER BY saved_at DESC, save_id DESC),
    changed AS (FROM saved EXCEPT FROM {table})
    SELECT *, if(id IN (SELECT id FROM {table}), 'updated', 'inserted') AS change FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM {table} ANTI JOIN changed USING (id)"""


UPSERT_PRODUCTS = _upsert_sql("products", "product_saves", PRODUCT)

UPSERT_SUBSCRIBERS = _upsert_sql("subscribers", "subscriber_saves", SUBSCRIBER)

_IMPORTED_VALUES = ", ".join(
    (
        f"if(json_type(entry, '$.{name}') = 'BOOLEAN', (entry ->> '{name}') = 'true', NULL) AS {name}"
        if name in ("verified", "donator")
        else f"entry ->> '{name}' AS {name}"
    )
    for name in SUBSCRIBER.split(", ")
)
IMPORT_SUBSCRIBERS_JOB = f"""
SELECT *, false AS imported FROM subscribers
UNION ALL
SELECT {SUBSCRIBER}, true
FROM (SELECT file_id, entry_number, {_IMPORTED_VALUES} FROM ({rules.json_entries("subscribers")}))
    ANTI JOIN subscribers USING (id)
WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, entry_number) = 1"""

DELETE_SUBSCRIBERS = """
WITH named AS (
    SELECT argument FROM admin_commands WHERE command = 'delete_subscriber' AND argument NOT IN ('', 'dummy'))
SELECT * FROM subscribers
WHERE NOT EXISTS (FROM named WHERE argument LIKE '%@%' AND argument = email)
  AND NOT EXISTS (FROM named WHERE argument NOT LIKE '%@%' AND argument = id)"""

DELETE_PRODUCTS = """
WITH deleted AS (FROM products WHERE id IN (SELECT argument FROM admin_commands WHERE command = 'delete_product'))
SELECT *, if(EXISTS (FROM products p ANTI JOIN deleted USING (id) WHERE p.model = d.model), 0,
    (SELECT count(*) FROM subscribers WHERE mobo = d.model)) AS orphaned
FROM deleted d"""

CLEAR_HELD_VERSIONS = """
SELECT * REPLACE (NULL::VARCHAR AS heldversion), p.heldversion AS old_version
FROM products p WHERE id IN (SELECT argument FROM admin_commands WHERE command = 'clear_version')"""

PATCH_SUBSCRIBERS = """
WITH hits AS (
    SELECT id, command, command_id FROM subscribers JOIN admin_commands ON argument = id AND argument <> ''
    WHERE command = 'make_donor' OR (command IN ('verify', 'reset_date') AND argument NOT LIKE '%@%')
    UNION
    SELECT id, command, command_id FROM subscribers JOIN admin_commands ON argument = email AND argument <> ''
    WHERE command = 'reset_version' OR (command IN ('verify', 'reset_date') AND argument LIKE '%@%'))
SELECT s.* REPLACE (
        if(list_contains(given, 'verify'), true, verified) AS verified,
        if(list_contains(given, 'make_donor'), true, donator) AS donator,
        if(list_contains(given, 'reset_version'), '1.0.0', givenversion) AS givenversion,
        if(list_contains(given, 'reset_date'), '2000/1/14', givendate) AS givendate),
    len(given) AS commands
FROM subscribers s JOIN (SELECT id, list(command) AS given FROM hits GROUP BY id) USING (id)"""

SEND_RECOVERY_JOB = f"""
WITH proofs AS (
    SELECT id, heldversion, helddate, {rules.utc_sql("max(sent_at)")}::DATE AS mailed_on
    FROM ({rules.assessed_subscribers_sql()}) JOIN send_log ON subscriber_id = id AND product = mobo AND sentversion = heldversion
    WHERE outcome = 'due' AND mail_kind = 'update' AND ok AND heldversion <> ''
        AND {rules.utc_sql("sent_at")} BETWEEN {day("helddate")} AND {rules.NOW}
    GROUP BY ALL)
SELECT s.* REPLACE (
        if(mailed_on IS NULL, givenversion, heldversion) AS givenversion,
        if(mailed_on IS NULL, givendate, helddate) AS givendate,
        if(mailed_on IS NULL OR {day("lastcontacted")} > mailed_on, lastcontacted, strftime(mailed_on, '%Y/%-m/%-d'))
            AS lastcontacted),
    mailed_on IS NOT NULL AS recovered
FROM subscribers s LEFT JOIN proofs USING (id)"""

RUN_REPORT_JOB = f"""
WITH counters AS (
    SELECT job, unnest(['total', 'success', 'errors', 'deleted', 'found', 'usage']) AS item, unnest(range(6)) AS place,
        unnest([total, success, errors, deleted, found]::VARCHAR[] || [if(job <> 'notify', NULL, success + (
            SELECT count(DISTINCT send_id) FROM send_log
            WHERE ok AND {rules.utc_sql("sent_at")} >= DATE '2025-10-06' AND {rules.utc_sql("sent_at")} < {rules.NOW}
        ) || '/200 daily emails used (resets in 12h)')]) AS value
    FROM ({RUN_SUMMARY})),
outcomes AS (
    SELECT 'release_update' AS job, id AS item, model, outcome, old_version,
        if(outcome = 'error', error_class, heldversion) AS value, false AS donor
    FROM ({RELEASE_UPDATE_JOB}) WHERE outcome IN ('updated', 'error')
    UNION ALL
    SELECT 'notify', id, mobo, outcome, NULL, if(outcome = 'sent', givenversion, NULL), donor FROM ({rules.notified()})
    WHERE outcome IN ('sent', 'expired', 'product_not_found', 'send_failed') AND EXISTS (FROM products)
    UNION ALL
    SELECT 'discovery', model, model, outcome, NULL, if(outcome = 'added', maker, NULL), false
    FROM ({DISCOVERED_WITHOUT_IDS})),
lines AS (
    SELECT *, if(outcome IN ('updated', 'sent', 'expired', 'added'), 'detail', 'error') AS section,
        row_number() OVER (PARTITION BY job, section ORDER BY donor DESC, item) AS line,
        count(*) FILTER (section = 'detail') OVER (PARTITION BY job) AS details
    FROM outcomes)
SELECT job, 'summary' AS section, row_number() OVER (PARTITION BY job ORDER BY place) AS line, 1::BIGINT AS message,
    item, NULL AS model, NULL AS outcome, NULL AS old_version, value
FROM counters WHERE value IS NOT NULL
UNION ALL
SELECT job, section, line, if(section = 'detail', ceil(line / 10), greatest(ceil(details / 10), 1) + 1)::BIGINT,
    item, model, outcome, old_version, value
FROM lines"""

# One row per product step, with the resulting row state (``held``) and whether the step modified it (``changed``).
_PRODUCT_STATES = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY instant NULLS FIRST, turn, serial) AS step
    FROM (
        SELECT id, 'stored' AS cause, struct_pack({PRODUCT}) AS given FROM products
        UNION BY NAME
        SELECT id, 'save' AS cause, saved_at AS instant, 1 AS turn, save_id AS serial, struct_pack({PRODUCT}) AS given
        FROM product_saves
        UNION BY NAME
        SELECT argument AS id, command AS cause, issued_at AS instant, 2 AS turn, command_id AS serial
        FROM admin_commands WHERE command IN ('delete_product', 'clear_version')
        UNION BY NAME
        SELECT product_id AS id, 'crawl' AS cause, fetched_at AS instant, 3 AS turn, fetch_id AS serial, foundversion,
            founddate
        FROM results)),
states AS (
    SELECT id, step, instant, cause, given AS held, given IS NOT NULL AS changed FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.id, steps.step, steps.instant, steps.cause,
        CASE WHEN steps.cause = 'save' THEN given
             WHEN steps.cause = 'delete_product' OR held IS NULL THEN NULL
             WHEN steps.cause = 'clear_version' THEN struct_update(held, heldversion := NULL::VARCHAR)
             WHEN coalesce(held.helddate, '') = '' OR {day("founddate")} > {day("held.helddate")}
             THEN struct_update(held, heldversion := foundversion, helddate := founddate)
             ELSE held END AS then_held,
        then_held IS DISTINCT FROM held
    FROM states JOIN steps ON steps.id = states.id AND steps.step = states.step + 1)
FROM states"""

CATALOGUE_HISTORY_JOB = f"""
WITH results AS (FROM ({rules.CRAWL_RESULTS}) WHERE status = 'ok'),
changes AS (
    SELECT *, lead(instant) OVER later AS valid_until, lead(held IS NULL, 1, false) OVER later AS deleted
    FROM ({_PRODUCT_STATES}) WHERE changed WINDOW later AS (PARTITION BY id ORDER BY step))
SELECT id, row_number() OVER (PARTITION BY id ORDER BY step) AS revision, held.* EXCLUDE (id), cause,
    instant AS valid_from, valid_until, deleted
FROM changes WHERE held IS NOT NULL"""

# A stored or saved row is valid until the next save of its id or the first matching delete, whichever comes first.
PENDING_CHANGES_JOB = f"""
WITH results AS (FROM ({rules.CRAWL_RESULTS}) WHERE false),
catalogue AS (
    SELECT DISTINCT ON (held.model) held.model AS mobo, id AS product_id, held.heldversion, held.helddate
    FROM (SELECT DISTINCT ON (id) * FROM ({_PRODUCT_STATES}) ORDER BY step DESC) ORDER BY id DESC),
versions AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since, save_id) AS until
    FROM (SELECT *, '-infinity'::TIMESTAMPTZ AS since FROM subscribers
          UNION BY NAME SELECT *, saved_at AS since FROM subscriber_saves)),
commands AS (
    SELECT DISTINCT *, command = 'reset_version' OR (command <> 'make_donor' AND contains(argument, '@')) AS by_email
    FROM admin_commands WHERE command IN ('verify', 'make_donor', 'reset_version', 'reset_date')
        OR (command = 'delete_subscriber' AND argument <> 'dummy')),
hits AS (
    SELECT id, save_id, command
    FROM (SELECT *, unnest([id, email]) AS argument, unnest([false, true]) AS by_email FROM versions)
    JOIN commands USING (argument, by_email) WHERE issued_at >= since AND (issued_at < until OR until IS NULL)
    QUALIFY count(*) FILTER (command = 'delete_subscriber') OVER (
        PARTITION BY id, save_id ORDER BY issued_at, command_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) = 0),
last_rows AS (
    SELECT *, (SELECT count(*) FROM hits WHERE id = v.id) AS commands,
        (SELECT coalesce(list(command), []) FROM hits WHERE id = v.id AND save_id IS NOT DISTINCT FROM v.save_id) AS met
    FROM versions v WHERE until IS NULL)
SELECT id, email, mobo, if('reset_version' IN met, '1.0.0', givenversion) AS givenversion,
    if('reset_date' IN met, '2000/1/14', givendate) AS givendate, lastcontacted,
    if('verify' IN met, true, verified) AS verified, signupdate, if('make_donor' IN met, true, donator) AS donator,
    'delete_subscriber' IN met AS deleted, commands, product_id, heldversion, helddate
FROM last_rows LEFT JOIN catalogue USING (mobo)"""
