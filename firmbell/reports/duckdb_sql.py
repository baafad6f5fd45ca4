"""DuckDB SQL equivalent of each report, named after that report. See ``firmbell.plans.duckdb_sql``."""

from firmbell.plans import duckdb_sql as rules
from firmbell.plans.duckdb_sql import NOW, PRODUCT, SUBSCRIBER, day, trim_sql, utc_sql

_FOLLOWERS = (
    "(SELECT count(*) FROM subscribers s WHERE s.id <> 'dummy' AND s.mobo = p.model)"
)
_COLOUR = """CASE socket WHEN '1851' THEN '#0273eb' WHEN 'AM5' THEN '#cc0202'
                         WHEN '1700' THEN '#004b9c' WHEN 'AM4' THEN '#940000' END"""

# Crawl

EXTRACT_RELEASE = (
    f"SELECT fetch_id, status, foundversion, founddate FROM ({rules.FETCHES})"
)

RESOLVE_ATTEMPTS = f"""
SELECT product_id, run_date, fetch_id, attempt, status, foundversion, founddate, error, fetches
FROM ({rules.CRAWL_RESULTS})"""

PAGE_HAS_TABLE = f"""
SELECT url, count(*) AS fetches, count(*) FILTER (shows_table) AS table_fetches,
    table_fetches > 0 AS has_release_table, max(fetched_at) FILTER (shows_table) AS last_table_at
FROM ({rules.FETCHES}) WHERE url <> '' GROUP BY url"""

CLASSIFY_ERRORS = f"""
SELECT run_date, error_class, count(*) AS failed_fetches, count(deciding) AS final_failures
FROM ({rules.FETCHES}) LEFT JOIN (SELECT fetch_id AS deciding FROM ({rules.CRAWL_RESULTS})) ON deciding = fetch_id
WHERE status <> 'ok' GROUP BY ALL"""

CRAWL_HEALTH = f"""
SELECT run_date, socket, count(*) AS crawled, count(*) FILTER (status = 'ok' AND attempt <= 1) AS first_try,
    count(*) FILTER (status = 'ok' AND attempt BETWEEN 2 AND 3) AS retried,
    count(*) FILTER (status = 'ok' AND attempt > 3) AS retry_pass, count(*) FILTER (status <> 'ok') AS failed,
    sum(fetches)::BIGINT AS fetches, avg((status = 'ok')::INT) AS success_rate
FROM ({rules.CRAWL_RESULTS}) JOIN products ON id = product_id GROUP BY ALL"""

DEAD_PAGES = f"""
WITH results AS ({rules.CRAWL_RESULTS})
SELECT id, model, biospage, count(*) AS failed_runs, min(run_date) AS failing_since,
    max_by(error_class, run_date) AS error_class, {_FOLLOWERS} AS subscribers
FROM products p JOIN results r ON r.product_id = p.id
WHERE NOT EXISTS (FROM results good WHERE good.product_id = p.id AND good.status = 'ok' AND good.run_date >= r.run_date)
GROUP BY id, model, biospage"""

WITHDRAWN_RELEASES = f"""
WITH readings AS (
    SELECT *, {day("founddate")} < {day("helddate")} AND foundversion IS DISTINCT FROM heldversion AS older
    FROM ({rules.CRAWL_RESULTS}) JOIN products ON id = product_id
    WHERE status = 'ok' AND {day("helddate")} <= DATE '2025-10-06')
SELECT id, model, heldversion, helddate, max_by(foundversion, run_date) AS foundversion,
    max_by(founddate, run_date) AS founddate, count(*) AS runs,
    (SELECT count(*) FROM subscribers s WHERE s.id <> 'dummy' AND mobo = model AND givenversion = heldversion)
        AS subscribers
FROM readings r
WHERE older AND NOT EXISTS (FROM readings later WHERE later.id = r.id AND later.run_date > r.run_date AND NOT older)
GROUP BY id, model, heldversion, helddate"""

CRAWL_PLAN = """
SELECT *, row_number() OVER (ORDER BY subscribers DESC, url) AS crawl_position
FROM (SELECT biospage AS url, count(DISTINCT p.id) AS products, count(DISTINCT s.id) AS subscribers
      FROM products p LEFT JOIN subscribers s ON mobo = model AND s.id <> 'dummy' WHERE biospage <> '' GROUP BY 1)"""

# Releases

BLOCKED_PRODUCTS = f"""
SELECT id, p.model, helddate, if({day("helddate")} IS NULL, 'unreadable', 'future') AS reason,
    foundversion AS proposed_version, release_date AS proposed_date, {_FOLLOWERS} AS subscribers
FROM products p LEFT JOIN ({rules.DATED_SIGHTINGS}) ON product_id = id AND release_date <= DATE '2025-10-06'
WHERE helddate <> '' AND coalesce({day("helddate")} > DATE '2025-10-06', true)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY release_date DESC, seen_at, sighting_id) = 1"""

NEWER_RELEASE = f"""
SELECT DISTINCT sighting_id, product_id, foundversion, founddate, heldversion, helddate,
    ({day("founddate")} - {day("helddate")})::INT AS days_ahead
FROM release_sightings JOIN products ON id = product_id WHERE helddate IS NULL OR helddate = '' OR days_ahead > 0"""

RELEASE_HISTORY = f"""
SELECT product_id, release_date, foundversion, seen_at AS held_from, lead(seen_at) OVER later AS held_until,
    (release_date - lag(release_date) OVER later)::INT AS gap_days,
    ({utc_sql("seen_at")}::DATE - release_date)::INT AS lag_days
FROM ({rules.MARKED_SIGHTINGS}) WHERE taken WINDOW later AS (PARTITION BY product_id ORDER BY release_date)"""

MISSED_RELEASES = f"""
WITH followed AS (
    SELECT *, max(release_date) OVER so_far AS held_day,
        last_value(if(taken, [foundversion], NULL) IGNORE NULLS) OVER so_far AS held
    FROM ({rules.MARKED_SIGHTINGS}) WINDOW so_far AS (PARTITION BY product_id ORDER BY seen_at, sighting_id))
SELECT product_id, foundversion, seen_at AS first_seen_at, release_date, count(*) OVER same AS sightings,
    held[1] AS heldversion, if(release_date = held_day, 'same_date', 'older_date') AS reason
FROM followed WHERE foundversion <> '' WINDOW same AS (PARTITION BY product_id, foundversion)
QUALIFY NOT bool_or(taken) OVER same AND row_number() OVER (same ORDER BY seen_at, sighting_id) = 1"""

BULK_RELEASE_DAYS = f"""
WITH released AS (
    SELECT {utc_sql("held_from")}::DATE AS seen_date, model
    FROM ({RELEASE_HISTORY}) JOIN products ON id = product_id WHERE gap_days IS NOT NULL AND model <> 'dummy'),
mailed AS (
    SELECT seen_date, count(DISTINCT id) AS mails, count(DISTINCT id) FILTER (donator) AS donor_mails
    FROM released LEFT JOIN subscribers ON mobo = model AND id <> 'dummy' GROUP BY ALL)
SELECT seen_date, count(*) AS releases, count(DISTINCT model) AS models, mails, donor_mails,
    ceil(mails / 160)::BIGINT AS runs_needed
FROM released JOIN mailed USING (seen_date) GROUP BY ALL"""

SEND_BACKLOG = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT seen_date, mails, row_number() OVER (ORDER BY seen_date) AS step FROM ({BULK_RELEASE_DAYS})),
queue AS (
    SELECT *, greatest(mails - 160, 0) AS backlog FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, greatest(greatest(q.backlog - 160 * (d.seen_date - q.seen_date - 1), 0) + d.mails - 160, 0)
    FROM queue q JOIN days d ON d.step = q.step + 1)
SELECT seen_date, mails, backlog, ceil(backlog / 160)::BIGINT AS days_to_clear FROM queue"""

REPORT_PAGES = f"""
SELECT run_date, ceil(place / 10)::BIGINT AS page, (place - 10 * (page - 1))::INT AS line, id,
    coalesce(model, 'N/A') AS model, old_version, new_version, ceil(details / 10)::BIGINT AS pages, details
FROM (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY id) AS place,
          count(*) OVER (PARTITION BY run_date) AS details
      FROM ({rules.REPLAYED_UPDATES}))"""

# Notifications and deliveries

NOTIFY_OUTCOMES = f"SELECT id, outcome, product_id, heldversion, helddate FROM ({rules.assessed_subscribers_sql()})"

NOTIFY_SCHEDULE = f"""
SELECT *, ceil(queue_position / 160)::BIGINT AS run_number, DATE '2025-10-05' + run_number::INT AS mail_date
FROM (SELECT id, mobo, donor, row_number() OVER (ORDER BY donor DESC, id) AS queue_position
      FROM ({rules.assessed_subscribers_sql()}) WHERE outcome = 'due')"""

EXPIRED_UNVERIFIED = f"""
SELECT id, email, {day("signupdate")} AS signup_date, date_diff('hour', signup_date::TIMESTAMP, {NOW}) AS age_hours,
    EXISTS (FROM products WHERE model = mobo) AS product_known,
    (SELECT count(*) FROM subscribers o WHERE o.email = s.email AND o.email <> '' AND o.id <> s.id) AS same_email
FROM subscribers s WHERE id <> 'dummy' AND verified = false AND age_hours > 50"""

SUPPRESSED_SUBSCRIBERS = f"""
SELECT id, mobo, CASE WHEN given IS NULL THEN 'unreadable_date' WHEN given > held THEN 'date_ahead'
                      WHEN givenversion <> nullif(heldversion, '') THEN 'other_version' END AS reason,
    givenversion, givendate, heldversion, helddate, (given - held)::INT AS days_ahead
FROM (SELECT *, {day("givendate")} AS given, {day("helddate")} AS held FROM ({rules.assessed_subscribers_sql()}))
WHERE outcome = 'up_to_date' AND reason IS NOT NULL"""

UNMAILED_SIGNUPS = f"""
SELECT id, email, signupdate, count(DISTINCT send_id) AS attempts, max(sent_at) AS last_attempt_at,
    last(error ORDER BY sent_at, send_id) AS last_error,
    any_value(if(mobo IN (SELECT model FROM products), to_timestamp(epoch({day("signupdate")}) + 50 * 3600), NULL))
        AS expires_at
FROM subscribers JOIN send_log ON subscriber_id = id AND mail_kind = 'confirm'
WHERE id <> 'dummy' AND verified = false GROUP BY ALL HAVING NOT bool_or(ok)"""

DAILY_SEND_USAGE = f"""
WITH days AS (
    SELECT {utc_sql("sent_at")}::DATE AS send_date, count(*) FILTER (ok) AS used, count(*) FILTER (NOT ok) AS failed,
        (list(sent_at ORDER BY sent_at) FILTER (ok))[200] AS limit_reached_at,
        floor((86400e6 - epoch_us(max(sent_at)) % 86400e6) / 60e6 + 0.5)::INT AS wait
    FROM (SELECT DISTINCT * FROM send_log) GROUP BY 1)
SELECT send_date, used, failed, 200 - used AS remaining, limit_reached_at,
    used || '/200 daily emails used (resets in '
        || CASE WHEN wait < 60 THEN wait || 'm' WHEN wait % 60 = 0 THEN wait // 60 || 'h'
                ELSE wait // 60 || 'h ' || wait % 60 || 'm' END || ')' AS usage_line
FROM days"""

REPEATED_NOTIFICATIONS = """
SELECT subscriber_id, product, sentversion, count(DISTINCT send_id) AS mails, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM send_log WHERE mail_kind = 'update' AND ok AND product IS NOT NULL AND sentversion IS NOT NULL
GROUP BY ALL HAVING mails >= 2"""

NOTIFICATION_DELAY = f"""
WITH notices AS (
    SELECT subscriber_id, product, sentversion, min(sent_at) AS sent_at
    FROM send_log WHERE mail_kind = 'update' AND ok GROUP BY ALL),
timed AS (
    SELECT *, (epoch_us(sent_at) - epoch_us(seen_at)) / 3600e6 AS delay
    FROM notices JOIN (SELECT model, foundversion, min(seen_at) AS seen_at FROM release_sightings GROUP BY ALL)
        ON model = product AND foundversion = sentversion)
SELECT {utc_sql("seen_at")}::DATE AS seen_date, coalesce(donator, false) AS donor, count(*) AS notices,
    count(*) FILTER (delay > 24) AS overdue, avg(delay) AS mean_hours, max(delay) AS max_hours
FROM timed LEFT JOIN subscribers ON id = subscriber_id WHERE delay >= 0 GROUP BY ALL"""

FAILING_RECIPIENTS = """
WITH sends AS (
    SELECT *, bool_or(ok) OVER (PARTITION BY subscriber_id ORDER BY sent_at DESC, send_id DESC) AS made_good
    FROM (SELECT DISTINCT * FROM send_log))
SELECT subscriber_id, email, count(*) FILTER (NOT made_good) AS failures,
    min(sent_at) FILTER (NOT made_good) AS failing_since, last(error ORDER BY sent_at, send_id) AS last_error,
    max(sent_at) FILTER (ok) AS last_success_at
FROM sends LEFT JOIN subscribers ON id = subscriber_id GROUP BY ALL HAVING failures > 0"""

# Catalogue and lookups

MERGE_CATALOGUES = rules.MERGED_CATALOGUE

NEW_PRODUCTS = rules.UNKNOWN_PRODUCTS

UNLISTED_PRODUCTS = f"""
SELECT id, model, socket, helddate, {_FOLLOWERS} AS subscribers
FROM products p ANTI JOIN ({rules.LISTED}) USING (model) WHERE model <> 'dummy'"""

CATEGORY_COVERAGE = f"""
SELECT lower(l.socket) AS socket, count(DISTINCT l.model) AS listed, count(DISTINCT p.model) AS stored,
    lower(l.socket) IN ('1700', '1851', 'am4', 'am5') AS supported
FROM ({rules.LISTED}) l LEFT JOIN products p ON p.model = l.model WHERE vendor_text IS NOT NULL GROUP BY 1"""

_DIFFERING = ", ".join(
    f"if(t.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
    for name in PRODUCT.split(", ")
)
SNAPSHOT_DRIFT = f"""
SELECT coalesce(t.id, s.id) AS id,
    CASE WHEN s.id IS NULL THEN 'only_table' WHEN t.id IS NULL THEN 'only_snapshot' ELSE 'different' END AS drift,
    if(t.id = s.id, concat_ws(',', {_DIFFERING}), NULL) AS changed_columns
FROM products t FULL JOIN (
    SELECT DISTINCT ON (id) * FROM ({rules.SNAPSHOT}) WHERE id IS NOT NULL ORDER BY file_id DESC, entry_number DESC) s
    ON s.id = t.id
WHERE changed_columns IS DISTINCT FROM ''"""

PRODUCT_LINKS = f"""
SELECT id, {rules.SLUG} AS slug, 'https://boards.example/mb/' || lower(maker) || '/' || slug AS built_link,
    'https://www.boards.example/mb/photo/' || replace(model, '/', '') || '.png' AS image_link,
    coalesce(link = built_link, false) AS link_matches
FROM products"""

SUBSCRIBERS_BY_IDENTIFIER = """
WITH asked AS (SELECT DISTINCT * FROM admin_commands WHERE command = 'find_subscriber' AND argument <> '')
SELECT command_id, argument, 'email' AS matched_by, s.* FROM asked LEFT JOIN subscribers s ON email = argument
WHERE argument LIKE '%@%'
UNION ALL
SELECT command_id, argument, 'id', s.* FROM asked LEFT JOIN subscribers s ON id = argument
WHERE argument NOT LIKE '%@%'"""

PRODUCT_BY_NAME = """
SELECT DISTINCT command_id, argument, p.* FROM admin_commands LEFT JOIN products p ON model = argument
WHERE command = 'find_product' AND argument <> ''"""

BROWSE_SEARCH = """
SELECT * FROM products
WHERE link <> '' AND biospage <> '' AND socket = 'AM5' AND concat(model, ' ', maker, ' ', socket) ILIKE '%wifi amd%'"""

BROWSE_SEARCH_COUNTS = """
SELECT search_socket, search_term, searches, count(id) AS matches, min(id) AS first_id
FROM (SELECT search_socket, search_term, count(DISTINCT request_id) AS searches
      FROM request_log WHERE search_term IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT id, socket, lower(concat(model, ' ', maker, ' ', socket)) AS cells
           FROM products WHERE link <> '' AND biospage <> '')
    ON (search_socket IS NULL OR search_socket = socket) AND contains(cells, lower(search_term))
GROUP BY ALL"""

# Statistics

UNSUBSCRIBED_PRODUCTS = """
SELECT id, model, socket, maker, heldversion, helddate FROM products
WHERE model <> 'dummy' AND helddate IS NOT NULL AND NOT EXISTS (FROM subscribers WHERE mobo = model)"""

STATS_BASE = f"""
SELECT s.id AS subscriber_id, p.id AS product_id, mobo, signupdate, lastcontacted, givendate, socket, maker, helddate,
    heldversion
FROM subscribers s LEFT JOIN products p ON model = mobo WHERE mobo <> 'dummy'
UNION ALL
SELECT NULL, id, model, NULL, NULL, NULL, socket, maker, helddate, heldversion FROM ({UNSUBSCRIBED_PRODUCTS})"""

PRODUCT_DISTRIBUTION = f"""
SELECT model, socket, maker, subscribers, signups, coalesce({_COLOUR}, '#999999') AS colour,
    row_number() OVER (ORDER BY subscribers DESC, model) AS bar_position
FROM ({rules.product_metrics_sql()}) WHERE subscribers >= 2"""

CATEGORY_DISTRIBUTION = f"""
SELECT *, subscribers / sum(subscribers) OVER () AS share, {_COLOUR} AS colour,
    (row_number() OVER (ORDER BY subscribers DESC, socket))::INT AS slice_position
FROM (SELECT socket, count(*) AS models, sum(f.subscribers)::BIGINT AS subscribers
      FROM ({rules.product_metrics_sql()}) f WHERE f.subscribers > 0 GROUP BY socket)"""

WEEKLY_UPDATES = f"SELECT model, helddate, heldversion, notified FROM ({rules.product_metrics_sql()}) WHERE helddate IS NOT NULL"

CATEGORY_COUNTS = """
SELECT socket, count(*) AS subscribers FROM subscribers s JOIN products ON model = mobo WHERE s.id <> 'dummy'
GROUP BY socket"""

# Subscriptions and traffic

ASOF_RELEASE = f"""
SELECT event_id, ts, product, foundversion AS givenversion, release_date AS givendate, seen_at AS held_from
FROM ({rules.SUBMITS}) LEFT JOIN ({rules.DATED_SIGHTINGS}) ON model = product AND seen_at <= ts
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY release_date DESC, seen_at, sighting_id) = 1"""

OVER_LIMIT_KEYS = rules.MINUTES_OVER_LIMIT

SIGNUP_ABUSE_KEYS = f"""
SELECT *, (SELECT count(*) FROM ({OVER_LIMIT_KEYS}) o WHERE o.request_key = k.request_key) AS over_limit_minutes
FROM (SELECT {rules.REQUEST_KEY} AS request_key, count(*) AS submits,
          count(*) FILTER (reject_reason = 'spam') AS spam_submits,
          count(*) FILTER (reject_reason IS NULL) AS accepted_submits, count(DISTINCT address) AS addresses
      FROM ({rules.SUBMITS}) WHERE ip IS NOT NULL GROUP BY 1) k
WHERE spam_submits > 0"""

# Data quality


def _column_profile(table: str, ordinal: int, name: str) -> str:
    is_boolean = name in ("verified", "donator")
    text_expr = "NULL::VARCHAR" if is_boolean else name
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
        '{"boolean" if is_boolean else "string"}' AS data_type, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER ({text_expr} = '') AS empty_count,
        max(length({text_expr}))::INT AS max_length
    FROM {table}"""


DESCRIBE_TABLES = " UNION ALL ".join(
    _column_profile(table, ordinal, name)
    for table, column_names in {"products": PRODUCT, "subscribers": SUBSCRIBER}.items()
    for ordinal, name in enumerate(column_names.split(", "), start=1)
)

PARSE_DATES = f"""
WITH texts AS (
    SELECT unnest([helddate, releasedate]) AS date_text FROM products
    UNION ALL SELECT unnest([givendate, lastcontacted, signupdate]) FROM subscribers
    UNION ALL SELECT founddate FROM (SELECT DISTINCT * FROM release_sightings)),
counted AS (
    SELECT date_text, count(*) AS occurrences, {day("date_text")} AS strict_date, try_cast(string_split(
        regexp_extract({trim_sql("date_text")}, '^[0-9]{{4}}/[0-9][0-9]?/[0-9][0-9]?$'), '/') AS INT[]) AS parts
    FROM texts WHERE date_text IS NOT NULL GROUP BY date_text)
SELECT date_text, occurrences, strict_date IS NOT NULL AS is_valid, strict_date,
    (make_date(parts[1], 1, 1) + to_months(parts[2] - 1) + to_days(parts[3] - 1))::DATE AS lenient_date,
    strftime(strict_date, '%Y/%-m/%-d') AS plain_text, strftime(strict_date, '%Y-%m-%d') AS hyphen_text
FROM counted"""

DUPLICATE_PRODUCT_NAMES = f"""
SELECT *, subscribers * (product_rows - 1) AS extra_pairs
FROM (SELECT model, count(*) AS product_rows, max(id) AS winning_id, count(DISTINCT {day("helddate")}) AS held_days,
          (SELECT count(*) FROM subscribers WHERE mobo = model) AS subscribers
      FROM products WHERE model IS NOT NULL GROUP BY model HAVING count(*) >= 2)"""

DUPLICATE_ADDRESSES = f"""
SELECT lower({trim_sql("email")}) AS mailbox, count(*) AS subscriber_rows, count(DISTINCT email) AS spellings,
    count(DISTINCT mobo) AS products, count(*) FILTER (verified) AS verified_rows, min(id) AS first_id
FROM subscribers WHERE id <> 'dummy' AND mailbox <> '' GROUP BY mailbox HAVING count(*) >= 2"""

# DuckDB computes edit distance in bytes, so re-encode each pair first with one ASCII character per code point.
_RESPELT = "array_to_string(list_transform({}, lambda c: chr(list_position(alphabet, c)::INT)), '')"
ORPHAN_NAME_SUGGESTIONS = f"""
WITH orphans AS (
    SELECT mobo, count(*) AS subscribers, regexp_extract_all(lower({trim_sql("mobo")}), '(?s).') AS typed
    FROM subscribers ANTI JOIN products ON model = mobo WHERE id <> 'dummy' AND mobo <> '' GROUP BY mobo),
pairs AS (
    SELECT *, list_distinct(typed || stored) AS alphabet
    FROM orphans, (SELECT model, regexp_extract_all(lower({trim_sql("model")}), '(?s).') AS stored
                   FROM products WHERE model <> '')
    WHERE abs(len(typed) - len(stored)) <= 2),
measured AS (
    SELECT mobo, model, levenshtein({_RESPELT.format("typed")}, {_RESPELT.format("stored")})::INT AS distance
    FROM pairs)
SELECT mobo, subscribers, model AS suggestion, distance
FROM orphans
LEFT JOIN (SELECT DISTINCT ON (mobo) * FROM measured WHERE distance <= 2 ORDER BY distance, model) USING (mobo)"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE known AS (SELECT id, model, biospage FROM products UNION SELECT id, model, biospage FROM product_saves),
links AS (
    SELECT a.id, b.id AS other FROM known a JOIN known b ON a.model = b.model AND a.model <> ''
    UNION SELECT a.id, b.id FROM known a JOIN known b ON a.biospage = b.biospage AND a.biospage <> ''),
reached AS (
    SELECT id, id AS other FROM known
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id"""
