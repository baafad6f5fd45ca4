"""Reference implementation of the shared business rules in DuckDB SQL, over views named after the input tables.

The tests compare the Spark results against these simpler queries. The queries are not designed to scale and assume
default values for all parameters.
"""

SPACE = r"\t-\r\x{85}\p{Z}"
NOW = "TIMESTAMP '2025-10-06 12:00:00'"
PRODUCT = "id, model, maker, socket, link, biospage, heldversion, helddate, releasedate"
SUBSCRIBER = "id, email, mobo, givenversion, givendate, lastcontacted, verified, signupdate, donator"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def day(expr: str) -> str:
    """Return SQL that parses a date string, yielding null if it is invalid."""
    pattern = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
    return f"try_strptime(regexp_extract({expr}, '^[{SPACE}]*({pattern})[{SPACE}]*$', 1), '%Y/%m/%d')::DATE"


def utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def url_encode_sql(expr: str) -> str:
    """Return SQL that percent-encodes a string as a URL component."""
    expr = f"url_encode({expr})"
    for code, character in {
        "%21": "!",
        "%2A": "*",
        "%27": "''",
        "%28": "(",
        "%29": ")",
    }.items():
        expr = f"replace({expr}, '{code}', '{character}')"
    return expr


def well_formed(address: str) -> str:
    """Return a SQL predicate that validates the format of an email address."""
    return f"coalesce(regexp_full_match({address}, '[^@{SPACE}]+@[^@{SPACE}]+[.][^@{SPACE}]+'), false)"


SLUG = f"replace(regexp_replace(model, '[{SPACE}]', '%20', 'g'), '/', '')"
REQUEST_KEY = "regexp_replace(ip, ':[0-9][^:]*$', '')"


def _cell_text(markup: str) -> str:
    expr = f"""regexp_replace({markup}, '<(?:"[^"]*"|[^>"])*>', '', 'g')"""
    for entity, code in {
        "&nbsp;": 160,
        "&#46;": 46,
        "&#x2F;": 47,
        "&#x27;": 39,
        "&quot;": 34,
        "&amp;": 38,
    }.items():
        expr = f"replace({expr}, '{entity}', chr({code}))"
    return trim_sql(expr)


# These patterns only handle non-nested, closed tables and common entities. The HTML parser tests cover the rest.
FETCHES = f"""
WITH tables AS (
    SELECT DISTINCT * EXCLUDE (html), regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'), '(?is)<table.*?</table>') AS tables
    FROM crawl_pages),
tops AS (
    SELECT * EXCLUDE (tables), list_filter(list_transform(
        list_filter(tables, lambda t: list_contains(list_transform(
            regexp_extract_all(t, '(?is)<th(?: [^>]*)?>(.*?)</th>', 1), lambda h: {_cell_text("h")}), 'Version')),
        lambda t: list_filter(regexp_extract_all(t, '(?is)<tr.*?</tr>'), lambda r: r ILIKE '%<td%')[1]),
        lambda r: regexp_extract(r, '(?i)<t[dh]') ILIKE '<td')[1] AS top
    FROM tables),
cells AS (
    SELECT *, list_transform(regexp_extract_all(top, '(?is)<t[dh].*?</t[dh]>'),
        lambda c: if(c ILIKE '<td%', {_cell_text("c")}, '')) AS c
    FROM tops)
SELECT * EXCLUDE (top, c),
    CASE WHEN error IS NOT NULL THEN 'fetch_error' WHEN top IS NULL THEN 'no_table'
         WHEN c[1] <> '' AND c[2] <> '' THEN 'ok' ELSE 'empty_cell' END AS status,
    if(status = 'ok', c[1], NULL) AS foundversion, if(status = 'ok', c[2], NULL) AS founddate,
    coalesce(error IS NULL AND c[1] <> '', false) AS shows_table,
    CASE WHEN status = 'ok' THEN NULL
         WHEN status = 'empty_cell' THEN 'table data missing'
         WHEN status = 'no_table' THEN 'content check failed'
         WHEN contains(error, 'Timeout') AND contains(error, 'exceeded') THEN 'timeout exceeded'
         WHEN contains(error, 'ERR_TOO_MANY_REDIRECTS') THEN 'too many redirects'
         WHEN contains(error, 'net::ERR_NAME_NOT_RESOLVED') THEN 'DNS error/link dead'
         WHEN contains(error, 'Version or date information not found') THEN 'table data missing'
         WHEN contains(error, 'page.waitForSelector') THEN 'content check failed'
         ELSE 'unexpected error: ' || left({trim_sql("split_part(error, chr(10), 1)")}, 50) || '...' END AS error_class
FROM cells"""

CRAWL_RESULTS = f"""
SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, run_date ORDER BY attempt, fetch_id) AS place,
        count(*) OVER (PARTITION BY product_id, run_date) AS fetches
    FROM ({FETCHES}) WHERE product_id IS NOT NULL)
QUALIFY place = coalesce(min(place) FILTER (status = 'ok') OVER (PARTITION BY product_id, run_date), fetches)"""

CHECKED_PRODUCTS = f"""
SELECT id, model, maker, socket, link, biospage, releasedate, outcome, error_class,
    if(outcome = 'updated', coalesce(nullif(heldversion, ''), 'none'), NULL) AS old_version,
    if(outcome = 'updated', foundversion, heldversion) AS heldversion,
    if(outcome = 'updated', founddate, helddate) AS helddate
FROM (
    SELECT *, CASE WHEN status IS NULL THEN 'not_crawled' WHEN status <> 'ok' THEN 'error'
                   WHEN coalesce(helddate, '') = '' OR {day("founddate")} > {day("helddate")} THEN 'updated'
                   ELSE 'unchanged' END AS outcome
    FROM products LEFT JOIN ({CRAWL_RESULTS}) ON product_id = id AND run_date = DATE '2025-10-06')"""

REPLAYED_UPDATES = f"""
WITH RECURSIVE readings AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_date) AS step
    FROM ({CRAWL_RESULTS}) WHERE status = 'ok'),
states AS (
    SELECT id, model, 0::BIGINT AS step, NULL::DATE AS run_date, [heldversion, helddate] AS was, was AS held
    FROM products
    UNION ALL
    SELECT s.id, s.model, r.step, r.run_date, s.held,
        CASE WHEN coalesce(s.held[2], '') = '' OR {day("r.founddate")} > {day("s.held[2]")}
             THEN [r.foundversion, r.founddate] ELSE s.held END
    FROM states s JOIN readings r ON r.product_id = s.id AND r.step = s.step + 1)
SELECT id, run_date, model, coalesce(nullif(was[1], ''), 'none') AS old_version,
    coalesce(nullif(was[2], ''), 'none') AS old_date, held[1] AS new_version, held[2] AS new_date
FROM states WHERE was[2] IS DISTINCT FROM held[2]"""

DATED_SIGHTINGS = f"""
SELECT DISTINCT *, {day("founddate")} AS release_date FROM release_sightings WHERE release_date IS NOT NULL"""

MARKED_SIGHTINGS = f"""
SELECT *, coalesce(release_date > max(release_date) OVER (
    PARTITION BY product_id ORDER BY seen_at, sighting_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    true) AS taken
FROM ({DATED_SIGHTINGS})"""


def assessed_subscribers_sql(
    subscribers: str = "subscribers", products: str = "products"
) -> str:
    """Return a query for all non-test subscribers with their product and outcome."""
    return f"""
    SELECT s.*, p.id AS product_id, p.heldversion, p.helddate, p.biospage, coalesce(donator, false) AS donor,
        CASE WHEN p.id IS NULL THEN 'product_not_found'
             WHEN verified = false AND {day("signupdate")} < {NOW} - INTERVAL 50 HOUR THEN 'expired'
             WHEN {day("p.helddate")} IS NULL THEN 'no_release'
             WHEN coalesce(givendate, '') = '' OR {day("givendate")} < {day("p.helddate")} THEN 'due'
             ELSE 'up_to_date' END AS outcome
    FROM {subscribers} s
    LEFT JOIN (SELECT * FROM {products} QUALIFY id = max(id) OVER (PARTITION BY model)) p ON p.model = s.mobo
    WHERE s.id <> 'dummy'"""


def notified(subscribers: str = "subscribers", products: str = "products") -> str:
    """Return a query for the state of all non-test subscribers after one capped notification run."""
    return f"""
    WITH tried AS (
        SELECT a.*, CASE WHEN outcome <> 'due' THEN outcome WHEN last_send.ok = false THEN 'send_failed'
                         ELSE 'sent' END AS attempt
        FROM ({assessed_subscribers_sql(subscribers, products)}) a
        LEFT JOIN (SELECT DISTINCT ON (subscriber_id) * FROM send_log ORDER BY sent_at DESC, send_id DESC) last_send
            ON subscriber_id = id),
    capped AS (
        SELECT *, if(sum((attempt = 'sent')::INT) OVER (
            ORDER BY donor DESC, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 160,
            'not_reached', attempt) AS result
        FROM tried)
    SELECT * REPLACE (result AS outcome, if(result = 'sent', heldversion, givenversion) AS givenversion,
            if(result = 'sent', helddate, givendate) AS givendate,
            if(result = 'sent', '2025/10/6', lastcontacted) AS lastcontacted),
        result = 'expired' OR (result <> 'sent' AND coalesce(email, '') IN (
            SELECT email FROM capped WHERE result = 'expired' AND email <> '')) AS removed,
        c.outcome = 'due' AS was_due
    FROM capped c"""


def json_entries(file_kind: str) -> str:
    """Return a query that explodes the valid JSON files of ``file_kind`` into one ``entry`` row per object."""
    return f"""
    SELECT file_id, generate_subscripts(entries, 1)::INT AS entry_number, unnest(entries) AS entry
    FROM (SELECT file_id, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS entries
          FROM json_files WHERE file_kind = '{file_kind}')
    WHERE len(list_filter(entries, lambda e: json_type(e) <> 'OBJECT')) = 0"""


SNAPSHOT = f"""
SELECT file_id, entry_number, {", ".join(f"entry ->> '{name}' AS {name}" for name in PRODUCT.split(", "))}
FROM ({json_entries("catalogue")})"""

MERGED_CATALOGUE = f"""
SELECT model, * EXCLUDE (model, file_id, entry_number), 'snapshot' AS origin FROM ({SNAPSHOT}) WHERE model IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model ORDER BY file_id DESC, entry_number DESC) = 1
UNION ALL
SELECT model, * EXCLUDE (model), 'table' FROM products ANTI JOIN ({SNAPSHOT}) USING (model) WHERE model IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY model)"""

_STRING = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_ENTRY = rf"\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*)?\]"
LISTED = rf"""
SELECT listing_id, entry_number, texts[1] AS model, texts[2] AS socket, texts[3] AS vendor_text,
    CASE WHEN texts[3] ILIKE '%intel%' THEN 'Intel' WHEN texts[3] IS NOT NULL THEN 'AMD' END AS maker
FROM (
    SELECT *, list_transform(regexp_extract_all(entry, '{_STRING}'),
        lambda text: regexp_replace(text[2:-2], '\\(.)', '\1', 'g')) AS texts
    FROM (
        SELECT listing_id, generate_subscripts(entries, 1)::INT AS entry_number, unnest(entries) AS entry
        FROM (SELECT listing_id, regexp_extract_all(regexp_extract(
                  html, 'allmodels\s*=\s*(?:\[\s*({_ENTRY}(?:\s*,\s*{_ENTRY})*)\s*\])?', 1), '{_ENTRY}') AS entries
              FROM listing_pages)))"""

SUPPORTED = f"FROM ({LISTED}) WHERE vendor_text IS NOT NULL AND lower(socket) IN ('1700', '1851', 'am4', 'am5')"

UNKNOWN_PRODUCTS = f"""
SELECT model, socket, maker, count(*) OVER (PARTITION BY model) AS times_listed
FROM ({SUPPORTED}) ANTI JOIN (SELECT model FROM products UNION SELECT model FROM ({SNAPSHOT})) USING (model)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY listing_id DESC, entry_number DESC) = 1"""

CANDIDATES = f"""
SELECT model, candidate,
    'https://' || host || '.boards.example/mb/' || lower(maker) || '/' || {SLUG} || '/' || page AS url
FROM ({UNKNOWN_PRODUCTS}), (VALUES (1, 'www', 'bios.html'), (2, 'www', 'bios1.html'), (3, 'pg', 'bios.html'),
    (4, 'pg', 'bios1.html')) places(candidate, host, page)"""

SUBMITS = f"""
SELECT DISTINCT *, CASE WHEN honeypot <> '' THEN 'spam'
                        WHEN coalesce(address, '') = '' OR coalesce(product, '') = '' THEN 'missing'
                        WHEN NOT {well_formed("address")} THEN 'bad_address' END AS reject_reason
FROM subscription_events WHERE kind = 'submit'"""

MINUTES_OVER_LIMIT = f"""
SELECT {REQUEST_KEY} AS request_key, date_trunc('minute', ts) AS window_start,
    count(DISTINCT request_id) AS requests, requests - 15 AS excess
FROM request_log WHERE ip IS NOT NULL GROUP BY 1, 2 HAVING requests > 15"""


def product_metrics_sql(products: str = "products") -> str:
    """Return a query for weekly metrics per model, computed from a row-level join of products and subscribers."""
    recent_filter = ">= DATE '2025-09-29'"
    return f"""
    SELECT model, DATE '2025-10-06' AS snapshot_date,
        max_by(socket, p.id) FILTER (counted) AS socket, max_by(maker, p.id) FILTER (counted) AS maker,
        count(s.id) FILTER (counted) AS subscribers,
        count(s.id) FILTER (counted AND {day("signupdate")} {recent_filter}) AS signups,
        max_by(heldversion, p.id) FILTER (updated) AS heldversion, max_by(held_day, p.id) FILTER (updated) AS helddate,
        count(s.id) FILTER (updated AND {day("lastcontacted")} {recent_filter} AND {day("givendate")} {recent_filter}) AS notified
    FROM (SELECT *, {day("helddate")} AS held_day, socket <> '' AND maker <> '' AS counted,
              held_day {recent_filter} AND heldversion <> '' AS updated
          FROM {products} WHERE model <> 'dummy') p
    LEFT JOIN subscribers s ON s.mobo = p.model AND s.signupdate IS NOT NULL
    GROUP BY model HAVING count(s.id) FILTER (counted) > 0 OR bool_or(updated)"""
