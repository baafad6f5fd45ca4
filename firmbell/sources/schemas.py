"""Declared schemas of the input tables. Dates in products and subscribers are stored as YYYY/M/D strings."""

PRODUCT_FIELDS = {
    "id": "string",
    "model": "string",
    "maker": "string",
    "socket": "string",
    "link": "string",
    "biospage": "string",
    "heldversion": "string",
    "helddate": "string",
    "releasedate": "string",
}
SUBSCRIBER_FIELDS = {
    "id": "string",
    "email": "string",
    "mobo": "string",
    "givenversion": "string",
    "givendate": "string",
    "lastcontacted": "string",
    "verified": "boolean",
    "signupdate": "string",
    "donator": "boolean",
}
PRODUCT_COLUMNS = tuple(PRODUCT_FIELDS)
SUBSCRIBER_COLUMNS = tuple(SUBSCRIBER_FIELDS)
PRODUCT_DATES = ("helddate", "releasedate")
SUBSCRIBER_DATES = ("givendate", "lastcontacted", "signupdate")
SAVE_ORDER = ("saved_at", "save_id")


def _ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


# Logs may contain duplicates. These share the id in the first column and are identical in all other columns.
SCHEMAS = {
    "products": _ddl(PRODUCT_FIELDS),
    "subscribers": _ddl(SUBSCRIBER_FIELDS),
    "listing_pages": "listing_id bigint, fetched_at timestamp, url string, html string",
    "json_files": "file_id bigint, file_kind string, file_name string, body string",
    "crawl_pages": "fetch_id bigint, run_date date, product_id string, url string, attempt int, "
    "fetched_at timestamp, html string, error string",
    "release_sightings": "sighting_id bigint, seen_at timestamp, product_id string, model string, "
    "foundversion string, founddate string",
    "product_saves": f"save_id bigint, saved_at timestamp, {_ddl(PRODUCT_FIELDS)}",
    "subscriber_saves": f"save_id bigint, saved_at timestamp, {_ddl(SUBSCRIBER_FIELDS)}",
    "admin_commands": "command_id bigint, issued_at timestamp, command string, argument string",
    "subscription_events": "event_id bigint, ts timestamp, kind string, address string, subscriber_id string, "
    "product string, honeypot string, ip string",
    "send_log": "send_id bigint, sent_at timestamp, mail_kind string, subscriber_id string, product string, "
    "sentversion string, ok boolean, error string",
    "request_log": "request_id bigint, ts timestamp, ip string, http_method string, url_path string, "
    "user_agent string, search_socket string, search_term string",
}

# Merge keys of the tables that support incremental writes.
# Generated signup ids are not checked for uniqueness, but a signup never adds a second row for an email address.
TABLE_KEYS = {
    "products": ["id"],
    "subscribers": ["id", "email"],
    "subscriber_history": ["id", "revision"],
    "catalogue_history": ["id", "revision"],
    "command_results": ["command_id", "id"],
    "best_sightings": ["id"],
    "live_alerts": ["subscriber_id", "release_date"],
    "live_confirmations": ["event_id"],
    "live_crawl_results": ["product_id", "run_date"],
    "live_over_limit": ["request_key", "window_start"],
    "live_send_usage": ["send_date"],
}
