"""Row-by-row reference implementations of the order-dependent rules, in plain Python."""

import re
import statistics
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, date, datetime, time, timedelta
from urllib.parse import quote, unquote_plus

NOW = datetime(2025, 10, 6, 12, tzinfo=UTC)


def deduplicate_and_sort(rows, timestamp_col, id_col):
    return sorted(
        {row[id_col]: row for row in rows}.values(),
        key=lambda row: (row[timestamp_col], row[id_col]),
    )


def monday(timestamp) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())


def request_key(ip):
    host, separator, port = ip.rpartition(":")
    return host if separator and port[:1] in tuple("0123456789") else ip


def is_accepted(event):
    email_match = re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", event["address"] or "")
    return bool(email_match and event["product"] and not event["honeypot"])


class SubscriberTable:
    """In-memory subscriber table that processes requests sequentially, as the web service does."""

    def __init__(self, subscribers, products=()):
        self.releases = {
            product["model"]: product
            for product in sorted(products, key=lambda product: product["id"])
        }
        self.by_email = defaultdict(list)
        self.by_id = defaultdict(list)
        for row in subscribers:
            self.insert(dict(row))

    def insert(self, row):
        self.by_email[row["email"]].append(row)
        self.by_id[row["id"]].append(row)

    def rows(self):
        return [row for rows in self.by_email.values() for row in rows]

    def answer(self, event):
        handlers = {
            "submit": self.submit,
            "confirm": self.confirm,
            "unsubscribe": self.unsubscribe,
        }
        return (
            handlers[event["kind"]](event)
            if event["kind"] in handlers
            else ("ignored", None)
        )

    def submit(self, event):
        if not is_accepted(event):
            return "rejected", None
        release = self.releases.get(event["product"], {})
        if rows := self.by_email[event["address"]]:
            row = min(rows, key=lambda row: row["id"])
            if not row["verified"]:
                return "reminded", None
            previous_model = row["mobo"]
            row.update(mobo=event["product"], givenversion=release.get("heldversion"))
            return "switched", previous_model
        self.insert(
            {
                "id": event["subscriber_id"],
                "email": event["address"],
                "mobo": event["product"],
                "givenversion": release.get("heldversion"),
                "givendate": release.get("helddate"),
                "lastcontacted": None,
                "verified": False,
                "signupdate": f"{event['ts'].year}/{event['ts'].month}/{event['ts'].day}",
                "donator": False,
            }
        )
        return "created", None

    def confirm(self, event):
        rows = (
            [] if event["subscriber_id"] is None else self.by_id[event["subscriber_id"]]
        )
        if not rows:
            return "invalid_link", None
        outcome = (
            "already_verified" if all(row["verified"] for row in rows) else "verified"
        )
        for row in rows:
            row["verified"] = True
        return outcome, None

    def unsubscribe(self, event):
        if not event["address"]:
            return "missing_address", None
        rows = self.by_email.pop(event["address"], [])
        for row in rows:
            self.by_id[row["id"]] = [
                other for other in self.by_id[row["id"]] if other is not row
            ]
        return ("deleted" if rows else "not_found"), None


def _replay_subscription_events(tables):
    table = SubscriberTable(tables["subscribers"], tables["products"])
    events = deduplicate_and_sort(tables["subscription_events"], "ts", "event_id")
    return table, [(event, *table.answer(event)) for event in events]


def final_subscribers(tables):
    return [
        tuple(row.values()) for row in _replay_subscription_events(tables)[0].rows()
    ]


def event_outcomes(tables):
    return [
        (event["event_id"], outcome, previous_model)
        for event, outcome, previous_model in _replay_subscription_events(tables)[1]
    ]


def confirmation_mails(tables):
    def build_url(prefix, value):
        return (
            None
            if value is None
            else f"https://alerts.example/{prefix}" + quote(value, safe="-_.!~*'()")
        )

    return [
        (
            event["event_id"],
            event["ts"],
            event["address"],
            "Confirm your email",
            build_url("confirm/", event["subscriber_id"]),
            build_url("unsubscribe?email=", event["address"]),
        )
        for event, outcome, _ in _replay_subscription_events(tables)[1]
        if outcome == "created"
    ]


def mail_without_consent(tables):
    table = SubscriberTable(tables["subscribers"])
    violations = []
    unsubscribe_times = dict.fromkeys(table.by_id)
    sends = [
        (row["sent_at"], 0, row)
        for row in deduplicate_and_sort(tables["send_log"], "sent_at", "send_id")
    ]
    events = [
        (row["ts"], 1, row)
        for row in deduplicate_and_sort(tables["subscription_events"], "ts", "event_id")
    ]
    for timestamp, is_event, row in sorted(sends + events, key=lambda entry: entry[:2]):
        subscriber_id = row["subscriber_id"]
        if is_event:
            previous_rows = list(table.by_email.get(row["address"], []))
            outcome, _ = table.answer(row)
            unsubscribe_times |= {subscriber_id: None} if outcome == "created" else {}
            unsubscribe_times |= {
                deleted_row["id"]: timestamp
                for deleted_row in previous_rows
                if outcome == "deleted"
            }
        elif (
            row["ok"]
            and row["mail_kind"] == "update"
            and all(
                subscriber["verified"] is False
                for subscriber in table.by_id[subscriber_id]
            )
        ):
            reason = (
                "unconfirmed"
                if table.by_id[subscriber_id]
                else "unsubscribed" if subscriber_id in unsubscribe_times else "unknown"
            )
            unsubscribed_at = (
                unsubscribe_times[subscriber_id] if reason == "unsubscribed" else None
            )
            violations.append(
                (
                    row["send_id"],
                    subscriber_id,
                    timestamp,
                    row["product"],
                    reason,
                    unsubscribed_at,
                )
            )
    return violations


def _index_by_model(products):
    return {
        row["model"]: row
        for row in sorted(products, key=lambda row: row["id"])
        if row["model"] is not None
    }


def _parse_command(command):
    """Return (table, match column, patch), or a falsy value for a no-op command. The patch is None for a delete."""
    match_col = "email" if "@" in (command["argument"] or "") else "id"
    return command["argument"] and {
        "delete_subscriber": command["argument"] != "dummy"
        and ("subscribers", match_col, None),
        "verify": ("subscribers", match_col, {"verified": True}),
        "make_donor": ("subscribers", "id", {"donator": True}),
        "reset_version": ("subscribers", "email", {"givenversion": "1.0.0"}),
        "reset_date": ("subscribers", match_col, {"givendate": "2000/1/14"}),
        "delete_product": ("products", "id", None),
        "clear_version": ("products", "id", {"heldversion": None}),
    }.get(command["command"])


def after_pending_changes(tables):
    rows = {
        name: {row["id"]: dict(row) for row in tables[name]}
        for name in ("products", "subscribers")
    }
    deleted_keys, match_counts = set(), Counter()
    steps = [
        (row["issued_at"], 1, None, row)
        for row in deduplicate_and_sort(
            tables["admin_commands"], "issued_at", "command_id"
        )
    ]
    for name, log_name in (
        ("products", "product_saves"),
        ("subscribers", "subscriber_saves"),
    ):
        steps += [
            (row["saved_at"], 0, name, row)
            for row in deduplicate_and_sort(tables[log_name], "saved_at", "save_id")
        ]
    for _, _, name, step in sorted(steps, key=lambda entry: entry[:2]):
        if name:
            rows[name][step["id"]] = {
                key: value
                for key, value in step.items()
                if key not in ("save_id", "saved_at")
            }
            deleted_keys.discard((name, step["id"]))
            continue
        if operation := _parse_command(step):
            name, column, patch = operation
            for row_id, row in rows[name].items():
                if (
                    row[column] == step["argument"]
                    and (name, row_id) not in deleted_keys
                ):
                    match_counts[name, row_id] += 1
                    row.update(patch) if patch else deleted_keys.add((name, row_id))
    products = _index_by_model(
        row
        for row_id, row in rows["products"].items()
        if ("products", row_id) not in deleted_keys
    )
    return [
        (
            *row.values(),
            ("subscribers", row_id) in deleted_keys,
            match_counts["subscribers", row_id],
        )
        + tuple(
            products.get(row["mobo"], {}).get(name)
            for name in ("id", "heldversion", "helddate")
        )
        for row_id, row in rows["subscribers"].items()
    ]


def parse_date(text):
    try:
        return date(
            *map(
                int,
                re.fullmatch(
                    r"\s*([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\s*", text
                ).groups(),
            )
        )
    except (AttributeError, TypeError, ValueError):
        return None


def _is_outdated(stored_date, release_date):
    return not stored_date or (parse_date(stored_date) or release_date) < release_date


def _apply_sightings(tables):
    products = {row["id"]: dict(row, changed=False) for row in tables["products"]}
    for sighting in deduplicate_and_sort(
        tables["release_sightings"], "seen_at", "sighting_id"
    ):
        row, release_date = products.get(sighting["product_id"]), parse_date(
            sighting["founddate"]
        )
        if row and release_date and _is_outdated(row["helddate"], release_date):
            row.update(
                heldversion=sighting["foundversion"],
                helddate=sighting["founddate"],
                changed=True,
            )
    return products.values()


def _classify_subscriber(row, product):
    signup_date = parse_date(row["signupdate"])
    if not product:
        return "product_not_found"
    if (
        row["verified"] is False
        and signup_date
        and NOW - datetime.combine(signup_date, time(), UTC) > timedelta(hours=50)
    ):
        return "expired"
    if not (release_date := parse_date(product["helddate"])):
        return "no_release"
    return "due" if _is_outdated(row["givendate"], release_date) else "up_to_date"


def notified_after_streams(tables, cap=160):
    products = _index_by_model(_apply_sightings(tables))
    last_send_ok = {
        row["subscriber_id"]: row["ok"]
        for row in deduplicate_and_sort(tables["send_log"], "sent_at", "send_id")
    }
    rows = [
        row
        for row in _replay_subscription_events(tables)[0].rows()
        if row["id"] != "dummy"
    ]
    rows.sort(
        key=lambda row: (
            not row["donator"],
            *((row[name] is None, row[name] or "") for name in ("id", "email")),
        )
    )
    for row in rows:
        product = products.get(row["mobo"], {})
        outcome = _classify_subscriber(row, product)
        row.update(
            changed=product.get("changed", False), due=outcome == "due", outcome=outcome
        )
        if not cap:
            row["outcome"] = "not_reached"
        elif row["due"] and not last_send_ok.get(row["id"], True):
            row["outcome"] = "send_failed"
        elif row["due"]:
            cap -= 1
            row.update(outcome="sent", lastcontacted="2025/10/6")
            row.update(
                givenversion=product["heldversion"], givendate=product["helddate"]
            )
    expired_emails = {
        row["email"] for row in rows if row["outcome"] == "expired" and row["email"]
    }
    columns = (
        "id",
        "email",
        "mobo",
        "changed",
        "due",
        "outcome",
        "givenversion",
        "givendate",
        "lastcontacted",
    )
    return [
        (
            *map(row.get, columns),
            row["outcome"] == "expired"
            or (row["outcome"] != "sent" and row["email"] in expired_emails),
        )
        for row in rows
    ]


def weekly_history(tables):
    table = SubscriberTable(tables["subscribers"])
    events = deduplicate_and_sort(tables["subscription_events"], "ts", "event_id")
    history, previous_counts = [], Counter(row["mobo"] for row in table.rows())
    week = monday(events[0]["ts"]) if events else None
    while events and week <= monday(events[-1]["ts"]):
        for event in events:
            if monday(event["ts"]) == week:
                table.answer(event)
        counts = Counter(row["mobo"] for row in table.rows())
        models = {*previous_counts, *counts} - {None, "dummy"}
        history += [
            (week, model, counts[model], counts[model] - previous_counts[model])
            for model in models
        ]
        previous_counts, week = counts, week + timedelta(days=7)
    return history


def _build_subscriptions(tables):
    models = {product["model"] for product in tables["products"]}
    subscriptions = []
    latest_by_address = {}
    by_id = defaultdict(list)

    def expire_and_check_active(subscription, timestamp):
        deadline = datetime.combine(
            subscription["opened_at"].date() + timedelta(days=2), time(12), UTC
        )
        is_unconfirmed = (
            not subscription["end_reason"] and not subscription["verified_at"]
        )
        if (
            is_unconfirmed
            and subscription["product"] in models
            and deadline <= min(timestamp, NOW)
        ):
            subscription.update(ended_at=deadline, end_reason="expired")
        return not subscription["end_reason"]

    for event in deduplicate_and_sort(tables["subscription_events"], "ts", "event_id"):
        current = latest_by_address.get(event["address"])
        current = (
            current
            if current and expire_and_check_active(current, event["ts"])
            else None
        )
        if event["kind"] == "confirm" and event["subscriber_id"] is not None:
            for subscription in by_id[event["subscriber_id"]]:
                if (
                    expire_and_check_active(subscription, event["ts"])
                    and not subscription["verified_at"]
                ):
                    subscription["verified_at"] = event["ts"]
        elif event["kind"] == "unsubscribe" and current:
            current.update(ended_at=event["ts"], end_reason="unsubscribed")
        elif event["kind"] == "submit" and is_accepted(event):
            if not current:
                current = {
                    name: event[name]
                    for name in ("event_id", "subscriber_id", "address")
                }
                current.update(opened_at=event["ts"], product=event["product"])
                current.update(verified_at=None, ended_at=None, end_reason=None)
                subscriptions.append(current)
                latest_by_address[event["address"]] = current
                by_id[event["subscriber_id"]].append(current)
            elif current["verified_at"]:
                current["product"] = event["product"]
    for subscription in subscriptions:
        expire_and_check_active(subscription, NOW)
    return subscriptions


def lifetimes(tables):
    return [
        tuple(subscription.values()) for subscription in _build_subscriptions(tables)
    ]


def signup_funnel(tables):
    cohorts = defaultdict(list)
    for subscription in _build_subscriptions(tables):
        cohorts[monday(subscription["opened_at"])].append(subscription)
    funnel = []
    for week, cohort in cohorts.items():
        confirm_delays = [
            (row["verified_at"] - row["opened_at"]).total_seconds()
            for row in cohort
            if row["verified_at"]
        ]
        end_reasons = Counter(row["end_reason"] for row in cohort)
        counts = (
            len(cohort),
            len(confirm_delays),
            end_reasons["expired"],
            end_reasons["unsubscribed"],
            end_reasons[None],
        )
        funnel.append(
            (
                week,
                *counts,
                len(confirm_delays) / len(cohort),
                statistics.median(confirm_delays) if confirm_delays else None,
            )
        )
    return funnel


def refused_windows(tables, limit=15, seconds=60):
    windows, active_windows = [], {}
    for request in deduplicate_and_sort(tables["request_log"], "ts", "request_id"):
        if request["ip"] is not None:
            key = request_key(request["ip"])
            if key not in active_windows or request["ts"] >= active_windows[key][
                1
            ] + timedelta(seconds=seconds):
                active_windows[key] = (key, request["ts"], [])
                windows.append(active_windows[key])
            active_windows[key][2].append(request["request_id"])
    return [
        (key, start, len(ids), len(ids) - limit, ids[limit])
        for key, start, ids in windows
        if len(ids) > limit
    ]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(
                min(previous_row[j] + 1, row[j - 1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


class AuditedTable:
    """In-memory table keyed by id that records the revision history of each row."""

    def __init__(self, initial_rows):
        self.rows, self.revisions = {}, defaultdict(list)
        for row in initial_rows:
            self.put(row, "stored", None)

    def having(self, column, value):
        return [
            row
            for row in self.rows.values()
            if value is not None and row[column] == value
        ]

    def put(self, row, cause, timestamp):
        if row != self.rows.get(row["id"]):
            if row["id"] in self.rows:
                self.revisions[row["id"]][-1].update(until=timestamp)
            self.rows[row["id"]] = row
            self.revisions[row["id"]].append(
                dict(row, cause=cause, since=timestamp, until=None, deleted=False)
            )

    def change(self, column, value, patch, cause, timestamp):
        """Apply ``patch`` to rows where ``column`` equals ``value``, or delete them if there is no patch."""
        for row in self.having(column, value):
            if patch:
                self.put(row | patch, cause, timestamp)
            else:
                self.revisions[self.rows.pop(row["id"])["id"]][-1].update(
                    until=timestamp, deleted=True
                )

    def trail(self):
        numbered_revisions = (
            (row_id, *entry)
            for row_id, revisions in self.revisions.items()
            for entry in enumerate(revisions, 1)
        )
        return [
            (row_id, number, *list(revision.values())[1:])
            for row_id, number, revision in numbered_revisions
        ]


def _build_audited_table(tables, table_name, saves_log, events, apply_event):
    table = AuditedTable(tables[table_name])
    steps = [
        (row["saved_at"], 0, row)
        for row in deduplicate_and_sort(tables[saves_log], "saved_at", "save_id")
    ]
    steps += [
        (row["issued_at"], 1, row)
        for row in deduplicate_and_sort(
            tables["admin_commands"], "issued_at", "command_id"
        )
    ]
    for timestamp, source_order, row in sorted(
        [*steps, *((ts, 2, row) for ts, row in events)], key=lambda step: step[:2]
    ):
        if source_order == 0:
            table.put(
                {
                    key: value
                    for key, value in row.items()
                    if key not in ("save_id", "saved_at")
                },
                "save",
                timestamp,
            )
        elif source_order == 2:
            apply_event(table, row, timestamp)
        elif (operation := _parse_command(row)) and operation[0] == table_name:
            table.change(
                operation[1], row["argument"], operation[2], row["command"], timestamp
            )
    return table


def build_audited_subscribers(tables):
    releases = _index_by_model(tables["products"])

    def apply_event(table, event, timestamp):
        if event["kind"] == "confirm":
            table.change(
                "id", event["subscriber_id"], {"verified": True}, "confirm", timestamp
            )
        elif event["kind"] == "unsubscribe" and event["address"]:
            table.change("email", event["address"], None, "unsubscribe", timestamp)
        elif event["kind"] == "submit":
            address_table = SubscriberTable(table.having("email", event["address"]))
            address_table.releases = releases
            address_table.submit(event)
            for row in (row for row in address_table.rows() if row["id"] is not None):
                table.put(row, "submit", timestamp)

    events = [
        (row["ts"], row)
        for row in deduplicate_and_sort(tables["subscription_events"], "ts", "event_id")
    ]
    return _build_audited_table(
        tables, "subscribers", "subscriber_saves", events, apply_event
    )


def build_audited_products(tables, crawl_results):
    """Build the audited products table. ``crawl_results`` holds the highest-priority fetch per product and run."""

    def apply_crawl_result(table, result, timestamp):
        for row in table.having("id", result["product_id"]):
            if not row["helddate"] or (
                (release_date := parse_date(result["founddate"]))
                and _is_outdated(row["helddate"], release_date)
            ):
                release = {
                    "heldversion": result["foundversion"],
                    "helddate": result["founddate"],
                }
                table.put(row | release, "crawl", timestamp)

    fetch_times = {row["fetch_id"]: row["fetched_at"] for row in tables["crawl_pages"]}
    successful_results = sorted(
        (row for row in crawl_results if row["status"] == "ok"),
        key=lambda row: row["fetch_id"],
    )
    return _build_audited_table(
        tables,
        "products",
        "product_saves",
        [(fetch_times[row["fetch_id"]], row) for row in successful_results],
        apply_crawl_result,
    )


def extract_address(log_name, column, value):
    if log_name == "request_log":
        raw_address = value.split("&")[0].removeprefix(
            "/unsubscribe?email="
        ) * value.startswith("/unsubscribe?email=")
        with suppress(UnicodeDecodeError):
            return (
                raw_address
                if re.search("%(?![0-9A-Fa-f]{2})", raw_address)
                else unquote_plus(raw_address, errors="strict")
            )
        return raw_address
    return value if column in ("address", "email") or "@" in (value or "") else None


def erased_addresses(tables):
    """Return (log name, row id, column, removal time, address) for logged addresses with no current subscriber."""
    table = build_audited_subscribers(tables)
    removal_times = {}
    closed_revisions = (
        revision
        for revisions in table.revisions.values()
        for revision in revisions
        if revision["until"]
    )
    for revision in sorted(closed_revisions, key=lambda revision: revision["until"]):
        removal_times[revision["email"]] = revision["until"]
    active_emails = {row["email"] for row in table.rows.values()}
    address_columns = [
        ("subscription_events", "address"),
        ("subscription_events", "subscriber_id"),
    ]
    address_columns += [
        ("subscriber_saves", "email"),
        ("admin_commands", "argument"),
        ("request_log", "url_path"),
    ]
    return {
        (
            log_name,
            next(iter(row.values())),
            column,
            removal_times.get(address),
            address,
        )
        for log_name, column in address_columns
        for row in tables[log_name]
        if (address := extract_address(log_name, column, row[column]))
        and address not in active_emails
    }
