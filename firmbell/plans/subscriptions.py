"""Replay signup, confirmation and unsubscribe requests against the subscriber table.

The rules describe a state machine per address, but can be evaluated without carrying state between events:

* Partitioned by address, a row exists if and only if there is a previous entry and that entry is not an
  unsubscribe. This determines which submits create a row, and the next unsubscribe determines when it is deleted.
* Partitioned by id, a row becomes verified at the next confirm, unless it is deleted first.

Both are running aggregates, which ``with_running_aggregates`` splits for hot addresses and ids to handle skew.
Entries are ordered by position, the struct (ts, event_id); stored rows have a null position and so sort first.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from firmbell.functions.links import confirm_link, unsubscribe_link
from firmbell.operators.joins import flag_matching, lookup_join
from firmbell.operators.ordering import Running, with_running_aggregates
from firmbell.plans.signups import IS_ACCEPTED_SUBMIT, validate
from firmbell.sources.schemas import SUBSCRIBER_COLUMNS
from firmbell.sources.scratch import checkpoint

CONFIRM_SUBJECT = "Confirm your email"

POSITION = "struct(ts, event_id) AS position"
IS_ADDRESS_EVENT = f"(({IS_ACCEPTED_SUBMIT}) OR (kind = 'unsubscribe' AND coalesce(address, '') <> ''))"
IS_ID_EVENT = "(kind = 'confirm' AND subscriber_id IS NOT NULL)"
NEXT_UNSUBSCRIBE = Running("min", "if(kind = 'unsubscribe', position, NULL)", "after")
NEXT_CONFIRM = Running("min", "if(kind = 'confirm', position, NULL)", "after")

_ADDRESS_HAS_ROW = "coalesce(previous.kind <> 'unsubscribe', false)"
_CREATES_ROW = f"(kind = 'submit' AND NOT {_ADDRESS_HAS_ROW})"


def subscription_requests(events: DataFrame, check_address: bool = True) -> DataFrame:
    """Validate the events and keep only the columns that a replay needs. Rows are not deduplicated."""
    return validate(events, check_address).drop("ip")


def confirmation_mails(signups: DataFrame) -> DataFrame:
    """Build a confirmation email for each of ``signups``, the submits that created a row."""
    links = {
        "confirm_link": confirm_link("subscriber_id"),
        "unsubscribe_link": unsubscribe_link("address"),
    }
    header_exprs = (
        "ts AS created_at",
        "address AS recipient",
        f"'{CONFIRM_SUBJECT}' AS subject",
    )
    return signups.withColumns(links).selectExpr("event_id", *header_exprs, *links)


def request_errors(unmatched_requests: DataFrame) -> DataFrame:
    """Return the confirms and unsubscribes that matched no row, with the ``error`` shown to the user."""
    error_expr = "if(kind = 'confirm', 'invalid_link', if(address <> '', 'not_found', 'missing_address'))"
    clicks = unmatched_requests.filter("kind IN ('confirm', 'unsubscribe')")
    return clicks.selectExpr(
        "event_id", "ts", "address", "subscriber_id", f"{error_expr} AS error"
    )


def _verified_before(position: str) -> str:
    return f"coalesce(was_verified OR verified_at < {position}, false)"


def _as_entries(subscribers: DataFrame) -> DataFrame:
    return subscribers.selectExpr(
        "'stored' AS kind",
        "email AS address",
        "id AS subscriber_id",
        "mobo AS product",
        "struct(givenversion, givendate, lastcontacted, verified, signupdate, donator) AS stored",
    )


@dataclass
class Replay:
    """The result of applying deduplicated ``subscription_requests`` to ``subscribers``. Each pass is lazy and cached.

    ``bystanders`` holds the remaining stored rows, which no request affects.
    """

    subscribers: DataFrame
    requests: DataFrame
    bystanders: DataFrame

    @classmethod
    def of_log(
        cls, subscribers: DataFrame, events: DataFrame, check_address: bool = True
    ) -> "Replay":
        """Build a replay from a raw event log, which may contain duplicates. Only rows it references are replayed."""
        requests = checkpoint(subscription_requests(events, check_address).distinct())
        email_flagged = flag_matching(
            subscribers, requests.selectExpr("address AS email"), "email", "named"
        )
        confirmed_ids = requests.filter(IS_ID_EVENT).selectExpr("subscriber_id AS id")
        flagged = flag_matching(email_flagged, confirmed_ids, "id", "clicked")
        affected = flagged.filter("named OR clicked")
        unaffected = flagged.filter("NOT (named OR clicked)")
        return cls(
            checkpoint(affected.select(*SUBSCRIBER_COLUMNS)),
            requests,
            unaffected.select(*SUBSCRIBER_COLUMNS),
        )

    @cached_property
    def _by_address(self) -> DataFrame:
        """Stored rows, submits and unsubscribes, with aggregates over the preceding and following entries per address."""
        events = self.requests.filter(IS_ADDRESS_EVENT).selectExpr(
            POSITION, "kind", "address", "subscriber_id", "product"
        )
        stored = _as_entries(self.subscribers.filter("email IS NOT NULL"))
        entries = events.unionByName(stored, allowMissingColumns=True)
        aggregates = {
            "previous": Running("max", "struct(position, kind, product)"),
            "ends": NEXT_UNSUBSCRIBE,
            "last_submit": Running(
                "max", "if(kind = 'submit', struct(position, product), NULL)", "after"
            ),
        }
        return checkpoint(
            with_running_aggregates(
                entries, "address", ["position", "subscriber_id"], aggregates
            )
        )

    @cached_property
    def _by_id(self) -> DataFrame:
        """Stored and created rows with their ``verified_at``, and confirms with an ``id_has_row`` flag."""
        # When several rows share an address, later submits apply only to the first.
        rows = (
            self._by_address.filter(f"kind = 'stored' OR {_CREATES_ROW}")
            .selectExpr("*", f"NOT {_ADDRESS_HAS_ROW} AS leads")
            .drop("previous")
            .unionByName(
                _as_entries(self.subscribers.filter("email IS NULL")),
                allowMissingColumns=True,
            )
        )
        confirms = self.requests.filter(IS_ID_EVENT).selectExpr(
            POSITION, "kind", "subscriber_id"
        )
        entries = rows.filter("subscriber_id IS NOT NULL").unionByName(
            confirms, allowMissingColumns=True
        )
        aggregates = {
            "next_confirm": NEXT_CONFIRM,
            "longest_lived": Running(
                "max",
                "if(kind <> 'confirm', struct(ends IS NULL AS forever, ends), NULL)",
            ),
        }
        return checkpoint(
            with_running_aggregates(entries, "subscriber_id", ["position"], aggregates)
            .unionByName(rows.filter("subscriber_id IS NULL"), allowMissingColumns=True)
            .selectExpr(
                *rows.columns,
                "stored.verified IS TRUE AS was_verified",
                "if(ends IS NULL OR next_confirm < ends, next_confirm, NULL) AS verified_at",
                "coalesce(longest_lived.forever OR longest_lived.ends > position, false) AS id_has_row",
            )
        )

    def rows_ever(self) -> DataFrame:
        """Return every stored or created row except ``bystanders``, with its first product, ``position`` and ``ends``."""
        return self._by_id.filter("kind <> 'confirm'")

    def repeat_submits(self) -> DataFrame:
        """Return the submits whose address already had a row, with ``switched`` and, if set, ``previous_product``."""
        # ``stay`` is the join key shared by an address's rows and submits up to the same unsubscribe.
        join_key = "struct(address, ends) AS stay"
        primary_rows = self.rows_ever().filter("leads AND last_submit IS NOT NULL")
        primary_rows = primary_rows.selectExpr(
            join_key, "product AS first_product", "was_verified", "verified_at"
        )
        repeats = self._by_address.filter(
            f"kind = 'submit' AND {_ADDRESS_HAS_ROW}"
        ).selectExpr("*", join_key)
        return lookup_join(repeats, primary_rows, "stay").selectExpr(
            "position",
            "ends",
            "product",
            f"{_verified_before('position')} AS switched",
            f"""CASE WHEN previous.kind = 'submit' AND {_verified_before("previous.position")} THEN previous.product
                     WHEN {_verified_before("position")} THEN first_product END AS previous_product""",
        )

    def errors(self) -> DataFrame:
        """Return the ``request_errors`` for this replay."""
        columns = ("kind", "address", "subscriber_id")
        unknown_addresses = self._by_address.filter(
            f"kind = 'unsubscribe' AND NOT {_ADDRESS_HAS_ROW}"
        )
        unknown_ids = self._by_id.filter("kind = 'confirm' AND NOT id_has_row")
        return request_errors(
            self.requests.filter(f"NOT ({IS_ADDRESS_EVENT} OR {IS_ID_EVENT})")
            .select("ts", "event_id", *columns)
            .union(unknown_addresses.select("position.*", *columns))
            .union(unknown_ids.select("position.*", *columns))
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each request: event_id, outcome and, for a switch, previous_product."""
        invalid_requests = self.requests.filter(
            "reject_reason IS NOT NULL OR kind NOT IN ('submit', 'confirm', 'unsubscribe')"
        )
        inserts_and_deletes = self._by_address.filter(
            f"{_CREATES_ROW} OR (kind = 'unsubscribe' AND {_ADDRESS_HAS_ROW})"
        )
        newly_verified = self.rows_ever().filter(
            "NOT was_verified AND verified_at IS NOT NULL"
        )
        confirms = (
            self._by_id.filter("kind = 'confirm' AND id_has_row")
            .select("position.event_id")
            .join(
                newly_verified.selectExpr(
                    "verified_at.event_id", "true AS verifies"
                ).distinct(),
                "event_id",
                "left",
            )
        )
        other_outcomes = (
            invalid_requests.selectExpr(
                "event_id", "if(kind = 'submit', 'rejected', 'ignored') AS outcome"
            )
            .union(
                inserts_and_deletes.selectExpr(
                    "position.event_id", "if(kind = 'submit', 'created', 'deleted')"
                )
            )
            .union(
                confirms.selectExpr(
                    "event_id", "if(verifies, 'verified', 'already_verified')"
                )
            )
            .union(self.errors().select("event_id", "error"))
        )
        repeat_outcomes = self.repeat_submits().selectExpr(
            "position.event_id",
            "if(switched, 'switched', 'reminded') AS outcome",
            "previous_product",
        )
        return repeat_outcomes.unionByName(other_outcomes, allowMissingColumns=True)

    def consent_changes(self) -> DataFrame:
        """Return the deltas to each subscriber_id's ``present`` and ``unconfirmed`` row counts at each ``ts``.

        Stored rows have a null timestamp, so they sort first.
        """
        row_history = self.rows_ever().selectExpr(
            "*", "int(kind = 'submit' OR stored.verified IS FALSE) AS waits"
        )
        deltas_expr = """stack(3, position.ts, 1, waits,
                            verified_at.ts, 0, -waits,
                            ends.ts, -1, if(verified_at IS NULL, -waits, 0)) AS (ts, present, unconfirmed)"""
        replayed = row_history.selectExpr("subscriber_id", deltas_expr).filter(
            "present = 1 OR ts IS NOT NULL"
        )
        unaffected = self.bystanders.selectExpr(
            "id", "NULL", "1", "int(verified IS FALSE)"
        )
        return replayed.union(unaffected).filter("subscriber_id IS NOT NULL")
