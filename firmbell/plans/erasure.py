"""Find email addresses in the logs and pseudonymize those that do not belong to a current subscriber."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.functions.links import decode_component
from firmbell.operators.joins import lookup_join

_UNSUBSCRIBE_PATH = "/unsubscribe?email="
_QUERY = f"substring(url_path, {len(_UNSUBSCRIBE_PATH) + 1})"


class AddressLocation(NamedTuple):
    """SQL expressions that split a column into the raw address (``written``, null if absent), prefix and suffix."""

    written: str
    before: str = "''"
    after: str = "''"
    is_encoded: bool = False

    def is_filled(self) -> Column:
        """Check whether an address is present without decoding it."""
        return F.expr(f"coalesce({self.written} <> '', false)")

    def address(self) -> Column:
        """Return the address, URL-decoded if needed so that it can be matched against subscriber emails."""
        raw_address = F.expr(f"nullif({self.written}, '')")
        return decode_component(raw_address) if self.is_encoded else raw_address


# Columns that can contain an email address, by log. The first column of each log is its row id.
ADDRESS_LOCATIONS = {
    "subscription_events": {
        "address": AddressLocation("address"),
        "subscriber_id": AddressLocation(
            "if(contains(subscriber_id, '@'), subscriber_id, NULL)"
        ),
    },
    "subscriber_saves": {"email": AddressLocation("email")},
    "admin_commands": {
        "argument": AddressLocation("if(contains(argument, '@'), argument, NULL)")
    },
    "request_log": {
        "url_path": AddressLocation(
            f"if(startswith(url_path, '{_UNSUBSCRIBE_PATH}'), substring_index({_QUERY}, '&', 1), NULL)",
            before=f"'{_UNSUBSCRIBE_PATH}'",
            after=f"substring({_QUERY}, length(substring_index({_QUERY}, '&', 1)) + 1)",
            is_encoded=True,
        )
    },
}


def get_address_status(subscribers: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return subscriber addresses as ``found``, with ``is_current`` for current rows and ``left_at`` for ended ones."""
    current = subscribers.selectExpr("email AS found", "true AS is_current")
    left_at = "timestamp_micros(position.micros) AS left_at"
    ended = transitions.filter("after IS NULL").selectExpr(
        "before.email AS found", left_at
    )
    return current.unionByName(ended, allowMissingColumns=True).filter(
        "found IS NOT NULL"
    )


def pseudonymize_address(secret: str) -> Column:
    """Hash the address in the ``found`` column into a token. The secret prevents dictionary attacks."""
    return F.concat(
        F.lit("erased-"), F.sha2(F.concat(F.lit(secret), F.sha2("found", 256)), 256)
    )


def _extract_address(df: DataFrame, location: AddressLocation) -> DataFrame:
    """Keep rows with an address at ``location`` and extract it into the ``found`` column."""
    return df.filter(location.is_filled()).withColumn("found", location.address())


def logged_addresses(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return (log_name, row_id, column_name, found) for each address in the logs, including duplicate rows."""
    address_dfs = (
        _extract_address(logs[log], location).select(
            F.lit(log), logs[log].columns[0], F.lit(column), "found"
        )
        for log, locations in ADDRESS_LOCATIONS.items()
        for column, location in locations.items()
    )
    return reduce(DataFrame.union, address_dfs).toDF(
        "log_name", "row_id", "column_name", "found"
    )


def addresses_to_erase(logged: DataFrame, address_status: DataFrame) -> DataFrame:
    """Return (found, left_at) for each distinct address in ``logged_addresses`` that has no current subscriber."""
    combined = logged.selectExpr("found", "true AS is_logged").unionByName(
        address_status, allowMissingColumns=True
    )
    merged = combined.groupBy("found").agg(
        *(F.max(name).alias(name) for name in ("is_logged", "is_current", "left_at"))
    )
    return merged.filter("is_logged AND is_current IS NOT TRUE").select(
        "found", "left_at"
    )


def token_locations(logged: DataFrame, to_erase: DataFrame, secret: str) -> DataFrame:
    """Return (log_name, row_id, column_name, left_at, token) for each distinct occurrence of an erased address."""
    locations = lookup_join(logged, to_erase, "found", "inner").withColumn(
        "token", pseudonymize_address(secret)
    )
    return locations.drop("found").distinct()


def redact_log(log: str, df: DataFrame, to_erase: DataFrame, secret: str) -> DataFrame:
    """Return the full log with ``addresses_to_erase`` replaced by tokens. Rows without an address are not shuffled."""
    for column, location in ADDRESS_LOCATIONS[log].items():
        replacement = F.concat(
            F.expr(location.before),
            pseudonymize_address(secret),
            F.expr(location.after),
        )
        flagged = lookup_join(
            _extract_address(df, location),
            to_erase.selectExpr("found", "true AS erased"),
            "found",
        )
        redacted = flagged.withColumn(
            column, F.when(F.col("erased"), replacement).otherwise(F.col(column))
        )
        df = df.filter(~location.is_filled()).union(redacted.select(*df.columns))
    return df
