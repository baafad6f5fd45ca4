"""Helpers for YYYY/M/D date strings and UTC calendar arithmetic on timestamps.

Timestamps are handled as epoch microseconds, so results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbell.functions.text import SPACE_CLASS, ColumnOrName

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATE_PATTERN = (
    rf"\A{SPACE_CLASS}*+([0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}){SPACE_CLASS}*+\z"
)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (as_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)


def date_literal(value: date) -> Column:
    """Return a literal date column."""
    return F.expr(f"DATE'{value.isoformat()}'")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY/M/D string, ignoring surrounding whitespace. Invalid input yields null."""
    hyphenated = F.replace(
        F.regexp_extract(text, _DATE_PATTERN, 1), F.lit("/"), F.lit("-")
    )
    return F.try_to_date(hyphenated)


def parse_date_lenient(text: ColumnOrName) -> Column:
    """Parse like ``parse_date``, but roll over out-of-range months and days, so 2025/2/30 becomes March 2."""
    parts = F.split(F.regexp_extract(text, _DATE_PATTERN, 1), "/")
    year, month, day = (F.get(parts, index).try_cast("int") for index in range(3))
    return F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
    )


def format_date(date_col: Column) -> Column:
    """Format a date for storage as YYYY/M/D, without leading zeros."""
    # Avoid regexp_replace: on a literal it is constant-folded during planning, using a buffer shared by concurrent writes.
    return F.replace(
        F.replace(date_col.cast("string"), F.lit("-0"), F.lit("-")),
        F.lit("-"),
        F.lit("/"),
    )


def is_newer(candidate_col: str, current_col: str) -> Column:
    """Check whether the date string in ``candidate_col`` supersedes the one in ``current_col``.

    Always true if the current date is null or empty. Otherwise both must parse and the candidate must be later.
    """
    is_later = F.coalesce(
        parse_date(candidate_col) > parse_date(current_col), F.lit(False)
    )
    return F.expr(f"coalesce({current_col}, '') = ''") | is_later


def period_index(
    timestamp_col: str, period_micros: int, offset_micros: int = 0
) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from epoch + ``offset_micros``."""
    micros_expr = f"(unix_micros({timestamp_col}) - {offset_micros}L)"
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {period_micros}L)) div {period_micros}L"
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp_col, DAY).cast("int"))


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    return F.trunc(to_utc_date(timestamp_col), "week")


def format_wait_time(minutes: str) -> Column:
    """Format a duration in minutes as 'in 45m', 'in 3h' or 'in 3h 12m'."""
    return F.expr(
        f"""
        concat_ws(' ', 'in',
                  if({minutes} >= 60, concat({minutes} div 60, 'h'), NULL),
                  if({minutes} < 60 OR {minutes} % 60 > 0, concat({minutes} % 60, 'm'), NULL))"""
    )
