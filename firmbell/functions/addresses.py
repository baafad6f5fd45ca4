"""Column expressions for email and IP addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbell.functions.text import SPACE_CLASS, ColumnOrName

# Possessive quantifiers prevent backtracking on long spam values.
_EMAIL_PATTERN = rf"(?s)\A[^@{SPACE_CLASS}]++@(?=[^@{SPACE_CLASS}]++\z).[^.]*+\.."
_PORT_SUFFIX_PATTERN = r":[0-9][^:]*+\z"


def is_email(address: ColumnOrName) -> Column:
    """Check that the address matches text@text.text, with exactly one '@' and no whitespace. Null yields false."""
    return F.coalesce(F.regexp_like(address, F.lit(_EMAIL_PATTERN)), F.lit(False))


def request_key(ip: ColumnOrName) -> Column:
    """Return the rate limit key for a request: the client IP address without its port.

    The last group of an IPv6 address is also stripped if it starts with a digit, matching the rate limiter's behavior.
    """
    # Most addresses have no colon, and checking for one is much cheaper than running the regex.
    return F.coalesce(
        F.when(
            F.contains(ip, F.lit(":")), F.regexp_replace(ip, _PORT_SUFFIX_PATTERN, "")
        ),
        ip,
    )
