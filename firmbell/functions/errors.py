"""Classify verbose browser error messages into short error classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbell.functions.text import trim_whitespace

DATA_MISSING = "table data missing"
CONTENT_FAILED = "content check failed"

# Maps each error class to substrings that must all appear in the message. The first match wins.
ERROR_CLASSES = {
    "timeout exceeded": ("Timeout", "exceeded"),
    "too many redirects": ("ERR_TOO_MANY_REDIRECTS",),
    "DNS error/link dead": ("net::ERR_NAME_NOT_RESOLVED",),
    DATA_MISSING: ("Version or date information not found",),
    CONTENT_FAILED: ("page.waitForSelector",),
}
_ERROR_EXCERPT_LENGTH = 50


def classify_known_error(error_col: str) -> Column:
    """Return the error class matching the message in ``error_col``, or null if none matches."""
    when_clauses = (
        "WHEN "
        + " AND ".join(
            f"contains({error_col}, '{substring}')" for substring in substrings
        )
        + f" THEN '{name}'"
        for name, substrings in ERROR_CLASSES.items()
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def error_class(status_col: str, error_col: str) -> Column:
    """Return a short failure reason for use in reports, or null if the fetch did not fail."""
    excerpt = F.substring(
        trim_whitespace(F.substring_index(error_col, "\n", 1)), 1, _ERROR_EXCERPT_LENGTH
    )
    return F.coalesce(
        classify_known_error(error_col),
        F.concat(F.lit("unexpected error: "), excerpt, F.lit("...")),
        F.expr(
            f"CASE {status_col} WHEN 'empty_cell' THEN '{DATA_MISSING}' WHEN 'no_table' THEN '{CONTENT_FAILED}' END"
        ),
    )
