"""Admin command definitions, validation and result reporting."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import skew_safe_left_join
from firmbell.settings import TEST_ROW_MARKER

ID_OR_EMAIL = "if(contains(argument, '@'), 'email', 'id')"


class Command(NamedTuple):
    """An action on the rows whose identifier, selected by the SQL expression ``matched_by``, equals the argument.

    A patch sets ``column`` to the SQL expression ``value``. A patch without a column is a read-only lookup.
    """

    action: str
    matched_by: str
    column: str | None = None
    value: str = "NULL"

    def changes_rows(self) -> bool:
        """Return whether the command updates or deletes rows."""
        return self.action == "delete" or self.column is not None


# The resets set a subscriber's version or date earlier than any release, which lets an operator trigger an email.
SUBSCRIBER_COMMANDS = {
    "verify": Command("patch", ID_OR_EMAIL, "verified", "true"),
    "make_donor": Command("patch", "'id'", "donator", "true"),
    "reset_version": Command("patch", "'email'", "givenversion", "'1.0.0'"),
    "reset_date": Command("patch", ID_OR_EMAIL, "givendate", "'2000/1/14'"),
    "delete_subscriber": Command("delete", ID_OR_EMAIL),
    "find_subscriber": Command("patch", ID_OR_EMAIL),
}
PRODUCT_COMMANDS = {
    "clear_version": Command("patch", "'id'", "heldversion"),
    "delete_product": Command("delete", "'id'"),
    "find_product": Command("patch", "'model'"),
}


def filter_commands_by_name(admin_commands: DataFrame, *names: str) -> DataFrame:
    """Return the distinct (command_id, command, argument) rows for the given command names."""
    return (
        admin_commands.filter(F.col("command").isin(*names))
        .select("command_id", "command", "argument")
        .distinct()
    )


def validate_commands(admin_commands: DataFrame) -> DataFrame:
    """Add a ``refusal`` column with the reason a command is rejected before execution, or null if it is valid."""
    valid_names = ", ".join(
        f"'{name}'" for name in SUBSCRIBER_COMMANDS | PRODUCT_COMMANDS
    )
    rejection_reason = f"""CASE WHEN command NOT IN ({valid_names}) THEN 'unknown command'
                       WHEN argument IS NULL OR (argument = '' AND command NOT IN ('clear_version', 'delete_product'))
                       THEN 'missing argument'
                       WHEN command = 'delete_subscriber' AND argument = '{TEST_ROW_MARKER}' THEN 'the test row is protected'
                  END"""
    return admin_commands.withColumn("refusal", F.expr(rejection_reason))


def command_errors(
    commands: DataFrame, default_error: str = "no such row"
) -> DataFrame:
    """Return an error row for each command from ``validate_commands``, using ``default_error`` if it was not rejected."""
    return commands.selectExpr(
        "command_id",
        "command",
        "argument",
        f"coalesce(refusal, '{default_error}') AS error",
    )


def command_results(commands: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per command and matched id, or a single row with an ``error`` if the command matched nothing."""
    command_details = commands.select("command_id", "command", "argument", "refusal")
    joined = skew_safe_left_join(
        command_details, matches.distinct().withColumn("met", F.lit(True)), "command_id"
    )
    error_expr = "if(met, NULL, coalesce(refusal, 'no such row')) AS error"
    return joined.selectExpr("command_id", "command", "argument", "id", error_expr)
