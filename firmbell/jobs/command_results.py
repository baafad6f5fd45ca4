"""What each operator command hit or found at its moment, kept true as late rows rewrite the past.

The table is written whole once. Later runs answer only the new commands and those that the journals have news of, such
as a lookup that now finds a row whose save arrived late, and write the answers that differ.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from firmbell.jobs.applied import APPLIED_COMMANDS
from firmbell.jobs.journal import Journal, publish_changes
from firmbell.operators.joins import keep_few
from firmbell.operators.merge import changes_between
from firmbell.plans.commands import command_results
from firmbell.plans.revisions import met_by
from firmbell.plans.steps import Turn, command_steps
from firmbell.sources.schemas import TABLE_KEYS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse, changes_of

RESULTS = "command_results"


def _answers(commands: DataFrame, transitions: Sequence[DataFrame]) -> DataFrame:
    hits = (
        met_by(of_table, Turn.COMMAND, "command_id").select("command_id", "before.id")
        for of_table in transitions
    )
    no_hits = commands.selectExpr("command_id", "string(NULL) AS id").limit(0)
    return command_results(commands, reduce(DataFrame.union, hits, no_hits))


def _in_question(
    warehouse: Warehouse, journals: Sequence[Journal], written: str
) -> DataFrame | None:
    """The commands whose answers may have changed since the run with that folder; None if nothing has been applied."""
    named = []
    if parts := warehouse.versions_after(APPLIED_COMMANDS.name, written):
        named.append(
            warehouse.read_versions(APPLIED_COMMANDS.name, parts).select(
                "command_id", "issued_at"
            )
        )
    for journal in journals:
        if (news := journal.news_after(written)) is not None:
            replayed = met_by(news, Turn.COMMAND, "command_id")
            named.append(
                replayed.selectExpr(
                    "command_id", "timestamp_micros(position.micros) AS issued_at"
                )
            )
    if not named:
        return None
    wanted = checkpoint(reduce(DataFrame.union, named).distinct())
    return checkpoint(
        keep_few(APPLIED_COMMANDS.near(warehouse, wanted), wanted, "command_id")
    )


def revise_command_results(warehouse: Warehouse, journals: Sequence[Journal]) -> None:
    """Bring the results up to date with all commands that any job has carried out on the tables of these journals."""
    if not warehouse.holds(APPLIED_COMMANDS.name):
        return
    journals = [journal for journal in journals if warehouse.holds(journal.name)]
    if not (written := warehouse.last_written(RESULTS)):
        answers = _answers(
            warehouse.read_log(APPLIED_COMMANDS.name),
            [journal.transitions() for journal in journals],
        )
        warehouse.publish(RESULTS, {RESULTS: answers})
    elif (commands := _in_question(warehouse, journals, written)) is not None:
        caused = [
            journal.caused_by(command_steps(journal.table, commands))
            for journal in journals
        ]
        held = keep_few(warehouse.read(RESULTS), commands, "command_id")
        changes = warehouse.as_changes(
            changes_between(held, _answers(commands, caused), TABLE_KEYS[RESULTS])
        )
        publish_changes(warehouse, RESULTS, {changes_of(RESULTS): changes})
