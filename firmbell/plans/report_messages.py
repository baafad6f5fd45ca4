"""Format run reports as chat messages: the summary with the first page of details, further pages, then errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.ordering import number_rows_in_groups
from firmbell.plans.run_reports import SUMMARY_ITEMS, RunReport
from firmbell.settings import REPORT_PAGE_LINES

# The errors message is unbounded, so its text is stored in chunks of this many lines.
_LINES_PER_PART = 1000


def build_report_lines(
    report: RunReport, page_size: int = REPORT_PAGE_LINES
) -> DataFrame:
    """Flatten persisted reports into one row per line: run, job, section, line, message, item, model, outcome,
    old_version and value. Line and message numbers start at 1 for each run and job."""
    items = ", ".join(
        f"struct('{name}' AS item, string({name}) AS value)" for name in SUMMARY_ITEMS
    )
    summary_lines = report.summary.selectExpr(
        "run",
        "job",
        f"posexplode(filter(array({items}), entry -> entry.value IS NOT NULL)) AS (place, entry)",
    ).selectExpr(
        "run",
        "job",
        "'summary' AS section",
        "place + 1L AS line",
        "1L AS message",
        "entry.*",
    )

    details = report.details.selectExpr(
        "run",
        "job",
        "if(is_error, 'error', 'detail') AS section",
        "if(job = 'discovery', model, id) AS item",
        "model",
        "status AS outcome",
        "old_version",
        "value",
        "donor",
        "struct(run, job, is_error) AS list",
    )
    numbered = number_rows_in_groups(
        details, "list", [F.desc("donor"), F.asc_nulls_last("item")], "line", "lines"
    )
    detail_counts = report.details.groupBy("run", "job").agg(
        F.expr("count_if(NOT is_error) AS details")
    )
    message_number = f"if(section = 'detail', (line - 1) div {page_size} + 1, greatest(details - 1, 0) div {page_size} + 2)"
    # The counts have one row per run and job, so they are small enough to broadcast.
    paginated = numbered.join(F.broadcast(detail_counts), ["run", "job"]).withColumn(
        "message", F.expr(message_number)
    )
    return summary_lines.unionByName(paginated, allowMissingColumns=True).select(
        "run",
        "job",
        "section",
        "line",
        "message",
        "item",
        "model",
        "outcome",
        "old_version",
        "value",
    )


def message_texts(lines: DataFrame) -> DataFrame:
    """Render ``build_report_lines`` output as sorted (run, job, message, part, text) rows. Null cells show as 'N/A'."""
    cells = ", ".join(
        f"coalesce({name}, 'N/A')"
        for name in ("item", "model", "outcome", "old_version", "value")
    )
    heading = "if(section = 'summary', concat('Results of ', job), if(section = 'detail', 'Details', 'Errors'))"
    rendered = lines.selectExpr(
        "run",
        "job",
        "message",
        f"if(section = 'error', (line - 1) div {_LINES_PER_PART}, 0) + 1 AS part",
        f"""struct(section <> 'summary', line, concat_ws('\\n', if(line = 1, {heading}, NULL),
                   if(section = 'summary', concat(item, ': ', value), concat_ws(' | ', {cells}))) AS text) AS shown""",
    )
    text = F.expr("array_join(sort_array(collect_list(shown)).text, '\\n') AS text")
    return (
        rendered.groupBy("run", "job", "message", "part")
        .agg(text)
        .orderBy("run", "job", "message", "part")
    )
