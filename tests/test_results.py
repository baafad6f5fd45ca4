"""Compare every entry point that has an exact result with its SQL or brute-force reference on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmbell.cli import discover_entry_points
from firmbell.jobs import duckdb_sql as jobs_sql
from firmbell.reports import duckdb_sql as reports_sql
from firmbell.streaming import duckdb_sql as streaming_sql
from tests import brute_force
from tests.support import (
    to_multiset,
    crawl_results,
    load_tables,
    run_sql,
    create_skew_session,
    write_tables,
)
from tests.tangled import generate_random_tables

ENTRY_POINTS = discover_entry_points()
SQL_REFERENCES = {
    name: getattr(module, name.upper())
    for module in (jobs_sql, reports_sql, streaming_sql)
    for name in ENTRY_POINTS
    if hasattr(module, name.upper())
} | {"catalogue_discovery_job": jobs_sql.DISCOVERED_WITHOUT_IDS}
BRUTE_FORCE_REFERENCES = {
    "subscription_state_job": brute_force.final_subscribers,
    "subscription_state_stream": brute_force.final_subscribers,
    "subscription_event_outcomes": brute_force.event_outcomes,
    "confirmation_outbox": brute_force.confirmation_mails,
    "weekly_subscriber_history": brute_force.weekly_history,
    "subscription_lifetimes": brute_force.lifetimes,
    "weekly_signup_funnel": brute_force.signup_funnel,
    "request_limit_job": brute_force.refused_windows,
    "unconsented_mail": brute_force.mail_without_consent,
    "pending_changes_job": brute_force.after_pending_changes,
    "live_notify_job": brute_force.notified_after_streams,
    "subscriber_history_job": lambda tables: brute_force.build_audited_subscribers(
        tables
    ).trail(),
    "catalogue_history_job": lambda tables: brute_force.build_audited_products(
        tables, crawl_results(tables)
    ).trail(),
}
TESTED_SEPARATELY = {"address_erasure_job", "finished_runs_report_job"}
JOBS_REJECTING_EMPTY_INPUT = {
    "browse_job",
    "catalogue_discovery_job",
    "weekly_tasks_job",
}
CASES = [
    (tables, name)
    for tables in ("odd", "tangled", "empty")
    for name in SQL_REFERENCES | BRUTE_FORCE_REFERENCES
    if not (tables == "empty" and name in JOBS_REJECTING_EMPTY_INPUT)
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = data_root / "odd"
    return {
        "odd": str(edge_case_dir if edge_case_dir.exists() else data_root / "sf0.01"),
        "tangled": write_tables(
            tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case. Cases run concurrently because tables this small leave most cores idle."""

    def run_case(tables, name):
        session = (
            create_skew_session(spark) if tables == "tangled" else spark.newSession()
        )
        return ENTRY_POINTS[name](session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_result_matches_reference(results, folders, tables, name):
    result = results[tables, name].result()
    if name == "catalogue_discovery_job":
        result = result.drop_columns("id")
    if name in SQL_REFERENCES:
        expected = run_sql(folders[tables], SQL_REFERENCES[name])
        assert result.column_names == expected.column_names
        assert to_multiset(result) == to_multiset(expected)
    if name in BRUTE_FORCE_REFERENCES:
        assert to_multiset(result) == to_multiset(
            BRUTE_FORCE_REFERENCES[name](load_tables(folders[tables]))
        )
    assert tables == "empty" or result.num_rows > 0


def test_only_approximations_and_models_lack_a_reference():
    for name in (
        ENTRY_POINTS.keys()
        - SQL_REFERENCES.keys()
        - BRUTE_FORCE_REFERENCES.keys()
        - TESTED_SEPARATELY
    ):
        assert name.startswith("approx_") or ".models." in ENTRY_POINTS[name].__module__
