"""Test the daily jobs' outputs, failure recovery and rerun behaviour."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from firmbell.jobs.admin import patch_subscribers
from firmbell.jobs.daily import (
    OUTBOX,
    UNCAPPED_OUTBOX,
    daily_tasks_job,
    notification_outbox,
    notify_job,
    notify_rerun_job,
    release_backfill,
    release_update_job,
    send_recovery_job,
)
from firmbell.jobs.summary import run_report_job
from firmbell.sources.warehouse import SNAPSHOT, Warehouse
from tests.support import (
    TODAY,
    ago,
    to_multiset,
    command,
    failing_write,
    make_fetch,
    collect_as_dict,
    product,
    make_release_page,
    make_send,
    make_subscriber,
    values,
    write_tables,
)

YESTERDAY = TODAY - timedelta(days=1)
COUNTER_COLUMNS = ("job", "total", "success", "errors", "deleted")


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("daily"),
        products=[
            product("p1", "Alpha"),
            product("p2", "Beta"),
            product("p3", "Gamma", None),
        ],
        crawl_pages=[
            make_fetch("p1", make_release_page("1.5", "2025/10/1"), YESTERDAY),
            make_fetch("p1", error="Timeout exceeded"),
            make_fetch("p1", make_release_page("2.0", "2025/10/5"), attempt=2),
            make_fetch("p2", "<p>gone</p>"),
        ],
        subscribers=[
            make_subscriber("dummy", "Alpha", email="shared@mail.example"),
            make_subscriber(
                "a",
                "Alpha",
                verified=False,
                signupdate="2025/10/4",
                email="shared@mail.example",
            ),
            make_subscriber("b", "Alpha"),
            make_subscriber("c", "Alpha", verified=False, signupdate="2025/10/5"),
            make_subscriber("d", "Alpha", "2025/9/1"),
            make_subscriber("e", "Beta", email="shared@mail.example"),
            make_subscriber("f", "Unknown"),
            make_subscriber("g", "Beta"),
            make_subscriber("z", "Beta", donator=True),
        ],
        send_log=[
            make_send("b", ago(days=2)),
            make_send("b", ago(days=1), ok=False, error="mailbox full"),
        ],
    )


def test_release_update_writes_table_snapshot_and_report(spark, data, output):
    with failing_write(SNAPSHOT):
        release_update_job(spark, data, output)
    assert not Warehouse(spark, data, output).holds("products")

    outcomes = to_multiset(release_update_job(spark, data, output))
    assert to_multiset(release_update_job(spark, data, output)) == outcomes
    warehouse = Warehouse(spark, data, output)
    assert collect_as_dict(warehouse.read("products"), "id", "heldversion") == {
        "p1": "2.0",
        "p2": "1.0",
        "p3": "1.0",
    }
    assert to_multiset(warehouse.read(SNAPSHOT)) == to_multiset(
        warehouse.read("products")
    )
    assert to_multiset(
        warehouse.read_history("run_summary").select(*COUNTER_COLUMNS)
    ) == to_multiset([("release_update", 3, 1, 1, None)])
    assert collect_as_dict(warehouse.read("run_details"), "id", "detail") == {
        "p1": "1.0 -> 2.0",
        "p2": "content check failed",
    }


def test_release_update_skips_snapshot_when_unchanged(spark, data, output):
    release_update_job(spark, data, output, TODAY + timedelta(days=1))
    assert not Warehouse(spark, data, output).versions(SNAPSHOT)


def test_notify_stops_at_send_cap(spark, data, output):
    with failing_write(OUTBOX):
        notify_job(spark, data, output, cap=2)
    notify_job(spark, data, output, cap=2)
    outcomes = collect_as_dict(notify_job(spark, data, output, cap=2), "id", "outcome")
    expected_processed = {"z": "sent", "a": "expired", "b": "send_failed", "c": "sent"}
    assert outcomes == expected_processed | dict.fromkeys("defg", "not_reached")

    warehouse = Warehouse(spark, data, output)
    assert values(warehouse.read_log(OUTBOX), "id") == ["c", "z"]
    last_contacted = collect_as_dict(
        warehouse.read("subscribers"), "id", "lastcontacted"
    )
    assert last_contacted == dict.fromkeys([*"bdfg", "dummy"]) | dict.fromkeys(
        "cz", "2025/10/6"
    )
    assert to_multiset(
        warehouse.read("run_summary").select(*COUNTER_COLUMNS)
    ) == to_multiset([("notify", 9, 2, 1, 1)])
    assert (
        collect_as_dict(warehouse.read("run_details"), "id", "status")
        == expected_processed
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"cap": 1}, {"z": "sent", "a": "not_reached"}),
        ({"cap": 5, "already_sent": 5}, {"z": "not_reached"}),
        (
            {"cap": 1, "evaluate_all": True},
            {"a": "expired", "c": "not_reached", "f": "product_not_found"},
        ),
        (
            {"require_verified": True, "expiry_hours": 60},
            {"a": "unconfirmed", "c": "unconfirmed", "g": "sent"},
        ),
    ],
)
def test_notification_options(spark, data, options, expected):
    assert (
        expected.items()
        <= collect_as_dict(notify_job(spark, data, **options), "id", "outcome").items()
    )


def test_notify_makes_no_changes_with_empty_catalogue(spark, tmp_path, output):
    data = write_tables(
        tmp_path, subscribers=[make_subscriber("a", "Alpha", verified=False)]
    )
    notify_job(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert to_multiset(
        warehouse.read("run_summary").select(*COUNTER_COLUMNS)
    ) == to_multiset([("notify", 0, 0, 0, 0)])
    assert not warehouse.holds("subscribers") and not warehouse.versions(OUTBOX)


def test_notify_rerun_processes_next_subscribers(spark, data, output):
    rerun_outcomes = collect_as_dict(
        notify_rerun_job(spark, data, output, cap=2), "id", "second_outcome"
    )
    assert {
        "a": None,
        "b": "send_failed",
        "c": "up_to_date",
        "g": "sent",
    }.items() <= rerun_outcomes.items()
    warehouse = Warehouse(spark, data, output)
    assert values(warehouse.read_log(OUTBOX), "id") == ["c", "g", "z"]
    assert values(warehouse.read_history("run_summary"), "success") == [1, 2]


def test_reset_date_command_triggers_resend(spark, tmp_path, output):
    tables = {
        "products": [product("p1", "Alpha")],
        "subscribers": [make_subscriber("a", "Alpha"), make_subscriber("b", "Alpha")],
    }
    data = write_tables(tmp_path, admin_commands=[command("reset_date", "a")], **tables)
    notify_job(spark, data, output)
    patch_subscribers(spark, data, output)
    notify_job(spark, data, output, run_number=2)
    assert values(Warehouse(spark, data, output).read_log(OUTBOX), "id") == [
        "a",
        "a",
        "b",
    ]


def test_daily_tasks_resume_after_stage_failure(spark, data, output):
    with failing_write("subscribers_changes"):
        daily_tasks_job(spark, data, output)
    resumed_df = daily_tasks_job(spark, data, output)
    assert to_multiset(resumed_df) == to_multiset(daily_tasks_job(spark, data))
    warehouse = Warehouse(spark, data, output)
    versions = collect_as_dict(warehouse.read_log(OUTBOX), "id", "heldversion")
    assert versions == dict.fromkeys("cd", "2.0") | dict.fromkeys("egz", "1.0")
    assert values(warehouse.read_history("run_summary"), "job") == [
        "notify",
        "release_update",
    ]


def test_outbox_deduplicates_by_subscriber_and_release(spark, data, output):
    assert to_multiset(notification_outbox(spark, data, output)) == to_multiset(
        notification_outbox(spark, data, output)
    )
    assert values(
        Warehouse(spark, data, output).read_log(UNCAPPED_OUTBOX), "id"
    ) == list("bcegz")
    release_update_job(spark, data, output)
    notification_outbox(spark, data, output)
    assert values(
        Warehouse(spark, data, output).read_log(UNCAPPED_OUTBOX), "id"
    ) == list("bbccdegz")


def test_backfill_logs_each_update_once(spark, data, output):
    with failing_write("products_changes"):
        release_backfill(spark, data, output)
    assert release_backfill(spark, data, output).count() == 2
    assert release_backfill(spark, data, output).count() == 0
    warehouse = Warehouse(spark, data, output)
    assert collect_as_dict(
        warehouse.read_log("release_log"), "run_date", "new_version"
    ) == {YESTERDAY: "1.5", TODAY: "2.0"}
    assert collect_as_dict(warehouse.read("products"), "id", "helddate") == {
        "p1": "2025/10/5",
        "p2": "2025/9/1",
        "p3": None,
    }


def test_completed_run_rejects_different_options(spark, data, output):
    notify_job(spark, data, output, cap=1)
    with pytest.raises(ValueError, match="already finished"):
        notify_job(spark, data, output, cap=160)
    summary_df = Warehouse(spark, data, output).read("run_summary")
    assert values(summary_df, "usage") == ["1/200 daily emails used (resets in 12h)"]


def test_recovery_requires_logged_send_and_prevents_duplicate_email(
    spark, tmp_path, output
):
    release_fields = {"product": "Alpha", "sentversion": "1.0"}
    data = write_tables(
        tmp_path,
        products=[product("p1", "Alpha", "2025/10/4")],
        subscribers=[
            make_subscriber(
                id, "Alpha", lastcontacted="2025/10/06" if id == "b" else None
            )
            for id in "abcdef"
        ],
        send_log=[
            make_send("a", ago(hours=60), **release_fields),
            make_send("b", ago(days=1), **release_fields),
            make_send("c", ago(hours=60, microseconds=1), **release_fields),
            make_send("d", ago(hours=1), ok=False, **release_fields),
            make_send("e", ago(microseconds=-1), **release_fields),
            make_send("f", ago(hours=1), product="Alpha", sentversion="0.9"),
        ],
    )
    recovered_df = send_recovery_job(spark, data, output).filter("recovered")
    assert collect_as_dict(recovered_df, "id", "lastcontacted") == {
        "a": "2025/10/4",
        "b": "2025/10/06",
    }
    assert send_recovery_job(spark, data, output).filter("recovered").isEmpty()
    assert values(
        notify_job(spark, data, output).filter("outcome = 'up_to_date'"), "id"
    ) == ["a", "b"]


def test_report_messages(spark, tmp_path, output):
    data = write_tables(
        tmp_path,
        products=[product("p1", "Alpha")],
        subscribers=[
            *(make_subscriber(id, "Alpha", donator=id == "k") for id in "abcdefghijk"),
            make_subscriber("x", None),
        ],
        send_log=[make_send("a", ago(hours=12)), make_send("a", ago(hours=13))],
    )
    run_report_job(spark, data, output)
    messages_df = (
        Warehouse(spark, data, output)
        .read_history("report_messages")
        .filter("job = 'notify'")
    )
    texts = collect_as_dict(messages_df, "message", "text")
    assert texts[1].splitlines()[:8] == [
        *("Results of notify", "total: 12", "success: 11", "errors: 1", "deleted: 0"),
        *(
            "usage: 12/200 daily emails used (resets in 12h)",
            "Details",
            "k | Alpha | sent | N/A | 1.0",
        ),
    ]
    assert texts[2] == "j | Alpha | sent | N/A | 1.0"
    assert texts[3] == "Errors\nx | N/A | product_not_found | N/A | N/A"


def test_report_tolerates_usage_lookup_and_message_write_failures(
    spark, data, output, monkeypatch
):
    def raise_spark_error(*_):
        raise PySparkException("the log is away")

    monkeypatch.setattr(
        "firmbell.plans.run_reports.sent_earlier_that_day", raise_spark_error
    )
    failing_df = spark.range(1).selectExpr("string(raise_error('broken'))")
    monkeypatch.setattr("firmbell.jobs.summary.message_texts", lambda lines: failing_df)
    summary_df = run_report_job(spark, data, output).filter(
        "job = 'notify' AND section = 'summary'"
    )
    assert collect_as_dict(summary_df, "line", "item") == {
        1: "total",
        2: "success",
        3: "errors",
        4: "deleted",
    }
    warehouse = Warehouse(spark, data, output)
    assert warehouse.holds("run_summary") and not warehouse.holds("report_messages")
