"""Tests for audit trails, the email address erasure that depends on them, and finished-run reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmbell.jobs.daily import daily_tasks_job, notify_job, release_backfill
from firmbell.jobs.erasure import address_erasure_job
from firmbell.jobs.history import catalogue_history_job, subscriber_history_job
from firmbell.jobs.summary import finished_runs_report_job
from firmbell.plans.erasure import ADDRESS_LOCATIONS
from firmbell.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    add_file,
    ago,
    to_multiset,
    command,
    make_event,
    failing_write,
    make_fetch,
    load_tables,
    collect_as_dict,
    product,
    make_release_page,
    make_request,
    saved,
    make_send,
    make_subscriber,
    values,
    write_tables,
)
from tests.tangled import generate_random_tables

# Synthetic query strings, some intentionally malformed.
UNSUBSCRIBE_QUERIES = [
    *(
        "u700%40x.example",
        "U700%40x.example",
        "u700@x.example&a=1&b=2",
        "gone+1%40x.example&a=1",
        "%C3%A9%40y.example",
    ),
    *(
        "%C3%40x.example",
        "50%@x.example",
        "%EF%BF%BD@x.example",
        "%-1@x.example",
        "&a=1",
        "",
    ),
]


def the_trail_has_what_other_jobs_and_operators_changed(spark, folder, output):
    signup = make_event("submit", ago(days=5), "b@mail.example", "b", "Alpha")
    initial_tables = {
        "products": [product("p1", "Alpha")],
        "subscribers": [make_subscriber("a", "Alpha")],
    }
    data = write_tables(folder, subscription_events=[signup], **initial_tables)
    subscriber_history_job(spark, data, output)
    notify_job(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    warehouse.publish(
        "repair",
        {"subscribers": warehouse.read("subscribers").replace("Alpha", "Beta")},
    )

    expected = [
        ("a", 1, "stored", "Alpha", "0.9", None, ago(), False),
        ("a", 2, "notify", "Alpha", "1.0", ago(), ago(), False),
        ("a", 3, "other_job", "Beta", "1.0", ago(), ago(hours=-1), False),
        ("a", 4, "reset_version", "Beta", "1.0.0", ago(hours=-1), None, False),
        ("b", 1, "submit", "Alpha", "1.0", ago(days=5), ago(), True),
    ]
    for _ in range(2):
        history_df = subscriber_history_job(
            spark, data, output, "reset_version", "a@mail.example", ago(hours=-1)
        )
        columns = (
            "id",
            "revision",
            "cause",
            "mobo",
            "givenversion",
            "valid_from",
            "valid_until",
            "deleted",
        )
        assert to_multiset(history_df.select(*columns)) == to_multiset(expected)


def an_earlier_success_that_arrives_late_takes_the_place_of_a_retry(
    spark, folder, output
):
    retry = make_fetch(
        "p1", make_release_page("3.0", "2025/10/5"), attempt=2, fetched_at=ago(hours=1)
    )
    data = write_tables(folder, products=[product("p1", "Alpha")], crawl_pages=[retry])
    assert values(catalogue_history_job(spark, data, output), "heldversion") == [
        "1.0",
        "3.0",
    ]
    add_file(
        data,
        "crawl_pages",
        [
            make_fetch(
                "p1", make_release_page("2.0", "2025/10/4"), fetched_at=ago(hours=2)
            )
        ],
    )
    history_df = catalogue_history_job(
        spark, data, output, "delete_product", "p1"
    ).select("heldversion", "cause", "deleted")
    assert to_multiset(history_df) == to_multiset(
        [("1.0", "stored", False), ("2.0", "crawl", True)]
    )
    assert Warehouse(spark, data, output).read("products").isEmpty()


def missed_days_keep_their_order_behind_a_newer_save(spark, folder, output):
    # The lexicographic order of these versions is the reverse of their chronological order.
    releases = {
        4: ("9.0", "2025/10/1"),
        3: ("10.0", "2025/10/2"),
        2: ("1.1", "2025/10/3"),
    }
    pages = [
        make_fetch(
            "p1",
            make_release_page(*release),
            ago(days=days).date(),
            fetched_at=ago(days=days),
        )
        for days, release in releases.items()
    ]
    data = write_tables(
        folder, product_saves=[saved(product("p1", "Alpha"), ago(hours=1))]
    )
    catalogue_history_job(spark, data, output)
    add_file(data, "crawl_pages", pages)
    release_backfill(spark, data, output)
    history_df = catalogue_history_job(spark, data, output).select(
        "revision", "cause", "heldversion"
    )
    assert to_multiset(history_df) == to_multiset(
        [
            (1, "save", "1.0"),
            (2, "crawl", "9.0"),
            (3, "crawl", "10.0"),
            (4, "crawl", "1.1"),
        ]
    )
    assert values(Warehouse(spark, data, output).read("products"), "heldversion") == [
        "1.1"
    ]


def addresses_without_a_subscriber_give_way_to_tokens(spark, folder, output):
    tables = generate_random_tables(seed=7)
    clicks = [
        make_request("10.0.0.1", ago(), url_path=f"/unsubscribe?email={query}")
        for query in UNSUBSCRIBE_QUERIES
    ]
    # The generated logs use random IDs below 5,000, so start there to avoid collisions.
    tables["request_log"] += 2 * [
        click | {"request_id": id} for id, click in enumerate(clicks, 5000)
    ]
    tables["subscription_events"].append(
        make_event("confirm", ago(), "one@y.example", "other@y.example", event_id=5000)
    )
    tables = load_tables(data := write_tables(folder, **tables))
    erased = {
        row[:3]: row[3:]
        for row in to_multiset(address_erasure_job(spark, data, output)).elements()
    }
    expected = brute_force.erased_addresses(tables)
    assert {(*location, left_at) for location, (left_at, _) in erased.items()} == {
        row[:4] for row in expected
    }

    address_tokens = {(row[4], erased[row[:3]][1]) for row in expected}
    assert (
        len(address_tokens)
        == len(dict(address_tokens))
        == len({token for _, token in address_tokens if "@" not in token})
    )

    def get_expected_value(log, row, column):
        if not (erasure := erased.get((log, next(iter(row.values())), column))):
            return row[column]
        _, *query_suffix = row[column].partition("&")
        return (
            "".join(["/unsubscribe?email=", erasure[1], *query_suffix])
            if column == "url_path"
            else erasure[1]
        )

    assert address_erasure_job(spark, data, output).count() == len(expected)
    for log in ADDRESS_LOCATIONS:
        cleaned_df = Warehouse(spark, data, output).read_log(f"cleaned_{log}")
        assert to_multiset(cleaned_df) == to_multiset(
            [get_expected_value(log, row, column) for column in row]
            for row in tables[log]
        )
    assert load_tables(data) == tables


def erasure_writes_no_erased_address_and_heeds_late_rows_without_applying_them(
    spark, folder, output
):
    def erase_and_collect_left_at():
        erased_df = address_erasure_job(spark, data, output)
        return collect_as_dict(
            erased_df.filter("log_name = 'admin_commands'"), "row_id", "left_at"
        )

    deletions = [
        command("delete_subscriber", f"{id}@mail.example", ago(hours=2))
        for id in ("gone", "back")
    ]
    data = write_tables(
        folder,
        subscribers=[make_subscriber(id, "A") for id in ("gone", "back")],
        admin_commands=deletions,
    )
    assert erase_and_collect_left_at() == {
        row["command_id"]: ago(hours=2) for row in deletions
    }
    written_rows = [
        pq.read_table(file).to_pylist() for file in Path(output).rglob("*.parquet")
    ]
    assert "erased-" in str(written_rows) and "@" not in str(written_rows)

    subscriber_history_job(spark, data, output)
    add_file(
        data,
        "subscription_events",
        [make_event("unsubscribe", ago(hours=7), "gone@mail.example")],
    )
    add_file(
        data, "subscriber_saves", [saved(make_subscriber("back", "A"), ago(hours=1))]
    )
    assert erase_and_collect_left_at() == {deletions[0]["command_id"]: ago(hours=7)}
    assert Warehouse(spark, data, output).read("subscribers").isEmpty()
    subscriber_history_job(spark, data, output)
    assert erase_and_collect_left_at() == {deletions[0]["command_id"]: ago(hours=7)}


def reports_name_those_who_were_really_mailed(spark, folder, output):
    data = write_tables(
        folder,
        products=[product("p1", "Alpha")],
        subscribers=[make_subscriber(id, "Alpha") for id in "abc"],
        crawl_pages=[make_fetch("p1", make_release_page("2.0", "2025/10/5"))],
    )
    assert finished_runs_report_job(spark, data, output).isEmpty()
    daily_tasks_job(spark, data, output, cap=1)
    first_report = to_multiset(finished_runs_report_job(spark, data, output))
    notify_job(spark, data, output, cap=1, run_number=2)
    for _ in range(2):
        report_df = finished_runs_report_job(spark, data, output)
    assert to_multiset(report_df.filter("run_number < 3")) == first_report
    details_df = report_df.filter("section = 'detail'").select(
        "run_number", "item", "outcome", "value"
    )
    assert to_multiset(details_df) == to_multiset(
        [(1, "p1", "updated", "2.0"), (2, "a", "sent", "2.0"), (3, "b", "sent", "2.0")]
    )
    messages = collect_as_dict(
        Warehouse(spark, data, output).read_log("finished_run_messages"),
        "run_number",
        "text",
    )
    assert messages[3].endswith(
        "usage: 2/200 daily emails used (resets in 12h)\nDetails\nb | Alpha | sent | N/A | 2.0"
    )

    add_file(data, "send_log", [make_send("a", ago(minutes=-1))])
    notify_job(spark, data, output, as_of=ago(hours=-1))
    usage_df = finished_runs_report_job(spark, data, output).filter(
        "run_number = 4 AND item = 'usage'"
    )
    assert values(usage_df, "value") == ["3/200 daily emails used (resets in 11h)"]


@pytest.mark.parametrize(
    "scenario",
    [
        addresses_without_a_subscriber_give_way_to_tokens,
        erasure_writes_no_erased_address_and_heeds_late_rows_without_applying_them,
        the_trail_has_what_other_jobs_and_operators_changed,
        an_earlier_success_that_arrives_late_takes_the_place_of_a_retry,
        missed_days_keep_their_order_behind_a_newer_save,
        reports_name_those_who_were_really_mailed,
    ],
)
def test_scenario(played, scenario):
    played[scenario].result()


def test_retry_after_failed_history_write_is_idempotent(spark, tmp_path, output):
    data = write_tables(
        tmp_path,
        product_saves=[saved(product("p1", name), ago()) for name in ("Alpha", "Beta")],
    )
    with failing_write("catalogue_history"):
        catalogue_history_job(spark, data, output)
    assert collect_as_dict(
        catalogue_history_job(spark, data, output), "revision", "model"
    ) == {1: "Alpha", 2: "Beta"}
    assert [
        len(pq.read_table(folder))
        for folder in Path(output, "products_changes").iterdir()
    ] == [1]
