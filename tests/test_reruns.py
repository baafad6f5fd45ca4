"""Tests for rerunning jobs on the same output directory after other jobs update the tables or late data arrives."""

from firmbell.jobs import journal
from firmbell.jobs.admin import (
    clear_held_versions,
    delete_products,
    delete_subscribers,
    patch_subscribers,
    pending_changes_job,
)
from firmbell.jobs.daily import OUTBOX, notify_job, release_update_job
from firmbell.jobs.loading import upsert_products, upsert_subscribers
from firmbell.jobs.subscriptions import subscription_state_job
from firmbell.reports.lookups import product_by_name, subscribers_by_identifier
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
    make_subscriber,
    values,
    write_tables,
)
from tests.tangled import generate_random_tables


def save(row, save_id, hours_ago):
    return row | {"save_id": save_id, "saved_at": ago(hours=hours_ago)}


def test_rerun_does_not_resend_emails_or_restore_deleted_subscribers(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        products=[product("p1", "Alpha")],
        subscribers=[make_subscriber("reset", "Alpha", "2025/9/1")],
        subscriber_saves=[
            save(make_subscriber("saved", "Alpha"), 1, 5),
            save(make_subscriber("deleted", "Alpha"), 2, 5),
        ],
        admin_commands=[
            command("reset_date", "reset"),
            command("delete_subscriber", "deleted@mail.example"),
        ],
    )
    for day in range(2):
        upsert_subscribers(spark, data_dir, output)
        patch_subscribers(spark, data_dir, output)
        notify_job(spark, data_dir, output, as_of=ago(days=-day))
        remaining_df = delete_subscribers(spark, data_dir, output)
        add_file(
            data_dir,
            "subscriber_saves",
            [save(make_subscriber("saved", "Alpha", "2020/1/1"), 3, 6)],
        )
    assert collect_as_dict(remaining_df, "id", "givendate") == {
        "reset": "2025/9/1",
        "saved": "2025/9/1",
    }
    assert values(Warehouse(spark, data_dir, output).read_log(OUTBOX), "id") == [
        "deleted",
        "reset",
        "saved",
    ]

    add_file(
        data_dir,
        "subscription_events",
        [make_event("submit", ago(), "deleted@mail.example", "again", "Alpha")],
    )
    subscription_state_job(spark, data_dir, output)
    assert values(delete_subscribers(spark, data_dir, output), "id") == [
        "again",
        "reset",
        "saved",
    ]


def test_rerun_does_not_revert_newer_product_changes(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        products=[product("p2", "Beta")],
        product_saves=[save(product("p1", "Alpha"), 1, 5)],
        admin_commands=[
            command("clear_version", "p1"),
            command("delete_product", "p2"),
        ],
        crawl_pages=[make_fetch("p1", make_release_page("2.0", "2025/10/5"))],
    )
    for job in (
        upsert_products,
        clear_held_versions,
        delete_products,
        release_update_job,
    ):
        job(spark, data_dir, output)
    add_file(data_dir, "product_saves", [save(product("p2", "Beta"), 2, -1)])
    for job in (upsert_products, clear_held_versions, delete_products):
        job(spark, data_dir, output)
    assert collect_as_dict(
        Warehouse(spark, data_dir, output).read("products"), "id", "heldversion"
    ) == {"p1": "2.0", "p2": "1.0"}


def test_pending_changes_are_applied_once_in_event_time_order(spark, tmp_path, output):
    def make_timed_command(name, argument, hours_ago):
        return command(name, argument) | {"issued_at": ago(hours=hours_ago)}

    data_dir = write_tables(
        tmp_path,
        products=[product("p1", "Alpha")],
        subscribers=[
            make_subscriber("a", "Alpha"),
            make_subscriber("b", "Alpha", email="a@mail.example"),
        ],
        subscriber_saves=[
            save(make_subscriber("a", "Alpha", email="moved@mail.example"), 1, 5)
        ],
        admin_commands=[
            make_timed_command("find_subscriber", "a@mail.example", 9),
            make_timed_command("delete_subscriber", "a@mail.example", 5),
            make_timed_command("verify", "b", 4),
            make_timed_command("reset_date", "moved@mail.example", 3),
            make_timed_command("find_product", "Alpha", 2),
            make_timed_command("delete_subscriber", "dummy", 1),
        ],
    )
    with failing_write("command_results"):
        pending_changes_job(spark, data_dir, output)
    subscribers_df = pending_changes_job(spark, data_dir, output).select(
        "id", "givendate", "deleted", "commands"
    )
    assert to_multiset(subscribers_df) == to_multiset(
        [("a", "2000/1/14", False, 1), ("b", "2025/1/1", True, 1)]
    )
    results_df = (
        Warehouse(spark, data_dir, output)
        .read("command_results")
        .selectExpr("command", "coalesce(id, error)")
    )
    assert to_multiset(results_df) == to_multiset(
        [
            *(("find_subscriber", "a"), ("find_subscriber", "b")),
            *(("delete_subscriber", "b"), ("verify", "no such row")),
            *(
                ("reset_date", "a"),
                ("find_product", "p1"),
                ("delete_subscriber", "the test row is protected"),
            ),
        ]
    )

    notify_job(spark, data_dir, output)
    subscribers_df = pending_changes_job(spark, data_dir, output).select(
        "id", "givendate", "deleted", "commands"
    )
    assert to_multiset(subscribers_df) == to_multiset(
        [("a", "2025/9/1", False, 1), ("b", "2025/1/1", True, 1)]
    )
    warehouse = Warehouse(spark, data_dir, output)
    assert values(product_by_name(spark, warehouse, "Alpha"), "id") == ["p1"]
    for identifier, expected_ids in {
        "moved@mail.example": ["a"],
        "a": ["a"],
        "b": [],
    }.items():
        assert (
            values(subscribers_by_identifier(spark, warehouse, identifier), "id")
            == expected_ids
        )


def test_late_events_apply_in_event_time_order_without_duplicate_emails(
    spark, tmp_path, output
):
    email_1 = "u1@mail.example"
    email_2 = "u2@mail.example"
    initial_events = [
        make_event("confirm", ago(hours=8), None, "u1"),
        make_event("submit", ago(hours=6), email_2, "u2", "Alpha"),
    ]
    late_events = [
        make_event("submit", ago(hours=9), email_1, "u1", "Alpha"),
        make_event("unsubscribe", ago(hours=7), email_2),
    ]
    data_dir = write_tables(tmp_path, subscription_events=initial_events)
    subscription_state_job(spark, data_dir, output)
    add_file(data_dir, "subscription_events", [*late_events, *initial_events])
    assert collect_as_dict(
        subscription_state_job(spark, data_dir, output), "id", "verified"
    ) == {"u1": True, "u2": False}
    outbox_df = Warehouse(spark, data_dir, output).read_log("confirmation_outbox")
    assert values(outbox_df, "recipient") == ["u1@mail.example", "u2@mail.example"]


def test_resubscribing_does_not_replay_full_event_history(
    spark, tmp_path, output, monkeypatch
):
    def make_subscription_cycle(hours_ago):
        hours_by_kind = {"submit": hours_ago, "unsubscribe": hours_ago - 0.5}
        return [
            make_event(kind, ago(hours=hours), "m@mail.example", f"m{hours}", "Alpha")
            for kind, hours in hours_by_kind.items()
        ]

    data_dir = write_tables(
        tmp_path,
        subscription_events=[
            event for hours in range(2, 200) for event in make_subscription_cycle(hours)
        ],
    )
    subscription_state_job(spark, data_dir, output)
    add_file(data_dir, "subscription_events", make_subscription_cycle(1)[:1])
    original_apply = journal.apply_in_time_order
    replay_counts = []
    monkeypatch.setattr(
        journal,
        "apply_in_time_order",
        lambda *args: replay_counts.append(args[2].count()) or original_apply(*args),
    )
    assert values(subscription_state_job(spark, data_dir, output), "id") == ["m1"]
    assert replay_counts == [1]


def test_incremental_runs_match_full_recompute(spark, tmp_path, output):
    tables = generate_random_tables(seed=5)
    events = tables.pop("subscription_events")
    data_dir = write_tables(tmp_path, **tables)
    for batch in (events[:40], events[40:120], events[120:]):
        add_file(data_dir, "subscription_events", batch)
        assert to_multiset(
            subscription_state_job(spark, data_dir, output)
        ) == to_multiset(brute_force.final_subscribers(load_tables(data_dir)))
