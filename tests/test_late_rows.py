"""Tests for late-arriving rows and how they interact with changes made by other jobs."""

import random

import pytest

from firmbell.jobs.admin import (
    clear_held_versions,
    delete_products,
    delete_subscribers,
    patch_subscribers,
    pending_changes_job,
)
from firmbell.jobs.daily import OUTBOX, notify_job
from firmbell.jobs.history import catalogue_history_job, subscriber_history_job
from firmbell.jobs.loading import upsert_products, upsert_subscribers
from firmbell.jobs.subscriptions import subscription_state_job
from firmbell.sources.warehouse import Warehouse
from firmbell.streaming.notifications import live_notify_job
from firmbell.streaming.releases import release_stream
from tests import brute_force
from tests.support import (
    add_file,
    ago,
    to_multiset,
    command,
    crawl_results,
    make_event,
    load_tables,
    collect_as_dict,
    product,
    saved,
    sighting,
    make_subscriber,
    values,
    write_tables,
)
from tests.tangled import generate_random_tables

EARLY, LATE = ago(hours=5), ago(hours=2)


def simulate_three_arrivals(folder, seed: int, *logs: str):
    """Append randomly generated logs in three batches, yielding the data path and tables after each. The last is very small."""
    tables = generate_random_tables(seed)
    rng = random.Random(seed)
    command_times = {
        row["command_id"]: ago(hours=6 * rng.randrange(8))
        for row in tables["admin_commands"]
    }
    tables["admin_commands"] = [
        row | {"issued_at": command_times[row["command_id"]]}
        for row in tables["admin_commands"]
    ]
    pending_logs = {log: tables.pop(log) for log in logs}
    data = write_tables(folder, **tables)
    for batch_slice in (slice(2, None, 2), slice(3, None, 2), slice(2)):
        for log, rows in pending_logs.items():
            add_file(data, log, rows[batch_slice])
        yield data, load_tables(data)


def table_to_multiset(table: brute_force.AuditedTable):
    return to_multiset(row.values() for row in table.rows.values())


def any_cut_of_saves_and_commands_gives_the_tables_of_one_run(spark, folder, output):
    for data, tables in simulate_three_arrivals(
        folder, 3, "product_saves", "subscriber_saves", "admin_commands"
    ):
        assert to_multiset(pending_changes_job(spark, data, output)) == to_multiset(
            brute_force.after_pending_changes(tables)
        )
        products_df = Warehouse(spark, data, output).read("products")
        assert to_multiset(products_df) == table_to_multiset(
            brute_force.build_audited_products(tables, [])
        )
    pending_changes_job(spark, data, single_run_output := str(folder / "at_once"))
    incremental_df, single_run_df = (
        Warehouse(spark, data, path).read("command_results")
        for path in (output, single_run_output)
    )
    assert to_multiset(incremental_df) == to_multiset(single_run_df)


def the_jobs_for_one_kind_of_change_may_run_in_any_order(spark, folder, output):
    jobs = [
        upsert_subscribers,
        delete_subscribers,
        patch_subscribers,
        upsert_products,
        delete_products,
    ]
    rng = random.Random(8)
    for data, tables in simulate_three_arrivals(
        folder, 8, "product_saves", "subscriber_saves", "admin_commands"
    ):
        for job in rng.sample(jobs, 3):
            job(spark, data, output)
    assert to_multiset(pending_changes_job(spark, data, output)) == to_multiset(
        brute_force.after_pending_changes(tables)
    )
    assert to_multiset(
        Warehouse(spark, data, output).read("products")
    ) == table_to_multiset(brute_force.build_audited_products(tables, []))


def any_cut_of_the_logs_gives_the_subscriber_history_of_one_run(spark, folder, output):
    for data, tables in simulate_three_arrivals(
        folder, 4, "subscription_events", "subscriber_saves", "admin_commands"
    ):
        expected = brute_force.build_audited_subscribers(tables)
        assert to_multiset(subscriber_history_job(spark, data, output)) == to_multiset(
            expected.trail()
        )
        assert to_multiset(
            Warehouse(spark, data, output).read("subscribers")
        ) == table_to_multiset(expected)


def any_cut_of_the_logs_gives_the_catalogue_history_of_one_run(spark, folder, output):
    for data, tables in simulate_three_arrivals(
        folder, 6, "crawl_pages", "product_saves", "admin_commands"
    ):
        expected = brute_force.build_audited_products(tables, crawl_results(tables))
        assert to_multiset(catalogue_history_job(spark, data, output)) == to_multiset(
            expected.trail()
        )
        assert to_multiset(
            Warehouse(spark, data, output).read("products")
        ) == table_to_multiset(expected)


def late_rows_neither_revive_nor_delete_a_subscriber(spark, folder, output):
    data = write_tables(
        folder,
        products=[product("p1", "Alpha")],
        subscribers=[
            make_subscriber("gone", "Alpha"),
            make_subscriber("back", "Alpha"),
        ],
        subscriber_saves=[saved(make_subscriber("back", "Alpha"), LATE)],
        admin_commands=[command("delete_subscriber", "gone@mail.example", LATE)],
    )
    pending_changes_job(spark, data, output)
    add_file(data, "subscriber_saves", [saved(make_subscriber("gone", "Alpha"), EARLY)])
    add_file(data, "admin_commands", [command("delete_subscriber", "back", EARLY)])
    assert collect_as_dict(upsert_subscribers(spark, data, output), "id", "change") == {
        "back": "unchanged"
    }
    assert values(delete_subscribers(spark, data, output), "id") == ["back"]
    notify_job(spark, data, output)
    assert values(Warehouse(spark, data, output).read_log(OUTBOX), "id") == ["back"]


def a_late_patch_loses_to_a_newer_save_and_a_newer_patch_survives_a_late_save(
    spark, folder, output
):
    data = write_tables(
        folder,
        subscribers=[
            make_subscriber(id, "Alpha", donator=False) for id in ("saved", "patched")
        ],
        subscriber_saves=[saved(make_subscriber("saved", "Beta", donator=False), LATE)],
        admin_commands=[command("make_donor", "patched", LATE)],
    )
    pending_changes_job(spark, data, output)
    patch_subscribers(spark, data, output, "make_donor", "saved", EARLY)
    add_file(
        data,
        "subscriber_saves",
        [saved(make_subscriber("patched", "Beta", donator=False), EARLY)],
    )
    subscribers_df = upsert_subscribers(spark, data, output).select(
        "id", "mobo", "donator"
    )
    assert to_multiset(subscribers_df) == to_multiset(
        [("saved", "Beta", False), ("patched", "Beta", True)]
    )


def a_given_change_comes_after_the_saves_that_are_still_waiting(spark, folder, output):
    products = [product(id, id.upper()) for id in ("deleted", "cleared", "asked")]
    pending_logs = {"product_saves": [saved(row, LATE) for row in products]}
    data = write_tables(
        folder,
        products=products,
        admin_commands=[command("delete_product", "asked")],
        **pending_logs,
    )
    assert values(delete_products(spark, data, output, "deleted"), "id") == ["deleted"]
    assert collect_as_dict(
        clear_held_versions(spark, data, output, "cleared"), "id", "old_version"
    ) == {"cleared": "1.0"}
    assert collect_as_dict(
        upsert_products(spark, data, output), "id", "heldversion"
    ) == {"cleared": None, "asked": "1.0"}
    with pytest.raises(ValueError, match="must be one of"):
        patch_subscribers(spark, data, output, "delete_subscriber", "a")


def _assert_verified_after_late_unsubscribe(spark, folder, output, subscription_job):
    submit = make_event("submit", ago(hours=6), "a@mail.example", "a", "Alpha")
    data = write_tables(
        folder, products=[product("p1", "Alpha")], subscription_events=[submit]
    )
    subscription_state_job(spark, data, output)
    patch_subscribers(spark, data, output, "verify", "a")
    add_file(
        data,
        "subscription_events",
        [make_event("unsubscribe", ago(hours=9), "a@mail.example")],
    )
    assert values(subscription_job(spark, data, output), "id") == ["a"]
    assert collect_as_dict(
        Warehouse(spark, data, output).read("subscribers"), "id", "verified"
    ) == {"a": True}


def an_old_unsubscribe_spares_a_row_that_an_operator_verified(spark, folder, output):
    _assert_verified_after_late_unsubscribe(
        spark, folder, output, subscription_state_job
    )


def an_old_unsubscribe_spares_such_a_row_in_the_streams_too(spark, folder, output):
    _assert_verified_after_late_unsubscribe(spark, folder, output, live_notify_job)


def a_product_that_is_saved_after_its_sighting_still_gets_it(spark, folder, output):
    def make_sightings(timestamp):
        return [sighting(id, timestamp, "2.0", "2025/10/1") for id in ("p1", "p2")]

    products = [product("p1", "Alpha"), product("p2", "Beta")]
    subscribers = [
        make_subscriber(name, name, "2025/9/1") for name in ("Alpha", "Beta")
    ]
    data = write_tables(
        folder,
        products=products[:1],
        subscribers=subscribers,
        release_sightings=make_sightings(EARLY),
    )
    assert collect_as_dict(
        release_stream(spark, data, output), "id", "heldversion"
    ) == {"p1": "2.0"}
    add_file(data, "product_saves", [saved(row, LATE) for row in products])
    assert values(upsert_products(spark, data, output), "heldversion") == ["1.0", "1.0"]

    add_file(data, "release_sightings", make_sightings(ago(hours=1)))
    outcomes_df = live_notify_job(spark, data, output).select(
        "outcome", "givenversion", "product_changed"
    )
    assert to_multiset(outcomes_df) == to_multiset([("sent", "2.0", True)] * 2)

    add_file(
        data,
        "product_saves",
        [saved(product("p1", "Alpha", "2025/10/5", heldversion="3.0"), ago())],
    )
    upsert_products(spark, data, output)
    releases_df = release_stream(spark, data, output).select(
        "id", "heldversion", "changed"
    )
    assert to_multiset(releases_df) == to_multiset(
        [("p1", "3.0", False), ("p2", "2.0", True)]
    )


@pytest.mark.parametrize(
    "scenario",
    [
        any_cut_of_the_logs_gives_the_subscriber_history_of_one_run,
        any_cut_of_saves_and_commands_gives_the_tables_of_one_run,
        the_jobs_for_one_kind_of_change_may_run_in_any_order,
        any_cut_of_the_logs_gives_the_catalogue_history_of_one_run,
        a_product_that_is_saved_after_its_sighting_still_gets_it,
        late_rows_neither_revive_nor_delete_a_subscriber,
        a_late_patch_loses_to_a_newer_save_and_a_newer_patch_survives_a_late_save,
        a_given_change_comes_after_the_saves_that_are_still_waiting,
        an_old_unsubscribe_spares_a_row_that_an_operator_verified,
        an_old_unsubscribe_spares_such_a_row_in_the_streams_too,
    ],
)
def test_scenario(played, scenario):
    played[scenario].result()
