"""Tests for the output and idempotency of the jobs that maintain the products and subscribers tables."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmbell.jobs.admin import (
    clear_held_versions,
    delete_products,
    delete_subscribers,
    patch_subscribers,
)
from firmbell.jobs.loading import (
    import_subscribers_job,
    ingest_products,
    ingest_subscribers,
    upsert_products,
    upsert_subscribers,
)
from firmbell.jobs.subscriptions import (
    OUTBOX,
    confirmation_outbox,
    signup_validation,
    subscription_state_job,
)
from firmbell.jobs.traffic import request_limit_job
from firmbell.sources.tables import InvalidInputError
from firmbell.sources.warehouse import Warehouse
from tests.support import (
    TODAY,
    add_file,
    ago,
    to_multiset,
    command,
    make_event,
    failing_write,
    make_json_file,
    collect_as_dict,
    product,
    make_request,
    make_subscriber,
    values,
    write_tables,
)

PRODUCT_BY_SUBSCRIBER = {"dummy": "dummy", "a": "Alpha", "b": "Beta"}


@pytest.fixture
def data(tmp_path):
    save_metadata = {"save_id": 1, "saved_at": ago(hours=1)}
    return write_tables(
        tmp_path,
        products=[
            product("p1", "Alpha"),
            product("p2", "Beta", "2025/2/30", releasedate=""),
        ],
        subscribers=[
            make_subscriber("dummy", "dummy"),
            make_subscriber("a", "Alpha"),
            make_subscriber("b", "Beta", "soon"),
        ],
        product_saves=[{**product("p1", "Alpha", heldversion=None), **save_metadata}],
        subscriber_saves=[{**make_subscriber("c", "Beta"), **save_metadata}],
        json_files=[
            make_json_file(
                "subscribers",
                "new.json",
                [
                    make_subscriber("a", "Beta"),
                    make_subscriber("n", "Beta"),
                    {"mobo": "Beta"},
                ],
            ),
            make_json_file("subscribers", "empty.json", None),
        ],
        admin_commands=[
            *(
                command("delete_subscriber", argument)
                for argument in ["a@mail.example", "dummy", "nobody", None]
            ),
            *(
                command(name, argument)
                for name in ["delete_product", "clear_version"]
                for argument in ["p2", "p7"]
            ),
            *(command("make_donor", argument) for argument in ["b", "a@mail.example"]),
        ],
        subscription_events=[
            make_event("unsubscribe", ago(hours=9), "b@mail.example"),
            make_event("submit", ago(hours=8), "b@mail.example", "b2", "Alpha"),
            make_event("submit", ago(hours=7), "a@mail.example", "a2", "Beta"),
            make_event(
                "submit", ago(hours=6), "bot@mail.example", "x", "Alpha", honeypot="x"
            ),
            make_event("submit", ago(hours=5), "no-at", "y", "Alpha"),
            make_event("confirm", ago(hours=4), subscriber_id="nobody"),
            make_event("unsubscribe", ago(hours=3), ""),
        ],
        request_log=[
            make_request("10.0.0.1", ago(days=days)) for days in (0, 0, 1, 1, 2)
        ]
        + [make_request(None, ago())] * 2,
    )


@pytest.mark.parametrize(
    "job, table, column, expected, errors",
    [
        (upsert_products, "products", "heldversion", {"p1": None, "p2": "1.0"}, None),
        (
            upsert_subscribers,
            "subscribers",
            "mobo",
            PRODUCT_BY_SUBSCRIBER | {"c": "Beta"},
            None,
        ),
        (
            import_subscribers_job,
            "subscribers",
            "mobo",
            PRODUCT_BY_SUBSCRIBER | {"n": "Beta"},
            None,
        ),
        (
            delete_subscribers,
            "subscribers",
            "mobo",
            {"dummy": "dummy", "b": "Beta"},
            ["dummy", None],
        ),
        (
            patch_subscribers,
            "subscribers",
            "donator",
            {"dummy": None, "a": None, "b": True},
            ["a@mail.example"],
        ),
        (delete_products, "products", "model", {"p1": "Alpha"}, ["p7"]),
        (
            clear_held_versions,
            "products",
            "heldversion",
            {"p1": "1.0", "p2": None},
            ["p7"],
        ),
    ],
)
def test_job_writes_changes_and_is_idempotent(
    spark, data, output, job, table, column, expected, errors
):
    job(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert collect_as_dict(warehouse.read(table), "id", column) == expected
    assert warehouse.read(table).dtypes == Warehouse(spark, data).read(table).dtypes
    assert (
        errors is None or values(warehouse.read("command_errors"), "argument") == errors
    )
    job(spark, data, output)
    assert to_multiset(Warehouse(spark, data, output).read(table)) == to_multiset(
        warehouse.read(table)
    )


def test_import_quarantines_corrupt_files_and_rows_without_id(spark, data, output):
    import_subscribers_job(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert values(warehouse.read("corrupt_import_files"), "file_name") == ["empty.json"]
    assert values(warehouse.read("imports_without_id"), "entry_number") == [3]


def test_ingestion_reports_invalid_dates(spark, data, output):
    ingest_products(spark, data, output)
    ingest_subscribers(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert to_multiset(warehouse.read("bad_dates_of_products")) == to_multiset(
        [("p2", "helddate", "2025/2/30")]
    )
    assert to_multiset(warehouse.read("bad_dates_of_subscribers")) == to_multiset(
        [("b", "givendate", "soon")]
    )


def test_ingestion_fails_on_a_missing_column(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([product("p1", "Alpha")]), tmp_path / "products.parquet"
    )
    with pytest.raises(InvalidInputError, match="releasedate"):
        ingest_products(spark, str(tmp_path))


def test_subscription_events_are_applied_exactly_once(spark, data, output):
    with failing_write(OUTBOX):
        subscription_state_job(spark, data, output)
    subscribers_df = subscription_state_job(spark, data, output)
    assert collect_as_dict(subscribers_df, "id", "verified") == {
        "dummy": True,
        "a": True,
        "b2": False,
    }
    add_file(
        data,
        "subscription_events",
        [make_event("confirm", ago(hours=1), subscriber_id="b2")],
    )
    subscribers_df = subscription_state_job(spark, data, output)
    assert collect_as_dict(subscribers_df, "id", "verified") == {
        "dummy": True,
        "a": True,
        "b2": True,
    }

    warehouse = Warehouse(spark, data, output)
    assert values(warehouse.read_log(OUTBOX), "confirm_link") == [
        "https://alerts.example/confirm/b2"
    ]
    assert values(warehouse.read_log("rejected_signups"), "reject_reason") == [
        "bad_address",
        "spam",
    ]
    assert values(warehouse.read_log("request_errors"), "error") == [
        "invalid_link",
        "missing_address",
    ]


def test_subscription_options(spark, data):
    subscribers_df = subscription_state_job(
        spark, data, check_address=False, reset_date_on_switch=True
    )
    dates = collect_as_dict(subscribers_df, "id", "givendate")
    assert dates == {
        "dummy": "2025/1/1",
        "a": "2025/2/30",
        "b2": "2025/9/1",
        "y": "2025/9/1",
    }


def test_confirmation_email_is_queued_once(spark, data, output):
    assert to_multiset(confirmation_outbox(spark, data, output)) == to_multiset(
        confirmation_outbox(spark, data, output)
    )
    assert values(Warehouse(spark, data, output).read_log(OUTBOX), "recipient") == [
        "b@mail.example"
    ]


def test_validation_writes_valid_and_invalid_signups(spark, data, output):
    signup_validation(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert values(warehouse.read("valid_signups"), "address") == [
        "a@mail.example",
        "b@mail.example",
    ]
    assert values(warehouse.read("invalid_signups"), "address") == [
        "bot@mail.example",
        "no-at",
    ]


def test_rate_limit_report_is_partitioned_by_date_and_overwritten(spark, data, output):
    request_limit_job(spark, data, output, limit=0)
    request_limit_job(spark, data, output, limit=1, window_seconds=5)
    warehouse = Warehouse(spark, data, output)
    assert collect_as_dict(
        warehouse.read("refused_requests"), "request_date", "refused"
    ) == {TODAY: 1, TODAY - timedelta(1): 1}
    assert all(
        "request_date=" in file
        for file in warehouse.read("refused_requests").inputFiles()
    )
    assert warehouse.read("requests_without_ip").count() == 1
