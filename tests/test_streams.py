"""Streams that are stopped, resumed, and fed late and repeated rows."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmbell.jobs.daily import OUTBOX, notify_job
from firmbell.jobs.journal import Journal
from firmbell.jobs.loading import upsert_subscribers
from firmbell.jobs.subscriptions import subscription_state_job
from firmbell.plans.duckdb_sql import DATED_SIGHTINGS, SUBMITS
from firmbell.session import run_concurrently
from firmbell.sources.ledger import Ledger
from firmbell.sources.warehouse import Warehouse
from firmbell.streaming import duckdb_sql
from firmbell.streaming.counters import over_limit_stream, send_usage_stream
from firmbell.streaming.notifications import live_notify_job
from firmbell.streaming.releases import (
    crawl_result_stream,
    release_alert_stream,
    release_stream,
)
from firmbell.streaming.subscriptions import (
    confirmation_match_stream,
    subscriber_upsert_stream,
    subscription_state_stream,
)
from tests import brute_force
from tests.support import (
    TODAY,
    add_file,
    ago,
    to_arrow_table,
    to_multiset,
    make_event,
    failing_write,
    load_tables,
    collect_as_dict,
    product,
    make_request,
    rows_scanned,
    run_sql,
    make_send,
    create_session,
    sighting,
    make_subscriber,
    values,
    write_tables,
)
from tests.tangled import generate_random_tables

LOGS = (
    "crawl_pages",
    "release_sightings",
    "request_log",
    "send_log",
    "subscription_events",
    "subscriber_saves",
)
STREAMS = [
    crawl_result_stream,
    release_stream,
    release_alert_stream,
    over_limit_stream,
    send_usage_stream,
    confirmation_match_stream,
    subscriber_upsert_stream,
    subscription_state_stream,
]


def get_batch_sizes(output: str, table: str) -> list[int]:
    """How many changed rows each batch has written, including the batches that were folded since."""
    return [
        len(pq.read_table(folder))
        for folder in sorted(Path(output, f"{table}_changes").iterdir())
    ]


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Every stream stopped twice, just after publishing a batch and just before, and then run to its end."""
    folder = tmp_path_factory.mktemp("streams")
    tables = generate_random_tables(seed=2)
    data = write_tables(
        folder,
        **{name: rows[::3] if name in LOGS else rows for name, rows in tables.items()},
    )
    for log in LOGS:
        add_file(data, log, tables[log][1::3])
        add_file(data, log, tables[log][2::3])
    publish, stopped = Warehouse.publish, set()

    def publish_or_stop(self, run, *rest):
        stops = run.endswith(("_batch_1", "_batch_2")) and run not in stopped
        if not (stops and run.endswith("_batch_2")):
            publish(self, run, *rest)
        if stops:
            stopped.add(run)
            raise OSError("power cut")

    def run_through(stream):
        session = spark.newSession()
        output = str(folder / stream.__name__)
        for _ in range(2):
            with pytest.raises(Exception, match="power cut"):
                stream(session, data, output)
        return stream(session, data, output), Warehouse(spark, data, output)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "publish", publish_or_stop)
        results = run_concurrently(
            spark, [lambda stream=stream: run_through(stream) for stream in STREAMS]
        )
    return dict(zip(STREAMS, results))


@pytest.mark.parametrize("stream", STREAMS)
def test_a_resumed_stream_neither_loses_nor_repeats_a_row(interrupted, stream):
    result, written = interrupted[stream]
    if stream is subscription_state_stream:
        expected = brute_force.final_subscribers(load_tables(written.data_dir))
    else:
        expected = run_sql(
            written.data_dir, getattr(duckdb_sql, stream.__name__.upper())
        )
    assert to_multiset(result) == to_multiset(expected)


def test_rows_set_aside_are_written_once(interrupted):
    written = interrupted[release_stream][1]
    dated = f"SELECT sighting_id FROM ({DATED_SIGHTINGS})"
    undated = run_sql(
        written.data_dir, f"SELECT sighting_id FROM release_sightings EXCEPT {dated}"
    )
    assert to_multiset(
        written.read_log("undated_sightings").select("sighting_id")
    ) == to_multiset(undated)

    written = interrupted[subscription_state_stream][1]
    rejected = f"SELECT event_id, reject_reason FROM ({SUBMITS}) WHERE reject_reason IS NOT NULL"
    signups = written.read_log("rejected_signups").select("event_id", "reject_reason")
    assert to_multiset(signups) == to_multiset(run_sql(written.data_dir, rejected))


def test_the_table_is_current_before_its_changes_are_folded(spark, tmp_path, output):
    products = [product("p1", "Alpha"), product("p2", "Beta")]
    first = sighting("p1", ago(days=1), "2.0", "2025/10/1")
    data = write_tables(tmp_path, products=products, release_sightings=[first])
    release_stream(spark, data, output)
    add_file(
        data,
        "release_sightings",
        [sighting("p1", ago(days=2), "2.0 beta", "2025/10/01")],
    )
    with failing_write("products"):
        release_stream(spark, data, output)
    table = Warehouse(spark, data, output).read("products")
    assert collect_as_dict(table, "id", "heldversion") == {
        "p1": "2.0 beta",
        "p2": "1.0",
    }


def test_seeing_a_release_again_alerts_nobody_again(spark, tmp_path, output):
    first = sighting("p1", ago(days=2), "2.0", "2025/10/1", "Alpha")
    data = write_tables(
        tmp_path, subscribers=[make_subscriber("a", "Alpha")], release_sightings=[first]
    )
    release_alert_stream(spark, data, output)
    add_file(
        data,
        "release_sightings",
        [first, sighting("p1", ago(days=1), "2.0", "2025/10/01", "Alpha")],
    )
    assert release_alert_stream(spark, data, output).count() == 1
    assert get_batch_sizes(output, "live_alerts") == [1, 0]


def test_late_requests_take_effect_at_their_own_time(spark, tmp_path, output):
    submit = make_event("submit", ago(hours=3), "a@mail.example", "again", "Beta")
    confirm = make_event("confirm", ago(hours=2), subscriber_id="again")
    stored = make_subscriber("a", "Alpha", verified=False)
    data = write_tables(
        tmp_path, subscribers=[stored], subscription_events=[submit, confirm]
    )
    assert to_multiset(
        subscription_state_stream(spark, data, output).select("id", "mobo")
    ) == to_multiset([("a", "Alpha")])
    add_file(
        data,
        "subscription_events",
        [make_event("unsubscribe", ago(hours=4), "a@mail.example")],
    )
    table = subscription_state_stream(spark, data, output)
    assert to_multiset(table.select("id", "mobo", "verified")) == to_multiset(
        [("again", "Beta", True)]
    )


def test_a_batch_leaves_matches_outside_its_reach_alone(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("firmbell.streaming.live_table.MAX_PENDING_BATCHES", 1)
    submits = [
        make_event("submit", ago(days=days), "a@mail.example", "same", "Alpha")
        for days in (11, 10, 7)
    ]
    confirms = [
        make_event("confirm", ago(days=days), subscriber_id="same") for days in (11, 5)
    ]
    data = write_tables(tmp_path, subscription_events=submits + confirms)
    confirmation_match_stream(spark, data, output)
    add_file(
        data,
        "subscription_events",
        [make_event("confirm", ago(days=8), subscriber_id="same")],
    )
    assert values(confirmation_match_stream(spark, data, output), "confirms") == [
        1,
        1,
        1,
    ]
    assert get_batch_sizes(output, "live_confirmations") == [3, 1]


def test_a_log_kept_as_one_file_is_streamed_in_batches_and_may_grow(
    spark, tmp_path, output
):
    sends = [make_send("a", ago(minutes=minutes)) for minutes in range(12)]
    for length in (9, 9, 12):
        pq.write_table(
            to_arrow_table("send_log", sends[:length]), tmp_path / "send_log.parquet"
        )
        assert collect_as_dict(
            send_usage_stream(spark, str(tmp_path), output), "send_date", "used"
        ) == {TODAY: length}
    assert len(get_batch_sizes(output, "live_send_usage")) == 6
    assert (
        Warehouse(spark, str(tmp_path), output).read_log("send_log_arrivals").count()
        == 12
    )


def test_a_log_replaced_by_one_of_equal_size_is_read(spark, tmp_path, output):
    path, sizes = tmp_path / "send_log.parquet", set()
    for used in (1, 2):
        pq.write_table(
            to_arrow_table("send_log", [make_send("a", ago(minutes=1))]),
            path,
            compression="none",
        )
        sizes.add(path.stat().st_size)
        with failing_write("send_log_arrivals"):
            send_usage_stream(spark, str(tmp_path), output)
        assert values(send_usage_stream(spark, str(tmp_path), output), "used") == [used]
    assert len(sizes) == 1
    assert get_batch_sizes(output, "live_send_usage") == [1, 1]


def test_a_stream_sizes_its_state_and_leaves_the_session_as_it_was(
    spark, tmp_path, output
):
    session = create_session(
        spark, spark__sql__shuffle__partitions=500, spark__firmbell__statePartitions=2
    )
    settings = session.conf.getAll
    release_stream(session, write_tables(tmp_path), output)
    assert len(list(Path(output).glob("_streams/*/state/0/[0-9]*"))) == 2
    assert session.conf.getAll == settings


def test_a_small_batch_writes_one_file_however_the_state_is_split(
    spark, tmp_path, output
):
    products = [product(f"p{number}", f"Model {number}") for number in range(20)]
    sightings = [
        sighting(row["id"], ago(days=1), "2.0", day)
        for row in products
        for day in ("2025/10/1", "soon")
    ]
    data = write_tables(tmp_path, products=products, release_sightings=sightings)
    release_stream(
        create_session(spark, spark__firmbell__statePartitions=6), data, output
    )
    for table in ("products_changes", "undated_sightings"):
        assert [
            pq.read_metadata(file).num_rows
            for file in Path(output, table).glob("*/*.parquet")
        ] == [20]


def test_no_row_is_too_late(spark, tmp_path, output):
    today = make_send("a", ago(hours=1))
    data = write_tables(tmp_path, send_log=[today])
    send_usage_stream(spark, data, output)
    add_file(
        data,
        "send_log",
        [today, make_send("b", ago(hours=2)), make_send("c", ago(days=900))],
    )
    assert collect_as_dict(
        send_usage_stream(spark, data, output), "send_date", "used"
    ) == {TODAY: 2, TODAY - timedelta(900): 1}


def test_a_small_batch_does_not_read_unrelated_history(spark, tmp_path, monkeypatch):
    def logs(numbers, instant):
        return {
            "request_log": [
                make_request(f"10.0.0.{number}", instant) for number in numbers
            ],
            "send_log": [make_send(f"u{number}", instant) for number in numbers],
            "subscription_events": [
                make_event(
                    kind,
                    instant,
                    f"u{number % 50}@mail.example",
                    f"u{number % 50}",
                    "Alpha",
                )
                for number in numbers
                for kind in ("submit", "confirm")
            ],
        }

    def run_all():
        streams = [
            over_limit_stream,
            send_usage_stream,
            confirmation_match_stream,
            subscription_state_stream,
        ]
        runs = [
            partial(stream, spark.newSession(), data, f"{tmp_path}/{stream.__name__}")
            for stream in streams
        ]
        run_concurrently(spark, runs)

    data = write_tables(
        tmp_path,
        **logs([number for number in range(1000) if number % 50], ago(days=30)),
    )
    run_all()
    for log, rows in logs([0], ago(hours=1)).items():
        add_file(data, log, rows)
    near = Ledger.near
    scan = Journal.scan
    lookups = []
    monkeypatch.setattr(
        Journal,
        "scan",
        lambda *arguments: lookups.append(found := scan(*arguments)) or found,
    )
    monkeypatch.setattr(
        Ledger,
        "near",
        lambda *arguments: lookups.append(found := near(*arguments)) or found,
    )
    run_all()
    assert len(lookups) == 8
    assert sum(map(rows_scanned, lookups)) == 0


def test_jobs_and_streams_share_their_tables(spark, tmp_path, output):
    data = write_tables(
        tmp_path,
        products=[product("p1", "Alpha")],
        subscribers=[
            make_subscriber(id, "Alpha", "2025/9/1") for id in ("stays", "leaves")
        ],
        release_sightings=[sighting("p1", ago(days=1), "2.0", "2025/10/5")],
        subscription_events=[
            make_event("unsubscribe", ago(hours=1), "leaves@mail.example"),
            make_event("submit", ago(hours=5), "joins@mail.example", "joins", "Alpha"),
            make_event("submit", ago(days=5), "lapses@mail.example", "lapses", "Alpha"),
        ],
    )
    with failing_write(OUTBOX):
        live_notify_job(spark, data, output)
    outcomes = {"stays": "sent", "joins": "sent", "lapses": "expired"}
    assert (
        collect_as_dict(live_notify_job(spark, data, output), "id", "outcome")
        == outcomes
    )
    assert collect_as_dict(notify_job(spark, data, output), "id", "outcome") == outcomes

    late = [
        make_event("unsubscribe", ago(hours=6), "joins@mail.example"),
        make_event("confirm", ago(hours=4), None, "joins"),
    ]
    add_file(
        data,
        "subscription_events",
        [*late, make_event("submit", ago(), "lapses@mail.example", "returns", "Alpha")],
    )
    add_file(
        data, "release_sightings", [sighting("p1", ago(days=9), "1.5", "2025/9/20")]
    )
    second = collect_as_dict(
        live_notify_job(spark, data, output, as_of=ago(days=-1)), "id", "outcome"
    )
    assert second == dict.fromkeys(["stays", "joins", "returns"], "up_to_date")
    table = subscription_state_job(spark, data, output).select(
        "id", "verified", "lastcontacted"
    )
    assert to_multiset(table) == to_multiset(
        [
            ("stays", True, "2025/10/6"),
            ("joins", True, "2025/10/6"),
            ("returns", False, None),
        ]
    )
    assert values(Warehouse(spark, data, output).read_log(OUTBOX), "id") == [
        "joins",
        "stays",
    ]


def test_a_save_that_the_stream_applied_is_not_applied_by_the_job(
    spark, tmp_path, output
):
    saved = make_subscriber("a", "Alpha", email="new@mail.example") | {
        "save_id": 1,
        "saved_at": ago(hours=1),
    }
    stored = {
        "products": [product("p1", "Alpha")],
        "subscribers": [make_subscriber("a", "Beta")],
    }
    data = write_tables(tmp_path, subscriber_saves=[saved], **stored)
    subscriber_upsert_stream(spark, data, output)
    notify_job(spark, data, output)
    table = upsert_subscribers(spark, data, output).select(
        "email", "givendate", "change"
    )
    assert to_multiset(table) == to_multiset(
        [("new@mail.example", "2025/9/1", "unchanged")]
    )
