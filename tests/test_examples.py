"""Test the less obvious business rules against hand-computed results."""

from datetime import UTC, date, datetime, timedelta

from firmbell.jobs.traffic import request_limit_job
from firmbell.reports.crawl import withdrawn_releases
from firmbell.reports.deliveries import daily_send_usage
from firmbell.reports.releases import missed_releases, release_history, send_backlog
from firmbell.reports.subscriptions import (
    subscription_event_outcomes,
    subscription_lifetimes,
)
from firmbell.reports.traffic import over_limit_keys
from tests.support import (
    to_multiset,
    make_event,
    make_fetch,
    collect_as_dict,
    product,
    make_release_page,
    make_request,
    make_send,
    sighting,
    make_subscriber,
    write_tables,
)

ADDRESS = "a@mail.example"


def october_timestamp(day, hour=0, minute=0, second=0):
    return datetime(2025, 10, day, hour, minute, second, tzinfo=UTC)


def test_subscription_state_transitions(spark, tmp_path):
    steps = [
        ("unsubscribe", ADDRESS, None, None, "not_found", None),
        ("submit", ADDRESS, "first", "Alpha", "created", None),
        ("submit", ADDRESS, "unused", "Beta", "reminded", None),
        ("confirm", None, "unused", None, "invalid_link", None),
        ("confirm", None, "first", None, "verified", None),
        ("confirm", None, "first", None, "already_verified", None),
        ("submit", ADDRESS, "unused", "Gamma", "switched", "Alpha"),
        ("submit", ADDRESS, "unused", "Gamma", "switched", "Gamma"),
        ("unsubscribe", ADDRESS, None, None, "deleted", None),
        ("submit", ADDRESS, "second", "Alpha", "created", None),
        ("confirm", None, "first", None, "invalid_link", None),
    ]
    events = [
        make_event(kind, october_timestamp(1), address, id, name)
        for kind, address, id, name, *_ in steps
    ]
    outcomes_df = subscription_event_outcomes(
        spark, write_tables(tmp_path, subscription_events=events[::-1])
    )
    assert [row[1:] for row in outcomes_df.orderBy("event_id").collect()] == [
        step[4:] for step in steps
    ]


def test_expiry_precedes_events_with_same_timestamp(spark, tmp_path):
    events = [
        make_event("submit", october_timestamp(1, 23), ADDRESS, "too slow", "Alpha"),
        make_event(
            "submit", october_timestamp(3, 11, 59, 59), ADDRESS, "ignored", "Alpha"
        ),
        make_event("confirm", october_timestamp(3, 12), subscriber_id="too slow"),
        make_event("submit", october_timestamp(3, 12), ADDRESS, "in time", "Alpha"),
        make_event(
            "confirm", october_timestamp(5, 11, 59, 59), subscriber_id="in time"
        ),
        make_event(
            "submit", october_timestamp(1), "b@mail.example", "unknown product", "Beta"
        ),
        make_event(
            "submit", october_timestamp(4), "c@mail.example", "due just now", "Alpha"
        ),
        make_event(
            "submit", october_timestamp(5), "d@mail.example", "not due yet", "Alpha"
        ),
    ]
    data = write_tables(
        tmp_path, subscription_events=events, products=[product("p1", "Alpha")]
    )
    expected = {
        "too slow": october_timestamp(3, 12),
        "due just now": october_timestamp(6, 12),
    }
    expected |= dict.fromkeys(["in time", "unknown product", "not due yet"])
    assert (
        collect_as_dict(
            subscription_lifetimes(spark, data), "subscriber_id", "ended_at"
        )
        == expected
    )


def test_rate_limiter_detects_burst_across_minute_boundary(spark, tmp_path):
    log = [
        make_request(
            f"10.0.0.1:{4000 + i}",
            october_timestamp(1, 0, 0, 52) + timedelta(seconds=i),
        )
        for i in range(17)
    ]
    data = write_tables(
        tmp_path,
        request_log=[
            *log,
            log[0],
            make_request("10.0.0.1", october_timestamp(1, 0, 1, 52)),
        ],
    )
    assert over_limit_keys(spark, data).isEmpty()
    assert to_multiset(request_limit_job(spark, data)) == to_multiset(
        [("10.0.0.1", log[0]["ts"], 17, 2, log[15]["request_id"])]
    )


def test_new_release_requires_later_date(spark, tmp_path):
    releases = [
        ("1.0", "2025/9/9"),
        ("1.1", "2025/9/9"),
        ("2.0", "2025/9/10"),
        ("1.5", "2025/9/1"),
        ("3.0", "TBA"),
    ]
    sightings = [
        sighting("p1", october_timestamp(1, hour), *release)
        for hour, release in enumerate(releases)
    ]
    data = write_tables(tmp_path, release_sightings=sightings)
    assert collect_as_dict(
        release_history(spark, data), "foundversion", "held_until"
    ) == {"1.0": october_timestamp(1, 2), "2.0": None}
    missed_df = missed_releases(spark, data).select(
        "foundversion", "heldversion", "reason"
    )
    assert to_multiset(missed_df) == to_multiset(
        [("1.1", "1.0", "same_date"), ("1.5", "2.0", "older_date")]
    )


def test_withdrawn_releases_detects_page_rollback(spark, tmp_path):
    release_dates = {
        "pulled": ["2025/8/1", "2025/9/1", "2025/8/1", "2025/8/1"],
        "stale once": ["2025/8/1", "2025/9/1"],
    }
    pages = [
        make_fetch(id, make_release_page("0.9", day), date(2025, 10, run))
        for id in release_dates
        for run, day in enumerate(release_dates[id], 1)
    ]
    pages.append(make_fetch("redated", make_release_page("1.0", "2025/8/1")))
    products = [product(id, id) for id in [*release_dates, "redated"]]
    subscribers = [
        make_subscriber("a", "pulled", givenversion="1.0"),
        make_subscriber("b", "pulled"),
    ]
    data = write_tables(
        tmp_path, products=products, crawl_pages=pages, subscribers=subscribers
    )
    assert to_multiset(
        withdrawn_releases(spark, data).select("id", "runs", "subscribers")
    ) == to_multiset([("pulled", 2, 1)])


def test_backlog_drains_between_releases_without_capacity_carryover(spark, tmp_path):
    data = write_tables(
        tmp_path,
        products=[product("p1", "Alpha")],
        subscribers=[make_subscriber(id, "Alpha") for id in "abcde"],
        release_sightings=[
            sighting("p1", october_timestamp(day), None, f"2025/10/{day}")
            for day in (1, 2, 3, 5, 20)
        ],
    )
    backlog = collect_as_dict(send_backlog(spark, data, cap=2), "seen_date", "backlog")
    assert {day.day: queued for day, queued in backlog.items()} == {
        2: 3,
        3: 6,
        5: 7,
        20: 3,
    }


def test_daily_send_usage_counts_and_message(spark, tmp_path):
    sends = [
        make_send("a", october_timestamp(1, hour), ok=hour != 2)
        for hour in (1, 2, 3, 4)
    ]
    data = write_tables(
        tmp_path,
        send_log=[
            *sends,
            sends[0],
            make_send("a", october_timestamp(1, 20, 48, 30), ok=False),
        ],
    )
    expected = (
        date(2025, 10, 1),
        3,
        2,
        -1,
        october_timestamp(1, 3),
        "3/2 daily emails used (resets in 3h 12m)",
    )
    assert to_multiset(daily_send_usage(spark, data, limit=2)) == to_multiset(
        [expected]
    )
