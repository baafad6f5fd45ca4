"""Test reports on small datasets against hand-computed results. All names, addresses and messages are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from firmbell.cli import discover_entry_points
from tests.support import (
    TODAY,
    ago,
    to_multiset,
    command,
    make_event,
    make_fetch,
    make_json_file,
    make_listing,
    product,
    make_release_page,
    make_request,
    make_send,
    sighting,
    make_subscriber,
    write_tables,
)

YESTERDAY = TODAY - timedelta(days=1)


def duplicate_row(row):
    return [row, row]


CATALOGUE_TABLES = {
    "products": [
        product("p1", "Alpha", "2025/9/29", heldversion="1.1", biospage="shared"),
        product(
            "p2", "Alpha", "2025/09/30", heldversion="1.2", socket="am5", biospage="own"
        ),
        product(
            "p3",
            "Be ta/2",
            "2025/9/28",
            socket=None,
            biospage="shared",
            link="https://boards.example/mb/amd/Be%20ta2",
        ),
        product("p4", "Gamma", "", maker=None, link="", biospage=""),
        product("p5", None, None, biospage=None),
        product("dummy", "dummy", "2025/10/5", biospage=""),
    ],
    "subscribers": [
        make_subscriber(
            "a",
            "Alpha",
            "2025/9/30",
            lastcontacted="2025/10/1",
            email="Same@mail.example ",
        ),
        make_subscriber(
            "b",
            "Alpha",
            "2025/10/1",
            lastcontacted="2025/10/1",
            signupdate=None,
            email="same@mail.example",
        ),
        make_subscriber("c", "Alpha", None, email="same@mail.example", verified=None),
        make_subscriber("d", "Be ta/2", "soon", signupdate="2025/10/5", verified=False),
        make_subscriber("e", "Be ta/2", donator=True),
        make_subscriber(
            "f",
            " ALPHO",
            signupdate="2025/10/4",
            verified=False,
            email="same@mail.example",
        ),
        make_subscriber("g", "Nothing alike", signupdate="never", verified=False),
        make_subscriber("h", None),
        make_subscriber("dummy", "dummy"),
    ],
    "product_saves": [
        product("p6", "Be ta/2", biospage="") | {"save_id": 1, "saved_at": ago()}
    ],
    "json_files": [
        make_json_file(
            "catalogue",
            "a.json",
            [
                {"id": "s1", "model": "Gamma"},
                {"id": "s2", "model": "Old"},
                {"id": "s3"},
            ],
        ),
        make_json_file("catalogue", "b.json", [{"id": "s0", "model": "Gamma"}]),
    ],
    "listing_pages": [
        make_listing(
            ["Alpha", "AM5", "AMD"],
            ["New One", "AM5", "AMD"],
            ["Old", "AM5", "AMD"],
            ["Big", "sTR5", "AMD"],
        ),
        make_listing(["New One", "am4", "by INTEL"], ["Gamma", "AM5"]),
    ],
    "admin_commands": [
        *duplicate_row(command("find_product", "Alpha")),
        *(command("find_product", name) for name in ("alpha", "", None)),
        *(command("find_subscriber", name) for name in ("same@mail.example", "a", "A")),
    ],
    "request_log": [
        *duplicate_row(make_request("1.1.1.1", ago(), search_term="PHA amd")),
        make_request("1.1.1.1", ago(), search_term="PHA amd"),
        make_request("1.1.1.1", ago(), search_term="", search_socket="am5"),
        make_request("1.1.1.1", ago(), search_term="%"),
        make_request("1.1.1.1", ago()),
    ],
    "send_log": [
        *duplicate_row(
            make_send("d", ago(days=1), False, mail_kind="confirm", error="full")
        ),
        make_send("d", ago(hours=1), False, mail_kind="confirm"),
        *(
            make_send(id, ago(days=1), False, mail_kind="confirm", error="full")
            for id in "afg"
        ),
        make_send("g", ago(days=2), mail_kind="confirm"),
    ],
}

CRAWL_TABLES = {
    "products": [
        product("p1", "Alpha"),
        product("p2", "Beta"),
        product("p3", "Gamma", "2031/1/1", socket=None),
        product("p4", "Delta", "2025/2/30"),
        product("p5", "Empty", ""),
    ],
    "subscribers": [
        make_subscriber("a", "Alpha", givenversion="1.0", donator=True),
        make_subscriber("b", "Alpha"),
        make_subscriber("c", "Beta"),
        make_subscriber("dummy", "Alpha", givenversion="1.0"),
    ],
    "crawl_pages": [
        *duplicate_row(
            make_fetch("p1", error="Timeout 30s exceeded", url="one", fetch_id=1)
        ),
        make_fetch(
            "p1", make_release_page("0.8", "2025/8/1"), attempt=2, url="one", fetch_id=2
        ),
        make_fetch(
            "p1",
            make_release_page("3.0", "2025/10/6"),
            attempt=2,
            url="one",
            fetch_id=3,
            fetched_at=ago(),
        ),
        make_fetch(
            "p2", make_release_page("1.0", ""), YESTERDAY, url="two", fetch_id=4
        ),
        make_fetch(
            "p2",
            make_release_page("1.0", "2025/9/1"),
            error=" odd \nmore",
            attempt=4,
            url="two",
            fetch_id=5,
        ),
        make_fetch("p2", error="Timeout 1s exceeded", url="", fetch_id=6),
        make_fetch("p3", make_release_page("0.5", "2025/1/1"), fetch_id=7),
        make_fetch(None, "<p>gone</p>", url="probe", fetch_id=8),
    ],
    "release_sightings": [
        sighting("p1", ago(days=9), "1.0", "2025/09/01", "Alpha"),
        *duplicate_row(sighting("p1", ago(days=3), "2.0", "2025/10/1", "Alpha")),
        sighting("p1", ago(days=3), "2.0b", "2025/10/1", "Alpha"),
        sighting("p1", ago(days=2), "1.5", "2025/9/10", "Alpha"),
        sighting("p3", ago(days=2), "0.5", "2025/1/1", "Gamma"),
        sighting("p3", ago(days=1), "9.0", "2030/1/1", "Gamma"),
        sighting("p5", ago(days=1), "0.1", "TBA", "Empty"),
        sighting("gone", ago(days=1), "7.0", "2025/10/5"),
    ],
    "subscription_events": [
        make_event("submit", ago(days=10), "n@mail.example", "n", "Alpha"),
        *duplicate_row(
            make_event(
                "submit", ago(days=3), "n@mail.example", "n", "Alpha", ip="9.9.9.9:80"
            )
        ),
        make_event("submit", ago(days=1), "n@mail.example", "n", "Alpha", ip="8.8.8.8"),
        *duplicate_row(
            make_event(
                "submit",
                ago(days=1),
                "bot@mail.example",
                "x",
                "Alpha",
                honeypot="x",
                ip="9.9.9.9",
            )
        ),
        make_event("submit", ago(days=1), None, "y", "Alpha", ip="9.9.9.9"),
    ],
    "request_log": [
        *(make_request(f"9.9.9.9:{port}", ago(seconds=1)) for port in range(16)),
        *(
            row
            for _ in range(15)
            for row in duplicate_row(make_request("9.9.9.9", ago()))
        ),
    ],
    "send_log": [
        make_send("a", ago(days=2), product="Alpha", sentversion="2.0"),
        make_send("a", ago(days=1), product="Alpha", sentversion="2.0"),
        make_send("b", ago(hours=50), False, product="Alpha", sentversion="2.0"),
        *duplicate_row(
            make_send("b", ago(hours=42), product="Alpha", sentversion="2.0")
        ),
        make_send("left", ago(hours=66), product="Alpha", sentversion="2.0"),
        *duplicate_row(make_send("left", ago(hours=9), False, error="full")),
        make_send("left", ago(hours=8), False, error="gone"),
        make_send("c", ago(hours=7), False),
    ],
}

UPDATE_TABLES = {
    "products": [
        product("p10", None, heldversion=""),
        product("p2", "Beta"),
        product("p3", "Gamma"),
    ],
    "crawl_pages": [
        make_fetch("p2", make_release_page("1.5", "2025/10/1"), YESTERDAY),
        *(
            row
            for id in ("p2", "p3", "p10")
            for row in duplicate_row(
                make_fetch(id, make_release_page("2.0", "2025/10/5"))
            )
        ),
    ],
}

PAGE_URL = "boards.example/mb/intel/New%20One"
DATASETS = {
    "catalogue": CATALOGUE_TABLES,
    "crawl": CRAWL_TABLES,
    "updates": UPDATE_TABLES,
}

# Maps (dataset, report) to (columns to compare, expected rows).
EXPECTED = {
    ("catalogue", "browse_search_counts"): (
        "search_socket search_term searches matches first_id",
        [
            (None, "PHA amd", 2, 2, "p1"),
            ("am5", "", 1, 1, "p2"),
            (None, "%", 1, 0, None),
        ],
    ),
    ("catalogue", "browse_search"): ("id", [("p1",)]),
    ("catalogue", "candidate_pages"): (
        "candidate url",
        [
            (1, f"https://www.{PAGE_URL}/bios.html"),
            (2, f"https://www.{PAGE_URL}/bios1.html"),
            (3, f"https://pg.{PAGE_URL}/bios.html"),
            (4, f"https://pg.{PAGE_URL}/bios1.html"),
        ],
    ),
    ("catalogue", "category_counts"): (
        "socket subscribers",
        [("AM5", 3), ("am5", 3), (None, 2)],
    ),
    ("catalogue", "category_coverage"): (
        "socket listed stored supported",
        [("am5", 3, 1, True), ("am4", 1, 0, True), ("str5", 1, 0, False)],
    ),
    ("catalogue", "crawl_plan"): (
        "url products subscribers crawl_position",
        [("shared", 2, 5, 1), ("own", 1, 3, 2)],
    ),
    ("catalogue", "duplicate_addresses"): (
        "mailbox subscriber_rows spellings products verified_rows first_id",
        [("same@mail.example", 4, 2, 2, 2, "a")],
    ),
    ("catalogue", "duplicate_product_names"): (
        "model product_rows winning_id held_days subscribers extra_pairs",
        [("Alpha", 2, "p2", 2, 3, 3)],
    ),
    ("catalogue", "expired_unverified"): (
        "id age_hours product_known same_email",
        [("f", 60, False, 2)],
    ),
    ("catalogue", "merge_catalogues"): (
        "id origin",
        [
            ("p1", "table"),
            ("p3", "table"),
            ("dummy", "table"),
            ("s0", "snapshot"),
            ("s2", "snapshot"),
        ],
    ),
    ("catalogue", "new_products"): (
        "model socket maker times_listed",
        [("New One", "am4", "Intel", 2)],
    ),
    ("catalogue", "notify_schedule"): (
        "id donor queue_position run_number mail_date",
        [("e", True, 1, 1, TODAY), ("c", False, 2, 2, date(2025, 10, 7))],
    ),
    ("catalogue", "orphan_name_suggestions"): (
        "mobo subscribers suggestion distance",
        [(" ALPHO", 1, "Alpha", 1), ("Nothing alike", 1, None, None)],
    ),
    ("catalogue", "product_by_name"): (
        "argument id",
        [("Alpha", "p1"), ("Alpha", "p2"), ("alpha", None)],
    ),
    ("catalogue", "product_identity_groups"): (
        "id group_id group_size",
        [
            *((id, "p1", 4) for id in ("p1", "p2", "p3", "p6")),
            *((id, id, 1) for id in ("p4", "p5", "dummy")),
        ],
    ),
    ("catalogue", "product_links"): (
        "slug link_matches",
        [
            ("Alpha", False),
            ("Alpha", False),
            ("Be%20ta2", True),
            ("Gamma", False),
            (None, False),
            ("dummy", False),
        ],
    ),
    ("catalogue", "stats_base"): (
        "subscriber_id product_id",
        [
            *((id, product_id) for id in "abc" for product_id in ("p1", "p2")),
            *(("d", "p3"), ("e", "p3"), ("f", None), ("g", None), (None, "p4")),
        ],
    ),
    ("catalogue", "subscribers_by_identifier"): (
        "matched_by id",
        [("email", "b"), ("email", "c"), ("email", "f"), ("id", "a"), ("id", None)],
    ),
    ("catalogue", "suppressed_subscribers"): (
        "id reason days_ahead",
        [
            ("a", "other_version", 0),
            ("b", "date_ahead", 1),
            ("d", "unreadable_date", None),
        ],
    ),
    ("catalogue", "unlisted_products"): ("id subscribers", [("p3", 2)]),
    ("catalogue", "unmailed_signups"): (
        "id attempts last_error expires_at",
        [("d", 2, None, ago(hours=-14)), ("f", 1, "full", None)],
    ),
    ("catalogue", "unsubscribed_products"): ("id helddate", [("p4", "")]),
    ("catalogue", "weekly_updates"): (
        "model helddate heldversion notified",
        [("Alpha", date(2025, 9, 30), "1.2", 2)],
    ),
    ("crawl", "asof_release"): (
        "ts givenversion held_from",
        [
            (ago(days=10), None, None),
            (ago(days=3), "2.0", ago(days=3)),
            (ago(days=1), "2.0", ago(days=3)),
        ],
    ),
    ("crawl", "blocked_products"): (
        "id reason proposed_version",
        [("p3", "future", "0.5"), ("p4", "unreadable", None)],
    ),
    ("crawl", "bulk_release_days"): (
        "seen_date releases models mails donor_mails runs_needed",
        [(date(2025, 10, 3), 1, 1, 2, 1, 1), (YESTERDAY, 1, 1, 0, 0, 0)],
    ),
    ("crawl", "classify_errors"): (
        "run_date error_class failed_fetches final_failures",
        [
            (TODAY, "timeout exceeded", 2, 0),
            (TODAY, "unexpected error: odd...", 1, 1),
            (TODAY, "content check failed", 1, 0),
            (YESTERDAY, "table data missing", 1, 1),
        ],
    ),
    ("crawl", "crawl_health"): (
        "run_date socket crawled first_try retried retry_pass failed fetches success_rate",
        [
            (TODAY, "AM5", 2, 0, 1, 0, 1, 5, 0.5),
            (TODAY, None, 1, 1, 0, 0, 0, 1, 1.0),
            (YESTERDAY, "AM5", 1, 0, 0, 0, 1, 1, 0.0),
        ],
    ),
    ("crawl", "dead_pages"): (
        "id failed_runs failing_since error_class subscribers",
        [("p2", 2, YESTERDAY, "unexpected error: odd...", 1)],
    ),
    ("crawl", "describe_tables"): (
        "ordinal row_count null_count empty_count max_length",
        [
            *(
                (1, 5, 0, 0, 2),
                (2, 5, 0, 0, 5),
                (3, 5, 0, 0, 3),
                (4, 5, 1, 0, 3),
                (5, 5, 0, 0, 12),
                (6, 5, 0, 0, 17),
            ),
            *((7, 5, 0, 0, 3), (8, 5, 0, 1, 9), (9, 5, 5, 0, None)),
            *(
                (1, 4, 0, 0, 5),
                (2, 4, 0, 0, 18),
                (3, 4, 0, 0, 5),
                (4, 4, 0, 0, 3),
                (5, 4, 0, 0, 8),
                (6, 4, 4, 0, None),
            ),
            *((7, 4, 0, 0, None), (8, 4, 0, 0, 8), (9, 4, 3, 0, None)),
        ],
    ),
    ("crawl", "extract_release"): (
        "fetch_id status foundversion",
        [
            *(
                (1, "fetch_error", None),
                (2, "ok", "0.8"),
                (3, "ok", "3.0"),
                (4, "empty_cell", None),
            ),
            *(
                (5, "fetch_error", None),
                (6, "fetch_error", None),
                (7, "ok", "0.5"),
                (8, "no_table", None),
            ),
        ],
    ),
    ("crawl", "failing_recipients"): (
        "subscriber_id email failures failing_since last_error last_success_at",
        [
            ("left", None, 2, ago(hours=9), "gone", ago(hours=66)),
            ("c", "c@mail.example", 1, ago(hours=7), None, None),
        ],
    ),
    ("crawl", "newer_release"): (
        "foundversion days_ahead",
        [("2.0", 30), ("2.0b", 30), ("1.5", 9), ("0.1", None)],
    ),
    ("crawl", "notification_delay"): (
        "seen_date donor notices overdue mean_hours max_hours",
        [
            (date(2025, 10, 3), True, 1, 0, 24.0, 24.0),
            (date(2025, 10, 3), False, 2, 1, 18.0, 30.0),
        ],
    ),
    ("crawl", "page_has_table"): (
        "url fetches table_fetches has_release_table last_table_at",
        [
            ("one", 3, 2, True, ago()),
            ("two", 2, 1, True, ago(hours=1)),
            ("probe", 1, 0, False, None),
        ],
    ),
    ("crawl", "parse_dates"): (
        "date_text occurrences is_valid lenient_date",
        [
            *(
                ("2025/9/1", 2, True, date(2025, 9, 1)),
                ("2025/09/01", 1, True, date(2025, 9, 1)),
            ),
            *(
                ("2031/1/1", 1, True, date(2031, 1, 1)),
                ("2030/1/1", 1, True, date(2030, 1, 1)),
            ),
            *(
                ("2025/1/1", 9, True, date(2025, 1, 1)),
                ("2025/10/1", 2, True, date(2025, 10, 1)),
            ),
            *(
                ("2025/9/10", 1, True, date(2025, 9, 10)),
                ("2025/10/5", 1, True, date(2025, 10, 5)),
            ),
            *(
                ("2025/2/30", 1, False, date(2025, 3, 2)),
                ("", 1, False, None),
                ("TBA", 1, False, None),
            ),
        ],
    ),
    ("crawl", "repeated_notifications"): (
        "subscriber_id mails first_sent_at last_sent_at",
        [("a", 2, ago(days=2), ago(days=1))],
    ),
    ("crawl", "resolve_attempts"): (
        "product_id run_date fetch_id fetches",
        [
            ("p1", TODAY, 2, 3),
            ("p2", YESTERDAY, 4, 1),
            ("p2", TODAY, 5, 2),
            ("p3", TODAY, 7, 1),
        ],
    ),
    ("crawl", "signup_abuse_keys"): (
        "request_key submits spam_submits accepted_submits addresses over_limit_minutes",
        [("9.9.9.9", 3, 1, 1, 2, 1)],
    ),
    ("crawl", "unconsented_mail"): (
        "subscriber_id reason left_at",
        [("left", "unknown", None)],
    ),
    ("crawl", "withdrawn_releases"): (
        "id foundversion runs subscribers",
        [("p1", "0.8", 1, 1)],
    ),
    ("updates", "report_pages"): (
        "run_date page line model old_version pages details",
        [
            (YESTERDAY, 1, 1, "Beta", "1.0", 1, 1),
            (TODAY, 1, 1, "N/A", "none", 2, 3),
            (TODAY, 1, 2, "Beta", "1.5", 2, 3),
            (TODAY, 2, 1, "Gamma", "1.0", 2, 3),
        ],
    ),
}
OPTIONS = {
    "browse_search": {"category": "AM5", "term": "PHA amd"},
    "notify_schedule": {"cap": 1},
    "report_pages": {"page_lines": 2},
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports in a thread pool, since tables this small leave most cores idle."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in DATASETS.items()
    }
    reports = discover_entry_points()

    def run_report(dataset, name):
        return reports[name](
            spark.newSession(), data_dirs[dataset], **OPTIONS.get(name, {})
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_report, *case) for case in EXPECTED}


@pytest.mark.parametrize("tables, name", EXPECTED)
def test_report_matches_expected_rows(results, tables, name):
    columns, expected_rows = EXPECTED[tables, name]
    assert to_multiset(
        results[tables, name].result().select(columns.split())
    ) == to_multiset(expected_rows)
