"""Check that small incremental updates read and write few rows, regardless of history size."""

from pathlib import Path

import pyarrow.parquet as pq

from firmbell.jobs.admin import pending_changes_job
from firmbell.jobs.daily import daily_tasks_job
from firmbell.jobs.history import subscriber_history_job
from firmbell.jobs.journal import Journal
from firmbell.jobs.loading import upsert_products, upsert_subscribers
from firmbell.jobs.subscriptions import subscription_state_job
from firmbell.jobs.weekly import catalogue_discovery_job
from firmbell.plans.steps import SUBSCRIBERS
from firmbell.reports.crawl import extract_release, resolve_attempts
from firmbell.sources.ledger import Ledger
from firmbell.sources.warehouse import Warehouse
from firmbell.streaming.counters import over_limit_stream
from tests.support import (
    TODAY,
    add_file,
    ago,
    command,
    make_event,
    make_fetch,
    make_listing,
    collect_as_dict,
    product,
    make_release_page,
    make_request,
    rows_scanned,
    saved,
    make_subscriber,
    values,
    write_tables,
)


def spy_on(monkeypatch, target_cls: type, method_name: str) -> list:
    """Patch a method and return a list that records the result of each subsequent call."""
    original = getattr(target_cls, method_name)
    results = []
    monkeypatch.setattr(
        target_cls,
        method_name,
        lambda *args: results.append(result := original(*args)) or result,
    )
    return results


def count_rows_written(output: str, table: str) -> list[int]:
    """Return the number of rows each run wrote to a table."""
    return [
        len(pq.read_table(run_dir))
        for run_dir in sorted(Path(output).glob(f"{table}/*"))
    ]


def test_upsert_writes_only_changed_rows_and_rerun_writes_nothing(
    spark, tmp_path, output
):
    products = [product(f"p{i}", "Alpha") for i in range(1000)]
    saves = [saved(row | {"model": "Beta"}, ago()) for row in products[:10]] + [
        saved(products[10], ago())
    ]
    data_dir = write_tables(tmp_path, products=products, product_saves=saves)
    assert (
        upsert_products(spark, data_dir, output).filter("change = 'updated'").count()
        == 10
    )
    assert [
        len(pq.read_table(run_dir))
        for run_dir in Path(output, "products_changes").iterdir()
    ] == [10]
    assert not Path(output, "products").exists()
    files_before = set(Path(output).rglob("*"))
    assert set(values(upsert_products(spark, data_dir, output), "change")) == {
        "unchanged"
    }
    assert set(Path(output).rglob("*")) == files_before


def test_daily_run_writes_only_changed_rows(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        products=[product(f"p{i}", f"Board {i}") for i in range(500)],
        subscribers=[make_subscriber(f"u{i}", "Board 7") for i in range(1000)],
        crawl_pages=[make_fetch("p7", make_release_page("2.0", "2025/10/5"))],
    )
    daily_tasks_job(spark, data_dir, output, cap=3)
    tables = ("products", "products_changes", "subscribers", "subscribers_changes")
    assert [count_rows_written(output, table) for table in tables] == [[], [1], [], [3]]
    assert (
        values(Warehouse(spark, data_dir, output).read("subscribers"), "givenversion")
        == ["0.9"] * 997 + ["2.0"] * 3
    )


def test_single_command_updates_audit_trail_incrementally(
    spark, tmp_path, output, monkeypatch
):
    saves = [
        saved(make_subscriber(f"u{i}", "Alpha"), ago(hours=1, seconds=i))
        for i in range(20_000)
    ]
    data_dir = write_tables(tmp_path, subscriber_saves=saves)
    subscriber_history_job(spark, data_dir, output)
    entry_count = (
        Journal(Warehouse(spark, data_dir, output), SUBSCRIBERS).scan().count()
    )
    scans = spy_on(monkeypatch, Journal, "scan")
    history_df = subscriber_history_job(
        spark, data_dir, output, "make_donor", "u7", ago()
    )
    assert history_df.count() == len(saves) + 1
    assert collect_as_dict(history_df.filter("id = 'u7'"), "cause", "valid_until") == {
        "save": ago(),
        "make_donor": None,
    }
    assert count_rows_written(output, "subscriber_history") == [len(saves)]
    assert count_rows_written(output, "subscriber_history_changes") == [2]
    assert 0 < sum(map(rows_scanned, scans)) < entry_count / 10


def test_late_save_rewrites_only_affected_command_results(spark, tmp_path, output):
    subscribers = [make_subscriber(f"u{i}", "Alpha") for i in range(300)]
    commands = [
        command("verify", subscriber_id)
        for subscriber_id in ("late", "never", *(row["id"] for row in subscribers))
    ]
    data_dir = write_tables(tmp_path, subscribers=subscribers, admin_commands=commands)
    pending_changes_job(spark, data_dir, output)
    add_file(
        data_dir,
        "subscriber_saves",
        [
            saved(make_subscriber(subscriber_id, "Beta"), ago(days=2))
            for subscriber_id in ("late", "u7")
        ],
    )
    pending_changes_job(spark, data_dir, output)
    errors = collect_as_dict(
        Warehouse(spark, data_dir, output).read("command_results"), "argument", "error"
    )
    assert errors == {row["argument"]: None for row in commands} | {
        "never": "no such row"
    }
    pending_changes_job(spark, data_dir, output)
    assert [
        count_rows_written(output, f"command_results{suffix}")
        for suffix in ("", "_changes")
    ] == [[len(commands)], [2]]


def test_late_events_scan_under_ten_percent_of_journal(
    spark, tmp_path, output, monkeypatch
):
    saves = [
        saved(make_subscriber(f"u{i}", "Alpha"), ago(seconds=i)) for i in range(100_000)
    ]
    data_dir = write_tables(tmp_path, subscriber_saves=saves)
    upsert_subscribers(spark, data_dir, output)
    entry_count = (
        Journal(Warehouse(spark, data_dir, output), SUBSCRIBERS).scan().count()
    )
    add_file(
        data_dir,
        "subscription_events",
        [
            make_event("unsubscribe", ago(days=9), row["email"])
            for row in saves[::10_000]
        ],
    )
    scans = spy_on(monkeypatch, Journal, "scan")
    assert subscription_state_job(spark, data_dir, output).count() == len(saves)
    assert (
        entry_count == 400_000 and 0 < sum(map(rows_scanned, scans)) < entry_count / 10
    )


def test_late_request_does_not_rescan_the_full_hour(
    spark, tmp_path, output, monkeypatch
):
    background_requests = [
        make_request(f"10.0.{i % 4001}", ago(milliseconds=60 * i + 1))
        for i in range(60_000)
    ]
    burst_requests = [make_request("10.9.9.9", ago(minutes=30)) for _ in range(16)]
    data_dir = write_tables(
        tmp_path, request_log=background_requests + burst_requests[1:]
    )
    assert over_limit_stream(spark, data_dir, output).isEmpty()
    add_file(data_dir, "request_log", burst_requests[:2])
    lookups = spy_on(monkeypatch, Ledger, "near")
    assert collect_as_dict(
        over_limit_stream(spark, data_dir, output), "request_key", "requests"
    ) == {"10.9.9.9": 16}
    assert lookups and all(
        rows_scanned(df) < len(background_requests) / 10 for df in lookups
    )


def test_crawl_report_rerun_parses_only_new_pages(spark, tmp_path, output):
    first_page = make_fetch("p1", make_release_page("1.0", "2025/10/1"))
    extract_release(
        spark,
        Warehouse(
            spark, write_tables(tmp_path / "then", crawl_pages=[first_page]), output
        ),
    )

    # Blank the first page's HTML so that reparsing it would produce a parse failure.
    date_by_product = {"straggler": TODAY, "next": ago(days=-1).date()}
    pages = [
        first_page | {"html": ""},
        *(
            make_fetch(product_id, make_release_page("2.0", "2025/10/2"), day)
            for product_id, day in date_by_product.items()
        ),
    ]
    data_dir = write_tables(tmp_path / "now", crawl_pages=pages)
    for report in (resolve_attempts, extract_release):
        assert values(
            report(spark, Warehouse(spark, data_dir, output)), "foundversion"
        ) == ["1.0", "2.0", "2.0"]
    assert [
        len(pq.read_table(path))
        for path in sorted(Path(output).glob("_readings/page_readings/*"))
    ] == [1, 2]


def test_discovery_reuses_cached_parse_results(spark, tmp_path, output):
    def make_probe_fetch(name, version):
        return make_fetch(
            None,
            make_release_page(version, "2025/10/1"),
            url=f"https://pg.boards.example/mb/amd/{name}/bios.html",
        )

    deleted_page = make_probe_fetch("Deleted", "1.0")
    retained_page = make_probe_fetch("Kept", "2.0")
    extract_release(
        spark,
        Warehouse(
            spark,
            write_tables(tmp_path / "then", crawl_pages=[deleted_page, retained_page]),
            output,
        ),
    )

    # If the retained page were reparsed, this earlier fetch would take precedence over the cached result.
    modified_page = retained_page | {
        "html": make_release_page("0.1", "2025/1/1"),
        "fetched_at": ago(days=1),
    }
    listing_page = make_listing(
        *([name, "am5", "AMD"] for name in ("Deleted", "Kept", "Unread"))
    )
    data_dir = write_tables(
        tmp_path / "now",
        crawl_pages=[modified_page, make_probe_fetch("Unread", "3.0")],
        listing_pages=[listing_page],
    )
    version_by_model = collect_as_dict(
        catalogue_discovery_job(spark, data_dir, output), "model", "heldversion"
    )
    assert version_by_model == {"Deleted": "1.0", "Kept": "2.0", "Unread": "3.0"}
