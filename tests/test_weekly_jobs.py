"""Tests for the output of the discovery, statistics and catalogue jobs. The corrupt inputs are synthetic."""

from datetime import timedelta

import pytest

from firmbell.jobs.catalogue import (
    CORRUPT_SNAPSHOT_FILES,
    browse_job,
    catalogue_export_job,
    read_catalogue_snapshot,
)
from firmbell.jobs.summary import run_summary
from firmbell.jobs.weekly import (
    catalogue_discovery_job,
    parse_vendor_list,
    weekly_stats_job,
    weekly_tasks_job,
)
from firmbell.reports.catalogue import snapshot_drift
from firmbell.sources.tables import InvalidInputError
from firmbell.sources.warehouse import SNAPSHOT, Warehouse
from tests.support import (
    TODAY,
    to_multiset,
    failing_write,
    make_fetch,
    make_json_file,
    make_listing,
    collect_as_dict,
    product,
    make_release_page,
    make_subscriber,
    values,
    write_tables,
)

NEXT_WEEK = TODAY + timedelta(days=7)
PRODUCTS = [
    product("p1", "Alpha"),
    product("p2", "Alpha", heldversion='"2.10"\n', link="", socket="1700"),
]
VENDOR_TABLES = {
    "listing_pages": [
        make_listing(
            *(
                [name, "am5", "AMD"]
                for name in ["Alpha", "Retired", "New A/1", "Undated", "Pageless"]
            )
        ),
        make_listing(html="<p>Checking your browser</p>"),
    ],
    "crawl_pages": [
        make_fetch(
            None,
            "<p>not here</p>",
            url="https://www.boards.example/mb/amd/New%20A1/bios.html",
        ),
        make_fetch(
            None,
            make_release_page("3.0", "2025/10/1"),
            url="https://www.boards.example/mb/amd/New%20A1/bios1.html",
        ),
        make_fetch(
            None,
            make_release_page("9.9", "2025/10/2"),
            url="https://pg.boards.example/mb/amd/New%20A1/bios.html",
        ),
        make_fetch(
            None,
            make_release_page("1.0", ""),
            url="https://pg.boards.example/mb/amd/Undated/bios.html",
        ),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    files = [
        make_json_file("catalogue", "good.json", [product("p9", "Retired")]),
        make_json_file("catalogue", "cut.json", "[{"),
    ]
    subscribers = [make_subscriber("a", "Alpha"), make_subscriber("b", "New A/1")]
    data_dir = tmp_path_factory.mktemp("weekly")
    return write_tables(
        data_dir,
        products=PRODUCTS,
        json_files=files,
        subscribers=subscribers,
        **VENDOR_TABLES
    )


def test_discovery_adds_product_only_once(spark, data, output, caplog):
    discovered_df = catalogue_discovery_job(spark, data, output)
    assert collect_as_dict(discovered_df, "model", "outcome") == {
        "New A/1": "added",
        "Undated": "scrape_failed",
        "Pageless": "no_page",
    }
    assert "skipping 1 corrupt snapshot files" in caplog.text
    assert to_multiset(discovered_df) == to_multiset(
        catalogue_discovery_job(spark, data)
    )
    assert "added" not in values(
        catalogue_discovery_job(spark, data, output, NEXT_WEEK), "outcome"
    )

    warehouse = Warehouse(spark, data, output)
    (added_row,) = warehouse.read("products").filter("model <> 'Alpha'").collect()
    assert added_row.id.startswith("mobo_") and (
        added_row.heldversion,
        added_row.releasedate,
    ) == ("3.0", "2025/10/1")
    assert values(warehouse.read_log(SNAPSHOT), "model") == [
        "Alpha",
        "New A/1",
        "Retired",
    ]
    counters_df = warehouse.read_history("run_summary").select(
        "total", "found", "success", "errors"
    )
    assert to_multiset(counters_df) == to_multiset([(2, 3, 1, 2), (3, 2, 0, 2)])


def test_model_name_reused_after_rename_gets_new_id(spark, data, tmp_path):
    original_id = values(catalogue_discovery_job(spark, data), "id")[0]
    renamed_data_dir = write_tables(
        tmp_path, products=[*PRODUCTS, product(original_id, "Renamed")], **VENDOR_TABLES
    )
    assert values(catalogue_discovery_job(spark, renamed_data_dir), "id")[0] not in (
        original_id,
        None,
    )


@pytest.mark.parametrize("job", [catalogue_discovery_job, browse_job])
def test_job_fails_when_all_input_is_unparseable(spark, tmp_path, job):
    corrupt_tables = {
        "listing_pages": [make_listing(html="blocked")],
        "json_files": [make_json_file("catalogue", "a.json", "{}")],
    }
    with pytest.raises(InvalidInputError):
        job(spark, write_tables(tmp_path, **corrupt_tables))


def test_weekly_tasks_resume_from_failed_stage(spark, data, output):
    with failing_write("product_stats"):
        weekly_tasks_job(spark, data, output)
    assert collect_as_dict(
        weekly_tasks_job(spark, data, output), "model", "is_new"
    ) == {"Alpha": False, "New A/1": True}
    assert values(Warehouse(spark, data, output).read("products"), "model") == [
        "Alpha",
        "Alpha",
        "New A/1",
    ]


def test_stats_rerun_overwrites_only_its_snapshot_date(spark, data, output):
    for snapshot_date in (TODAY, NEXT_WEEK, TODAY):
        weekly_stats_job(spark, data, output, snapshot_date)
    warehouse = Warehouse(spark, data, output)
    for table in ("product_stats", "product_distribution", "category_distribution"):
        assert collect_as_dict(
            warehouse.read_history(table), "snapshot_date", "subscribers"
        ) == {TODAY: 2, NEXT_WEEK: 2}
    assert values(warehouse.read("repeated_product_names"), "model") == ["Alpha"]


def test_run_summary_is_idempotent_and_leaves_source_tables_unchanged(
    spark, data, output
):
    run_summary(spark, data, output)
    run_summary(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert values(warehouse.read_history("run_summary"), "job") == [
        "discovery",
        "notify",
        "release_update",
    ]
    expected_statuses = [
        "added",
        "no_page",
        "product_not_found",
        "scrape_failed",
        "sent",
    ]
    assert values(warehouse.read_history("run_details"), "status") == expected_statuses
    assert not warehouse.holds("products") and not warehouse.holds("subscribers")


def test_unparseable_files_and_pages_are_recorded_in_error_tables(spark, data, output):
    read_catalogue_snapshot(spark, data, output)
    parse_vendor_list(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert values(warehouse.read(CORRUPT_SNAPSHOT_FILES), "file_name") == ["cut.json"]
    assert values(warehouse.read("listing_errors"), "listing_id") == [
        VENDOR_TABLES["listing_pages"][1]["listing_id"]
    ]


def test_export_replaces_snapshot_and_failed_export_preserves_it(spark, data, output):
    assert snapshot_drift(spark, data).count() == 3
    exported_rows = to_multiset(catalogue_export_job(spark, data, output))
    with failing_write(SNAPSHOT):
        catalogue_export_job(spark, data, output)
    warehouse = Warehouse(spark, data, output)
    assert to_multiset(warehouse.read(SNAPSHOT)) == exported_rows
    assert snapshot_drift(spark, warehouse).count() == 0
    assert collect_as_dict(
        browse_job(spark, data, output, category=None, term=None), "model", "visible"
    ) == {"Alpha": True}
