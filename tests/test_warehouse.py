from pathlib import Path
from urllib.parse import urlparse

import pytest

from firmbell.jobs.catalogue import catalogue_export_job, read_catalogue_snapshot
from firmbell.session import run_concurrently
from firmbell.sources.ledger import Ledger, publish_with_ledgers
from firmbell.sources.scratch import own_scratch, checkpoint_as_table
from firmbell.sources.warehouse import Warehouse, get_changes_table_name
from tests.support import (
    to_multiset,
    make_json_file,
    collect_as_dict,
    product,
    create_session,
    values,
    write_tables,
)


@pytest.fixture
def reopen(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, products=[product("p1", "Alpha")])
    return lambda: Warehouse(spark, data_dir, output)


def test_failed_write_publishes_no_tables(spark, reopen):
    products_df = reopen().read("products")
    failing_df = products_df.selectExpr("string(raise_error('broken'))")
    with pytest.raises(Exception, match="broken"):
        reopen().publish("run", {"products": products_df.limit(0), "log": failing_df})
    assert values(reopen().read("products"), "id") == ["p1"]
    assert not reopen().has_finished("run")
    with pytest.raises(FileNotFoundError):
        reopen().read("log")


def test_read_methods_select_expected_table_versions(spark, reopen):
    for number, run_id in enumerate(["monday", "tuesday", "monday"]):
        reopen().publish(run_id, {"numbers": spark.range(number, number + 1)})
    warehouse = reopen()
    assert values(warehouse.read("numbers"), "id") == [2]
    assert values(warehouse.read("numbers", "tuesday"), "id") == [1]
    assert values(warehouse.read_history("numbers"), "id") == [1, 2]
    assert values(warehouse.read_log("numbers"), "id") == [0, 1, 2]


def test_publish_fails_after_concurrent_commit(spark, reopen):
    stale_writer = reopen()
    concurrent_writer = reopen()
    concurrent_writer.publish("quick", {"numbers": spark.range(1)})
    with pytest.raises(RuntimeError, match="another run finished"):
        stale_writer.publish("slow", {"numbers": spark.range(2)})
    assert reopen().read("numbers").count() == 1


def test_truncated_commit_marker_is_skipped(spark, reopen, output):
    reopen().publish("first", {"numbers": spark.range(1)})
    Path(output, "_finished", "00000002").write_text('{"000')
    reopen().publish("third", {"numbers": spark.range(1, 2)})
    assert values(reopen().read_log("numbers"), "id") == [0, 1]


def test_changes_apply_until_full_overwrite_supersedes_them_and_their_runs(
    spark, reopen
):
    for name in ("Beta", "Gamma"):
        warehouse = reopen()
        renamed_df = warehouse.read("products").selectExpr(
            "* EXCEPT (model)", f"'{name}' AS model"
        )
        warehouse.publish(
            name, {get_changes_table_name("products"): warehouse.as_changes(renamed_df)}
        )
        assert collect_as_dict(reopen().read("products"), "id", "model") == {"p1": name}
    reopen().publish("copy", {"products": reopen().read("products").limit(0)})
    assert reopen().read("products").isEmpty()
    assert not reopen().has_finished("Beta")


def test_ledger_compaction_limits_parts_and_preserves_rows(spark, reopen, monkeypatch):
    monkeypatch.setattr("firmbell.sources.ledger.MAX_PARTS", 2)
    monkeypatch.setattr("firmbell.sources.ledger._MOST_NAMED_BUCKETS", 2)
    ledger = Ledger("numbers", "id div 10")
    warehouse = reopen()
    assert ledger.near(warehouse, spark.range(1)) is None
    for start in range(0, 50, 10):
        publish_with_ledgers(
            warehouse, "add", ledger.entries(spark.range(start, start + 10))
        )
        assert len(warehouse.versions("numbers")) <= 2
    assert values(reopen().read_log("numbers"), "id") == list(range(50))
    assert values(ledger.near(warehouse, spark.range(25, 26)), "id") == list(
        range(20, 30)
    )
    assert values(ledger.unseen(warehouse, spark.range(15, 55), "id"), "id") == list(
        range(50, 55)
    )


def test_published_snapshot_entries_are_numbered_by_position_in_file(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path, products=[product(f"p{number:02}", "Alpha") for number in range(40)]
    )
    catalogue_export_job(spark, data_dir, output)
    for max_partition_bytes in (1000, 10**6):
        session = create_session(
            spark, spark__sql__files__maxPartitionBytes=max_partition_bytes
        )
        entries_df = read_catalogue_snapshot(session, data_dir, output)
        assert to_multiset(
            entries_df.select("file_id", "entry_number", "id")
        ) == to_multiset((0, n + 1, f"p{n:02}") for n in range(40))


def test_corrupt_file_with_spoofed_end_marker_is_rejected(spark, tmp_path):
    # The first two payloads are intentionally malformed.
    payloads = [
        '[{"id":"a"}],null] junk',
        '[{"id":"b"}],[{"_end":"x"}]] junk',
        '[{"id":"whole"}]',
    ]
    data_dir = write_tables(
        tmp_path,
        json_files=[
            make_json_file("catalogue", "a.json", payload) for payload in payloads
        ],
    )
    assert values(read_catalogue_snapshot(spark, data_dir), "id") == ["whole"]


def test_run_cleans_up_only_its_own_scratch_directories(spark):
    def create_checkpoint() -> Path:
        return Path(
            urlparse(checkpoint_as_table(spark.range(1)).inputFiles()[0]).path
        ).parent

    existing_dir = create_checkpoint()
    with own_scratch(spark):
        (outer_dir,) = run_concurrently(spark, [create_checkpoint])
        with pytest.raises(OSError, match="power cut"), own_scratch(spark):
            inner_dir = create_checkpoint()
            raise OSError("power cut")
        assert (existing_dir.exists(), outer_dir.exists(), inner_dir.exists()) == (
            True,
            True,
            False,
        )
    assert (existing_dir.exists(), outer_dir.exists()) == (True, False)
