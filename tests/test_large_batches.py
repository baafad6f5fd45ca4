"""Test that a large batch's cost scales with incoming and affected rows, not table or journal size. Data is synthetic."""

from firmbell.jobs import journal
from firmbell.jobs.loading import upsert_subscribers
from firmbell.operators import joins
from firmbell.operators.joins import selective_semi_join
from firmbell.operators.merge import apply_changes
from tests.support import (
    add_file,
    ago,
    collect_as_dict,
    count_shuffled_rows,
    saved,
    make_subscriber,
    write_tables,
)


def test_large_late_batch_replays_only_related_journal_entries(
    spark, tmp_path, output, monkeypatch
):
    on_time_saves = [
        saved(make_subscriber(f"u{i}", "Alpha"), ago()) for i in range(60_000)
    ]
    late_saves = [
        saved(make_subscriber(f"u{i}", "Beta"), ago(days=1))
        for i in range(59_999, 120_000)
    ]
    data = write_tables(tmp_path, subscriber_saves=on_time_saves)
    upsert_subscribers(spark, data, output)
    add_file(data, "subscriber_saves", late_saves)
    original_apply = journal.apply_in_time_order
    replay_counts = []
    monkeypatch.setattr(
        journal,
        "apply_in_time_order",
        lambda *args: replay_counts.append(args[2].count()) or original_apply(*args),
    )
    counts_df = upsert_subscribers(spark, data, output).groupBy("mobo").count()
    assert collect_as_dict(counts_df, "mobo", "count") == {
        "Alpha": 60_000,
        "Beta": 60_000,
    }
    assert replay_counts == [len(late_saves) + 1]


def test_semi_join_filters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    matched_df = selective_semi_join(
        spark.range(50_000), spark.range(0, 50_000, 50), "id"
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 50_000, 50))
    assert 0 < count_shuffled_rows(matched_df) < 5000


def test_change_excluded_by_filter_still_supersedes_matching_row(spark):
    target_df = spark.createDataFrame(
        [("a", "old"), ("b", "old"), ("c", "old"), ("d", "new")],
        "id string, name string",
    )
    changes = [
        ("a", "new", False, 1),
        ("b", "old", True, 1),
        ("d", "new", False, 1),
        ("d", "old", False, 2),
    ]
    changes = spark.createDataFrame(
        changes, "id string, name string, removed boolean, run_number int"
    )
    filtered_df = apply_changes(
        target_df, changes, ["id"], lambda df: df.filter("name = 'old'")
    )
    assert collect_as_dict(filtered_df, "id", "name") == {"c": "old", "d": "old"}
