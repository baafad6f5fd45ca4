"""Test that confirmation matching does not broadcast micro-batches via the driver. All addresses are synthetic."""

from firmbell.streaming.subscriptions import confirmation_match_stream
from tests.support import (
    add_file,
    ago,
    make_event,
    collect_as_dict,
    count_broadcast_rows,
    spy_on_checkpoints,
    write_tables,
)


def test_micro_batches_are_not_broadcast(spark, tmp_path, output, monkeypatch):
    ids = [f"u{i}" for i in range(2000)]
    submit_events = [
        make_event("submit", ago(days=1), f"{id}@mail.example", id, "Alpha")
        for id in ids
    ]
    data = write_tables(tmp_path, subscription_events=submit_events)
    add_file(
        data,
        "subscription_events",
        [make_event("confirm", ago(), subscriber_id=id) for id in ids],
    )
    checkpointed_dfs = spy_on_checkpoints(spark, monkeypatch)
    assert collect_as_dict(
        confirmation_match_stream(spark, data, output), "subscriber_id", "confirms"
    ) == dict.fromkeys(ids, 1)
    assert count_broadcast_rows(*checkpointed_dfs) < len(ids) / 2
