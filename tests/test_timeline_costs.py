"""Check that event-time ordering shuffles each event only a few times. All email addresses are synthetic."""

from firmbell.streaming.subscriptions import subscription_state_stream
from tests.support import (
    ago,
    make_event,
    collect_as_dict,
    count_shuffled_rows,
    spy_on_checkpoints,
    write_tables,
)


def test_shuffled_rows_per_event_are_bounded(spark, tmp_path, output, monkeypatch):
    subscriber_ids = [f"u{i}" for i in range(2000)]
    events = [
        make_event(
            "submit",
            ago(hours=2),
            f"{subscriber_id}@mail.example",
            subscriber_id,
            "Alpha",
        )
        for subscriber_id in subscriber_ids
    ]
    events += [
        make_event("confirm", ago(hours=1), subscriber_id=subscriber_id)
        for subscriber_id in subscriber_ids
    ]
    events += [make_event("unsubscribe", ago(), "u0@mail.example")]
    checkpointed_dfs = spy_on_checkpoints(spark, monkeypatch)
    subscribers_df = subscription_state_stream(
        spark, write_tables(tmp_path, subscription_events=events), output
    )
    assert collect_as_dict(subscribers_df, "id", "verified") == dict.fromkeys(
        subscriber_ids[1:], True
    )
    assert 0 < count_shuffled_rows(*checkpointed_dfs) < 6 * len(events)
