"""Test that a notification run shuffles subscribers only for the join to products. Data is synthetic."""

from firmbell.jobs.daily import notify_job
from tests.support import (
    ago,
    collect_as_dict,
    product,
    count_shuffled_rows,
    make_send,
    create_session,
    spy_on_checkpoints,
    make_subscriber,
    values,
    write_tables,
)


def test_few_failures_and_expirations_do_not_shuffle_all_subscribers(
    spark, tmp_path, output, monkeypatch
):
    subscribers = [make_subscriber(f"u{i:04d}", "Alpha") for i in range(2000)]
    unverified = make_subscriber(
        "a", "Alpha", verified=False, email=subscribers[-1]["email"]
    )
    data = write_tables(
        tmp_path,
        products=[product("p1", "Alpha")],
        subscribers=[unverified, *subscribers],
        send_log=[make_send("u0000", ago(days=1), ok=False)],
    )
    checkpointed_dfs = spy_on_checkpoints(spark, monkeypatch)
    outcomes_df = notify_job(
        create_session(spark, spark__sql__autoBroadcastJoinThreshold=-1),
        data,
        output,
        cap=3,
    )
    counts = collect_as_dict(outcomes_df.groupBy("outcome").count(), "outcome", "count")
    assert counts == {"expired": 1, "send_failed": 1, "sent": 3, "not_reached": 1996}
    assert values(outcomes_df.filter("removed"), "id") == ["a", "u1999"]
    assert 0 < count_shuffled_rows(*checkpointed_dfs) < 1.1 * len(subscribers)
