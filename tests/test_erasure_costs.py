"""Test that erasure joins the logs to the subscribers table only once. All addresses are synthetic."""

from firmbell.jobs.erasure import address_erasure_job
from firmbell.sources.warehouse import Warehouse
from tests.support import (
    ago,
    command,
    make_event,
    make_request,
    count_shuffled_rows,
    create_session,
    make_subscriber,
    values,
    write_tables,
)


def test_log_erasure_does_not_reshuffle_subscribers(
    spark, tmp_path, output, monkeypatch
):
    data = write_tables(
        tmp_path,
        subscribers=[make_subscriber(f"u{i}", "Alpha") for i in range(2000)],
        subscription_events=[make_event("unsubscribe", ago(), "gone@mail.example")],
        admin_commands=[
            command("find_subscriber", address)
            for address in ("gone@mail.example", "u1@mail.example")
        ],
        request_log=[
            make_request(
                "10.0.0.1", ago(), url_path="/unsubscribe?email=gone%40mail.example"
            )
        ],
    )
    original_write, written_dfs = Warehouse._write, []
    monkeypatch.setattr(
        Warehouse,
        "_write",
        lambda *args: written_dfs.append(args[3]) or original_write(*args),
    )
    erased_df = address_erasure_job(
        create_session(spark, spark__sql__autoBroadcastJoinThreshold=-1), data, output
    )
    assert values(erased_df, "log_name") == [
        "admin_commands",
        "request_log",
        "subscription_events",
    ]
    assert sum(len(df.collect()) for df in written_dfs) == 7
    assert 0 < count_shuffled_rows(*written_dfs) < 100
