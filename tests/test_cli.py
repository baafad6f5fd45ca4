import pytest

from firmbell.cli import build_parser, discover_entry_points, main
from tests.support import (
    make_fetch,
    collect_as_dict,
    product,
    make_release_page,
    make_subscriber,
    write_tables,
)


def test_every_entry_point_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and function.__doc__
        for name, function in discover_entry_points().items()
    )


def test_scheduled_job_requires_as_of_argument(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["notify_job", "--data", "in", "--output", "out"])
    assert "--as-of" in capsys.readouterr().err


def test_report_reads_job_output(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr("firmbell.cli.build_session", lambda: spark)
    data = write_tables(
        tmp_path,
        products=[product("p1", "Alpha")],
        subscribers=[make_subscriber("a", "Alpha", "2025/9/1")],
        crawl_pages=[make_fetch("p1", make_release_page("2.0", "2025/10/5"))],
    )
    path_args = ["--data", data, "--output", output]
    save_path = str(tmp_path / "saved")
    main(["release_update_job", *path_args, "--run-date", "2025-10-06"])
    main(
        [
            "notify_outcomes",
            *path_args,
            "--as-of",
            "2025-10-06T12:00",
            "--save",
            save_path,
        ]
    )
    assert collect_as_dict(spark.read.parquet(save_path), "id", "outcome") == {
        "a": "due"
    }
