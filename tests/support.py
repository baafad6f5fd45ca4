"""Helpers for building small test tables and comparing results. All names, addresses and pages are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmbell.plans.duckdb_sql import CRAWL_RESULTS
from firmbell.sources.schemas import SCHEMAS
from firmbell.sources.warehouse import Warehouse
from tests.brute_force import NOW

TODAY = NOW.date()

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def to_arrow_table(name, rows):
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write the tables to a data directory and return its path. Omitted tables are empty; omitted columns are null."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, name: str, rows) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows), table_dir / f"part-{next(_id_counter):06d}.parquet"
    )


def load_tables(data_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def crawl_results(tables) -> list[dict]:
    """Return the fetch that determines the crawl result for each product and run."""
    with duckdb.connect() as connection:
        connection.register(
            "crawl_pages", to_arrow_table("crawl_pages", tables["crawl_pages"])
        )
        return connection.sql(CRAWL_RESULTS).to_arrow_table().to_pylist()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list to a multiset of rows, rounding floats to nine significant digits."""
    rows = rows.toArrow() if hasattr(rows, "toArrow") else rows
    rows = (
        zip(*(column.to_pylist() for column in rows.columns))
        if isinstance(rows, pa.Table)
        else rows
    )
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def values(frame, column: str) -> list:
    return sorted(
        frame.select(column).toArrow()[0].to_pylist(),
        key=lambda value: (value is None, value),
    )


def collect_as_dict(frame, key_column: str, value_column: str) -> dict:
    pairs = list(to_multiset(frame.select(key_column, value_column)).elements())
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)


def rows_scanned(frame) -> int:
    """Execute a shuffle-free DataFrame and count the rows its file scans read, before any downstream filter."""
    frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def _sum_plan_metric(node, operator: str, metric: str) -> int:
    if (name := node.nodeName()) == "AdaptiveSparkPlan":
        return _sum_plan_metric(node.executedPlan(), operator, metric)
    if name.endswith("QueryStage"):
        return _sum_plan_metric(node.plan(), operator, metric)
    node_value = node.metrics().apply(metric).value() if name == operator else 0
    children = node.children()
    return node_value + sum(
        _sum_plan_metric(children.apply(i), operator, metric)
        for i in range(children.size())
    )


def count_shuffled_rows(*frames) -> int:
    """Return the number of shuffle records written when these DataFrames were executed."""
    plans = (frame._jdf.queryExecution().executedPlan() for frame in frames)
    return sum(
        _sum_plan_metric(plan, "Exchange", "shuffleRecordsWritten") for plan in plans
    )


def count_broadcast_rows(*frames) -> int:
    """Return the number of rows broadcast via the driver when these DataFrames were executed."""
    plans = (frame._jdf.queryExecution().executedPlan() for frame in frames)
    return sum(
        _sum_plan_metric(plan, "BroadcastExchange", "numOutputRows") for plan in plans
    )


def spy_on_checkpoints(spark, monkeypatch) -> list:
    """Patch DataFrame.checkpoint and return a list that records every DataFrame it is called on."""
    frame_type, frames = type(spark.range(0)), []
    original_checkpoint = frame_type.checkpoint
    monkeypatch.setattr(
        frame_type,
        "checkpoint",
        lambda frame: frames.append(frame) or original_checkpoint(frame),
    )
    return frames


def create_session(spark, **settings):
    """Create an isolated session on the same cluster. Double underscores in config keys are replaced with dots."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name.replace("__", "."), str(value))
    return session


def create_skew_session(spark):
    """Create a session for testing skew on tiny tables, with a low hot-key threshold and no partition coalescing."""
    return create_session(
        spark,
        spark__firmbell__hotKeyRows=12,
        spark__sql__adaptive__coalescePartitions__enabled=False,
    )


@contextmanager
def failing_write(table: str):
    """Inject an error right after the given table is written and assert that the enclosed block raises it."""
    original_write = Warehouse._write

    def write_with_failure(self, name, *args):
        original_write(self, name, *args)
        if name == table:
            raise OSError("disk full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        patch.setattr(Warehouse, "_write", write_with_failure)
        yield


def ago(**duration):
    return NOW - timedelta(**duration)


def product(id, model, helddate="2025/9/1", **rest):
    defaults = {
        "maker": "AMD",
        "socket": "AM5",
        "link": f"https://x/{id}",
        "biospage": f"https://x/{id}/bios",
    }
    return {
        "id": id,
        "model": model,
        "heldversion": "1.0",
        "helddate": helddate,
        **defaults,
        **rest,
    }


def make_subscriber(id, mobo, givendate="2025/1/1", **rest):
    defaults = {
        "email": f"{id}@mail.example",
        "givenversion": "0.9",
        "verified": True,
        "signupdate": "2025/1/1",
    }
    return {"id": id, "mobo": mobo, "givendate": givendate, **defaults, **rest}


def make_release_page(version, release_date):
    return f"<table><tr><th>Version</th><th>Date</th></tr><tr><td>{version}</td><td>{release_date}</td></tr></table>"


def make_fetch(product_id, html=None, run_date: date = TODAY, **rest):
    defaults = {"fetch_id": next(_id_counter), "attempt": 1, "fetched_at": ago(hours=1)}
    return {
        "product_id": product_id,
        "html": html,
        "run_date": run_date,
        **defaults,
        **rest,
    }


def make_listing(*entries, html=None):
    html = (
        html
        or f"<script>var allmodels = {json.dumps(entries, ensure_ascii=False)};</script>"
    )
    return {
        "listing_id": next(_id_counter),
        "fetched_at": NOW,
        "url": "https://x/list",
        "html": html,
    }


def make_json_file(kind, name, body):
    text = body if body is None or isinstance(body, str) else json.dumps(body, indent=1)
    return {
        "file_id": next(_id_counter),
        "file_kind": kind,
        "file_name": name,
        "body": text,
    }


def make_event(kind, ts, address=None, subscriber_id=None, product=None, **rest):
    fields = {
        "kind": kind,
        "ts": ts,
        "address": address,
        "subscriber_id": subscriber_id,
        "product": product,
    }
    return {"event_id": next(_id_counter), **fields, **rest}


def command(name, argument, issued_at=NOW):
    return {
        "command_id": next(_id_counter),
        "issued_at": issued_at,
        "command": name,
        "argument": argument,
    }


def saved(row, saved_at):
    return {"save_id": next(_id_counter), "saved_at": saved_at, **row}


def make_send(subscriber_id, sent_at, ok=True, **rest):
    defaults = {"send_id": next(_id_counter), "mail_kind": "update"}
    return {
        "subscriber_id": subscriber_id,
        "sent_at": sent_at,
        "ok": ok,
        **defaults,
        **rest,
    }


def sighting(product_id, seen_at, version, release_date, model=None):
    fields = {
        "product_id": product_id,
        "seen_at": seen_at,
        "foundversion": version,
        "founddate": release_date,
        "model": model,
    }
    return {"sighting_id": next(_id_counter), **fields}


def make_request(ip, ts, **rest):
    return {
        "request_id": next(_id_counter),
        "ip": ip,
        "ts": ts,
        "http_method": "GET",
        "url_path": "/",
        **rest,
    }
