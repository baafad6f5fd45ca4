"""Test that sketch estimates stay within their documented error bounds of the exact values."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from firmbell.reports.traffic import (
    approx_daily_clients,
    approx_heavy_request_keys,
    approx_request_rate_quantiles,
)
from tests.brute_force import deduplicate_and_sort, monday, request_key
from tests.support import write_tables
from tests.tangled import generate_random_tables


@pytest.fixture(scope="module", params=["sf0.1", "tangled"])
def data(request, data_root, tmp_path_factory):
    if request.param == "tangled":
        return write_tables(
            tmp_path_factory.mktemp("requests"),
            request_log=generate_random_tables(seed=3)["request_log"],
        )
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def requests(data):
    log = pq.read_table(
        f"{data}/request_log.parquet", columns=["request_id", "ts", "ip"]
    ).to_pylist()
    return [
        (request_key(row["ip"]), row["ts"])
        for row in deduplicate_and_sort(log, "ts", "request_id")
        if row["ip"] is not None
    ]


def test_daily_client_estimates_within_error_bounds(spark, data, requests):
    keys_by_date = defaultdict(set)
    for key, ts in requests:
        keys_by_date[ts.date()].add(key)
    estimates = approx_daily_clients(spark, data).collect()
    assert sorted(row.request_date for row in estimates) == sorted(keys_by_date)
    for day, clients, clients_7d in estimates:
        keys_7d = set().union(
            *(keys_by_date.get(day - timedelta(offset), ()) for offset in range(7))
        )
        assert (clients, clients_7d) == pytest.approx(
            (len(keys_by_date[day]), len(keys_7d)), rel=0.05, abs=2
        )


def test_heavy_hitter_estimates_within_error_bounds(spark, data, requests):
    counts = Counter((monday(ts), key) for key, ts in requests)
    weekly_totals = Counter(monday(ts) for _, ts in requests)
    estimates = approx_heavy_request_keys(spark, data).collect()
    assert {row[:2] for row in estimates} >= {
        pair
        for pair, count in counts.items()
        if count >= 0.005 * weekly_totals[pair[0]]
    }
    for week, key, estimate, total in estimates:
        assert total == weekly_totals[week]
        assert abs(estimate - counts[week, key]) <= 0.0025 * total <= counts[week, key]


def test_rate_quantile_estimates_within_error_bounds(spark, data, requests):
    rates_by_date = defaultdict(list)
    for (_, minute), rate in Counter(
        (key, ts.replace(second=0, microsecond=0)) for key, ts in requests
    ).items():
        rates_by_date[minute.date()].append(rate)
    estimates = approx_request_rate_quantiles(spark, data).collect()
    assert sorted(row.request_date for row in estimates) == sorted(rates_by_date)
    for day, size, *quantiles, max_rate in estimates:
        exact_rates = sorted(rates_by_date[day])
        assert (size, max_rate) == (len(exact_rates), exact_rates[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                estimate
                in exact_rates[
                    max(math.floor((q - 0.005) * size), 1)
                    - 1 : math.ceil((q + 0.005) * size)
                ]
            )
