"""Replays a fixed-window rate limiter whose windows are opened by requests rather than aligned to the clock.

Each request defines a candidate window, or *hop*, from its timestamp to one window length later. The actual windows
form a chain in which each hop is followed by the first hop starting at or after its end. A naive traversal needs one
sequential task per client. Two properties allow it to be parallelised:

* Time is bucketed into *slots* of one window length. No window extends past an empty slot, so each *burst* of
  consecutive non-empty slots is independent, and nearly all bursts are too sparse to exceed the limit. Nearly all
  the others are small enough to be collected into one row and scanned sequentially.
* A hop starts and ends at the same offset in consecutive slots. A large burst is therefore partitioned into
  *bands*, each covering the same narrow offset range of every slot. The chain stays in a band until it finds no
  request there, and then enters another at the first request of one of its slots. Each band precomputes the exit
  for each such entry point. These shortcuts form a smaller instance of the same problem, which is solved
  recursively with wider bands to find the actual entry points of every band.

A task therefore holds a bounded number of hops, or four per slot of the burst, regardless of a client's request count.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.functions.dates import period_index
from firmbell.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    lookup_join,
)
from firmbell.operators.ordering import Running, nth_per_key, with_running_aggregates
from firmbell.sources.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_HOPS_PER_BAND = 100_000

_SLOTS_PER_SEGMENT = 4096
_BAND_GROWTH_FACTOR = 4
_SAMPLED_HOPS_PER_FULL_BAND = 200
_SLOT_KEYS = ["request_key", "slot"]
_BURST_KEYS = ["request_key", "burst"]
_HOPS_TYPE = "array<struct<start:bigint,end:bigint>>"
_ARROW_HOPS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _Band:
    """The sorted hops of one band. ``following`` maps each hop to its successor, or to itself if the chain exits."""

    def __init__(self, hops: pa.ListScalar, length: int, width: int):
        self.starts, self.ends = (
            hops.values.field(name).to_numpy() for name in ("start", "end")
        )
        self.slots = self.starts // length
        successors = np.searchsorted(self.starts, self.ends).clip(max=len(hops) - 1)
        stays_in_band = self.starts[successors] >= self.ends
        if width < length:
            # The successor must be in the slot where the hop ends; otherwise requests in other bands come first.
            stays_in_band &= self.slots[successors] == self.ends // length
        self.following = np.where(stays_in_band, successors, np.arange(len(hops)))

    def shortcuts(self) -> list[tuple[int, int]]:
        """Compress the path from each slot's first hop to the band's exit into a single hop, using pointer jumping."""
        exits = self.following
        while not np.array_equal(exits, exits[exits]):
            exits = exits[exits]
        entries = np.unique(self.slots, return_index=True)[1]
        return list(
            zip(self.starts[entries].tolist(), self.ends[exits[entries]].tolist())
        )

    def walk(self, entries: pa.ListScalar) -> list[tuple[int, int]]:
        """Return the hops visited from each entry timestamp until the chain exits the band."""
        visited = []
        for hop in np.searchsorted(self.starts, entries.values.to_numpy()):
            visited.append(hop)
            while self.following[hop] != hop:
                hop = self.following[hop]
                visited.append(hop)
        return list(zip(self.starts[visited].tolist(), self.ends[visited].tolist()))


def _shortcut_hops(length: int, width: int) -> Column:
    def compute_shortcuts(bands: pa.Array) -> pa.Array:
        return pa.array(
            [_Band(hops, length, width).shortcuts() for hops in bands], _ARROW_HOPS_TYPE
        )

    return F.inline(F.arrow_udf(compute_shortcuts, _HOPS_TYPE)("hops"))


def _traverse_bands(length: int, width: int) -> Column:
    def traverse_batch(bands: pa.Array, entries: pa.Array) -> pa.Array:
        return pa.array(
            [
                _Band(hops, length, width).walk(starts)
                for hops, starts in zip(bands, entries)
            ],
            _ARROW_HOPS_TYPE,
        )

    return F.inline(F.arrow_udf(traverse_batch, _HOPS_TYPE)("hops", "entries"))


def _follow_chain(hops: DataFrame, length: int, width: int) -> DataFrame:
    """Return the chain of hops that starts at each burst's first hop, using bands of the given width."""
    band = F.expr(f"pmod(start, {length}L) div {width}L AS band")
    bands = hops.groupBy(*_BURST_KEYS, band).agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS hops")
    )
    if width >= length:
        bands_with_entries = bands.withColumn("entries", F.expr("array(hops[0].start)"))
    else:
        bands = checkpoint(bands)
        chain = _follow_chain(
            bands.select(*_BURST_KEYS, _shortcut_hops(length, width)),
            length,
            width * _BAND_GROWTH_FACTOR,
        )
        entries = chain.groupBy(*_BURST_KEYS, band).agg(
            F.expr("collect_list(start) AS entries")
        )
        bands_with_entries = bands.join(entries, [*_BURST_KEYS, "band"])
    return bands_with_entries.select(*_BURST_KEYS, _traverse_bands(length, width))


def _choose_band_width(hops: DataFrame, length: int, max_hops: int) -> int:
    """Estimate the largest width at which no band exceeds ``max_hops``, from a sample of the distinct hops."""
    widths = [
        _BAND_GROWTH_FACTOR**power
        for power in range(32)
        if _BAND_GROWTH_FACTOR**power < length * _BAND_GROWTH_FACTOR
    ]
    fraction = min(1.0, _SAMPLED_HOPS_PER_FULL_BAND / max_hops)
    oversized_bands = (
        hops.sample(fraction, seed=0)
        .withColumn("width", F.explode(F.lit(widths)))
        .groupBy(*_BURST_KEYS, "width", F.expr(f"pmod(start, {length}L) div width"))
        .count()
        .filter(f"count > {max_hops * fraction}")
    )
    min_oversized_width = oversized_bands.agg(F.min("width")).first()[0]
    return (
        length
        if min_oversized_width is None
        else max(1, min_oversized_width // _BAND_GROWTH_FACTOR)
    )


def _find_candidate_slots(requests: DataFrame, limit: int) -> DataFrame:
    """Return the slots, with ``count`` and ``burst``, of a superset of the bursts in which a window may exceed the limit.

    Each client's timeline is partitioned into segments. Within a segment, a burst is dropped unless two adjacent slots
    together exceed the limit or it touches a segment boundary. The remaining slots are merged across segments using
    gaps and islands: the slot index minus the number of preceding slots is constant within a burst and unique to it.
    """
    segment_window = "OVER (PARTITION BY request_key, stretch ORDER BY slot)"
    run_window = "OVER (PARTITION BY request_key, stretch, run)"
    is_boundary = f"pmod(slot + 1, {_SLOTS_PER_SEGMENT}) < 2"
    candidates = checkpoint(
        requests.groupBy(*_SLOT_KEYS)
        .count()
        .selectExpr("*", f"slot - pmod(slot, {_SLOTS_PER_SEGMENT}) AS stretch")
        .selectExpr(
            "*",
            f"if(lag(slot) {segment_window} = slot - 1, lag(count) {segment_window}, 0) AS just_before",
            f"slot - row_number() {segment_window} AS run",
        )
        .selectExpr(
            *_SLOT_KEYS,
            "count",
            f"max(count + just_before > {limit} OR {is_boundary}) {run_window} AS suspect",
        )
        .filter("suspect")
    )
    numbered = with_running_aggregates(
        candidates, "request_key", ["slot"], {"slots_before": Running("sum", "1")}
    )
    return numbered.selectExpr(
        *_SLOT_KEYS, "count", "slot - coalesce(slots_before, 0) AS burst"
    )


def _windows_of_small_bursts(requests: DataFrame, limit: int, length: int) -> DataFrame:
    """Find the windows that exceed the limit in a single pass over each burst's sorted requests."""
    bursts = requests.groupBy(*_BURST_KEYS).agg(
        F.expr("sort_array(collect_set(struct(instant, request_id))) AS made")
    )
    scan_expr = f"""aggregate(
        sequence(1, size(made)),
        struct(0 AS start, array()::array<struct<start:int,requests:bigint>> AS crowded),
        (open, place) -> if(
            get(made, place).instant < made[open.start].instant + {length}L,
            open,
            struct(place AS start,
                   if(place - open.start > {limit},
                      array_append(open.crowded, struct(open.start AS start, bigint(place - open.start) AS requests)),
                      open.crowded) AS crowded)))"""
    to_window_struct = f"""found -> struct(
        made[found.start].instant AS start,
        found.requests AS requests,
        made[found.start + {limit}].request_id AS first_refused_id)"""
    return bursts.selectExpr(
        "request_key", f"inline(transform({scan_expr}.crowded, {to_window_struct}))"
    )


def _windows_of_large_bursts(
    requests: DataFrame, limit: int, length: int, max_hops: int
) -> DataFrame:
    requests = checkpoint(requests.distinct())
    hops = checkpoint(
        requests.selectExpr(
            *_BURST_KEYS, "instant AS start", f"instant + {length}L AS end"
        ).distinct()
    )
    windows = (
        _follow_chain(hops, length, _choose_band_width(hops, length, max_hops))
        .select(
            "request_key",
            "start",
            "end",
            period_index("timestamp_micros(start)", length).alias("first_slot"),
        )
        .withColumn("slot", F.expr("explode(array(first_slot, first_slot + 1))"))
    )
    window_requests = lookup_join(requests, windows, _SLOT_KEYS, "inner").filter(
        "instant >= start AND instant < end"
    )
    window_keys = ["request_key", "start"]
    window_stats = nth_per_key(
        window_requests,
        window_keys,
        "struct(instant, request_id)",
        limit + 1,
        requests=("sum", "1"),
    )
    return window_stats.filter(f"requests > {limit}").selectExpr(
        *window_keys, "requests", "nth.request_id AS first_refused_id"
    )


def find_windows_over_limit(
    requests: DataFrame, limit: int, length: int, max_hops: int = MAX_HOPS_PER_BAND
) -> DataFrame:
    """Return the windows of ``length`` microseconds in which a client made more than ``limit`` requests.

    ``requests`` has request_key, ts and request_id, and may contain duplicates. A client's first request opens
    a window, and the first request at or after its end opens the next. The result has request_key, window_start,
    requests, refused and first_refused_id.
    """
    requests = requests.select("request_key", "request_id", "ts").withColumn(
        "slot", period_index("ts", length)
    )
    slots = checkpoint(_find_candidate_slots(requests, limit))
    candidates = lookup_join(
        requests, broadcast_if_small(slots.drop("count")), _SLOT_KEYS, "inner"
    ).selectExpr(*_SLOT_KEYS, "burst", "request_id", "unix_micros(ts) AS instant")
    large_bursts = (
        slots.groupBy(*_BURST_KEYS)
        .agg(F.sum("count").alias("hops"))
        .filter(f"hops > {max_hops}")
    )
    if large_bursts.isEmpty():
        windows = _windows_of_small_bursts(candidates, limit, length)
    else:
        candidates = checkpoint(candidates)
        windows = _windows_of_small_bursts(
            anti_join(candidates, large_bursts, *_BURST_KEYS), limit, length
        ).union(
            _windows_of_large_bursts(
                semi_join(candidates, large_bursts, *_BURST_KEYS),
                limit,
                length,
                max_hops,
            )
        )
    output_exprs = (
        "timestamp_micros(start) AS window_start",
        "requests",
        f"requests - {limit} AS refused",
    )
    return windows.selectExpr("request_key", *output_exprs, "first_refused_id")
