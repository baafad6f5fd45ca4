"""The distributed operators against brute force, on inputs that force them to split their work."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from firmbell.functions.dates import SECOND
from firmbell.operators import joins
from firmbell.operators.components import connected_components
from firmbell.operators.joins import (
    skew_safe_left_join,
    selective_semi_join,
    lookup_join,
)
from firmbell.operators.ordering import (
    Running,
    find_hot_keys,
    nth_per_key,
    number_rows,
    with_running_aggregates,
)
from firmbell.operators.rate_windows import find_windows_over_limit
from firmbell.operators.spans import join_points_to_spans
from firmbell.operators.spelling import find_nearest_names
from firmbell.operators.substrings import count_contained_terms
from tests.brute_force import NOW, edit_distance, refused_windows
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_request,
    create_skew_session,
    values,
)


@pytest.fixture(scope="module")
def splitting(spark):
    return create_skew_session(spark)


def test_null_keys_match_nothing(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    other = spark.createDataFrame(
        [(None, 1), ("a", 2), ("a", 3)], "key string, value int"
    )
    expected = to_multiset([(None, None), ("", None), ("a", 2), ("a", 3)])
    assert (
        to_multiset(lookup_join(rows, other, "key"))
        == to_multiset(skew_safe_left_join(rows, other, "key"))
        == expected
    )
    assert values(lookup_join(rows, other, "key", "left_anti"), "key") == ["", None]


@pytest.mark.parametrize("most_bytes", [joins.MAX_BROADCAST_BYTES, 100])
def test_exactly_the_wanted_rows_are_kept_under_any_broadcast_limit(
    spark, monkeypatch, most_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", most_bytes)
    picked = selective_semi_join(spark.range(5000), spark.range(0, 5000, 50), "id")
    assert values(picked, "id") == list(range(0, 5000, 50))
    assert ("Broadcast" in picked._jdf.queryExecution().executedPlan().toString()) == (
        most_bytes > 100
    )


@pytest.mark.parametrize(
    "n, expected",
    [(0, [None, None]), (1, [1, 3000]), (1500, [2249, None]), (2001, [None, None])],
)
def test_the_nth_value_skips_nulls_and_the_totals_do_not(splitting, n, expected):
    rows = splitting.range(3003).selectExpr("id", "id div 3000 AS key")
    found = nth_per_key(
        rows,
        ["key"],
        "if(key = 0 AND id % 3 = 0, NULL, id)",
        n,
        size=("sum", "1"),
        last=("max", "id"),
    )
    assert to_multiset(found) == to_multiset(
        [(0, expected[0], 3000, 2999), (1, expected[1], 3, 3002)]
    )


def test_numbering_spans_partitions(splitting):
    numbered = number_rows(splitting.range(1000), [F.desc("id")], "place")
    assert numbered.rdd.getNumPartitions() > 1
    assert collect_as_dict(numbered, "id", "place") == {
        id: 1000 - id for id in range(1000)
    }


def test_running_aggregates_carry_across_the_ranges_of_a_hot_key(splitting):
    rng = random.Random(1)
    keys = ["hot"] * 40 + ["warm"] * 8 + [f"k{number}" for number in range(40)]
    rows = [
        (rng.choice(keys), step, rng.choice([None, None, rng.randrange(1000)]))
        for step in range(300)
    ]
    frame = splitting.createDataFrame(rows, "key string, step int, value int")
    kinds = [
        (function, side) for function in (min, max, sum) for side in ("before", "after")
    ]
    columns = {
        f"{function.__name__}_{side}": Running(function.__name__, "value", side)
        for function, side in kinds
    }

    def expected(key, step, function, side):
        seen = [
            v
            for k, s, v in rows
            if k == key
            and v is not None
            and (s < step if side == "before" else s > step)
        ]
        return function(seen) if seen else None

    assert find_hot_keys(frame, "key") == ["hot", "warm"]
    assert to_multiset(
        with_running_aggregates(frame, "key", ["step"], columns)
    ) == to_multiset(
        (key, step, value, *(expected(key, step, *kind) for kind in kinds))
        for key, step, value in rows
    )


def test_components_of_long_chains_and_large_stars(splitting):
    chain, star, ring = (
        [f"{name}{number:05d}" for number in range(3000)]
        for name in ("chain", "star", "ring")
    )
    links = [
        *zip(chain, chain[1:]),
        *((star[7], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        ("a", "b"),
    ]
    components = connected_components(
        splitting.createDataFrame(links, "one string, other string"), links_per_task=1
    )
    # An estimate that is squared at every level would stall the planning of deeper graphs.
    assert (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**100
    )
    roots = collect_as_dict(components, "node", "root")
    groups = defaultdict(list)
    for node in sorted(roots):
        groups[roots[node]].append(node)
    assert sorted(groups.values()) == [["a", "b"], chain, ring, star]


@pytest.mark.parametrize("max_names_per_third", [0, 2, 1000])
def test_nearest_names_of_short_and_long_texts(splitting, max_names_per_third):
    rng = random.Random(2)

    def edited(text, edits):
        for _ in range(edits):
            place = rng.randrange(len(text) + 1)
            text = (
                text[:place]
                + rng.choice(["", "a", "b", "😀"])
                + text[place + rng.randrange(2) :]
            )
        return text

    stems = [
        "".join(rng.choices("ab😀", k=length))
        for length in (0, 1, 3, 5, 5, 9, 62, 64, 65, 67, 80)
    ]
    names = sorted({edited(stem, rng.randrange(3)) for stem in stems for _ in range(6)})
    texts = sorted(
        {edited(stem, rng.randrange(6)) for stem in stems for _ in range(12)}
    )
    expected = []
    for text in texts:
        close = [
            (edit_distance(text, name), name)
            for name in names
            if abs(len(name) - len(text)) <= 2
        ]
        expected += [
            (text, name, distance)
            for distance, name in sorted(close)[:1]
            if distance <= 2
        ]

    found = find_nearest_names(
        splitting.createDataFrame([(text,) for text in texts], "text string"),
        splitting.createDataFrame(
            [(name, name) for name in names], "name string, spelling string"
        ),
        max_names_per_third,
    )
    assert to_multiset(found) == to_multiset(expected) and len(texts) / 2 < len(
        expected
    ) < len(texts)


def test_contained_terms(splitting):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab%😀", k=rng.randrange(25))) for _ in range(60)] + [
        ""
    ]
    terms = {"".join(rng.choices("ab%😀", k=rng.randrange(7))) for _ in range(300)} | {
        texts[0],
        texts[0] + "a",
    }
    found = count_contained_terms(
        splitting.createDataFrame(
            list(enumerate(texts)), "id int, text string"
        ).withColumn("shelf", F.lit(1)),
        splitting.createDataFrame(
            [(term,) for term in [*terms, *terms]], "term string"
        ),
        "shelf",
    )
    holders = {
        term: [id for id, text in enumerate(texts) if term in text] for term in terms
    }
    assert to_multiset(found) == to_multiset(
        (term, 1, len(ids), ids[0]) for term, ids in holders.items() if ids
    )


@pytest.mark.parametrize(
    "limit, seconds, max_hops", [(3, 10, 30), (0, 7, 200), (5, 10, 10_000)]
)
def test_rate_windows_of_clients_that_never_pause(splitting, limit, seconds, max_hops):
    rng = random.Random(4)
    gaps = {
        "steady": [0, 1, 2, 3.5],
        "on the edge": [0, 5, 10, 10],
        "fitful": [0, 0.5, 1, 1, 14, 25],
        "flood": [0.000001, 0.0113, 0.07, 0.31],
    }
    log = []
    for client in gaps:
        instant = NOW
        for _ in range(1500):
            instant += timedelta(seconds=rng.choice(gaps[client]))
            log.append(make_request(client, instant))
    rows = [
        (row["ip"], row["ts"], row["request_id"]) for row in log + rng.sample(log, 200)
    ]
    frame = splitting.createDataFrame(
        rows, "request_key string, ts timestamp, request_id bigint"
    )
    expected = refused_windows({"request_log": log}, limit, seconds)
    assert to_multiset(
        find_windows_over_limit(frame, limit, seconds * SECOND, max_hops)
    ) == to_multiset(expected)
    assert len(expected) > 100


def test_many_wanted_keys_are_made_distinct_before_they_are_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    kept = selective_semi_join(
        spark.range(10), spark.range(1000).selectExpr("least(id, 2) AS id"), "id"
    )
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "HashAggregate" in plan
    assert to_multiset(kept) == to_multiset([(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "lengths",
    [(0, 1, 20, 600), (0, 1, 20), (0,)],
    ids=["crowded", "mostly apart", "empty"],
)
def test_points_find_the_spans_around_them(spark, lengths):
    draw = random.Random(0)
    starts = [
        (draw.choice(["all", "least", "bare"]), draw.randrange(900)) for _ in range(150)
    ]
    spans = [
        (key, start, start + draw.choice(lengths), span)
        for span, (key, start) in enumerate(starts)
    ]
    points = [
        (draw.choice(["all", "least", "lone"]), draw.randrange(1000), point)
        for point in range(1800)
    ]
    around = {
        (key, point): [
            span
            for of, start, stop, span in spans
            if of == key and start <= position < stop
        ]
        for key, position, point in points
    }
    expected = [
        (span, point)
        for (key, point), own in around.items()
        for span in own[: 1 if key == "least" else None]
    ]
    session = create_skew_session(spark)
    found = join_points_to_spans(
        session.createDataFrame(spans, "key string, start int, stop int, span int"),
        session.createDataFrame(points, "key string, position int, point int"),
        least_only="key = 'least'",
    )
    assert to_multiset(found) == to_multiset(expected)
