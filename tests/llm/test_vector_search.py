"""Tests for exact and approximate vector search against a brute-force reference."""

import math
from fractions import Fraction

import numpy as np
import pytest

from firmbell.llm import duckdb_sql, queries
from firmbell.llm.exact_search import top_inner_products
from firmbell.llm.multi_index_hashing import (
    HammingBall,
    SubstringTables,
    build_index,
    find_codes_within_radius,
    fit_hasher,
    nearest_neighbours,
)
from firmbell.llm.vectors import Tiling
from tests.llm.support import to_multiset, embeddings, run_sql

INVALID_VECTORS = [
    (901, None),
    (903, [1.0, None, 1.0]),
    (904, [math.nan, 1.0, 1.0]),
    (905, [1.0, -math.inf, 1.0]),
    (None, [1.0, 1.0, 1.0]),
]
MISMATCHED_DIMENSION_VECTORS = [(902, []), (906, [1.0, 1.0])]


def reference_top_k(vectors: dict[int, np.ndarray], query_ids, k: int) -> list[tuple]:
    """Return the top k matches per query by inner product, as (query_id, rank, vec_id, score) tuples."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def quantise_vectors(rows, scale: int) -> dict[int, np.ndarray]:
    return {
        vec_id: np.floor(np.array(vector) * scale).astype(np.int64)
        for vec_id, vector in rows
    }


def normalise_vectors(rows) -> dict[int, np.ndarray]:
    return {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    ("scale", "k", "block_values"), [(1, 7, 150), (256, 5, 300), (2**27, 3, 2**19)]
)
def test_exact_search_with_ties_duplicates_and_large_scores(
    spark, scale, k, block_values
):
    vectors = np.random.default_rng(scale).normal(size=(300, 3))
    vectors[::3], vectors[1] = vectors[0], 0
    rows = [(vec_id - 20, vector) for vec_id, vector in enumerate(vectors.tolist())]
    df = embeddings(
        spark, [*rows, *rows[:30], *INVALID_VECTORS, *MISMATCHED_DIMENSION_VECTORS]
    )
    actual_df = top_inner_products(
        df.filter("vec_id < 100 OR vec_id > 900"), df, k, scale, block_values
    )
    assert to_multiset(actual_df) == to_multiset(
        reference_top_k(quantise_vectors(rows, scale), range(-20, 100), k)
    )


def test_large_vectors_are_scored_exactly(spark):
    """Cover scores whose terms overflow a double before cancelling, and scores too low to be returned."""
    vectors = [
        [1e7, 0],
        [0, 1e7],
        [1, 2],
        [3, -0.5],
        [2.0**40 + 0.5, -0.01],
        [-1e30, -1e30],
    ]
    vectors += [[2.0**1020, 2.0**1020, 3], [1, -1, 0.5], [2, -2, -1]]
    quantised = [
        np.array([math.floor(256 * Fraction(x)) for x in vector], object)
        for vector in vectors
    ]
    df = embeddings(spark, list(enumerate(vectors)))
    quantised_rows = list(enumerate(quantised))
    expected = reference_top_k(
        dict(quantised_rows[:6]), [1, 2, 3], 4
    ) + reference_top_k(dict(quantised_rows[6:]), [6, 7, 8], 4)
    assert to_multiset(
        top_inner_products(df.filter("vec_id NOT IN (0, 4, 5)"), df, 4, 256)
    ) == to_multiset(expected)


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_raises_when_top_k_score_overflows_int64(spark, component):
    df = embeddings(spark, [(1, [1.0]), (2, [component])])
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_inner_products(df, df, 1, 256).collect()


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rng = np.random.default_rng(0)
    groups = [
        list(enumerate(rng.normal(size=size).tolist(), first_id))
        for first_id, size in [(0, (50, 3)), (50, (9, 5))]
    ]
    df = embeddings(spark, sum(groups, []))
    expected_exact = [
        row
        for rows in groups
        for row in reference_top_k(quantise_vectors(rows, 256), dict(rows), 2)
    ]
    assert to_multiset(top_inner_products(df, df, 2, 256)) == to_multiset(
        expected_exact
    )
    expected_nearest = [
        row
        for rows in groups
        for row in reference_top_k(normalise_vectors(rows), dict(rows), 2)
    ]
    actual = nearest_neighbours(build_index(df), df, 2).collect()
    assert (
        len(actual) == len(expected_nearest)
        and recall(actual, expected_nearest) >= 0.95
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 2.0])]
    df = embeddings(spark, rows)
    assert to_multiset(top_inner_products(df, df, 5, 4)) == to_multiset(
        reference_top_k(quantise_vectors(rows, 4), [1, 2, 3], 5)
    )
    assert to_multiset(nearest_neighbours(build_index(df), df, 5)) == to_multiset(
        reference_top_k(normalise_vectors(rows), [1, 2, 3], 5)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0]), (1, [2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert top_inner_products(df, df, 5, 256).collect() == []
    assert nearest_neighbours(build_index(df), df, 5).collect() == []


def test_probing_finds_exactly_the_codes_at_each_hamming_radius():
    rng = np.random.default_rng(0)
    flip_masks = (
        np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)), axis=1)
        .view("<i8")
        .ravel()
    )
    code = -0x123456789ABCDEF
    distances = np.bitwise_count(flip_masks.view("<u8"))
    ball = HammingBall(SubstringTables(flip_masks ^ code), code)
    for radius in range(65):
        assert (
            ball.grow_to(radius).tolist()
            == np.flatnonzero(distances == radius).tolist()
        )


def test_learned_rotation_has_lower_quantisation_loss_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(30, 64)).repeat(40, axis=0) + 0.3 * rng.normal(
        size=(1200, 64)
    )
    hasher = fit_hasher(sample)
    centred = sample / np.linalg.norm(sample, axis=1, keepdims=True) - hasher.centre
    assert np.allclose(hasher.rotation.T @ hasher.rotation, np.eye(64))
    assert (
        np.abs(centred @ hasher.rotation).mean()
        > 1.1 * np.abs(centred @ np.linalg.qr(sample[::18][:64]).Q).mean()
    )


@pytest.mark.parametrize(
    ("length", "clusters", "offset"), [(64, 1, 0.0), (200, 60, 0.0), (24, 10, 3.0)]
)
def test_recall_on_unclustered_clustered_and_off_centre_vectors(
    spark, length, clusters, offset
):
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(clusters, length)) * (clusters > 1)
    vectors = (
        centres[np.arange(1500) % clusters]
        + 0.5 * rng.normal(size=(1500, length))
        + offset
    )
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    unit_vectors = normalise_vectors(rows)
    index = build_index(df, sample_values=600 * length, shard_values=800 * length)
    assert index.vectors.count() == len(rows)
    actual = nearest_neighbours(
        index, df.filter("vec_id % 20 = 0"), 5, block_values=40 * length
    ).collect()
    assert recall(actual, reference_top_k(unit_vectors, range(0, 1500, 20), 5)) >= 0.9
    cosines = [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(cosines, abs=1e-12)


def test_clustered_queries_are_compared_only_with_probed_candidates(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(200, 64)), (20, 1)) + 0.3 * rng.normal(
        size=(4000, 64)
    )
    df = embeddings(spark, rows := list(enumerate(vectors.tolist())))
    index = build_index(df, shard_values=250 * 64)
    codes = dict(index.vectors.select("vec_id", "code").collect())
    probed_df = find_codes_within_radius(
        index.buckets,
        index.vectors.filter("vec_id < 60").selectExpr("*", "vec_id % 30 AS reach"),
        19,
    )
    distances = {
        (vec_id, code): ((code ^ codes[vec_id]) % 2**64).bit_count()
        for vec_id in range(60)
        for code in codes.values()
    }
    expected_pairs = [
        pair
        for pair, distance in distances.items()
        if distance <= min(pair[0] % 30, 19)
    ]
    assert to_multiset(probed_df.selectExpr("vec_id", "explode(codes)")) == to_multiset(
        expected_pairs
    )

    original_map = Tiling.map
    query_counts = []
    reranked = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        Tiling,
        "map",
        lambda *args: query_counts.append(args[1].count()) or original_map(*args),
    )
    actual = nearest_neighbours(
        index, df.filter("vec_id < 100"), 5, reranked=reranked
    ).collect()
    assert (
        recall(actual, reference_top_k(normalise_vectors(rows), range(100), 5)) >= 0.95
    )
    _, *shard_query_counts, full_scan_query_count = query_counts
    assert sum(shard_query_counts) < 100 * 16 / 3 and full_scan_query_count == 0
    assert 0 < reranked.value < 0.01 * 100 * len(rows)


def test_large_duplicate_group_is_not_reranked_pairwise(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 64))
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    reranked = spark.sparkContext.accumulator(0)
    actual_df = nearest_neighbours(
        build_index(df), df.filter("vec_id % 3 = 0"), 2, reranked=reranked
    )
    expected = {
        query_id: [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2]
        for query_id in range(0, 900, 3)
    }
    assert to_multiset(actual_df.drop("score")) == to_multiset(
        (query_id, *hit)
        for query_id in expected
        for hit in enumerate(expected[query_id], 1)
    )
    assert reranked.value <= 3 * len(expected)


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    rows = [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(40)] + [
        (50, [2.0**900, 2.0**901, 3 * 2.0**900])
    ]
    df = embeddings(
        spark,
        [
            *rows,
            *rows[:5],
            *INVALID_VECTORS,
            *MISMATCHED_DIMENSION_VECTORS,
            (907, [0.0, -0.0, 0.0]),
        ],
    )
    index = build_index(df, shard_values=30)
    actual = nearest_neighbours(
        index, df.filter("vec_id = 1 OR vec_id >= 50"), 3
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        [(1, 1, 0), (1, 2, 2), (1, 3, 3), (50, 1, 0), (50, 2, 1), (50, 3, 2)]
    )
    assert [row.score for row in actual] == pytest.approx([1.0] * 6)


def test_neighbour_queries_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        queries.corpus_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [row.vec_id for row in rows if row.vec_id % 50 == 0]
    duckdb_result = run_sql(data_dir, "embeddings", duckdb_sql.EXACT_NEIGHBOURS)
    assert (
        to_multiset(queries.exact_neighbours(spark, data_dir))
        == to_multiset(reference_top_k(quantise_vectors(rows, 256), query_ids, 5))
        == to_multiset(duckdb_result)
    )
    actual = queries.approximate_neighbours(spark, data_dir).collect()
    assert (
        recall(actual, reference_top_k(normalise_vectors(rows), query_ids, 5)) >= 0.95
    )
