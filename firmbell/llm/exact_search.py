"""Exact top-k search by integer inner product, using histogram selection to avoid storing or sorting all scores.

Each pass scores every query against every candidate, tile by tile, and builds a histogram over the range known to
contain the query's kth score. The merged histograms identify the bin containing that score, which becomes the next
range. Once the bin width is 1, a final pass keeps the scores above the kth, plus enough ties to reach k.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbell.llm.vectors import (
    BLOCK_VALUES,
    Tiling,
    finite_vectors,
    to_matrix,
    deduplicate_by_id,
    top_k_per_query,
)
from firmbell.sources.scratch import checkpoint_as_table

# Number of score bits resolved per pass.
BIN_BITS = 9

_MAX_SCORES_PER_BATCH = 2**20
_INT64_INFO = np.iinfo(np.int64)
# Squared norms below which inner products are exact in float64 and int64. Vectors beyond the latter count as large.
_EXACT_IN_DOUBLES, _LARGE = 2.0**53, 2.0**62


class _ScoredQueries(NamedTuple):
    """A batch of queries and their scores. Scores below the int64 minimum are clamped and flagged in ``too_low``."""

    queries: pa.Table
    scores: np.ndarray
    is_own: np.ndarray
    too_low: np.ndarray


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise vectors to floor(scale * x) and add ``bound``, an upper bound on their squared norm.

    Large vectors are left unchanged and quantised later by ``_to_python_ints``.
    """
    bound = f"aggregate(vector, 0D, (total, x) -> total + pow(abs({scale} * x) + 1, 2)) AS bound"
    quantised = F.expr(
        f"if(bound < {_LARGE}D, transform(vector, x -> double(floor({scale} * x))), vector)"
    )
    return vectors.selectExpr("*", bound).withColumn("vector", quantised)


def _to_python_ints(table: pa.Table, scale: int) -> np.ndarray:
    """Return the quantised vectors as arbitrary-precision Python integers."""

    def quantise(x: float) -> int:
        return math.floor(scale * x) if math.isfinite(scale * x) else scale * int(x)

    vectors = zip(to_matrix(table).tolist(), table["bound"].to_pylist())
    return np.array(
        [
            list(map(int if bound < _LARGE else quantise, vector))
            for vector, bound in vectors
        ],
        object,
    )


def _scores(
    queries: pa.Table, candidates: pa.Table, scale: int
) -> Iterator[_ScoredQueries]:
    """Yield query batches with all their scores. Only pairs with a large vector use slow big-integer arithmetic."""
    bounds = np.concatenate([queries["bound"], candidates["bound"]])
    dtype = (
        np.float64
        if bounds.max(where=bounds < _LARGE, initial=0) <= _EXACT_IN_DOUBLES
        else np.int64
    )

    def mask_large_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        is_large = table["bound"].to_numpy() >= _LARGE
        return (
            np.where(is_large[:, None], 0, to_matrix(table)).astype(dtype, copy=False),
            is_large,
        )

    (candidate_matrix, is_large_candidate), ids = (
        mask_large_vectors(candidates),
        candidates["vec_id"].to_numpy(),
    )
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(ids), 2**BIN_BITS))
    for start in range(0, len(queries), batch_size):
        query_matrix, is_large_query = mask_large_vectors(
            batch := queries.slice(start, batch_size)
        )
        scores = (query_matrix @ candidate_matrix.T).astype(np.int64)
        is_self_match = batch["vec_id"].to_numpy()[:, None] == ids
        too_low = np.zeros(scores.shape, bool)
        for rows, columns in (
            (is_large_query, np.ones(len(ids), bool)),
            (~is_large_query, is_large_candidate),
        ):
            if rows.any() and columns.any():
                index = np.ix_(rows, columns)
                exact = (
                    _to_python_ints(batch.filter(rows), scale)
                    @ _to_python_ints(candidates.filter(columns), scale).T
                )
                if ((exact > _INT64_INFO.max) & ~is_self_match[index]).any():
                    raise OverflowError(
                        "the best score of a query does not fit 64 bits"
                    )
                scores[index], too_low[index] = (
                    exact.clip(_INT64_INFO.min, _INT64_INFO.max),
                    exact < _INT64_INFO.min,
                )
        yield _ScoredQueries(batch, scores, is_self_match, too_low)


def _compute_tile_histograms(
    queries: pa.Table, candidates: pa.Table, scale: int, shift: int
) -> pa.Table:
    """Compute the tile's score histogram over each query's current range.

    Bins below the tile's local kth score are dropped, as they cannot contain the global kth score.
    """
    tables, n_bins = [], 2**BIN_BITS
    for batch, scores, is_self_match, _ in _scores(queries, candidates, scale):
        first_bins = batch["lowest"].to_numpy() >> shift
        # An overflow bin collects out-of-range scores. Negative offsets wrap in the unsigned view and land there too.
        bins = np.minimum(
            ((scores >> shift) - first_bins[:, None]).view(np.uint64), n_bins
        ).view(np.int64)
        bins[is_self_match] = n_bins
        bins += np.arange(len(batch))[:, None] * (n_bins + 1)
        counts = np.bincount(bins.ravel(), minlength=len(batch) * (n_bins + 1)).reshape(
            len(batch), -1
        )[:, :-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (counts_above < batch["wanted"].to_numpy()[:, None])
        )
        cols = [
            batch["vec_id"].take(query_idx),
            (first_bins[query_idx] + bin_idx) << shift,
            counts[query_idx, bin_idx],
        ]
        tables.append(pa.table(cols, names=["vec_id", "lowest", "scores"]))
    return pa.concat_tables(tables)


def _narrow_score_ranges(queries: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin containing its kth score, or its last score if it has fewer than k.
    ``lowest`` becomes that bin's lower bound, and ``wanted`` the number of results still needed from it.
    """
    counts = histograms.groupBy("vec_id", "lowest").agg(F.sum("scores").alias("scores"))
    n_above = F.sum("scores").over(
        Window.partitionBy("vec_id").orderBy(F.desc("lowest"))
    ) - F.col("scores")
    bins = counts.join(queries.select("vec_id", "wanted"), "vec_id").withColumn(
        "wanted", F.col("wanted") - n_above
    )
    ranges = (
        bins.filter("wanted > 0")
        .groupBy("vec_id")
        .agg(*(F.min(name).alias(name) for name in ("lowest", "wanted")))
    )
    return queries.drop("lowest", "wanted").join(ranges, "vec_id")


def _select_tile_top_k(queries: pa.Table, candidates: pa.Table, scale: int) -> pa.Table:
    """Select the tile's candidates above each query's kth score, plus up to ``wanted`` ties with the smallest ids.

    Scores below the int64 minimum are returned as null.
    """
    tables = []
    for batch, scores, is_self_match, too_low in _scores(queries, candidates, scale):
        kth_scores = batch["lowest"].to_numpy()
        max_ties = batch["wanted"].to_numpy()
        query_idx, candidate_idx = np.nonzero(
            (scores >= kth_scores[:, None]) & ~is_self_match
        )
        candidate_idx = candidate_idx[
            np.lexsort([too_low[query_idx, candidate_idx], query_idx])
        ]
        is_tie = scores[query_idx, candidate_idx] == kth_scores[query_idx]
        ties_before = np.cumsum(is_tie) - is_tie
        in_top_k = ~is_tie | (
            ties_before - ties_before[np.searchsorted(query_idx, query_idx)]
            < max_ties[query_idx]
        )
        index = query_idx, candidate_idx = query_idx[in_top_k], candidate_idx[in_top_k]
        pairs = {
            "query_id": batch["vec_id"].take(query_idx),
            "vec_id": candidates["vec_id"].take(candidate_idx),
        }
        tables.append(
            pa.table(pairs | {"score": pa.array(scores[index], mask=too_low[index])})
        )
    return pa.concat_tables(tables)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top k candidates as (query_id, rank, vec_id, score), given two (vec_id, embedding) tables.

    Each component x is quantised to floor(scale * x), and the score is the exact inner product, however large the
    components are. Overflowing int64 is an error only for a top-k score. Queries are compared with candidates of the
    same dimension, excluding their own id, and ties are broken by the smaller vec_id. A query with fewer than k
    candidates returns them all, and one with no candidates returns no rows.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Duplicate rows count once, and
    queries that share an id are deduplicated to the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidate_vectors = checkpoint_as_table(
        _quantise_vectors(finite_vectors(candidates), scale).distinct()
    )
    query_vectors = checkpoint_as_table(
        _quantise_vectors(deduplicate_by_id(finite_vectors(queries)), scale)
    )
    tiling = Tiling.of(query_vectors, candidate_vectors, "length", block_values)
    # The absolute value of an inner product is bounded by the larger of the two squared norms.
    bound = (
        candidate_vectors.select("bound")
        .union(query_vectors.select("bound"))
        .agg(F.max("bound"))
        .first()[0]
        or 0
    )
    bits = int(min(bound, _LARGE)).bit_length()

    state = query_vectors.selectExpr("*", f"{-(2**bits)}L AS lowest", f"{k}L AS wanted")
    for shift in reversed(range(0, bits + 1, BIN_BITS)):
        histogram_fn = partial(_compute_tile_histograms, scale=scale, shift=shift)
        histograms = tiling.map(
            state,
            candidate_vectors,
            histogram_fn,
            "vec_id bigint, lowest bigint, scores bigint",
        )
        state = checkpoint_as_table(_narrow_score_ranges(state, histograms))
    tile_top_k = tiling.map(
        state,
        candidate_vectors,
        partial(_select_tile_top_k, scale=scale),
        "query_id bigint, vec_id bigint, score bigint",
    )
    overflow = F.raise_error("one of the best scores of a query does not fit 64 bits")
    return top_k_per_query(tile_top_k, k).withColumn(
        "score", F.coalesce("score", overflow)
    )
