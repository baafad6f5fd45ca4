"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A rotation learned by iterative quantisation (Gong and Lazebnik, 2011) maps each vector to a 64-bit code. The code is
split into four substrings, and the index has one bucket per substring value. Two codes within Hamming radius r differ
by at most about r / 4 bits in some substring, so probing buckets up to that distance finds every such code. Probes are
joined to their buckets, and only vectors with matching codes are fetched and reranked by exact cosine similarity.

The search radius adapts to each query. It grows until it would cover a vector as close as the current kth neighbour
with the requested confidence, so clustered data needs a smaller radius than unstructured data for the same recall.
A query that needs too many probes for a join is replicated to every block of vectors instead and probes each locally.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.llm.batches import count_values, lengths_to_offsets, expand_ranges
from firmbell.llm.vectors import (
    BLOCK_VALUES,
    Tiling,
    finite_vectors,
    to_matrix,
    deduplicate_by_id,
    top_k_per_query,
)
from firmbell.operators.joins import broadcast_if_small, lookup_join
from firmbell.sources.scratch import checkpoint, checkpoint_as_table

SUBSTRINGS = 4
SUBSTRING_BITS = 16
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

# Size of the rotation's training sample, in vector components: 8,192 vectors of dimension 64.
SAMPLE_VALUES = 2**19

# Probability that the radius covers a vector exactly as close as the kth neighbour. It is higher for closer vectors.
CONFIDENCE = 0.95
# Radii of the successive join-based probing rounds for unresolved queries. They require 548 and 10,068 probes.
ROUTED_RADII = (11, 19)

_ROTATION_STEPS = 30
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, radius bigint"


class Hasher(NamedTuple):
    """Hash parameters. A code consists of the signs of ``(unit_vector - centre) @ rotation``."""

    centre: np.ndarray
    rotation: np.ndarray


class HashIndex(NamedTuple):
    """Materialised index tables. ``vectors`` holds each valid row with its code. ``buckets`` lists each distinct code
    under its four buckets, with its range-partitioned ``shard``. ``planes`` stores the ``Hasher`` for each vector
    dimension, and ``encoding`` is the tiling that pairs vectors with those hyperplanes.
    """

    vectors: DataFrame
    buckets: DataFrame
    planes: DataFrame
    encoding: Tiling


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled rows and their L2 norms. Scaling by a power of two prevents overflow and preserves cosines."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled, norms = _rescale_vectors(vectors)
    return scaled / norms[:, None]


def fit_hasher(sample: np.ndarray) -> Hasher:
    """Compute the sample's principal components and rotate them to minimise binary quantisation error."""
    normalized = _l2_normalize(sample)
    centred = normalized - (centre := normalized.mean(axis=0))
    components = np.linalg.svd(centred, full_matrices=False).Vh[:CODE_BITS].T
    projected = centred @ components
    target = np.random.default_rng(0).normal(size=(components.shape[1], CODE_BITS))
    for _ in range(_ROTATION_STEPS):
        u, _, vh = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vh
        target = projected.T @ np.sign(projected @ rotation)
    return Hasher(centre, components @ rotation)


class SubstringTables:
    """In-memory hash tables over a block's codes, one per substring."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes.view("<u8")
        substrings = codes.view("<u2").reshape(-1, SUBSTRINGS).T
        self._rows = [np.argsort(values, kind="stable") for values in substrings]
        self._sizes = [
            np.bincount(values, minlength=2**SUBSTRING_BITS) for values in substrings
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]
        bit_counts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self._masks = [
            np.flatnonzero(bit_counts == count) for count in range(SUBSTRING_BITS + 1)
        ]

    def probe(self, code: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices matched by one probing step and their Hamming distances from ``code``.

        A row matches if it differs in exactly step // 4 bits of substring step % 4. Steps 0 to r find every row within
        distance r, because a row missed by all r + 1 steps differs in at least r + 1 bits.
        """
        num_flips, table = divmod(step, SUBSTRINGS)
        keys = (
            self._masks[num_flips]
            ^ (code >> table * SUBSTRING_BITS) % 2**SUBSTRING_BITS
        )
        sizes = self._sizes[table][keys]
        non_empty = np.flatnonzero(sizes > 0)
        rows = self._rows[table][
            expand_ranges(self._starts[table][keys[non_empty]], sizes[non_empty])
        ]
        return rows, np.bitwise_count(
            self._codes[rows] ^ np.uint64(code % 2**CODE_BITS)
        )


class HammingBall:
    """Incremental search for the rows within a growing Hamming radius of one code."""

    def __init__(self, tables: SubstringTables, code: int):
        self._tables, self._code = tables, code
        self._probed = []
        self.radius = -1

    def grow_to(self, radius: int) -> np.ndarray:
        """Expand the search to ``radius`` and return the newly covered row indices, deduplicated and sorted."""
        self._probed += [
            self._tables.probe(self._code, step)
            for step in range(self.radius + 1, radius + 1)
        ]
        rows, distances = map(np.concatenate, zip(*self._probed))
        new_rows = rows[
            np.flatnonzero((distances > self.radius) & (distances <= radius))
        ]
        self.radius = radius
        return count_values(new_rows)[0]


def _max_angles_by_radius(confidence: float) -> np.ndarray:
    """Return the largest angle that each Hamming radius covers with probability at least ``confidence``.

    A hyperplane separates two vectors with probability angle / pi, so their Hamming distance is roughly binomial.
    """
    flip_prob = np.linspace(0, 1, 2049)[:, None]
    distances = np.arange(CODE_BITS + 1)
    coefficients = np.array(
        [math.comb(CODE_BITS, distance) for distance in distances], float
    )
    cdf = np.cumsum(
        coefficients
        * flip_prob**distances
        * (1 - flip_prob) ** (CODE_BITS - distances),
        axis=1,
    )
    return np.append(
        math.pi * np.where(cdf >= confidence, flip_prob, 0).max(axis=0)[:-1], np.inf
    )


class _Reranker:
    """Tracks the top k candidates by cosine similarity for each query in a tile, over the rows passed to ``offer``."""

    def __init__(
        self,
        queries: pa.Table,
        rows: pa.Table,
        k: int,
        covered: np.ndarray,
        reranked: Accumulator | None,
    ):
        self._k = k
        self._covered = covered
        self._reranked = reranked
        self._ids, (self._vectors, self._lengths) = rows[
            "vec_id"
        ].to_numpy(), _rescale_vectors(to_matrix(rows))
        self._query_ids = queries["vec_id"].to_numpy()
        self._from_centre = queries["from_centre"].to_numpy()
        self._asked, self._asked_lengths = _rescale_vectors(to_matrix(queries))
        self._best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)

    def offer(self, query_idx: int, rows: np.ndarray) -> int:
        """Merge candidate rows into the query's top k and return the radius that covers its kth neighbour."""
        rows = rows[self._ids[rows] != self._query_ids[query_idx]]
        if self._reranked is not None:
            self._reranked.add(len(rows))
        dot_products = (self._vectors[rows] * self._asked[query_idx]).sum(axis=1)
        scored = rows, dot_products / (
            self._lengths[rows] * self._asked_lengths[query_idx]
        )
        candidates, cosines = self._best[query_idx] = tuple(
            map(np.concatenate, zip(self._best[query_idx], scored))
        )
        if len(candidates) < self._k:
            return CODE_BITS
        top_with_ties = np.flatnonzero(
            cosines >= np.partition(cosines, -self._k)[-self._k]
        )
        top_k = top_with_ties[
            np.lexsort([candidates[top_with_ties], -cosines[top_with_ties]])[: self._k]
        ]
        self._best[query_idx] = candidates[top_k], cosines[top_k]
        return int(self._radii(query_idx, cosines[top_k[-1]]))

    def results(self) -> pa.Table:
        """Return each query's top matches, each with the ``radius`` needed to cover equally close vectors."""
        query_indices = np.repeat(
            np.arange(len(self._best)), [len(top_rows) for top_rows, _ in self._best]
        )
        top_rows, cosines = map(np.concatenate, zip(*self._best))
        columns = [
            self._query_ids[query_indices],
            self._ids[top_rows],
            cosines,
            self._radii(query_indices, cosines),
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score", "radius"])

    def _radii(self, queries: np.ndarray | int, cosines: np.ndarray) -> np.ndarray:
        chords = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        return np.searchsorted(
            self._covered,
            2 * np.arcsin(np.minimum(chords / (2 * self._from_centre[queries]), 1)),
        )


_RerankerFactory = Callable[[pa.Table, pa.Table], _Reranker]


def _rerank_candidates(
    queries: pa.Table, rows: pa.Table, start: _RerankerFactory
) -> pa.Table:
    """Return each query's top matches among the rows whose code is in its candidate ``codes``."""
    reranker = start(queries, rows)
    codes = rows["code"].to_numpy()
    sort_order = np.argsort(codes)
    for query_idx, candidate_codes in enumerate(queries["codes"].to_numpy()):
        starts, ends = (
            np.searchsorted(codes, candidate_codes, side, sort_order)
            for side in ("left", "right")
        )
        reranker.offer(query_idx, sort_order[expand_ranges(starts, ends - starts)])
    return reranker.results()


def _probe_block(
    queries: pa.Table, rows: pa.Table, start: _RerankerFactory
) -> pa.Table:
    """Return each query's top matches in a block, expanding the search radius as needed up to its ``reach``."""
    reranker = start(queries, rows)
    tables = SubstringTables(rows["code"].to_numpy())
    for query_idx, (code, max_radius) in enumerate(
        zip(queries["code"].to_pylist(), queries["reach"].to_pylist())
    ):
        ball = HammingBall(tables, code)
        while ball.radius < max_radius:
            new_rows = ball.grow_to(
                min(max(ball.radius + SUBSTRINGS, ROUTED_RADII[-1]), max_radius)
            )
            max_radius = min(max_radius, reranker.offer(query_idx, new_rows))
    return reranker.results()


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings).filter("exists(vector, x -> x <> 0)")


def _fit_hyperplanes(sample: pa.Table, sample_values: int) -> pa.Table:
    """Fit a hasher and return it as rows: the centre with vec_id 0, followed by the rotation matrix's columns."""
    dim = sample["length"][0].as_py()
    subsample = sample.sort_by([("lot", "ascending"), ("vec_id", "ascending")]).slice(
        0, max(1, sample_values // dim)
    )
    centre, rotation = fit_hasher(to_matrix(subsample))
    planes = {
        "vec_id": np.arange(CODE_BITS + 1),
        "vector": [centre, *np.ascontiguousarray(rotation.T)],
    }
    return pa.table(planes | {"length": pa.repeat(sample["length"][0], CODE_BITS + 1)})


def _encode(rows: pa.Table, planes: pa.Table) -> pa.Table:
    centre, normals = np.split(to_matrix(planes), [1])
    centred = _l2_normalize(to_matrix(rows)) - centre
    columns = {name: rows[name] for name in ("vec_id", "vector", "length")}
    columns["code"] = np.packbits(centred @ normals.T > 0, axis=1).view("<i8").ravel()
    return pa.table(
        columns
        | {
            "from_centre": np.maximum(
                np.linalg.norm(centred, axis=1), np.finfo(float).eps
            )
        }
    )


def _with_codes(vectors: DataFrame, planes: DataFrame, encoding: Tiling) -> DataFrame:
    schema = "vec_id bigint, vector array<double>, length int, code bigint, from_centre double"
    return checkpoint_as_table(encoding.map(vectors, planes, _encode, schema))


def _explode_to_buckets(encoded: DataFrame) -> DataFrame:
    """Explode to one row per ``substring``, with a ``bucket`` key packing the dimension, substring index and value."""
    value = f"shiftright(code, substring * {SUBSTRING_BITS}) & {2**SUBSTRING_BITS - 1}"
    bucket = f"shiftleft({SUBSTRINGS}L * length + substring, {SUBSTRING_BITS}) | ({value}) AS bucket"
    return encoded.selectExpr(
        "*", f"explode(sequence(0, {SUBSTRINGS - 1})) AS substring"
    ).selectExpr("*", bucket)


def build_index(
    embeddings: DataFrame,
    sample_values: int = SAMPLE_VALUES,
    shard_values: int = BLOCK_VALUES,
) -> HashIndex:
    """Build an index over (vec_id, embedding) rows, handling each vector dimension separately.

    Sampling is only used to fit each dimension's rotation, on ``sample_values`` components. Rows with a null id, a
    null, empty or zero vector, or a null or non-finite component are dropped, as are duplicate rows. Other columns are
    ignored. Empty input produces an empty index.
    """
    vectors = checkpoint_as_table(_filter_nonzero_vectors(embeddings).distinct())
    counts = broadcast_if_small(checkpoint(vectors.groupBy("length").count()))
    # Oversample by a factor of two, plus a margin so that no dimension ends up with an empty sample.
    hashed = lookup_join(vectors, counts, "length").withColumn(
        "lot", F.expr("pmod(xxhash64(vector, vec_id), count)")
    )
    sample = hashed.filter(
        f"lot < 2 * ({sample_values} div length) + {CODE_BITS}"
    ).groupBy("length")
    fitted_planes = sample.applyInArrow(
        lambda group: _fit_hyperplanes(group, sample_values),
        "vec_id bigint, vector array<double>, length int",
    )
    block_exprs = (
        f"ceil(count * length / {shard_values}) AS query_blocks",
        "1L AS candidate_blocks",
    )
    planes = checkpoint_as_table(fitted_planes)
    encoding = Tiling("length", counts.selectExpr("length", *block_exprs))
    encoded = _with_codes(vectors, planes, encoding)

    num_shards = (
        counts.selectExpr("sum(count * length)").first()[0] or 0
    ) // shard_values + 1
    codes = (
        encoded.select("length", "code")
        .distinct()
        .repartitionByRange(num_shards, "length", "code")
    )
    buckets = _explode_to_buckets(
        codes.withColumn("shard", F.spark_partition_id())
    ).select("bucket", "code", "shard")
    return HashIndex(encoded, checkpoint_as_table(buckets), planes, encoding)


def find_codes_within_radius(
    buckets: DataFrame, queries: DataFrame, max_radius: int
) -> DataFrame:
    """Return (vec_id, length, shard, codes) with all indexed codes within ``min(reach, max_radius)`` of each query."""
    flip_masks = np.flatnonzero(
        np.bitwise_count(np.arange(2**SUBSTRING_BITS)) <= max_radius // SUBSTRINGS
    )
    # Repartition explicitly, because Spark cannot predict that each query explodes into thousands of probes.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_codes = queries.selectExpr(
        "vec_id", "length", "code", f"least(reach, {max_radius}) AS radius"
    )
    probes = (
        _explode_to_buckets(query_codes.repartition(num_partitions, "vec_id"))
        .selectExpr(
            "*", f"explode(from_json('{flip_masks.tolist()}', 'array<int>')) AS flips"
        )
        .filter(f"{SUBSTRINGS} * bit_count(flips) + substring <= radius")
        .selectExpr(
            "vec_id", "length", "code AS own_code", "radius", "bucket ^ flips AS bucket"
        )
    )
    matches = lookup_join(probes, buckets, "bucket", "inner").filter(
        "bit_count(code ^ own_code) <= radius"
    )
    return matches.groupBy("vec_id", "length", "shard").agg(
        F.collect_set("code").alias("codes")
    )


def _rerank(
    index: HashIndex,
    queries: DataFrame,
    matches: DataFrame,
    k: int,
    start: _RerankerFactory,
    block_values: int,
) -> DataFrame:
    """Route each query to the shards where it matched codes, and rerank only the vectors with those codes.

    Identical vectors tie, so only the k + 1 copies with the smallest ids are kept: one may be the query itself.
    """
    matches = matches.withColumn(
        "cell", F.expr("shiftleft(bigint(shard), 32) | length")
    )
    routed = lookup_join(matches.drop("length"), queries, "vec_id", "inner")
    candidate_codes = checkpoint_as_table(
        matches.selectExpr("cell", "length", "explode(codes) AS code").distinct()
    )
    candidates = lookup_join(
        index.vectors, broadcast_if_small(candidate_codes), ["length", "code"], "inner"
    )
    row_num = F.expr("row_number() OVER (PARTITION BY code, vector ORDER BY vec_id)")
    candidates = checkpoint_as_table(
        candidates.withColumn("copy", row_num)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    tiling = Tiling.of(
        matches, candidates, "cell", block_values, values="length + size(codes)"
    )
    return checkpoint_as_table(
        tiling.map(
            routed, candidates, partial(_rerank_candidates, start=start), _MATCH_SCHEMA
        )
    )


def _tighten_search_radius(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Cap each query's ``reach`` at the radius that covers its kth match, if it has at least k matches."""
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY radius)")
    kth_match = (
        matches.withColumn("place", rank)
        .filter(F.col("place") == k)
        .selectExpr("query_id AS vec_id", "radius")
    )
    tightened = queries.join(kth_match, "vec_id", "left").withColumn(
        "reach", F.least("reach", "radius")
    )
    return checkpoint_as_table(tightened.drop("radius"))


def nearest_neighbours(
    index: HashIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_values: int = BLOCK_VALUES,
    reranked: Accumulator | None = None,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each (vec_id, embedding) query.

    Returns (query_id, rank, vec_id, score), where score is the exact cosine similarity. A query is compared with
    vectors of the same dimension, excluding its own id, and ties are broken by the smaller vec_id. A query with fewer
    than k candidates returns all of them, which may be no rows.

    Queries are validated like indexed rows and deduplicated by id, keeping the greatest vector. The ``reranked``
    accumulator counts the cosine similarities computed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    make_reranker = partial(
        _Reranker, k=k, covered=_max_angles_by_radius(confidence), reranked=reranked
    )
    buckets = broadcast_if_small(index.buckets)
    results = []
    pending = _with_codes(
        deduplicate_by_id(_filter_nonzero_vectors(queries)),
        index.planes,
        index.encoding,
    )
    pending = pending.selectExpr("*", f"{CODE_BITS}L AS reach")
    for radius in ROUTED_RADII:
        if not (
            matches := checkpoint_as_table(
                find_codes_within_radius(buckets, pending, radius)
            )
        ).isEmpty():
            results.append(
                _rerank(index, pending, matches, k, make_reranker, block_values)
            )
            pending = _tighten_search_radius(pending, results[-1], k).filter(
                F.col("reach") > radius
            )
    tiling = Tiling.of(pending, index.vectors, "length", block_values)
    results.append(
        tiling.map(
            pending,
            index.vectors,
            partial(_probe_block, start=make_reranker),
            _MATCH_SCHEMA,
        )
    )
    return top_k_per_query(
        reduce(DataFrame.union, results).drop("radius").distinct(), k
    )
