"""Helpers shared by both vector searches: input filtering and tiling of queries against candidates."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbell.operators.joins import broadcast_if_small, lookup_join
from firmbell.sources.scratch import checkpoint

# Number of vector components per query or candidate block.
BLOCK_VALUES = 2**21

_MIN_QUERIES_PER_TILE = 128


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector, length) in double precision for rows with a non-null ID and only finite components."""
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.filter(f"vec_id IS NOT NULL AND {is_finite}").withColumn(
        "length", F.size("vector")
    )


def deduplicate_by_id(queries: DataFrame) -> DataFrame:
    """Deduplicate the output of ``finite_vectors``, keeping the lexicographically greatest vector for each ID."""
    return (
        queries.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


class Tiling(NamedTuple):
    """A block partitioning that pairs only queries and candidates with the same ``key`` value. ``blocks`` has one
    row per value, with the number of ``query_blocks`` and ``candidate_blocks`` its rows are hashed into.
    """

    key: str
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        key: str,
        block_values: int,
        values: str = "length",
    ):
        """Plan the largest blocks allowed, shrinking the query blocks if there would be fewer tiles than cores.

        ``values`` is a SQL expression for the number of values each query adds to its block.
        """
        query_stats = queries.groupBy(key).agg(
            F.count("*").alias("queries"), F.expr(f"sum({values}) AS asked")
        )
        candidate_stats = candidates.groupBy(key).agg(
            F.expr(f"ceil(sum(length + 1) / {block_values}) AS candidate_blocks")
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        min_query_blocks = f"least(ceil({cores} / candidate_blocks), ceil(queries / {_MIN_QUERIES_PER_TILE}))"
        query_blocks = f"greatest(ceil((asked + queries) / {block_values}), {min_query_blocks}) AS query_blocks"
        blocks = checkpoint(
            query_stats.join(candidate_stats, key).selectExpr(
                key, query_blocks, "candidate_blocks"
            )
        )
        return cls(key, broadcast_if_small(blocks))

    def map(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each (query block, candidate block) pair within a key, with candidates sorted by vec_id.

        Vectors are never broadcast, so both sides can scale with the data, and a task holds one block of each. Rows
        are hashed on both ID and vector, so duplicates of either one alone cannot skew a block.
        """

        def replicate_to_tiles(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            block_expr = f"pmod(xxhash64(vec_id, vector), {block_col}s) AS {block_col}"
            other_blocks_expr = (
                f"explode(sequence(0L, {other_block_col}s - 1)) AS {other_block_col}"
            )
            return lookup_join(df, self.blocks, self.key, "inner").selectExpr(
                *df.columns, block_expr, other_blocks_expr
            )

        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return (
                func(query_block, candidate_block.sort_by("vec_id"))
                if len(query_block) and len(candidate_block)
                else pa.table({})
            )

        tile_cols = ("query_block", "candidate_block")
        left = replicate_to_tiles(queries, *tile_cols).groupBy(self.key, *tile_cols)
        right = replicate_to_tiles(candidates, *reversed(tile_cols)).groupBy(
            self.key, *tile_cols
        )
        return left.cogroup(right).applyInArrow(process_tile, schema)


def to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a matrix. Requires at least one row."""
    components = np.asarray(pc.list_flatten(batch["vector"]))
    return components.reshape(len(batch), len(components) // len(batch))


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top k (query_id, vec_id, score) rows, ranked from 1, breaking ties by lowest vec_id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
