"""Test that shard assignment is contiguous, never splits a group, and minimizes the maximum shard size."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmbell.llm import queries
from firmbell.llm.sharding import assign_shards
from firmbell.operators.ordering import HOT_KEY_SETTING
from tests.llm.support import make_edge_case_rows, to_multiset, documents


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Compute the smallest possible maximum shard size by dynamic programming over all split points."""
    prefix_sums = best = np.array(list(accumulate(sizes, initial=0)))
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def shard_sizes(rows, size_col: str) -> Counter:
    """Return the total size of each shard, asserting that its slots are consecutive from 0."""
    row_counts = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    return Counter(
        {
            shard: sum(max(row[size_col] or 0, 0) for row in rows if row.shard == shard)
            for shard in row_counts
        }
    )


@pytest.mark.parametrize(
    "seed, shards, stretches, heavy",
    [(1, 7, 1, 0), (2, 24, 2, 3), (3, 5, 2560, 1), (4, 1, 4, 0), (5, 13, 3, 9)],
)
def test_max_shard_size_is_optimal(spark, seed, shards, stretches, heavy):
    rng = random.Random(seed)
    rows = [
        (rng.randrange(900), rng.choice([0, 1, rng.randrange(500)]), number)
        for number in range(1500)
    ]
    rows += [(rng.randrange(900), rng.randrange(3000, 9000), -1) for _ in range(heavy)]
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "100")
    df = session.createDataFrame(rows, "team int, weight int, number int")
    sharded_rows = (
        assign_shards(df, shards, "team", "weight", ["number"], stretches)
        .orderBy("shard", "slot")
        .collect()
    )

    assert [(row.team, row.number) for row in sharded_rows] == sorted(
        (team, number) for team, _, number in rows
    )
    assert len({(row.team, row.shard) for row in sharded_rows}) == len(
        {row.team for row in sharded_rows}
    )
    group_sizes = [
        sum(weight for row_team, weight, _ in rows if row_team == team)
        for team in range(900)
    ]
    assert max(shard_sizes(sharded_rows, "weight").values()) == optimal_max_shard_size(
        group_sizes, shards
    )


def test_hot_key_leaves_other_shards_balanced(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, 0, id) AS team", "10 AS weight")
    sizes = shard_sizes(assign_shards(df, 11, "team", "weight").collect(), "weight")
    assert [sizes[shard] for shard in range(11)] == [10_000] + [2000] * 10


def test_preserves_columns_of_edge_case_rows(spark):
    df = documents(spark, make_edge_case_rows()).withColumn(
        "weight", F.length("text") - 2
    )
    sharded_df = assign_shards(df, 40, "text", "weight", ["doc_id"])
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        df.drop("shard", "slot")
    )
    rows = sharded_df.collect()
    sizes = shard_sizes(rows, "weight")
    assert sorted(sizes) == list(range(len(sizes)))
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_handles_null_weights_and_empty_input(spark):
    df = spark.range(4).selectExpr("id", "bigint(NULL) AS weight")
    assert to_multiset(assign_shards(df, 3, "id", "weight")) == to_multiset(
        (i, None, 0, i) for i in range(4)
    )
    assert assign_shards(df.limit(0), 3, "id", "weight").collect() == []


def test_query_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.corpus_table(spark, data_dir, "documents").collect()
    }
    rows = queries.document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    sizes = shard_sizes(rows, "size")
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) < 1.25 * min(sizes.values())
