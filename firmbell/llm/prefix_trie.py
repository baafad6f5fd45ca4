"""Build a prefix trie of conversation turns and measure the bytes saved by deduplicating shared prefixes.

A node id is derived from the summed hashes of its turns and their positions, so one running sum per conversation
yields all its node ids without shuffling text. Subtree totals are rolled up in fixed-height bands of levels, and a
node only propagates to its ancestors in the same band. The band roots form a shallower trie that is rolled up
recursively, and their final totals then propagate into the band above. Each node is therefore replicated at most
``band_height`` times, and the number of rounds is logarithmic in the depth.

Prefixes are compared by a 128-bit hash, which is the only approximation.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import broadcast_if_small, lookup_join
from firmbell.operators.ordering import Running, find_hot_keys, with_running_aggregates
from firmbell.sources.scratch import checkpoint, checkpoint_as_table

BAND_HEIGHT = 16

_TOTALS = ("n_leaves", "saved_bytes")
_HALVES = ("left_hash", "right_hash")
_ROOT = "X''"
# Ids that differ only in this many low bits are collected into the same chunk, which bounds the chunk size.
_PIECE_BITS = 14
_DIGESTS_PER_BATCH = 2**13


def _select_valid_turns(turns: DataFrame) -> DataFrame:
    message_exprs = ("coalesce(role, '') AS role", "coalesce(text, '') AS text")
    return turns.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", *message_exprs
    ).filter("conv_id IS NOT NULL")


def assign_turn_depths(
    turns: DataFrame, *extra_exprs: str, may_tie: bool = True, may_be_hot: bool = True
) -> DataFrame:
    """Return conv_id, the one-based ``depth`` and the SQL ``extra_exprs`` for each (conv_id, turn, role, text) row.

    Turns are ordered by ``turn`` (nulls first), then by role and text (nulls treated as empty strings). Ordering only
    shuffles the text of tied turns. Rows with a null conv_id are dropped. Disable ``may_tie`` or ``may_be_hot`` to skip
    tie or skew detection if the input is known to have no ties or no very long conversations, respectively.
    """
    rows = _select_valid_turns(turns).withColumn("slot", F.struct("conv_id", "turn"))
    sort_key = "turn"
    ties = (
        rows.groupBy("conv_id", "turn")
        .count()
        .filter("count > 1")
        .selectExpr("struct(conv_id, turn) AS slot")
    )
    if may_tie and not (ties := checkpoint(ties)).isEmpty():
        rows = lookup_join(
            rows, broadcast_if_small(ties.withColumn("tied", F.lit(True))), "slot"
        )
        sort_key = (
            "struct(turn, if(tied, role, '') AS role, if(tied, text, '') AS text)"
        )
    keyed = rows.selectExpr("conv_id", f"{sort_key} AS place", *extra_exprs)
    ranked = with_running_aggregates(
        keyed, "conv_id", ["place"], {"depth": Running("sum", "1L")}, may_be_hot
    )
    return ranked.withColumn("depth", F.expr("coalesce(depth, 0) + 1")).drop("place")


def _build_node_paths(turns: DataFrame, may_tie: bool) -> DataFrame:
    """Return (conv_id, depth, node, parent, bytes) per turn, in one shuffle unless a conversation spans partitions."""
    is_skewed = bool(find_hot_keys(_select_valid_turns(turns), "conv_id"))
    digest_expr = (
        "unhex(sha2(concat(octet_length(role), ' ', role, text), 256)) AS digest"
    )
    size_expr = "bigint(octet_length(text)) AS bytes"
    ranked = assign_turn_depths(
        turns, digest_expr, size_expr, may_tie=may_tie, may_be_hot=is_skewed
    )
    hash_exprs = (
        f"CAST(xxhash64('{column}', depth, digest) AS decimal(20, 0)) AS {column}"
        for column in _HALVES
    )
    hashed = ranked.selectExpr("conv_id", "depth", "bytes", *hash_exprs)
    sums = {f"{column}_before": Running("sum", column) for column in _HALVES}
    summed = with_running_aggregates(
        checkpoint_as_table(hashed) if is_skewed else hashed,
        "conv_id",
        ["depth"],
        sums,
        is_skewed,
    )
    parent_sums = ", ".join(f"string({column}_before)" for column in _HALVES)
    node_sums = ", ".join(
        f"string(coalesce({column}_before + {column}, {column}))" for column in _HALVES
    )
    return summed.selectExpr(
        "conv_id",
        "depth",
        f"unhex(md5(concat_ws(' ', {node_sums}))) AS node",
        f"if(depth = 1, {_ROOT}, unhex(md5(concat_ws(' ', {parent_sums})))) AS parent",
        "bytes",
    )


def _aggregate_by_node(*partial_totals: DataFrame) -> DataFrame:
    rows = reduce(DataFrame.unionByName, partial_totals)
    sums = (F.sum(name).alias(name) for name in _TOTALS)
    return rows.groupBy("node").agg(
        *(F.min(name).alias(name) for name in ("depth", "conv_id")), *sums
    )


def _rolled_up(
    own: DataFrame, paths: DataFrame, height: int, deepest: int
) -> DataFrame:
    """Roll up the per-node (node, depth, conv_id, totals) rows in ``own`` into subtree totals.

    conv_id can be any conversation that passes through the node. Nodes that contribute nothing may be omitted from
    ``own`` and still receive their descendants' totals.
    """
    band = F.expr(f"(depth - 1) div {height} AS band")
    ancestors = F.expr(
        "sort_array(collect_list(struct(depth, parent))).parent AS ancestors"
    )
    # Partition by the join keys before aggregating, so the ancestor arrays are never shuffled.
    band_paths = paths.select("conv_id", band, "depth", "parent").repartition(
        "conv_id", "band"
    )
    band_paths = band_paths.groupBy("conv_id", "band").agg(ancestors)

    def propagate_to_ancestors(totals: DataFrame) -> DataFrame:
        """Replicate each node's totals to its ancestors in the band, looked up from the path of its conv_id."""
        joined = (
            totals.filter("depth > 0")
            .select("conv_id", band, "depth", *_TOTALS)
            .join(band_paths, ["conv_id", "band"])
        )
        ancestor_slice = f"slice(ancestors, 1, int(depth - band * {height}))"
        exploded = joined.selectExpr(
            "*", f"posexplode({ancestor_slice}) AS (step, node)"
        )
        return exploded.selectExpr(
            "node", f"band * {height} + step AS depth", "conv_id", *_TOTALS
        )

    if deepest <= height:
        return _aggregate_by_node(own, propagate_to_ancestors(own))
    is_root = F.expr(f"depth % {height} = 0")
    coarse_depth = F.expr(f"depth div {height}")
    band_totals = checkpoint_as_table(
        _aggregate_by_node(own, propagate_to_ancestors(own.filter(~is_root)))
    )
    roots = band_totals.filter(is_root).withColumn("depth", coarse_depth)
    full_bands = band_paths.filter(F.size("ancestors") == height)
    root_paths = checkpoint_as_table(
        full_bands.selectExpr("conv_id", "band + 1 AS depth", "ancestors[0] AS parent")
    )
    root_totals = _rolled_up(roots, root_paths, height, deepest // height)
    root_totals = checkpoint_as_table(
        root_totals.withColumn("depth", F.col("depth") * height)
    )
    return _aggregate_by_node(
        root_totals,
        band_totals.filter(~is_root),
        propagate_to_ancestors(root_totals).filter(~is_root),
    )


def _hash_node_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_node_digests() -> Iterator[tuple[bytes, str]]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["listed"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for chunk_idx, (_, serialized_ids) in enumerate(node_chunks):
                digest.update(b"," + serialized_ids if chunk_idx else serialized_ids)
            yield node, digest.hexdigest()

    for rows in batched(iter_node_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), names=["node", "ends_sha256"])


def _compute_end_digests(ends: DataFrame) -> DataFrame:
    """Hash each node's sorted conversation ids, turning (node, conv_id) rows into (node, ends_sha256).

    SHA-256 is sequential, so a node's ids are sorted and serialized in parallel chunks. The chunks then stream through
    a single task, which holds at most one batch in memory.
    """
    serialized_ids = F.expr(
        "binary(array_join(sort_array(collect_list(conv_id)), ',')) AS listed"
    )
    chunks = ends.groupBy(
        "node", F.shiftright("conv_id", _PIECE_BITS).alias("piece")
    ).agg(serialized_ids)
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return sorted_chunks.mapInArrow(_hash_node_lists, "node binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_height: int = BAND_HEIGHT,
    may_tie: bool = True,
) -> DataFrame:
    """Build a trie from (conv_id, turn, role, text), with one row per distinct turn prefix, including the empty prefix.

    A node's members are the conversations that start with its prefix. The output has conv_id (the smallest member id),
    depth, parent_conv_id (null for the root), n_convs, n_children, and the subtree totals n_leaves and saved_bytes (the
    UTF-8 text bytes saved by storing each shared turn once). ends_sha256 is the digest of the sorted, comma-separated
    ids of the conversations that end at the node. ``conversations`` can supply additional conv_id values, which count
    as members of the root even if they have no turns.

    See ``assign_turn_depths`` for turn ordering, null handling and tie-breaking. Duplicate rows count as separate
    turns. Texts are compared without truncation, and very long conversations are split across tasks. Other columns are
    ignored. The result is empty if there are no conversations. ``band_height`` does not affect the result. Only disable
    ``may_tie`` if ``turn`` is unique within each conversation.
    """
    if band_height < 2:
        raise ValueError("a band must be at least two levels high")
    paths = checkpoint_as_table(_build_node_paths(turns, may_tie))
    root_exprs = (
        "bigint(conv_id) AS conv_id",
        "0L AS depth",
        f"{_ROOT} AS node",
        "binary(NULL) AS parent",
        "0L AS bytes",
    )
    all_paths = (
        paths
        if conversations is None
        else paths.union(conversations.selectExpr(*root_exprs))
    )
    last_node = F.expr("max(struct(depth, node)) AS last")
    ends = checkpoint_as_table(
        all_paths.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(last_node)
        .select("conv_id", "last.*")
    )
    memberships = paths.union(ends.selectExpr(*root_exprs))

    member_aggs = (F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = checkpoint_as_table(
        memberships.groupBy("node", "depth", "parent", "bytes").agg(*member_aggs)
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = checkpoint_as_table(
        nodes.join(child_counts, "node", "left").fillna({"n_children": 0})
    )
    # Only leaves and shared nodes contribute to the totals.
    contributions = nodes.filter("n_children = 0 OR n_convs > 1").selectExpr(
        "node",
        "depth",
        "conv_id",
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * bytes AS saved_bytes",
    )
    totals = _rolled_up(
        contributions, paths, band_height, ends.agg(F.max("depth")).first()[0] or 0
    )

    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    node_stats = nodes.join(totals.select("node", *_TOTALS), "node").join(
        _compute_end_digests(ends), "node", "left"
    )
    return lookup_join(node_stats, parents, "parent").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_TOTALS,
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
