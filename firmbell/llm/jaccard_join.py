"""Exact Jaccard similarity self-join on word shingles, grouping documents into connected components.

1. Documents with identical shingle sets are deduplicated, with the first as their representative.
2. Prefix filtering: a match must appear in T of a document's inverted lists, and hence in one of its *short* lists,
   those left after excluding the T - 1 longest. Documents that pass the size filter are blocked into *cells* by their
   short lists. Most have no cell and need no further work, and common boilerplate only co-locates documents that it
   could link.
3. Each cell is partitioned into tiles of bounded size. Within a tile, DivideSkip finds the documents that meet the
   overlap threshold and emits just enough links to connect them. The cell's likeliest matches are replicated to every
   tile, so a large group of near-duplicates is connected in linear time.
4. In multi-tile cells, documents outside the largest component are compared against all other tiles.
5. Only when counting links, each group becomes a cell in which DivideSkip finds every match.

Sets are compared by 64-bit hashes of their shingles. There is no other approximation, and no cap.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbell.llm.batches import slice_batches
from firmbell.llm.divide_skip import link_counts, spanning_links
from firmbell.llm.shingle_index import (
    MAX_LONG_LISTS,
    find_long_lists,
    profile_documents,
    count_shared_lists,
)
from firmbell.llm.shingles import shingle_sets
from firmbell.operators.components import connected_components
from firmbell.operators.joins import broadcast_if_small, lookup_join
from firmbell.sources.scratch import checkpoint, checkpoint_as_table

_TILE = ("cell", "low_tile", "high_tile")

# For parallelism, a cell is split into this many tiles before they grow beyond 1 / _LEAST_TILES of their full size.
_LEAST_TILES = 8


class JoinSettings(NamedTuple):
    """Shingle width in words and similarity threshold, followed by tuning sizes that do not affect results."""

    width: int = 5
    percent: int = 80
    tile_documents: int = 2**10
    tile_shingles: int = 2**20
    long_lists: int = MAX_LONG_LISTS


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    row_id: int
    tag: int
    is_query: bool
    shingles: np.ndarray


class _Tile(NamedTuple):
    """The rows of a tile, or of a tile pair whose second tile starts at index ``first_query``."""

    row_ids: np.ndarray
    tags: np.ndarray
    sets: Sequence[np.ndarray]
    first_query: int | None


def _assign_row_ids(documents: DataFrame) -> DataFrame:
    """Return (row_id, doc_id, text, original), using doc_id as row_id if unique, else a checkpointed surrogate key."""
    rows = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct("*").alias("original"),
    )
    if rows.select(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return rows.withColumn("row_id", F.col("doc_id"))
    return checkpoint_as_table(
        rows.withColumn("row_id", F.monotonically_increasing_id())
    )


def _select_prefix_lists(
    lists: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return (row_id, leader, n_shingles, typicality, largest_partner) for the leaders of each document's short lists.

    Order the lists shared by two similar documents by descending grade and leader, and take the last. In both
    documents, every shared list comes at or before it. It is therefore a short list for both, and the cumulative list
    count at that point bounds their overlap, and hence the size of the matching document.
    """
    cumulative = lists.join(
        distinct_sets.select("row_id", "n_shingles"), "row_id"
    ).selectExpr(
        "*",
        "sum(lists) OVER (PARTITION BY row_id ORDER BY grade DESC, leader DESC) AS so_far",
        "sum(lists * grade) OVER (PARTITION BY row_id) / n_shingles AS typicality",
    )
    max_match_size = F.expr(
        f"max(so_far) * {100 + percent} div {percent} - n_shingles AS largest_partner"
    )
    prefix_lists = cumulative.filter(f"100 * so_far >= {percent} * n_shingles")
    return checkpoint(
        prefix_lists.groupBy("row_id", "leader", "n_shingles", "typicality").agg(
            max_match_size
        )
    )


def _apply_size_filter(prefix_lists: DataFrame) -> DataFrame:
    """Keep entries whose leader has multiple entries, at least one of which is size-compatible in both directions."""
    bounds = prefix_lists.selectExpr(
        "leader",
        "stack(2, n_shingles, largest_partner, largest_partner, NULL) AS (size, admits)",
    )
    sizes = bounds.groupBy("leader", "size").agg(
        F.max("admits").alias("admits"), F.count("admits").alias("entries")
    )
    size_limits = sizes.selectExpr(
        "leader",
        "size AS largest_partner",
        "max(admits) OVER (PARTITION BY leader ORDER BY size) AS admitted",
        "sum(entries) OVER (PARTITION BY leader) AS entries",
    )
    candidates = lookup_join(
        prefix_lists,
        size_limits.filter("entries > 1"),
        ["leader", "largest_partner"],
        "inner",
    )
    return checkpoint(
        candidates.filter("n_shingles <= admitted").select(*prefix_lists.columns)
    )


def _tile_load_sql(settings: JoinSettings) -> str:
    """Return a SQL expression for the fraction of a tile's capacity that a document uses."""
    return f"least(greatest(n_shingles / {settings.tile_shingles}, 1 / {settings.tile_documents}), 1 / 2)"


def _tile_count_expr(settings: JoinSettings) -> Column:
    """Return an aggregate expression for a cell's tile count, based on its document count and total ``load``."""
    min_tiles_sql = f"least(ceil(count(*) / {max(settings.tile_documents // _LEAST_TILES, 2)}), {_LEAST_TILES})"
    return F.expr(f"greatest(ceil(sum(load)), {min_tiles_sql}) AS tiles")


def _assign_cells(prefix_lists: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (cell, row_id, typicality, load, largest_partner) for each cell that a document belongs to.

    A group's lists can have different leaders. Mapping each leader to its own first leader co-locates them in one cell.
    """
    leader_cells = (
        prefix_lists.groupBy("row_id")
        .agg(F.min("leader").alias("home"))
        .withColumnRenamed("row_id", "leader")
    )
    group_exprs = (
        "coalesce(home, leader) AS cell",
        "row_id",
        "typicality",
        f"{_tile_load_sql(settings)} AS load",
    )
    grouped = lookup_join(prefix_lists, leader_cells, "leader").groupBy(
        *map(F.expr, group_exprs)
    )
    return checkpoint(grouped.agg(F.max("largest_partner").alias("largest_partner")))


def _hash_to_tile(count: str) -> Column:
    return F.pmod(F.xxhash64("row_id"), F.col(count))


def _replicate_to_tile_pairs(
    members: DataFrame, tile: Column, max_tile: Column
) -> DataFrame:
    """Replicate each member to every pairing of its ``tile`` with tiles 0 through ``max_tile``."""
    paired = members.select(
        "*",
        tile.alias("own"),
        F.explode(F.sequence(F.lit(0), max_tile)).alias("partner"),
    )
    tile_exprs = (
        "least(own, partner) AS low_tile",
        "greatest(own, partner) AS high_tile",
        "own < partner AS is_query",
    )
    return paired.selectExpr(*members.columns, *tile_exprs)


def _materialize_member_texts(members: DataFrame, rows: DataFrame) -> DataFrame:
    member_ids = broadcast_if_small(members.select("row_id"))
    return checkpoint_as_table(
        rows.select("row_id", "text").join(member_ids, "row_id", "left_semi")
    )


def _map_tiles(
    placed: DataFrame,
    tag: str,
    texts: DataFrame,
    width: int,
    work: Callable[[_Tile], np.ndarray],
) -> DataFrame:
    """Apply ``work`` to each tile and return its integer pairs as (one, other). Tags come from the column ``tag``."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for batch in slice_batches(batches):
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE))
            fields = (batch[name].to_pylist() for name in ("row_id", tag, "is_query"))
            yield from map(
                _TileMember, tile_keys, *fields, shingle_sets(batch["text"], width)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (_, low_tile, high_tile), tile_members in groupby(
            iter_members(batches), key=lambda member: member.tile
        ):
            _, row_ids, tags, is_query, sets = zip(*tile_members)
            first_query = None if low_tile == high_tile else is_query.count(False)
            if len(
                pairs := work(
                    _Tile(np.array(row_ids), np.array(tags), sets, first_query)
                )
            ):
                yield pa.record_batch(list(pairs.T), names=["one", "other"])

    # Likely matches are replicated to many tiles, so the join must be able to split skewed keys.
    tiles = lookup_join(
        placed.select(*_TILE, "row_id", tag, "is_query", "typicality"),
        texts,
        "row_id",
        "inner",
    )
    # Partition a cell's tiles round-robin. Their cost scales with pair count, but Spark would coalesce them by bytes.
    n_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_index_sql = "if(low_tile = high_tile, -1 - low_tile, high_tile * (high_tile - 1) div 2 + low_tile)"
    partitioned = tiles.repartitionById(
        n_partitions,
        F.expr(f"int(pmod(hash(cell) + {tile_index_sql}, {n_partitions}))"),
    )
    ordered = partitioned.sortWithinPartitions(
        *_TILE, "is_query", F.desc("typicality"), "row_id"
    )
    return ordered.mapInArrow(process_partition, "one bigint, other bigint")


def _search_tiles(
    placed: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find spanning links (one, other) between rows in the same tile, or on opposite sides of a tile pair."""

    def find_links(tile: _Tile) -> np.ndarray:
        links = spanning_links(tile.sets, settings.percent, tile.tags, tile.first_query)
        return tile.row_ids[np.array(list(links), np.int64)]

    return checkpoint(
        _map_tiles(placed, "known_class", texts, settings.width, find_links)
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return (row_id, known_class) for every linked row, labelling each connected component with its root row_id."""
    roots = connected_components(
        links.selectExpr("string(one) AS one", "string(other) AS other"),
        count=links.count(),
    )
    return roots.selectExpr("bigint(node) AS row_id", "bigint(root) AS known_class")


def _assign_intra_tile_members(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its cell, and replicate the cell's two likeliest matches to every tile."""
    tiles = F.when(
        F.expr("row_id IN (most_typical, most_admitting)"),
        F.expr("sequence(0L, tiles - 1)"),
    )
    assignments = members.withColumn(
        "low_tile", F.explode(tiles.otherwise(F.array(_hash_to_tile("tiles"))))
    )
    extra_cols = ("low_tile AS high_tile", "row_id AS known_class", "false AS is_query")
    return assignments.selectExpr(
        "cell", "row_id", "typicality", "low_tile", *extra_cols
    )


def _assign_cross_tile_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign tile pairs so that any two members of a cell are compared, unless both are in its largest component."""
    labelled = members.join(components, "row_id", "left").withColumn(
        "known_class", F.coalesce("known_class", "row_id")
    )
    loads = labelled.groupBy("cell", "known_class", "tiles").agg(
        F.sum("load").alias("load")
    )
    cell_stats = loads.groupBy("cell").agg(
        F.expr("max_by(known_class, struct(load, known_class)) AS main_class"),
        F.expr("ceil(max(load) / sum(load) * max(tiles)) AS main_tiles"),
        F.expr("ceil((sum(load) - max(load)) / sum(load) * max(tiles)) AS other_tiles"),
    )
    candidates = lookup_join(
        labelled, checkpoint(cell_stats.filter("other_tiles > 0")), "cell", "inner"
    )
    # Tiles of the smaller components are numbered first and paired with every tile.
    is_main = F.expr("known_class = main_class")
    tile = F.when(
        is_main, F.col("other_tiles") + _hash_to_tile("main_tiles")
    ).otherwise(_hash_to_tile("other_tiles"))
    max_tile = (
        F.col("other_tiles") - 1 + F.when(is_main, 0).otherwise(F.col("main_tiles"))
    )
    return _replicate_to_tile_pairs(candidates, tile, max_tile)


def _find_similarity_components(
    members: DataFrame, rows: DataFrame, settings: JoinSettings
) -> DataFrame:
    cell_stats = members.groupBy("cell").agg(
        _tile_count_expr(settings),
        F.expr("max_by(row_id, struct(typicality, row_id)) AS most_typical"),
        F.expr("max_by(row_id, struct(largest_partner, row_id)) AS most_admitting"),
    )
    members = checkpoint_as_table(
        lookup_join(members, checkpoint(cell_stats), "cell", "inner")
    )
    texts = _materialize_member_texts(members, rows)

    links = _search_tiles(_assign_intra_tile_members(members), texts, settings)
    components = _label_components(links)
    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return components
    cross_tile_links = _search_tiles(
        _assign_cross_tile_members(multi_tile_members, components), texts, settings
    )
    return (
        components
        if cross_tile_links.isEmpty()
        else _label_components(links.union(cross_tile_links))
    )


def _assign_groups(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (row_id, doc_id, n_shingles, first); ``first`` holds the doc_id and row_id of the group's first row."""
    if settings.width < 1 or not 0 < settings.percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be between 1 and 100 percent"
        )
    long_lists = find_long_lists(rows, settings.width, settings.long_lists)
    profiles = checkpoint_as_table(profile_documents(rows, settings.width, long_lists))
    first = F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_id)) AS first")
    sets = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("row_id").alias("row_id"), first)
    )
    distinct_sets = checkpoint(sets)

    prefix_lists = _select_prefix_lists(
        count_shared_lists(rows, profiles, settings.width, long_lists),
        distinct_sets,
        settings.percent,
    )
    members = _assign_cells(_apply_size_filter(prefix_lists), settings)
    with_components = distinct_sets.join(
        _find_similarity_components(members, rows, settings), "row_id", "left"
    )
    labelled = with_components.selectExpr(
        "digest", "first", "coalesce(known_class, row_id) AS known_class"
    )
    representatives = labelled.groupBy("known_class").agg(F.min("first").alias("first"))
    by_set = lookup_join(
        labelled.drop("first"), representatives, "known_class", "inner"
    ).select("digest", "first")
    first_or_self = F.expr(
        "coalesce(first, struct(doc_id IS NULL AS unnamed, doc_id, row_id))"
    )
    return lookup_join(profiles.drop("long_lists"), by_set, "digest").withColumn(
        "first", first_or_self
    )


def _count_cross_set_links(
    sets: DataFrame, rows: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return (row_id, links), counting links between distinct sets weighted by ``copies``.

    Each set's ``cell`` is its group, so each pair is compared only once.
    """

    def count_tile_links(tile: _Tile) -> np.ndarray:
        counts = link_counts(tile.sets, settings.percent, tile.tags, tile.first_query)
        return np.column_stack([tile.row_ids, counts])[counts > 0]

    loads = sets.selectExpr("cell", f"{_tile_load_sql(settings)} AS load")
    cell_stats = loads.groupBy("cell").agg(
        _tile_count_expr(settings), F.expr("count(*) AS members")
    )
    members = checkpoint_as_table(
        lookup_join(sets, cell_stats.filter("members > 1"), "cell", "inner")
    )
    assignments = _replicate_to_tile_pairs(
        members.withColumn("typicality", F.lit(0)),
        _hash_to_tile("tiles"),
        F.col("tiles") - 1,
    )
    counts = _map_tiles(
        assignments,
        "copies",
        _materialize_member_texts(members, rows),
        settings.width,
        count_tile_links,
    ).toDF("row_id", "links")
    return counts.groupBy("row_id").agg(F.sum("links").alias("links"))


def similar_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster (doc_id, text) rows into connected components and return (doc_id, n_shingles, component_id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent`` / 100. A text that
    is null or has no words has no shingles and no links. Each input row is a separate document and yields one output
    row, even if it is a duplicate or its id is null. component_id is the smallest doc_id in the component, and is null
    only if all its ids are null. Very long texts are shingled in chunks, without truncation. Other columns are ignored,
    and empty input gives empty output. The texts are scanned several times, so pass a materialised table.
    """
    grouped = _assign_groups(
        _assign_row_ids(documents.select("doc_id", "text")), settings
    )
    return grouped.selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")


def count_links(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the output of ``similar_groups`` plus ``n_links``, the exact number of other rows linked to each row.

    A text that is null or has no words has 0 links. Duplicates are compared once, and matched pairs are never shuffled.
    However, all distinct texts in a group are compared in tile pairs, so prefer ``similar_groups`` if you only need
    the groups.
    """
    rows = _assign_row_ids(documents.select("doc_id", "text"))
    grouped = checkpoint_as_table(_assign_groups(rows, settings))
    by_set = grouped.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", F.expr("first.row_id AS cell")
    )
    sets = checkpoint_as_table(
        by_set.agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    )
    counts = sets.join(_count_cross_set_links(sets, rows, settings), "row_id", "left")
    joined = lookup_join(
        grouped,
        counts.selectExpr("digest", "copies - 1 + coalesce(links, 0) AS links"),
        "digest",
    )
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each ``similar_groups`` group, preserving all columns.

    Exactly one row per group is kept, even if ids tie or are null. Rows without words are singletons, so all are kept.
    """
    rows = _assign_row_ids(documents)
    duplicate_ids = checkpoint_as_table(
        _assign_groups(rows, settings).filter("row_id <> first.row_id").select("row_id")
    )
    return rows.join(broadcast_if_small(duplicate_ids), "row_id", "left_anti").select(
        "original.*"
    )
