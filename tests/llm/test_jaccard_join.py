"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from firmbell.llm import batches, duckdb_sql, jaccard_join, queries
from firmbell.llm.divide_skip import (
    InvertedLists,
    link_counts,
    merge_skip,
    spanning_links,
)
from firmbell.llm.jaccard_join import (
    JoinSettings,
    count_links,
    drop_near_duplicates,
    similar_groups,
)
from firmbell.llm.shingles import shingle_sets
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    reference_connected_components,
    reference_shingles,
    generate_text,
    run_sql,
)

SMALL_SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14
)
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aAéÉ \t\n\x0b\x1c \x00", "abcdefgh", " a "]), max_size=14
).map("".join)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["edit"], [f"edit{rng.random()}"]]
        )
    return " ".join(words)


def generate_near_duplicate_corpus(seed: int) -> list[tuple[int, str]]:
    """Generate near-threshold clusters, an edit chain with dissimilar ends, exact duplicates and texts sharing a passage."""
    rng = random.Random(seed)
    passage = generate_text(70, seed)
    texts = [
        apply_random_edits(generate_text(90, group % 6), rng.randint(0, 3), rng)
        for group in range(150)
    ]
    texts += list(
        accumulate(
            range(25),
            lambda text, _: apply_random_edits(text, 1, rng),
            initial=generate_text(70, 100),
        )
    )
    texts += [
        f"{passage} {generate_text(rng.choice([2, 7, 9, 12, 60]), 200 + i)}"
        for i in range(80)
    ]
    texts += [generate_text(40, 300)] * 100 + [
        generate_text(rng.randint(1, 7), i % 9).upper() for i in range(20)
    ]
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def generate_templated_texts(count: int) -> list[str]:
    """Generate 200-word texts with four variants of every tenth word. All are similar, but almost no pairs meet the threshold."""
    rng = random.Random(0)
    words = generate_text(200, seed=0).split()
    template_words = [
        f"{word}{{}}" if pos % 10 == 5 else word for pos, word in enumerate(words)
    ]
    return [
        " ".join(template_words).format(*rng.choices("abcd", k=20))
        for _ in range(count)
    ]


def expected_groups(rows, width: int = 5, percent: int = 80) -> list[tuple]:
    sets = [reference_shingles(text, width) for _, text in rows]
    groups = reference_connected_components(sets, percent)
    memberships = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, rows)
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(memberships, reverse=True))
    return [
        (doc_id, len(shingles), min_id_by_group.get(group))
        for (doc_id, _), shingles, group in zip(rows, sets, groups)
    ]


def reference_adjacency_matrix(sets: list[set], percent: int = 80) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the Jaccard threshold, excluding self-pairs."""
    adjacency = [
        [
            100 * len(left & right) >= max(percent * len(left | right), 1)
            for right in sets
        ]
        for left in sets
    ]
    return np.array(adjacency) & ~np.eye(len(sets), dtype=bool)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5), width=st.integers(1, 3))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts), width)]
    unhashed = [reference_shingles(text, width) for text in texts]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (hashed, unhashed)
    ]
    assert overlaps[0] == overlaps[1]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5), size=st.integers(0, 9))
def test_text_segmentation_preserves_shingles(texts, size):
    expected = shingle_sets(pa.array(texts), 3)
    with patch.object(batches, "STRETCH_BYTES", size):
        assert list(map(list, shingle_sets(pa.array(texts), 3))) == list(
            map(list, expected)
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    lists=SMALL_SETS_STRATEGY,
    threshold=st.integers(1, 6),
    wanted=st.sets(st.integers(0, 11)),
)
def test_merge_skip_counts_match_full_merge(lists, threshold, wanted):
    entries = [entry for postings in lists for entry in sorted(postings)]
    offsets = list(accumulate(map(len, lists), initial=0))
    next_candidate = [
        min(entry for entry in (*wanted, 12) if entry >= start) for start in range(13)
    ]
    expected = sorted(
        item
        for item in Counter(entries).items()
        if item[1] >= threshold and item[0] in wanted
    )
    assert (
        list(merge_skip(entries, offsets[:-1], offsets[1:], threshold, next_candidate))
        == expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(sets=SMALL_SETS_STRATEGY, percent=st.sampled_from([1, 50, 80, 100]))
def test_links_meet_threshold_and_form_spanning_forest(sets, percent):
    links = list(
        spanning_links(
            [np.array(sorted(shingles)) for shingles in sets],
            percent,
            np.arange(len(sets)),
        )
    )
    assert all(
        100 * len(sets[left] & sets[right]) >= percent * len(sets[left] | sets[right])
        for left, right in links
    )
    incident_links = [
        {link for link in links if node in link} for node in range(len(sets))
    ]
    assert reference_connected_components(
        incident_links, percent=0
    ) == reference_connected_components(sets, percent)
    assert len(links) == len(sets) - len(
        set(reference_connected_components(sets, percent))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    sets=SMALL_SETS_STRATEGY, percent=st.sampled_from([1, 50, 80, 100]), data=st.data()
)
def test_tile_link_counts_include_duplicates_of_each_neighbor(sets, percent, data):
    arrays = [np.array(sorted(shingles)) for shingles in sets]
    copy_counts = 2 ** np.arange(len(sets))
    assert (
        link_counts(arrays, percent, copy_counts).tolist()
        == (reference_adjacency_matrix(sets, percent) @ copy_counts).tolist()
    )
    first_query = data.draw(st.integers(0, len(sets)))
    is_index_side = np.arange(len(sets)) < first_query
    bipartite_adjacency = reference_adjacency_matrix(sets, percent) & (
        is_index_side[:, None] != is_index_side
    )
    assert (
        link_counts(arrays, percent, copy_counts, first_query).tolist()
        == (bipartite_adjacency @ copy_counts).tolist()
    )


@pytest.mark.parametrize("tile_documents", [7, 1024])
def test_each_link_is_counted_once_per_row(spark, tile_documents):
    rows = [
        *generate_near_duplicate_corpus(seed=tile_documents),
        *make_edge_case_rows(),
    ]
    degrees = (
        reference_adjacency_matrix([reference_shingles(text) for _, text in rows])
        .sum(axis=1)
        .tolist()
    )
    expected = [(*row, count) for row, count in zip(expected_groups(rows), degrees)]
    assert to_multiset(
        count_links(documents(spark, rows), JoinSettings(tile_documents=tile_documents))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "chosen",
    [
        JoinSettings(),
        JoinSettings(tile_documents=6, long_lists=40),
        JoinSettings(width=2, percent=90, tile_shingles=900, long_lists=0),
    ],
)
def test_groups_are_independent_of_tile_and_long_list_settings(spark, chosen):
    rows = generate_near_duplicate_corpus(seed=chosen.long_lists)
    expected = expected_groups(rows, chosen.width, chosen.percent)
    assert to_multiset(similar_groups(documents(spark, rows), chosen)) == to_multiset(
        expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"word{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert to_multiset(similar_groups(documents(spark, rows))) == to_multiset(
        [(1, 100, 1), (2, 80, 1), (3, 79, 3)]
    )


def test_prunes_candidates_when_shared_passage_is_below_threshold(spark, monkeypatch):
    """The shared passage covers 83% of each text, but pairwise Jaccard similarity is only 71%."""
    passage = generate_text(104, seed=0)
    original_search = jaccard_join._search_tiles
    candidate_counts = []
    texts = [
        " ".join([passage, *(f"own{i}-{j}" for j in range(20))]) for i in range(300)
    ]
    rows = list(enumerate([*texts, *texts[:50], passage[:150]]))
    monkeypatch.setattr(
        jaccard_join,
        "_search_tiles",
        lambda *args: candidate_counts.append(args[0].count())
        or original_search(*args),
    )
    assert to_multiset(similar_groups(documents(spark, rows))) == to_multiset(
        expected_groups(rows)
    )
    # The only candidates are the fragment and the first text, whose duplicate shares posting lists
    # under the same leader as the passage.
    assert candidate_counts == [2]


def test_bitmap_filter_prunes_templated_texts_before_posting_list_merge():
    index = InvertedLists(shingle_sets(pa.array(generate_templated_texts(300)), 5))
    assert not any(
        index.possible_partners(query, np.ones(query, bool), 80)[0].any()
        for query in range(300)
    )


def test_tiles_of_skewed_cell_are_distributed_across_all_tasks(spark, monkeypatch):
    session = spark.newSession()
    original_map_tiles = jaccard_join._map_tiles
    tiles_by_task = []
    session.conf.set("spark.sql.shuffle.partitions", 8)

    def map_tiles_spy(*args):
        partition_ids_df = original_map_tiles(
            *args[:-1], lambda tile: np.array([[TaskContext.get().partitionId(), 0]])
        )
        tiles_by_task.append(Counter(row.one for row in partition_ids_df.collect()))
        return original_map_tiles(*args)

    monkeypatch.setattr(jaccard_join, "_map_tiles", map_tiles_spy)
    texts = generate_templated_texts(1000)
    rows = list(enumerate([*texts, *(f"{text} with regards" for text in texts[::20])]))
    assert to_multiset(similar_groups(documents(session, rows))) == to_multiset(
        expected_groups(rows)
    )
    assert [len(tile_counts) for tile_counts in tiles_by_task] == [8, 8]
    assert all(
        max(tile_counts.values()) <= tile_counts.total() / 4
        for tile_counts in tiles_by_task
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "same"),
        (7, "ONE\tID"),
        (8, "ÉCOLE"),
        (9, "école"),
    ]
    df = documents(spark, rows)
    assert to_multiset(similar_groups(df)) == to_multiset(expected_groups(rows))

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    dropped_rows = [
        (5, generate_text(30_000, seed=1)),
        (15, "one id"),
        (25, "same"),
        (35, "same"),
        (None, "same"),
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        rows
    ) - to_multiset(dropped_rows)


def test_empty_input_returns_no_rows(spark):
    assert similar_groups(documents(spark, [])).collect() == []
    assert count_links(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    duckdb_rows = run_sql(data_dir, "documents", duckdb_sql.NEAR_DUPLICATE_GROUPS)
    assert (
        to_multiset(queries.near_duplicate_groups(spark, data_dir))
        == to_multiset(expected_groups(rows))
        == to_multiset(duckdb_rows)
    )
