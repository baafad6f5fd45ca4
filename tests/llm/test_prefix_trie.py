"""Test the conversation trie against a dictionary-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from firmbell.llm import prefix_trie as module
from firmbell.llm.prefix_trie import prefix_trie
from tests.llm.support import CONFLICTING_COLUMNS, to_multiset
from tests.support import create_skew_session


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'own' AS {name}"
            for name in [*CONFLICTING_COLUMNS, "depth", "node", "parent", "tied"]
        ),
    )


def reference_conversations(rows) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
        if conv_id is not None
    }


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        terminal_ids_hash = hashlib.sha256(
            ",".join(
                str(member) for member in conv_ids if conversations[member] == node
            ).encode()
        )
        parent = conv_ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                child_counts[node],
                leaf_counts[node],
                saved_bytes[node],
                terminal_ids_hash.hexdigest(),
            )
        )
    return rows


def generate_random_turns(seed: int) -> list[tuple]:
    """Generate conversations that branch at arbitrary depths, plus duplicates and edge-case rows."""
    rng, chats = random.Random(seed), [[]]
    messages = [
        ("user", "hi"),
        ("user", "é😀"),
        ("assistant", "hi"),
        ("use", "rhi"),
        (None, ""),
        ("", None),
    ]
    for _ in range(70):
        base_chat = rng.choice(chats)
        chats.append(
            base_chat[: len(base_chat) - rng.randrange(3)]
            + rng.choices(messages, k=rng.randrange(9))
        )
    conv_ids = rng.sample(range(-(10**5), 10**5), len(chats) + 40)
    chats += [chats[5]] * 40
    rows = [
        (conv_id, 3 * turn, *message)
        for conv_id, chat in zip(conv_ids, chats)
        for turn, message in enumerate(chat)
    ]
    tied_rows = [
        (2**63 - 1, turn, role, text)
        for turn in (None, 0)
        for role, text in messages[:3]
    ]
    long_text_rows = [
        (conv_id, 0, "user", "x" * 300_000 + suffix)
        for conv_id, suffix in [(-(2**63), "a"), (10**6, "b"), (10**7, "b")]
    ]
    return [*rows, *rows[:4], *tied_rows, *long_text_rows, (None, 0, "user", "hi")]


@pytest.mark.parametrize("band_height", [2, 5, 64])
def test_trie_is_independent_of_band_height(spark, band_height):
    rows = generate_random_turns(band_height)
    assert to_multiset(
        prefix_trie(create_turns_df(spark, rows), None, band_height)
    ) == to_multiset(reference_trie(reference_conversations(rows)))


def test_long_conversation_is_split_and_needs_few_rollup_rounds(spark, monkeypatch):
    rows = [
        (conv_id, turn, "user", "again")
        for conv_id, num_turns in enumerate([600, 256, 17])
        for turn in range(num_turns)
    ]
    original_rollup, depths = module._rolled_up, []
    monkeypatch.setattr(
        module,
        "_rolled_up",
        lambda *args: depths.append(args[3]) or original_rollup(*args),
    )
    assert to_multiset(
        prefix_trie(create_turns_df(create_skew_session(spark), rows))
    ) == to_multiset(reference_trie(reference_conversations(rows)))
    assert depths == [600, 37, 2]


def test_unique_turn_numbers_allow_gaps_and_use_single_shuffle(spark):
    rows = [
        (conv_id, turn**2 or None, "user", f"{conv_id >> 9 - turn}")
        for conv_id in range(0, 512, 7)
        for turn in range(conv_id % 10)
    ]
    turns_df = create_turns_df(spark, rows)
    assert to_multiset(prefix_trie(turns_df, None, 3, may_tie=False)) == to_multiset(
        reference_trie(reference_conversations(rows))
    )
    plan = (
        module._build_node_paths(turns_df, may_tie=False)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_conversations_without_turns_end_at_the_root(spark):
    conv_ids_df = spark.createDataFrame([(10,), (9,), (9,), (None,)], "conv_id bigint")
    assert to_multiset(
        prefix_trie(create_turns_df(spark, []), conv_ids_df)
    ) == to_multiset(reference_trie({9: (), 10: ()}))
    assert prefix_trie(create_turns_df(spark, [])).collect() == []
