"""Tests for joining conversation turns to prefix trie nodes. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpora import documents, sample_rows
from tests.support import LARGE_SCALE_CONF, collect_sorted, sample_dir, settings
from tillworks.llm import queries
from tillworks.llm.prefix_trie import build_prefix_trie

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_node_prefixes(nodes):
    """Map each node's (conv_id, depth) to the turns on its path from the root."""
    paths = {}
    for node in sorted(nodes.collect(), key=lambda node: node["depth"]):
        parent_path = paths.get((node["parent_conv_id"], node["depth"] - 1))
        paths[node["conv_id"], node["depth"]] = (
            (*parent_path, (node["role"], node["text"])) if node["depth"] else ()
        )
    return paths


@pytest.mark.parametrize("changed", [{}, LARGE_SCALE_CONF])
def test_nodes_and_endings_reconstruct_every_conversation(spark, changed):
    rng = random.Random(0)
    messages = [
        (None, None),
        ("user", "hi"),
        ("user", "hi there"),
        ("assistant", "a b c"),
    ]
    rows = [
        (n, turn, *rng.choice(messages))
        for n in range(60)
        for turn in [None, 1, 1, 2][: 1 + n % 4]
    ]
    rows += [(60, turn // 2, *rng.choice(messages)) for turn in range(300)] + [
        (None, 0, "user", "nobody's")
    ]
    with settings(spark, changed):
        trie = build_prefix_trie(
            turns_df := documents(spark, rows, TURNS_SCHEMA), turns_per_shard=50
        )
        nodes = trie.with_turns(turns_df)
        paths = get_node_prefixes(nodes)
        endings = trie.endings.collect()
        assert all(
            n_tokens == len((text or "").split())
            for n_tokens, text in collect_sorted(nodes, "n_tokens", "text")
        )

    reconstructed = {
        member_id: paths[conv_id, depth]
        for conv_id, depth, member_ids in endings
        for member_id in member_ids
    }
    assert sorted(reconstructed) == list(range(61))
    for conv_id, path in reconstructed.items():
        input_turns = [row[1:] for row in rows if row[0] == conv_id]
        expected = sorted(
            (-1 if turn is None else turn, role or "", text or "")
            for turn, role, text in input_turns
        )
        assert (
            sorted(
                (turn, *step) for (turn, *_), step in zip(expected, path, strict=True)
            )
            == expected
        )


def test_sample_tree_contains_each_prefix_once(spark):
    rows = sample_rows(
        "conversations", "conv_id", "turn", "role", "text", scale="sf0.001"
    )
    conversations = defaultdict(tuple)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id] += ((role, text),)
    prefixes = get_node_prefixes(
        queries.build_conversation_tree(spark, sample_dir("sf0.001"))
    )
    assert sorted(prefixes.values()) == sorted(
        {
            turns[:depth]
            for turns in conversations.values()
            for depth in range(len(turns) + 1)
        }
    )


def test_empty_input_returns_no_nodes(spark):
    turns_df = documents(spark, [], TURNS_SCHEMA)
    assert collect_sorted(build_prefix_trie(turns_df).with_turns(turns_df)) == []
