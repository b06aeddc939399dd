"""Prefix trie tests. All conversation turns are synthetic."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text, sample_rows, sha256, trie_nodes
from tests.support import (
    make_df,
    sort_rows,
    max_task_shuffle_rows,
    collect_sorted,
    sample_dir,
)
from tillworks.llm import queries, recipes
from tillworks.llm.batches import lengths_to_offsets
from tillworks.llm.double_array import NO_SLOT, DoubleArrayTrie
from tillworks.llm.prefix_trie import build_prefix_trie
from tillworks.llm.trie_paths import split_paths, turns_to_steps

PATHS = st.lists(
    st.lists(st.sampled_from([0, 1, 2, 70, 200]), max_size=5).map(tuple), max_size=40
)


def make_turns_df(spark, rows):
    return documents(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def flatten_paths(paths):
    return np.array([*itertools.chain(*paths)], np.int64), lengths_to_offsets(
        np.array([len(path) for path in paths], np.int64)
    )


def prefixes(paths):
    return [path[:depth] for path in paths for depth in range(1, len(path) + 1)]


@given(PATHS, PATHS)
def test_double_array_assigns_unique_slots_to_stored_prefixes_only(
    stored_paths, query_paths
):
    trie = DoubleArrayTrie(*flatten_paths(sorted(stored_paths)))
    lookups = set(
        zip(
            prefixes(stored_paths + query_paths),
            trie.walk(*flatten_paths(stored_paths + query_paths)),
        )
    )
    slots = {prefix: slot for prefix, slot in lookups if slot != NO_SLOT}
    assert set(slots) == set(prefixes(stored_paths)) and len(
        set(slots.values())
    ) == len(slots)
    assert len(lookups) == len(set(prefixes(stored_paths + query_paths)))


def test_double_array_is_densely_packed():
    rng = random.Random(0)
    paths = sorted(
        tuple(rng.randrange(10**depth) for depth in range(1, 5)) for _ in range(20_000)
    )
    assert np.mean(DoubleArrayTrie(*flatten_paths(paths)).check != NO_SLOT) > 0.4


def test_counts_tokens_saved_by_shared_prefixes(spark):
    rows = [
        (7, 0, "user", "Hi there"),
        (7, 1, "assistant", "Hello"),
        (3, 5, "user", "Hi there"),
    ]
    rows += [
        (10, 0, "user", "Hi there"),
        (10, 1, "assistant", "Hello"),
        (9, 0, "system", "Hi there"),
    ]
    assert collect_sorted(recipes.build_trie_nodes(make_turns_df(spark, rows))) == [
        (3, 0, None, 4, 2, 2, 5, sha256("")),
        (3, 1, 3, 3, 1, 1, 5, sha256("3")),
        (7, 2, 3, 2, 0, 1, 1, sha256("7,10")),
        (9, 1, 3, 1, 0, 1, 0, sha256("9")),
    ]


@pytest.mark.parametrize("turns_per_shard", [30, 10**6])
def test_hot_prefixes_and_duplicates_match_brute_force_across_shard_sizes(
    spark, as_if_large, turns_per_shard
):
    rng = random.Random(1)
    messages = [("user", "a b"), ("user", "c"), ("usera", " b"), ("", "")]
    conversations = {
        n: rng.choices(messages, [6, 2, 1, 1], k=rng.randrange(7))
        for n in rng.sample(range(-50, 2000), 300)
    }
    conversations |= {n: messages[:2] for n in range(2000, 2150)} | {
        2**63 - 1: messages,
        -(2**63): messages[:1],
    }
    rows = [
        (n, position, *turn)
        for n, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(spark, "conv_id bigint", [(n,) for n in conversations])
    trie = build_prefix_trie(
        make_turns_df(spark, rng.sample(rows, len(rows))),
        conv_ids_df,
        turns_per_shard=turns_per_shard,
    )
    assert collect_sorted(trie.with_ending_digests().drop("n_tokens")) == sort_rows(
        trie_nodes(conversations)
    )


def test_handles_nulls_duplicate_turn_numbers_and_empty_input(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 4, "user", long_text),
        (2, 4, "user", long_text),
    ]
    conversations = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
    }
    result = recipes.build_trie_nodes(
        make_turns_df(spark, [*rows, (None, 0, "user", "nobody's")])
    )
    assert collect_sorted(result) == sort_rows(trie_nodes(conversations))
    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert collect_sorted(
        recipes.build_trie_nodes(make_turns_df(spark, tied_rows)), "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]
    assert collect_sorted(recipes.build_trie_nodes(make_turns_df(spark, []))) == []


def test_long_conversations_branch_at_last_turn(spark):
    n_turns = 30_000
    text = (
        F.when(F.col("id") < 2 * n_turns - 1, "one two")
        .otherwise("three")
        .alias("text")
    )
    turns_df = spark.range(2 * n_turns).select(
        F.expr(f"id div {n_turns} AS conv_id"), F.col("id").alias("turn"), text
    )
    nodes = build_prefix_trie(turns_df.withColumn("role", F.lit("user"))).nodes
    assert nodes.count() == n_turns + 2
    assert collect_sorted(nodes.where("depth = 0"), "n_leaves", "saved_tokens") == [
        (2, 2 * (n_turns - 1))
    ]


@pytest.mark.parametrize("turns_per_piece", [1, 3])
def test_chunked_conversations_match_brute_force_at_any_branch_or_end_point(
    spark, as_if_large, turns_per_piece
):
    rng = random.Random(2)
    messages = [("user", "a b"), ("user", "c"), ("", "")]
    conversations = {
        n: rng.choices(messages, [8, 2, 1], k=rng.randrange(14))
        for n in rng.sample(range(-50, 2000), 200)
    }
    conversations |= {
        3000: messages * 50,
        3001: messages * 49 + messages[::-1],
        3002: messages[::-1] + messages * 49,
        -100: messages * 20,
    }
    rows = [
        (n, position or None, *turn)
        for n, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(
        spark, "conv_id bigint", [(n,) for n in [*conversations, None]]
    )
    unordered_df = make_turns_df(spark, rng.sample(rows, len(rows)))
    trie = build_prefix_trie(
        unordered_df, conv_ids_df, turns_per_shard=300, turns_per_piece=turns_per_piece
    )
    assert collect_sorted(trie.with_ending_digests().drop("n_tokens")) == sort_rows(
        trie_nodes(conversations)
    )


def test_long_conversation_is_split_into_bounded_chunks(spark):
    turns_df = spark.range(5000).selectExpr(
        "0 AS conv_id", "id AS turn", "'user' AS role", "'Hi' AS text"
    )
    chunks = split_paths(
        turns_to_steps(turns_df, F.lit(1).cast("bigint").alias("size")), 100
    ).collect()
    assert (
        max(len(chunk["sizes"]) for chunk in chunks) == 102
        and sum(sum(chunk["sizes"]) for chunk in chunks) == 5000
    )
    assert len({bytes(chunk["path"]) for chunk in chunks}) == len(chunks) == 51


def test_duplicate_conversations_do_not_cause_shuffle_skew(spark, as_if_large):
    turns_df = spark.range(24_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'Hi' AS text"
    )
    nodes = []

    def collect_nodes():
        nodes.extend(
            build_prefix_trie(turns_df, turns_per_shard=1000)
            .with_ending_digests()
            .collect()
        )

    assert max_task_shuffle_rows(spark, collect_nodes) < 8000
    assert {row["ends_sha256"] for row in nodes} == {
        sha256(""),
        sha256(",".join(map(str, range(24_000)))),
    }


def test_conversation_prefixes_query_matches_brute_force(spark):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        sample_rows("conversations", "conv_id", "turn", "role", "text")
    ):
        conversations[conv_id].append((role, text))
    assert collect_sorted(
        queries.conversation_prefixes(spark, sample_dir("sf0.01"))
    ) == sort_rows(trie_nodes(conversations))
