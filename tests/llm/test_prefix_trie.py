"""Tests for the conversation prefix trie and its perfect hash."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import prefix_trie, queries
from chatlens.llm.perfect_hash import PerfectHash
from chatlens.llm.prefix_trie import PrefixTrie
from chatlens.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, rows_of

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def build_reference_trie_report(conversations):
    """Yield the expected report rows for a mapping of conversation ID to (role, text) turns."""
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            conv_ids[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaf_counts, bytes_saved = {}, {}
    for node in sorted(conv_ids, key=len, reverse=True):
        node_bytes_saved = (
            (len(conv_ids[node]) - 1) * len(node[-1][1].encode()) if node else 0
        )
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        bytes_saved[node] = node_bytes_saved + sum(
            bytes_saved[child] for child in children[node]
        )
        terminal_ids = ",".join(
            str(i) for i in conv_ids[node] if len(conversations[i]) == len(node)
        )
        parent = conv_ids[node[:-1]][0] if node else None
        counts = (
            len(conv_ids[node]),
            len(children[node]),
            leaf_counts[node],
            bytes_saved[node],
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        yield conv_ids[node][0], len(node), parent, *counts, digest


def make_turns_df(spark, conversations):
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_small_table(spark, rows, TURNS_SCHEMA).repartition(3)


def generate_conversations():
    """Generate synthetic chats: a third are duplicates, a third share a prompt, and a few are edge cases."""
    rng = random.Random(0)
    prompt = ("system", "Be brief.")
    pool = [
        (role, text) for role in ("user", "", None) for text in ("a", "ü", "", None)
    ]
    chats = [[prompt, ("user", "Hello")]] * 200
    chats += [
        [prompt, ("user", f"question {i}"), *rng.choices(pool, k=i % 3)]
        for i in range(200)
    ]
    chats += [rng.choices(pool, k=rng.randint(0, 4)) for _ in range(200)]
    chats += [[("user", text)] for text in EDGE_CASE_TEXTS] + [
        [("ab", "c")],
        [("a", "bc")],
    ]
    chats += [[pool[0]] * 300, [pool[0]] * 200 + [pool[1]]]
    return dict(zip(rng.sample(range(-50, 2_000), len(chats)), chats))


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_or_duplicate_keys(n):
    digests = np.stack([np.arange(n) // 7, np.arange(n) % 7 - 3], axis=1)
    perfect_hash = PerfectHash(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(n))
    with pytest.raises(KeyError):
        perfect_hash.slots(np.array([[-1, 9]]))
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.ones((2, 2), np.int64))


def test_report_matches_reference_trie(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    chats = generate_conversations()
    colliding_columns = {
        name: F.lit("mine") for name in ("node", "depth", "key", "n_bytes")
    }
    ids = create_small_table(spark, [(i,) for i in chats], "conv_id long")
    report = queries.prefix_report(
        make_turns_df(spark, chats).withColumns(colliding_columns), ids
    )
    assert_same_rows(report, build_reference_trie_report(chats))


def test_shards_stay_small_and_do_not_change_the_result(spark, monkeypatch):
    shard_sizes = []
    original_with_shards = prefix_trie._with_shards

    def record_shard_sizes(*args):
        sharded_df = original_with_shards(*args)
        shard_sizes.append(
            [
                row[1]
                for row in sharded_df.filter("is_end")
                .groupBy("shard")
                .count()
                .collect()
            ]
        )
        return sharded_df

    monkeypatch.setattr(prefix_trie, "_with_shards", record_shard_sizes)
    turns = make_turns_df(spark, generate_conversations())
    assert_same_rows(
        *(PrefixTrie.build(turns, shard_prefixes=n).nodes for n in (50, 10**6))
    )
    assert max(shard_sizes[0]) < sum(shard_sizes[0]) / 10


def test_null_tied_and_duplicate_turns(spark):
    # Synthetic data. Both conversations have the same turns in a different input order.
    turns = [
        (1, "user", "b"),
        (1, "user", "c"),
        (None, "system", "a"),
        *[(2, "user", "d")] * 2,
    ]
    rows = [*((1, *turn) for turn in turns), *((2, *turn) for turn in reversed(turns))]
    trie = PrefixTrie.build(
        create_small_table(spark, [*rows, (None, 0, "user", "lost")], TURNS_SCHEMA)
    )
    nodes = sorted(
        rows_of(trie.with_turns().select("depth", "n_convs", "n_ends", "text"))
    )
    assert [row[:3] for row in nodes] == [
        (depth, 2, 2 * (depth == 5)) for depth in range(6)
    ]
    assert "".join(row.text or "-" for row in nodes) in ("-abcdd", "-acbdd")


def test_empty_table(spark):
    assert queries.prefix_report(make_turns_df(spark, {})).collect() == []
