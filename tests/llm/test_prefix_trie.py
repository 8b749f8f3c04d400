"""Tests of the tree of conversation beginnings against a brute-force version."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from starloom.llm import prefix_trie as trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def by_brute_force(conversations):
    """Every beginning of every conversation, counted one by one."""
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns or []) + 1):
            members.setdefault(tuple((turns or [])[:depth]), []).append(conv_id)
    ends = {}
    for conv_id, turns in conversations:
        ends.setdefault(tuple(turns or []), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in below if p}
        rows.append(
            (
                min(ids),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(ids),
                sum(len(p) == len(path) + 1 for p in below),
                sum(p not in parents for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def found(spark, conversations):
    rows = trie.prefix_trie(spark.createDataFrame(conversations, TURNS)).select(*COLUMNS).collect()
    return sorted(map(tuple, rows), key=str)


def made_up(seed, n, turns=6):
    """Random conversations of few different turns, so that many begin alike."""
    draw = random.Random(seed)
    said = [("user", "é" * 3), ("user", ""), ("assistant", "yes"), ("", "yes")]
    return [(i, [draw.choice(said) for _ in range(draw.randrange(turns))]) for i in range(n)]


def test_equals_brute_force(spark):
    conversations = made_up(1, 300) + [(10**9, None), (10**9 + 1, [("user", "x")] * 400)]
    assert found(spark, conversations) == by_brute_force(conversations)


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_trees_add_up_at_any_block_size(block):
    """Small blocks make nearly every beginning go on in other trees."""
    keys = {}
    for conv_id, turns in made_up(7, 120, 5):
        key = b"".join(hashlib.sha256(repr(t).encode()).digest()[: trie.ID_BYTES] for t in turns)
        keys.setdefault(key, ([], [len(t[1]) for t in turns]))[0].append(conv_id)
    rows, before = [], None
    ordered = sorted(keys)
    for at in range(0, len(ordered), block):
        part = ordered[at : at + block]
        root = trie.Node(b"", None, [])
        for key in part:
            ids, sizes = keys[key]
            trie.insert(root, key, (len(ids), min(ids), "-".join(map(str, ids))), sizes)
        rows += trie.trie_nodes(root, part[0], part[-1])
        if before is not None:
            rows += trie.overlap(before, keys[before][1], part[0])
        before = part[-1]
    merged, got = {}, []
    for row in rows:
        if row["path"] is None:
            got.append(tuple(row[c] for c in ("depth", "n_convs", "n_children", "n_leaves", "saved_tokens")))
            continue
        total = merged.setdefault(row["path"], [row["depth"], 0, 0, 0, 0])
        for place, column in enumerate(("n_convs", "n_children", "n_leaves", "saved_tokens"), 1):
            total[place] += row[column]
    got += map(tuple, merged.values())
    want = [(r[1], r[3], r[4], r[5], r[6]) for r in by_brute_force(made_up(7, 120, 5))]
    assert sorted(got) == sorted(want)


def test_nodes_grow_through_all_layouts():
    node = trie.Node(b"", None, [])
    order = random.Random(0).sample(range(256), 256)
    for n, byte in enumerate(order, 1):
        node.add(byte, trie.Node(bytes([byte]), None, []))
        assert node.child(byte).path == bytes([byte])
        assert sorted(b for b, _ in node.items()) == sorted(order[:n])
        assert all(node.child(b) is None for b in order[n : n + 3])


def test_turns_are_ordered_and_odd_rows_kept(spark):
    rows = spark.createDataFrame(
        [(1, 2, "user", "b", 0), (1, None, "user", "a", 0), (1, 2, "assistant", "b", 0), (1, 2, "user", "b", 0), (2, 0, None, None, 0)],
        "conv_id long, turn long, role string, text string, turns int",
    )
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in trie.ordered_conversations(rows).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b"), ("user", "b"), ("user", "b")], 2: [("", "")]}


def test_empty_table_and_copies(spark):
    assert found(spark, []) == []
    copies = [(i, [("user", "hello"), ("assistant", "a" * 100_000)]) for i in range(5000, 14000)]
    assert found(spark, copies) == by_brute_force(copies)
    assert trie.prefix_trie(spark.createDataFrame(copies[:2], TURNS).withColumn("depth", F.lit("x"))).count() == 3
