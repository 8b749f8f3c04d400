"""Tree of conversation beginnings, with what a cache of shared beginnings would save.

Every turn gets an id of fixed width, a conversation is the row of its turn ids, and
adaptive radix trees over these rows find where conversations part. Conversations are
sorted over all tasks; each tree holds one block of neighbours, so its memory is bounded.
Only beginnings at the edge of a block can go on in the next one; those are added up.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import on_spread_key, staged

ID_BYTES = 16
BLOCK_BYTES = 8_000_000
BLOCK_CONVERSATIONS = 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Node:
    """Radix tree node: the bytes that all below it share, and its children by their next byte.

    Up to 16 children stand beside a short row of bytes; up to 48 are found through a table
    of 256 places; more are held by a list of 256.
    """

    __slots__ = ("path", "places", "children", "end", "sizes")

    def __init__(self, path: bytes, end: tuple | None, sizes: list[int]):
        self.path, self.end, self.sizes = path, end, sizes
        self.places: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.places is None:
            return self.children[byte]
        if len(self.places) == 256:
            place = self.places[byte]
            return self.children[place - 1] if place else None
        place = self.places.find(byte)
        return self.children[place] if place >= 0 else None

    def items(self) -> list[tuple[int, Node]]:
        if self.places is None:
            return [(byte, node) for byte, node in enumerate(self.children) if node]
        if len(self.places) == 256:
            return [(byte, self.children[place - 1]) for byte, place in enumerate(self.places) if place]
        return list(zip(self.places, self.children))

    def add(self, byte: int, node: Node) -> None:
        if self.places is None:
            self.children[byte] = node
            return
        held = self.items() if len(self.children) in (16, 48) else None
        if len(self.children) == 48:
            self.places, self.children = None, [None] * 256
            for other, child in [*held, (byte, node)]:
                self.children[other] = child
            return
        if len(self.children) == 16:
            self.places = bytearray(256)
            for place, (other, _) in enumerate(held, 1):
                self.places[other] = place
        self.children.append(node)
        if len(self.places) == 256:
            self.places[byte] = len(self.children)
        else:
            self.places.append(byte)

    def split(self, at: int) -> None:
        """End this node's path at ``at``; the rest moves into a new child."""
        rest = Node(self.path[at + 1 :], self.end, self.sizes)
        rest.places, rest.children = self.places, self.children
        byte, self.path, self.end = self.path[at], self.path[:at], None
        self.places, self.children = bytearray([byte]), [rest]


def insert(root: Node, key: bytes, end: tuple, sizes: list[int]) -> None:
    """Add a conversation; ``sizes`` are the lengths of its turns' texts."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            node.split(_shared(node.path, key[at : at + len(node.path)]))
        at += len(node.path)
        if at == len(key):
            node.end = end
            return
        child = node.child(key[at])
        if child is None:
            node.add(key[at], Node(key[at + 1 :], end, sizes))
            return
        node, at = child, at + 1


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    size = min(len(a), len(b))
    different = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (different.bit_length() + 7) // 8


def _path_names(key: bytes) -> list[bytes]:
    """A digest for every turn-aligned beginning of ``key``, the empty one included."""
    steps = (key[at : at + ID_BYTES] for at in range(0, len(key), ID_BYTES))
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for step in steps:
        digest.update(step)
        names.append(digest.copy().digest())
    return names


FIELDS = {
    "path": pa.binary(), "parent_path": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "block": pa.int64(), "first_key": pa.binary(),
    "last_key": pa.binary(), "last_sizes": pa.list_(pa.int64()),
}
SCHEMA = ", ".join(
    f"{name} {'array<long>' if pa.types.is_list(kind) else {'int64': 'long'}.get(str(kind), str(kind))}"
    for name, kind in FIELDS.items()
)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(FIELDS))


def trie_nodes(root: Node, first: bytes, last: bytes) -> list[dict]:
    """Rows for the turn-aligned depths of a tree over sorted conversations ``first`` to ``last``.

    A beginning of the first or last conversation may go on in another tree: it has a
    ``path``, and the nodes below it refer to it by ``parent_path``.
    """
    order, stack = [], [(root, -1, 0, True, True)]
    while stack:
        node, above, start, on_first, on_last = stack.pop()
        place, stop = len(order), start + len(node.path)
        order.append((node, above, start, stop, on_first, on_last))
        for byte, child in node.items():
            stack.append(
                (
                    child, place, stop + 1,
                    on_first and stop < len(first) and first[stop] == byte,
                    on_last and stop < len(last) and last[stop] == byte,
                )
            )
    names = {True: _path_names(first), False: _path_names(last)}
    sums = [[0, None, 0, 0, []] for _ in order]  # members, smallest, leaves, saved, nodes without a parent
    rows = []
    for place in range(len(order) - 1, -1, -1):
        node, above, start, stop, on_first, on_last = order[place]
        n, least, leaves, saved, orphans = sums[place]
        ends = NO_ENDS
        if node.end:
            n, ends = n + node.end[0], node.end[2]
            least = node.end[1] if least is None else min(least, node.end[1])
        shallowest = -(-start // ID_BYTES)
        for depth in range(stop // ID_BYTES, shallowest - 1, -1):
            leaves = leaves or 1
            saved += (n - 1) * node.sizes[depth - 1] if depth else 0
            shared = names[on_first] if on_first or on_last else None
            for child in orphans:
                child["parent_conv_id"] = None if shared else least
                child["parent_path"] = shared[depth] if shared else None
            row = {
                "path": shared[depth] if shared else None, "depth": depth, "conv_id": least, "n_convs": n,
                "n_children": len(orphans), "n_leaves": leaves, "saved_tokens": saved,
                "ends_sha256": ends if depth * ID_BYTES == stop else NO_ENDS,
            }
            rows.append(row)
            orphans = [row]
        if above >= 0:
            into = sums[above]
            into[0] += n
            into[1] = least if into[1] is None else min(into[1], least)
            into[2] += leaves
            into[3] += saved
            into[4] += orphans
    return rows


def overlap(last: bytes, sizes: list[int], following: bytes) -> list[dict]:
    """What two neighbouring trees count twice, for every beginning that they share."""
    depth = _shared(last, following) // ID_BYTES
    below = list(accumulate([0, *reversed(sizes[:depth])]))[::-1]  # lengths from each depth on
    ended = depth * ID_BYTES == len(last)
    return [
        {
            "path": name, "depth": at, "n_convs": 0, "n_children": -1 if at < depth else 0,
            "n_leaves": -1 if ended else 0, "saved_tokens": below[max(at - 1, 0)],
        }
        for at, name in enumerate(_path_names(last[: depth * ID_BYTES]))
    ]


def _grow(batches):
    """Trees over sorted conversations, a block at a time, and the two ends of this partition."""
    root, first, before, size, held = None, None, None, 0, 0
    edge = None

    def finished():
        rows = trie_nodes(root, first, before[0])
        for at in range(0, len(rows), 10_000):
            yield _batch(rows[at : at + 10_000])

    for key, sizes, end in _distinct(batches):
        if root is not None and (size > BLOCK_BYTES or held >= BLOCK_CONVERSATIONS):
            yield from finished()
            yield _batch(overlap(*before, key))
            root = None
        if root is None:
            root, first, size, held = Node(b"", None, []), key, 0, 0
            edge = first if edge is None else edge
        insert(root, key, end, sizes)
        before, size, held = (key, sizes), size + len(key), held + 1
    if root is not None:
        yield from finished()
        block = TaskContext.get().partitionId()
        yield _batch([{"block": block, "first_key": edge, "last_key": before[0], "last_sizes": before[1]}])


def _distinct(batches):
    """Each distinct conversation with its number of copies, smallest id and digest of all ids."""
    key, sizes, n, least, digest = None, None, 0, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if key is not None:
                    yield key, sizes, (n, least, digest.hexdigest())
                key, sizes, n, least, digest = row["key"], row["sizes"], 0, row["least"], hashlib.sha256()
            digest.update(("," * (n > 0) + row["ids"]).encode())
            n += row["n"]
    if key is not None:
        yield key, sizes, (n, least, digest.hexdigest())


def _shared_by_neighbours(batches):
    for batch in batches:
        for row in batch.to_pylist():
            yield _batch(overlap(row["last_key"], row["last_sizes"], row["following"]))


def ordered_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn: ``conv_id`` and ``turns``.

    ``turns`` holds ``role`` and ``text`` (empty where null) by ``turn``, a null turn first;
    turns with the same number follow each other by role and text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    numbered = F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn")
    known = F.col("turn").isNotNull().alias("known")
    rows = rows.select("conv_id", known, numbered, role, text)
    turns = F.array_sort(F.collect_list(F.struct("known", "turn", "role", "text")))
    turns = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def _turn_id(turn: Column) -> Column:
    """The first 128 bits of a turn's SHA-256 as hexadecimal digits."""
    whole = F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
    return F.substring(F.sha2(whole, 256), 1, 2 * ID_BYTES)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning (node) of the ``conversations``.

    ``conversations`` has a unique ``conv_id`` and ``turns``, an array of ``role`` and
    ``text`` without nulls in it; a conversation without turns (or with null) belongs to
    the root alone. Other columns are ignored, and an empty table gives an empty result.

    Returns ``conv_id`` (smallest conversation with that beginning), ``depth`` (turns in
    it), ``parent_conv_id`` (of the beginning that is one turn shorter; null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (characters of last turns in its subtree that needn't be processed
    again) and ``ends_sha256`` (digest of the ids of conversations that end here).

    A conversation's turn ids must fit into one task. Copies of a conversation arrive in
    it as few rows, since their ids are joined in ranges of 4096 before.
    """
    turns = F.coalesce("turns", F.expr("cast(array() as array<struct<role: string, text: string>>)"))
    keys = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, _turn_id), "")).alias("key"),
        F.transform(turns, lambda t: F.length(t["text"]).cast("long")).alias("sizes"),
    )
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    copies = keys.groupBy("key", F.shiftright("conv_id", 12).alias("part")).agg(
        ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least"), F.first("sizes").alias("sizes")
    )
    copies = staged(copies, "conversations")
    grown = copies.repartitionByRange("key").sortWithinPartitions("key", "part").mapInArrow(_grow, SCHEMA)
    grown = staged(grown, "trie")

    edges = grown.where("block is not null").select("block", "first_key", "last_key", "last_sizes")
    following = F.lead("first_key").over(Window.orderBy("block"))  # one row per partition
    edges = edges.withColumn("following", following).where("following is not null")
    twice = edges.select("last_key", "last_sizes", "following").mapInArrow(_shared_by_neighbours, SCHEMA)

    nodes = grown.where("block is null")
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    open_nodes = nodes.where("path is not null").unionByName(twice).groupBy("path").agg(
        F.max("parent_path").alias("parent_path"),
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in counts],
        F.max(F.nullif("ends_sha256", F.lit(NO_ENDS))).alias("ends_sha256"),
    )
    open_nodes = staged(open_nodes, "open-nodes")
    columns = ["depth", "conv_id", *counts, "ends_sha256"]
    below = nodes.where("path is null and parent_path is not null").select("parent_path", *columns)
    below = below.unionByName(open_nodes.where("parent_path is not null").select("parent_path", *columns))
    parents = open_nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        on_spread_key(below, parents, "parent_path")
        .drop("parent_path")
        .unionByName(nodes.where("path is null and parent_path is null").select("parent_conv_id", *columns))
        .unionByName(open_nodes.where("parent_path is null").select(F.lit(None).cast("long").alias("parent_conv_id"), *columns))
    )
    return found.select(
        "conv_id", "depth", "parent_conv_id", *counts, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )
