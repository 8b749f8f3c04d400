"""SimHash near-duplicates found with BK-trees.

Fingerprints that differ in few bits agree on some pair of their four 16-bit quarters,
so each distinct fingerprint is dealt to the shards of its six pairs. In a shard, a
BK-tree (children keyed by their Hamming distance to the parent) is searched along the
edges that the radius allows. Trees live in the tasks that search them: their total size
grows with the corpus, so they are not copied to every executor.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import connected_components, on_spread_key, staged

SEED = 42
QUARTER_BITS = 16
SEARCHED_AT_ONCE = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer words
    is one shingle; without any word the fingerprint is zero. A bit is set if more than
    half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    set_bits = np.flatnonzero(2 * counts > len(hashes)).tolist()
    return sum(1 << bit for bit in set_bits)


class BKTrees:
    """One BK-tree per bucket over distinct fingerprints, built and searched level by level."""

    def __init__(self, buckets: np.ndarray, values: np.ndarray):
        """``buckets`` must be sorted; the first value of a bucket is the root of its tree."""
        self.values = values
        _, self.roots, self.bucket_of = np.unique(buckets, return_index=True, return_inverse=True)
        node = self.roots[self.bucket_of]
        waiting = np.flatnonzero(node != np.arange(len(values)))
        edges, children = [], []
        while len(waiting):
            at = node[waiting]
            edge = at * 65 + np.bitwise_count(values[waiting] ^ values[at])
            keys, first, inverse = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[first]
            edges.append(keys)
            children.append(child)
            node[waiting] = child[inverse]
            waiting = waiting[child[inverse] != waiting]
        self.edges = np.concatenate([*edges, np.array([], np.int64)]).astype(np.int64)
        order = np.argsort(self.edges)
        self.edges = self.edges[order]
        self.children = np.concatenate([*children, np.array([], np.int64)]).astype(np.int64)[order]

    def within(self, radius: int):
        """Pairs (query, found) of indexes at most ``radius`` bits apart, block by block."""
        for start in range(0, len(self.values), SEARCHED_AT_ONCE):
            query = np.arange(start, min(start + SEARCHED_AT_ONCE, len(self.values)))
            node = self.roots[self.bucket_of[query]]
            while len(query):
                distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                near = (distance <= radius) & (query != node)
                yield query[near], node[near]
                next_query, next_node = [], []
                for step in range(-radius, radius + 1):
                    edge = node * 65 + distance + step
                    at = np.searchsorted(self.edges, edge)
                    found = (distance + step >= 0) & (distance + step <= 64) & (at < len(self.edges))
                    found[found] = self.edges[at[found]] == edge[found]
                    next_query.append(query[found])
                    next_node.append(self.children[at[found]])
                query, node = np.concatenate(next_query), np.concatenate(next_node)


def smallest_reachable(size: int, pairs) -> np.ndarray:
    """Smallest index linked to each of ``size`` items, directly or through others."""
    label = np.arange(size)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
    return label


def _shard_links(radius: int):
    """Tree search over a shard's rows (bucket, value, smallest document id)."""

    def search(frame: pa.Table) -> pa.Table:
        buckets, values, ids = (frame.column(c).to_numpy() for c in ("bucket", "value", "id"))
        order = np.lexsort((ids, buckets))
        buckets, values, ids = buckets[order], values[order].view(np.uint64), ids[order]
        label = smallest_reachable(len(ids), BKTrees(buckets, values).within(radius))
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return search


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links that join all fingerprints at most ``radius`` (0 to 2) bits apart.

    ``prints`` has distinct ``value`` (long) and ``id`` (long). Returns ``a``, ``b``: a
    spanning set of links per shard rather than every pair, with the same components.
    """
    if not 0 <= radius <= 2:
        raise ValueError("two equal quarters are certain for a radius of 0 to 2 bits only")
    quarter = [F.shiftrightunsigned("value", QUARTER_BITS * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = [
        F.lit(n * 2**32) + quarter[i] * 2**16 + quarter[j] for n, (i, j) in enumerate(combinations(range(4), 2))
    ]
    dealt = prints.select("value", "id", F.explode(F.array(*keys)).alias("bucket"))
    shards = max(12, prints.sparkSession.sparkContext.defaultParallelism * 4)
    shards = max(shards, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        dealt.withColumn("shard", F.pmod(F.xxhash64("bucket"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_shard_links(radius), "a long, b long")
    )


def _fingerprints(shingle_words: int):
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "value"]
            )

    return run


def simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of ``max_bits`` bits.

    Every input row gives one row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest document id reachable over links, itself included.
    A null text counts as empty; texts without words have fingerprint zero, which links
    like any other. Rows with a null id get a component but never name one, unless all
    of its ids are null. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    printed = staged(rows.mapInArrow(_fingerprints(shingle_words), "doc_id long, value long"), "fingerprints")
    prints = printed.groupBy("value").agg(F.min("doc_id").alias("id"))
    known = prints.where("id is not null")
    components = connected_components(link_fingerprints(known, max_bits))
    classes = prints.join(components, prints.id == components.node, "left").select(
        "value", F.coalesce("component", "id").alias("component_id")
    )
    return on_spread_key(printed, classes, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )
