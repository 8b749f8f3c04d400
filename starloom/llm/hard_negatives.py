"""Hard negatives for contrastive training, found with STR-packed R-trees.

Vectors are quantised, so that scores are exact integers. All vectors are dealt into
shards by their first components; each shard is packed into an R-tree, whose boxes bound
the inner product with an anchor. A best-first search leaves out boxes that can't hold a
wanted score or lie strictly below the best ones found.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import staged

SHARD_VECTORS = 20_000
LEAF_VECTORS = 128
FANOUT = 8
EXACT = 2.0**52


def packed_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf by sort-tile-recursive packing, widest coordinates first."""
    axes = np.argsort(-points.std(axis=0), kind="stable")

    def pack(rows: np.ndarray, level: int) -> list[np.ndarray]:
        leaves = ceil(len(rows) / LEAF_VECTORS)
        if leaves <= 1 or level == len(axes):
            return [rows[at : at + LEAF_VECTORS] for at in range(0, len(rows), LEAF_VECTORS)]
        slabs = ceil(round(leaves ** (1 / (len(axes) - level)), 9))
        size = ceil(leaves / slabs) * LEAF_VECTORS
        rows = rows[np.argsort(points[rows, axes[level]], kind="stable")]
        return [leaf for at in range(0, len(rows), size) for leaf in pack(rows[at : at + size], level + 1)]

    return pack(np.arange(len(points)), 0)


class RTree:
    """Vectors under bounding boxes; level 0 has the leaves' boxes, each next level a
    box for every ``FANOUT`` boxes below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        leaves = packed_leaves(points)
        order = np.concatenate(leaves)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.starts = np.cumsum([0, *map(len, leaves)])
        low = np.minimum.reduceat(self.points, self.starts[:-1])
        high = np.maximum.reduceat(self.points, self.starts[:-1])
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))

    def search(self, anchor: int, label: int, same: bool, vector: np.ndarray, windows: list[tuple], k: int) -> list:
        """The ``k`` best (score, -id) in each window of scores, the anchor itself left out.

        Looks at vectors of the anchor's label if ``same``, else at those of other labels.
        """
        best: list[list[tuple]] = [[] for _ in windows]
        least = [low for low, _ in windows]  # a score below can't enter; an equal one may, by its id
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        queue: list[tuple] = []

        def push(level: int, first: int, last: int) -> None:
            low, high = (side[first:last] for side in self.levels[level])
            for place, most, fewest in zip(range(first, last), (high @ up + low @ down).tolist(), (low @ up + high @ down).tolist()):
                if any(most >= floor and fewest <= top for floor, (_, top) in zip(least, windows)):
                    heapq.heappush(queue, (-most, level, place))

        push(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue and -queue[0][0] >= min(least):
            _, level, place = heapq.heappop(queue)
            if level:
                push(level - 1, place * FANOUT, min((place + 1) * FANOUT, len(self.levels[level - 1][0])))
                continue
            rows = slice(self.starts[place], self.starts[place + 1])
            wanted = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            scores, ids = (self.points[rows] @ vector)[wanted], self.ids[rows][wanted]
            for number, (_, top) in enumerate(windows):
                inside = (scores >= least[number]) & (scores <= top)
                if inside.any():
                    found = best[number] + list(zip(scores[inside].tolist(), (-ids[inside]).tolist()))
                    best[number] = heapq.nlargest(k, found)
                    if len(best[number]) == k:
                        least[number] = max(least[number], best[number][-1][0])
        return best


def _matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Rows of equal width; components that a vector lacks count as zero."""
    flat, lengths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    widest = max(int(lengths.max(initial=0)), 1)
    if (lengths == widest).all():
        rows = flat.reshape(len(lengths), widest)
    else:
        rows = np.zeros((len(lengths), widest), np.int64)
        rows[np.arange(widest) < lengths[:, None]] = flat
    if width is None:
        return rows
    return np.pad(rows, ((0, 0), (0, max(0, width - widest))))[:, :width]


FOUND = pa.schema(
    [("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def _runs(batches):
    """Parts of batches with one shard and one kind of row, as ``(shard, is_query, rows)``."""
    for batch in batches:
        shards, queries = (batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("shard", "query"))
        cuts = np.flatnonzero(np.diff(2 * shards + queries)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(shards)]):
            if end > start:
                yield shards[start], bool(queries[start]), batch.slice(start, end - start)


def _searcher(same: bool, k: int, percent: tuple[int, int], kind: type):
    """Search each shard: its vectors come first, its anchors follow in batches."""

    def run(batches):
        shard, held, tree = None, [], None
        for number, is_query, rows in _runs(batches):
            if number != shard:
                shard, held, tree = number, [], None
            if not is_query:
                held.append(rows)
            elif held or tree:
                if held:
                    table, held = pa.Table.from_batches(held).combine_chunks(), []
                    points = _matrix(table.column("vector").combine_chunks()).astype(kind)
                    tree = RTree(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), points)
                yield _answers(rows, tree, same, k, percent)

    return run


def _answers(anchors: pa.RecordBatch, tree: RTree, same: bool, k: int, percent: tuple[int, int]) -> pa.RecordBatch:
    """The best rows of one tree for each anchor, or for each of its positives' windows."""
    vectors = _matrix(anchors.column("vector"), tree.points.shape[1]).astype(tree.points.dtype)
    ids, labels, positives = (anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives"))
    found = []
    for anchor, label, vector, pairs in zip(ids, labels, vectors, positives):
        if same:
            pairs, windows = [{"id": None, "score": None}], [(-np.inf, np.inf)]
        else:
            windows = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in pairs]
        for pair, best in zip(pairs, tree.search(anchor, label, same, vector, windows, k)):
            found += [(anchor, pair["id"], pair["score"], -other, int(score)) for score, other in best]
    columns = zip(*found) if found else [[]] * len(FOUND)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)


def _best(found: DataFrame, groups: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    levels: int = 256,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` selects the
    anchors. Each component x becomes ``floor(levels * x)``, and a score is the inner
    product with the anchor. Higher scores come first, equal ones by smaller id. An
    anchor's positives are its first ``positives`` other rows of the same label. For each,
    the first ``negatives`` rows of other labels are returned whose score is between
    ``least_percent`` and ``most_percent`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows with a null label, id or vector, or a null or non-finite component, take no part.
    A shorter vector counts as filled up with zeros. Of rows that repeat an anchor's id one
    is the anchor; as candidates they count one by one. Scores must fit into 64 bits. An
    empty table, or one without anchors, gives an empty result.

    Every anchor meets every shard, so the work grows with anchors times rows; a task holds
    one shard's vectors and one batch of anchors.
    """
    component = F.col("embedding")
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.when(usable, F.transform(component, lambda x: F.floor(levels * x.cast("double")).cast("long"))).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("vec_id is not null and label is not null and vector is not null")
    shards = max(1, ceil(vectors.count() / SHARD_VECTORS))
    dealt = points.repartitionByRange(shards, F.get("vector", F.lit(0)), F.get("vector", F.lit(1)), "vec_id")
    points = staged(dealt.withColumn("shard", F.spark_partition_id()), "points")
    anchors = points.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = staged(anchors.select("vec_id", "row.label", "row.vector"), "anchors")
    size = points.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    # Floating point is faster, and exact while no score can need more bits than it has.
    kind = np.float64 if float(size[0] or 0) ** 2 * (size[1] or 0) < EXACT else np.int64
    no_positives = F.expr("cast(null as array<struct<id: long, score: long>>)")

    def search(queries: DataFrame, same: bool, k: int) -> DataFrame:
        asked = queries.select(
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("query"), "vec_id", "label", "vector", "positives"
        )
        rows = points.select("shard", F.lit(False).alias("query"), "vec_id", "label", "vector", no_positives.alias("positives"))
        rows = rows.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "query")
        run = _searcher(same, k, (least_percent, most_percent), kind)
        return rows.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, id long, score long")

    near = _best(search(anchors.withColumn("positives", no_positives), True, positives), ["anchor_id"], positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = staged(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    found = _best(search(known, False, negatives), ["anchor_id", "positive_id"], negatives)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
