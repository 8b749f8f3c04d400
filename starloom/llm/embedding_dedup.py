"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Normalised vectors are projected on random Gaussian directions; the quantised projections
of each hash table name a bucket. Vectors that share a bucket in some table are compared
exactly. A pair is counted in the first table where it meets, so tasks return a count per
vector and one link per vector of a group, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.simhash import smallest_reachable
from starloom.llm.tables import connected_components, on_spread_key, staged

CELL_WIDTH = 2.0
MEAN_BUCKET = 256
LARGEST_BUCKET = 8192
ROWS_PER_SHARD = 8192
ROWS_AT_ONCE = 512
_GRID = 1 << 15


def _same_cell(distance: float) -> float:
    """Chance that one projection puts two points at this distance into the same cell."""
    ratio = CELL_WIDTH / distance
    tail = math.erfc(ratio / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))


def table_shape(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table, and tables, for buckets of ``MEAN_BUCKET`` unrelated vectors
    on average and the wanted chance to find a pair right at the threshold."""
    near, far = _same_cell(math.sqrt(2 - 2 * min_cosine)), _same_cell(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(vectors, 1) / MEAN_BUCKET) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near**projections)))


class StableHash:
    """Buckets of unit vectors in every table.

    Vectors and directions are rounded to a grid of integers, whose products are exact in
    double precision: a vector has the same buckets wherever they are computed.
    """

    def __init__(self, projections: int, tables: int, seed: int = 7):
        self.projections, self.tables, self.seed = projections, tables, seed
        self.directions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """One 64-bit bucket per row and table."""
        size = unit.shape[1]
        if size not in self.directions:
            random = np.random.default_rng([self.seed, size])
            count = self.projections * self.tables
            self.directions[size] = (
                np.rint(random.standard_normal((size, count)) * _GRID),
                np.rint(random.random(count) * CELL_WIDTH * _GRID**2),
                random.integers(1, 2**62, self.projections) * 2 + 1,
            )
        lines, shifts, mix = self.directions[size]
        cells = np.floor((np.rint(unit * _GRID) @ lines + shifts) / (CELL_WIDTH * _GRID**2)).astype(np.int64)
        return (cells.reshape(len(unit), self.tables, self.projections) * mix).sum(axis=2)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length, scaled to length one in double precision."""
    flat = pa.chunked_array([vectors]) if isinstance(vectors, pa.Array) else vectors
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks]).astype(np.float64)
    rows = values.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(hashing: StableHash, min_cosine: float):
    def run(frame: pa.Table) -> pa.Table:
        frame = frame.sort_by([("size", "ascending"), ("cell", "ascending"), ("id", "ascending")])
        ids, copies, table, part = (frame.column(c).to_numpy() for c in ("id", "copies", "place", "part"))
        links, groups = np.zeros(len(ids), np.int64), []
        change = np.diff(frame.column("size").to_numpy()) != 0
        cuts = [0, *(np.flatnonzero(change | (np.diff(frame.column("cell").to_numpy()) != 0)) + 1), len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            if end - start < 2:
                continue
            unit = _matrix(frame.column("vector").slice(start, end - start))
            keys = None
            for at in range(0, len(unit), ROWS_AT_ONCE):
                a, b = np.nonzero(unit[at : at + ROWS_AT_ONCE] @ unit[at:].T >= min_cosine)
                a, b = a[a < b] + at, b[a < b] + at
                if not len(a):
                    continue
                keys = hashing.buckets(unit) if keys is None else keys
                own = part[start:end]
                new = (own[a] < 0) | (own[a] != own[b])
                for earlier in range(table[start]):
                    new &= keys[a, earlier] != keys[b, earlier]
                a, b = a[new] + start, b[new] + start
                links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
                links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
                label = smallest_reachable(end - start, [(a - start, b - start)])
                linked = np.flatnonzero(label != np.arange(end - start))
                groups.append((ids[start + linked], ids[start + label[linked]]))
        found = np.flatnonzero(links)
        a = np.concatenate([ids[found], *(g[0] for g in groups)])
        b = np.concatenate([ids[found], *(g[1] for g in groups)])
        counted = np.concatenate([links[found], np.zeros(len(a) - len(found), np.int64)])
        return pa.table({"a": a, "b": b, "n": counted})

    return run


def embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors of at least ``min_cosine`` and name the groups that links connect.

    Every input row gives one row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether it is that
    one). ``recall`` is the least chance to find a pair right at the threshold; closer
    pairs are likelier to be found, and no pair below it is ever linked.

    Vectors that are null, empty or zero, or hold a null or non-finite value, and rows
    with a null id link with nothing. Only vectors of equal length are compared.
    Identical vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = F.expr(
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    distinct = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = staged(distinct, "vectors")
    hashing = StableHash(*table_shape(distinct.count(), min_cosine, recall))

    def hashed(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                found = hashing.buckets(_matrix(same.column("vector")))
                keys = pa.array(list(found), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([same.column("id"), keys], ["id", "buckets"])

    keys = distinct.select("id", "vector").mapInArrow(hashed, "id long, buckets array<long>")
    dealt = staged(keys.select("id", F.posexplode("buckets").alias("place", "bucket")), "buckets")
    crowded = dealt.groupBy("place", "bucket").count().where(F.col("count") > LARGEST_BUCKET)
    parts = F.ceil(F.col("count") / LARGEST_BUCKET)
    split = (
        dealt.join(crowded, ["place", "bucket"], "left")
        .withColumn("parts", F.coalesce(parts, F.lit(1)).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "id",
            "place",
            F.xxhash64("place", "bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).alias("part"),
        )
    )
    # A cell of two parts compares across them only; each part's own pairs have a cell too.
    crossed = split.join(distinct, "id").withColumn("size", F.size("vector"))
    # The number of shards follows the rows, so that what a task holds doesn't.
    repeated = crowded.agg(F.sum(F.col("count") * (parts - 1))).first()[0] or 0
    shards = math.ceil((dealt.count() + repeated) / ROWS_PER_SHARD) + 1
    found = (
        crossed.withColumn("shard", F.pmod(F.xxhash64("cell"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_compare(hashing, min_cosine), "a long, b long, n long")
    )
    found = staged(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    classes = (
        distinct.join(counts, "id", "left")
        .join(connected_components(found.select("a", "b")).withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = on_spread_key(rows.where(usable), classes, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
