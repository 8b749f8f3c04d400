"""Tables shared between tasks and connected components over links."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.warehouse import state_root


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a reader of the written rows.

    The stored rows survive lost executors and cut the lineage, so values that a
    recomputation could change (row numbers) stay as they are.
    """
    path = f"{state_root(df.sparkSession)}/starloom/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let each query that is built and run inside drop its shuffle files when it ends.

    Otherwise they stay on disk until the driver happens to collect garbage, and a chain of
    staged tables holds those of all its steps at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def on_spread_key(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` whose hot keys adaptive execution can split.

    ``right`` often comes out of an aggregation by ``key`` and would keep that layout,
    which Spark can't split. The hash as a second key makes both sides shuffle afresh.
    """
    hashed = f"{key}__hash"
    return (
        left.withColumn(hashed, F.xxhash64(key))
        .join(right.withColumn(hashed, F.xxhash64(key)), [key, hashed], how)
        .drop(hashed)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns ``a``, ``b``; long).

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest neighbour, then its smaller neighbours. Each step is an aggregation
    and a join, so a component of any size stays spread over tasks; the number of steps
    grows with the logarithm of the longest path. Returns ``node``, ``component`` for
    all nodes with a link to another node.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    edges, before = staged(edges, "links"), None
    while True:
        both = edges.union(edges.select("parent", "node"))
        edges = _to_smallest(both, "parent > node")
        edges = staged(_to_smallest(edges, "parent < node"), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % 2**40)).first()
        if state == before:
            return edges.select("node", F.col("parent").alias("component"))
        before = state


def _to_smallest(edges: DataFrame, moved: str) -> DataFrame:
    """Link the neighbours that ``moved`` selects, and the node, to its smallest neighbour."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    smallest = smallest.withColumn("smallest", F.least("smallest", "node"))
    neighbours = on_spread_key(edges.where(moved), smallest, "node").select("parent", "smallest")
    return (
        neighbours.union(smallest.select("node", "smallest"))
        .where("parent <> smallest")
        .distinct()
        .toDF("node", "parent")
    )
