"""Groups of rows that belong together through chains of shared values."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.warehouse import state_root


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared state folder: cuts the lineage of an iteration."""
    path = f"{state_root(df.sparkSession)}/starloom/groups/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_in_group(members: DataFrame, item: str, shared: str) -> DataFrame:
    """The smallest item that each item is connected to, itself included.

    ``members`` says which ``item`` has which ``shared`` value; items with a common value
    belong together, and so on through chains of any length. Returns ``item``, ``group``.

    Items never form pairs: each step hands the smallest label of a value to its items and
    the smallest of an item's values back, and an item then takes over the label of its
    label, which about halves the way left. A value or item with very many rows costs one
    partial row per task in each aggregation; adaptive execution splits it in the joins.
    """
    edges = members.select(F.col(item).alias("i"), F.col(shared).alias("s")).where("i is not null and s is not null")
    edges = _stored(edges.distinct())
    labels = _stored(edges.select("i", F.col("i").alias("g")).distinct())

    def joined(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        # The hash as a second key makes both sides shuffle afresh, so hot keys can be split.
        hashed = {"_h": F.xxhash64(key)}
        return left.withColumns(hashed).join(right.withColumns(hashed), [key, "_h"]).drop("_h")

    while True:
        least = joined(edges, labels, "i").groupBy("s").agg(F.min("g").alias("g"))
        nearest = joined(edges, least, "s").groupBy("i").agg(F.min("g").alias("g"))
        nearest = _stored(nearest)
        ahead = nearest.select(F.col("i").alias("g"), F.col("g").alias("further"))
        jumped = _stored(joined(nearest, ahead, "g").select("i", F.col("further").alias("g")))
        if joined(jumped, labels.withColumnRenamed("g", "before"), "i").where("g <> before").isEmpty():
            return jumped.select(F.col("i").alias("item"), F.col("g").alias("group"))
        labels = jumped
