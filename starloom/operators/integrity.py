"""Key integrity: orphan detection and repair, and primary/foreign-key checks.

Warehouse constraints become jobs that return the violating rows, and key repairs become
joins that return a new fact. Every join here is an equi-join on one key. The dimension
side is first reduced to its distinct keys (a map-side partial aggregation), so a repeated
dimension key never multiplies fact rows and only keys cross the network. ``NOT IN`` is
never used: Spark plans it as a null-aware join that must broadcast the subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIT = "_key_found"


def distinct_keys(dim: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The non-null distinct values of ``dim.key``."""
    out = dim.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull()).distinct()
    return out


def mark_known_keys(fact: DataFrame, dim: DataFrame, key: str, flag: str = _HIT) -> DataFrame:
    """Add boolean ``flag``: whether ``fact.key`` exists in ``dim`` (false for NULL keys).

    One left join to the distinct dimension keys; the row count of ``fact`` never changes.
    The key's hash is a second join key: it makes both sides shuffle afresh, so adaptive
    execution can broadcast few keys and split a hot (or NULL) key over several tasks,
    which it can't do with the layout that finding the distinct keys leaves behind.
    """
    keys = distinct_keys(dim, key).withColumns({flag: F.lit(True), "_key_hash": F.xxhash64(key)})
    marked = fact.withColumn("_key_hash", F.xxhash64(key)).join(keys, on=[key, "_key_hash"], how="left")
    return marked.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(
        *fact.columns, flag
    )


def find_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key matches no dimension row, NULL keys included."""
    return mark_known_keys(fact, dim, key).where(~F.col(_HIT)).drop(_HIT)


def null_orphan_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Set keys that match no dimension row to NULL and keep every row."""
    marked = mark_known_keys(fact, dim, key)
    return marked.withColumn(key, F.when(F.col(_HIT), F.col(key))).select(*fact.columns)


def drop_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Delete rows whose non-null key matches no dimension row; NULL keys stay."""
    marked = mark_known_keys(fact, dim, key)
    return marked.where(F.col(key).isNull() | F.col(_HIT)).select(*fact.columns)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows violating NOT NULL on ``col``."""
    return df.where(F.col(col).isNull())


def count_nulls(df: DataFrame, col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def check_primary_key(df: DataFrame, key: str, rows: str = "rows") -> DataFrame:
    """Key values held by two or more rows, plus one row for NULL keys (with their count).

    A grouped count: partial aggregation before the shuffle keeps a hot key to one
    partial row per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(rows))
    return counts.where((F.col(rows) > 1) | F.col(key).isNull())


def check_foreign_key(fact: DataFrame, dim: DataFrame, key: str, rows: str = "fact_rows") -> DataFrame:
    """Distinct non-null fact key values missing from ``dim``, with the number of fact rows.

    The fact is counted per key first, so only one row per distinct key reaches the join.
    """
    per_key = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(rows))
    )
    return per_key.join(distinct_keys(dim, key), on=key, how="left_anti")
