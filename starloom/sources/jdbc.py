"""Database tables over JDBC: partitioned parallel reads and whole-table replacement.

The driver for the database must be on Spark's classpath; connection options (user,
password, driver class) are passed through ``properties``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    ``schema`` fixes the column types Spark assigns (``customSchema``) instead of the
    ones it would map from the database. The bounds only shape the ranges; rows outside
    them are still read, by the first and last range.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if schema is not None:
        reader = reader.option(
            "customSchema", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*schema.fieldNames()) if schema is not None else df


def overwrite_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
    truncate: bool = True,
) -> None:
    """Replace ``table`` with ``df``; with ``truncate`` the table definition is kept."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", truncate)
    )
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
