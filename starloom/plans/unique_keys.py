"""A star whose dimension keys hold as primary keys, so that no order line counts twice.

The tables of a finished build stay as they are. Of the rows that share a key one is
chosen by an aggregation, so a key of any number of rows stays spread over tasks; all others
are set aside in a table, and the dimensions are written again without them. Rows are told
apart by their place in the written files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.business import line_sales, round_money
from starloom.operators.integrity import check_primary_key
from starloom.plans.star import DIMENSION_KEYS, TABLE_ORDER
from starloom.sources.warehouse import BUILD_DONE, Warehouse

REMOVED_ROWS = "removed_dimension_rows"

#: Columns whose largest value names the row that stays; without one, any row may.
PREFERRED = {"dim_products": ["row_index"]}


def with_places(table: DataFrame) -> DataFrame:
    """Rows of written files with their file and place in it."""
    return table.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))


def surplus_rows(table: DataFrame, table_name: str) -> DataFrame:
    """Rows without a key, and all but one of those that share one, as JSON."""
    key, rows = DIMENSION_KEYS[table_name], with_places(table)
    choice = F.max(F.struct(*PREFERRED.get(table_name, []), "_place"))["_place"]
    staying = rows.where(F.col(key).isNotNull()).groupBy(key).agg(choice.alias("_place")).select("_place")
    return rows.join(staying, "_place", "left_anti").select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key_value"),
        F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row"),
        F.col("_place").alias("place"),
    )


def make_keys_unique(warehouse: Warehouse) -> DataFrame:
    """Write the last finished star again with unique keys, as a finished build of its own.

    Returns ``table_name``, ``row_count``, ``removed_rows`` and, for the fact,
    ``total_sales`` of all lines whose product is known. Raises ``ValueError`` before
    anything becomes visible if a written key still repeats or is NULL.
    """
    built = warehouse.committed(warehouse.committed()[BUILD_DONE]["build_id"])
    tables = {name: warehouse.read_version(built[name]["path"]) for name in TABLE_ORDER}
    build_id = uuid.uuid4().hex
    surplus = reduce(DataFrame.unionByName, [surplus_rows(tables[name], name) for name in DIMENSION_KEYS])
    removed = warehouse.stage(REMOVED_ROWS, surplus, build_id)
    places = warehouse.read_version(removed["path"])

    def write(name: str) -> dict:
        gone = places.where(F.col("table_name") == name).select(F.col("place").alias("_place"))
        return warehouse.stage(name, with_places(tables[name]).join(gone, "_place", "left_anti").drop("_place"), build_id)

    with ThreadPoolExecutor(len(DIMENSION_KEYS)) as pool:
        records = dict(zip(DIMENSION_KEYS, pool.map(write, DIMENSION_KEYS)))
    written = {name: warehouse.read_version(record["path"]) for name, record in records.items()}
    broken = [check_primary_key(written[n], key).select(F.lit(n).alias("table_name")) for n, key in DIMENSION_KEYS.items()]
    failed = reduce(DataFrame.union, broken).distinct().collect()
    if failed:
        raise ValueError(f"keys are not unique in {sorted(r.table_name for r in failed)}")

    # No order line changes, so the fact's files serve both builds.
    records["dim_orders"] = {**built["dim_orders"], "table_name": "dim_orders", "build_id": build_id}
    warehouse.commit(removed, *records.values())
    warehouse.mark(BUILD_DONE, build_id)
    prices = written["dim_products"].select("product_code", "product_price")
    money = F.sum(line_sales(F.col("product_quantity"), F.col("product_price")))
    total = tables["dim_orders"].join(prices, "product_code").agg(round_money(F.coalesce(money, F.lit(0)))).first()[0]
    rows = [
        (name, records[name]["row_count"], built[name]["row_count"] - records[name]["row_count"],
         total if name == "dim_orders" else None)
        for name in TABLE_ORDER
    ]
    return warehouse.spark.createDataFrame(
        rows, "table_name string, row_count bigint, removed_rows bigint, total_sales double"
    )
