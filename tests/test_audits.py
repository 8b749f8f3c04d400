"""Reports without reference SQL, checked against values planted in copies of the sample."""

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.sources.tables import SCHEMAS, read_source


def planted_copy(spark, data_root, folder):
    """Copy sf0.001 and plant values that break the warehouse types (made up for the test)."""
    src = f"{data_root}/sf0.001"
    for name in SCHEMAS:
        df = read_source(spark, src, name)
        if name == "user_records":
            df = df.withColumn(
                "first_name",
                F.when(F.col("index") == F.lit(3), F.lit("A" * 45)).otherwise(F.col("first_name")),
            )
            df = df.withColumn("join_date", F.when(F.col("index") == 3, "2001-02-31").otherwise(F.col("join_date")))
        if name == "product_rows":
            price = F.when(F.col("row_index") == 6, "twelve").otherwise(F.col("product_price"))
            df = df.withColumn("product_price", price)
        if name == "order_rows":
            first = F.col("level_0") == F.lit(1)
            df = df.withColumns({
                "date_uuid": F.when(first, F.lit("not-a-sale-id")).otherwise(F.col("date_uuid")),
                "product_quantity": F.when(first, F.lit(40000)).otherwise(F.col("product_quantity")),
            })
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_conform_type_violations_finds_planted_values(spark, data_root, scratch):
    folder = planted_copy(spark, data_root, f"{scratch}/raw")
    found = {(r.table_name, r.column_name, r.value, r.problem, r.rows)
             for r in jobs.conform_type_violations(spark, folder).collect()}
    assert ("dim_orders", "date_uuid", "not-a-sale-id", "not_uuid", 1) in found
    assert ("dim_orders", "product_quantity", "40000", "not_smallint", 1) in found
    assert any(t == "dim_users" and c == "first_name" and p == "longer_than_40" for t, c, _, p, _ in found)
    assert ("dim_users", "join_date", "2001-02-31", "not_date", 1) in found
    assert ("dim_products", "product_price", "twelve", "not_decimal", 1) in found
    clean = jobs.conform_type_violations(spark, f"{data_root}/sf0.001").count()
    assert len(found) == clean + 5


def test_build_star_reports_planted_violations(spark, data_root, scratch):
    from starloom.plans.build import build_star
    from starloom.plans.star import Star
    from starloom.sources.warehouse import Warehouse

    folder = planted_copy(spark, data_root, f"{scratch}/raw")
    wh = Warehouse(spark, f"{scratch}/wh")
    counts = {r.table_name: r.row_count for r in build_star(spark, Star.from_dir(spark, folder), wh).collect()}
    assert counts["dim_orders"] == read_source(spark, folder, "order_rows").count()
    types = wh.read("type_violations")
    assert types.where("column_name = 'product_quantity' AND value = '40000'").count() == 1
    keys = wh.read("key_violations")
    assert keys.where("check = 'foreign_key'").count() > 0
    assert keys.where("check = 'foreign_key' AND column_name = 'date_uuid'").count() == 0
    fact = wh.read("dim_orders")
    assert fact.where(F.col("date_uuid") == "not-a-sale-id").count() == 0


def test_load_of_orders_reports_or_stops_on_quantities_outside_their_type(spark, scratch):
    from starloom.plans.build import load_table
    from starloom.plans.star import Star
    from starloom.sources.tables import ORDER_ROWS, Sources
    from starloom.sources.warehouse import Warehouse

    rows = [(i, i, None, None, None, None, 1, "s", "p", None, quantity) for i, quantity in enumerate([3, 40000, None])]
    orders = Star(spark, Sources(spark, order_rows=spark.createDataFrame(rows, ORDER_ROWS))).with_source_text("dim_orders")
    wh = Warehouse(spark, f"{scratch}/wh")
    written = load_table(spark, orders, wh, "orders")
    assert sorted(r.product_quantity or 0 for r in written.collect()) == [0, 0, 3]
    assert "product_quantity" == written.columns[-1]
    assert [(r.value, r.problem, r.rows) for r in wh.read("orders_type_violations").collect()] == [("40000", "not_smallint", 1)]
    with pytest.raises(Exception, match="product_quantity fails its warehouse type: 40000"):
        load_table(spark, orders, wh, "orders", mode="fail")
