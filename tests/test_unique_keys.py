"""Unique dimension keys on rows with repeated and missing ones."""

import json

import pytest
from pyspark.sql import functions as F

from starloom.plans.build import build_star
from starloom.plans.star import DIMENSION_KEYS, Star
from starloom.plans.unique_keys import REMOVED_ROWS, make_keys_unique
from starloom.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    build_star(spark, Star.from_dir(spark, f"{data_root}/odd"), warehouse)
    before = Star.from_warehouse(spark, warehouse)
    return warehouse, before, {r.table_name: r for r in make_keys_unique(warehouse).collect()}


def test_each_key_keeps_one_whole_row(spark, built):
    warehouse, before, report = built
    after = Star.from_warehouse(spark, warehouse)
    removed = warehouse.read(REMOVED_ROWS)
    for name, key in DIMENSION_KEYS.items():
        old, new = before.dimension(name), after.dimension(name)
        assert new.exceptAll(old).count() == 0
        keys = [r[0] for r in new.select(key).collect()]
        assert None not in keys and len(set(keys)) == len(keys) == report[name].row_count
        assert set(keys) == {r[0] for r in old.select(key).collect()} - {None}
        assert removed.where(F.col("table_name") == name).count() == report[name].removed_rows == old.count() - len(keys)
    assert sum(r.removed_rows for r in report.values()) > 0
    assert after.dim_orders.exceptAll(before.dim_orders).count() == 0 == report["dim_orders"].removed_rows


def test_the_last_catalog_row_of_a_product_stays(spark, built):
    warehouse, before, _ = built
    last = before.products.where("product_code is not null").groupBy("product_code").agg(F.max("row_index"))
    kept = Star.from_warehouse(spark, warehouse).products.select("product_code", "row_index")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, last.collect()))
    gone = warehouse.read(REMOVED_ROWS).where("table_name = 'dim_products'").collect()
    assert all(json.loads(r.row)["product_code"] == r.key_value for r in gone)
