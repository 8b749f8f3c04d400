"""The star build writes committed tables and resumes after a stop to the same result."""

import pytest
from pyspark.sql import functions as F

from starloom.plans.build import StopAfter, build_star
from starloom.plans.star import TABLE_ORDER, Star
from starloom.sources import files
from starloom.sources.tables import SCHEMAS, Sources, read_source
from starloom.sources.warehouse import Warehouse
from tests.conftest import row_multiset

WRITTEN = TABLE_ORDER + ("key_violations", "type_violations")


def table_rows(warehouse, name):
    return row_multiset(warehouse.read(name).collect())


def test_build_then_restart_after_every_stop_point(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    whole = Warehouse(spark, f"{scratch}/whole")
    counts = {r.table_name: r.row_count for r in build_star(spark, Star.from_dir(spark, source), whole).collect()}
    star = Star.from_dir(spark, source)
    assert counts["dim_orders"] == star.orders.count()
    assert counts["dim_users"] == star.users.count()
    assert counts["dim_date_times"] == star.dates.count()

    resumed = Warehouse(spark, f"{scratch}/resumed")
    stops = 0
    while True:
        try:
            build_star(spark, Star.from_dir(spark, source), resumed, resume=True, stop_after=1)
        except StopAfter:
            stops += 1
            continue
        break
    assert stops == len(WRITTEN)
    for name in WRITTEN:
        assert table_rows(resumed, name) == table_rows(whole, name), name


def test_uncommitted_write_is_invisible(spark, data_root, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(KeyError):
        wh.read("dim_users")
    star = Star.from_dir(spark, f"{data_root}/sf0.001")
    star.users.write.parquet(f"{scratch}/wh/dim_users/v=partial")
    with pytest.raises(KeyError):
        wh.read("dim_users")


def test_reports_on_the_written_star_match_reports_from_sources(spark, data_root, scratch):
    from starloom.plans import reports

    source = f"{data_root}/sf0.001"
    wh = Warehouse(spark, f"{scratch}/wh")
    build_star(spark, Star.from_dir(spark, source), wh)
    written, fresh = Star.from_warehouse(spark, wh), Star.from_dir(spark, source)
    for report in (reports.sales_by_month, reports.sales_by_channel, reports.customer_lifetime_sales,
                   reports.sales_reconciliation, reports.web_share_by_year):
        assert row_multiset(report(written).collect()) == row_multiset(report(fresh).collect()), report.__name__
    assert row_multiset(written.enriched_order_lines().collect()) == row_multiset(
        fresh.enriched_order_lines().collect())


def test_restart_follows_new_input_and_readers_follow_finished_builds(spark, data_root, scratch):
    for name in SCHEMAS:
        read_source(spark, f"{data_root}/sf0.001", name).write.parquet(f"{scratch}/raw/{name}.parquet")
    wh, source = Warehouse(spark, f"{scratch}/wh"), f"{scratch}/raw"

    def lines(**options):
        rows = build_star(spark, Star.from_dir(spark, source), wh, resume=True, **options).collect()
        return {r.table_name: r.row_count for r in rows}["dim_orders"]

    before = lines()
    assert lines() == before and len({c.build_id for c in wh.commits().collect()}) == 1
    more = read_source(spark, source, "order_rows").limit(100).cache()
    assert more.count() == 100
    more.write.mode("append").parquet(f"{source}/order_rows.parquet")
    with pytest.raises(StopAfter):
        lines(stop_after=6)
    assert Star.from_warehouse(spark, wh).dim_orders.count() == before
    assert lines() == before + 100 == Star.from_warehouse(spark, wh).dim_orders.count()


def test_build_from_other_readers_equals_the_build_from_snapshots(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    products = read_source(spark, source, "product_rows")
    products.select([F.col(c).cast("string") for c in products.columns]).write.option("header", True).option(
        "escape", '"').csv(f"{scratch}/csv")
    frames = {name: read_source(spark, source, name) for name in SCHEMAS}
    frames["product_rows"] = files.read_csv_table(spark, f"{scratch}/csv")
    star = Star(spark, Sources(spark, **frames))
    given, whole = Warehouse(spark, f"{scratch}/given"), Warehouse(spark, f"{scratch}/whole")
    build_star(spark, star, given)
    build_star(spark, Star.from_dir(spark, source), whole)
    for name in WRITTEN:
        assert table_rows(given, name) == table_rows(whole, name), name


def test_fail_mode_stops_on_unreadable_text_and_report_mode_lists_it(spark, data_root, scratch):
    frames = {name: read_source(spark, f"{data_root}/sf0.001", name) for name in SCHEMAS}
    broken = F.when(F.col("index") % 50 == 0, F.lit("1999-02-30")).otherwise(F.col("join_date"))
    frames["user_records"] = frames["user_records"].withColumn("join_date", broken)
    star = Star(spark, Sources(spark, **frames))
    reported = Warehouse(spark, f"{scratch}/report")
    build_star(spark, star, reported)
    listed = reported.read("type_violations").where("column_name = 'join_date' and value = '1999-02-30'").first()
    assert listed.table_name == "dim_users" and listed.problem == "not_date" and listed.rows > 0
    assert not [c for c in reported.read("dim_users").columns if c.startswith("_")]
    with pytest.raises(Exception, match="fails its warehouse type"):
        build_star(spark, star, Warehouse(spark, f"{scratch}/fail"), mode="fail")
