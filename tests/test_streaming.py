"""Streams survive stops and restarts without losing or repeating rows."""

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import reports
from starloom.plans.star import Star
from starloom.sources.tables import ORDER_ROWS, read_source
from starloom.streaming import ingest
from tests.conftest import row_multiset


def land_in_parts(df, folder, parts):
    """Split a table into files that arrive one after another."""
    with_part = df.withColumn("_part", F.col("level_0") % parts)
    for p in range(parts):
        with_part.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_order_ingest_restarts_without_loss_or_repeats(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    raw = read_source(spark, source, "order_rows")
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    land_in_parts(raw.where(F.col("level_0") % 2 == 0), landing, 3)

    def run():
        stream = spark.readStream.schema(ORDER_ROWS).option("maxFilesPerTrigger", 1).parquet(landing)
        ingest.run_to_end(lambda: ingest.ingest_order_lines(stream, sink, ckpt))

    run()
    run()
    land_in_parts(raw.where(F.col("level_0") % 2 == 1), landing, 2)
    run()
    expected = Star.from_dir(spark, source).orders
    assert row_multiset(spark.read.parquet(sink).collect()) == row_multiset(expected.collect())


def test_running_monthly_totals_equal_batch_report(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    star = Star.from_dir(spark, source)
    raw = read_source(spark, source, "order_rows")
    landing = f"{scratch}/landing"
    land_in_parts(raw, landing, 4)

    def run():
        stream = spark.readStream.schema(ORDER_ROWS).option("maxFilesPerTrigger", 1).parquet(landing)
        ingest.run_to_end(lambda: ingest.running_sales_by_month(
            stream, star.dim_date_times, star.products, f"{scratch}/totals", f"{scratch}/ckpt"))

    run()
    run()
    got = ingest.read_monthly_totals(spark, f"{scratch}/totals")
    assert row_multiset(got.collect()) == row_multiset(reports.sales_by_month(star).collect())


def test_sale_time_documents_stream_picks_up_new_files_once(spark, data_root, scratch):
    import json
    import os

    from starloom.plans import loads
    from starloom.sources import files

    raw = read_source(spark, f"{data_root}/sf0.001", "sale_time_rows")
    by_file = {}
    for r in raw.collect():
        by_file.setdefault(r.source_file, []).append(r.asDict())
    names = sorted(by_file)
    landing, sink, ckpt = f"{scratch}/docs", f"{scratch}/sink", f"{scratch}/ckpt"
    os.makedirs(landing)

    def land(batch):
        for name in batch:
            fields = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]
            doc = {f: {r["row_id"]: r[f] for r in by_file[name]} for f in fields}
            with open(f"{landing}/{name}", "w") as fh:
                json.dump(doc, fh)

    def run():
        stream = files.stream_sale_time_documents(spark, landing, "columns")
        ingest.run_to_end(lambda: ingest.ingest_sale_times(stream, sink, ckpt))

    land(names[: len(names) // 2])
    run()
    run()
    land(names[len(names) // 2:])
    run()
    expected = loads.load_date_times(raw)
    assert row_multiset(spark.read.parquet(sink).collect()) == row_multiset(expected.collect())


def test_stream_jobs_read_folders_and_pick_up_new_files(spark, data_root, scratch):
    raw = read_source(spark, f"{data_root}/sf0.001", "order_rows")
    landing = f"{scratch}/raw/order_rows.parquet"
    land_in_parts(raw.where("level_0 % 2 = 0"), landing, 2)
    assert jobs.stream_order_ingest(spark, f"{scratch}/raw").count() == raw.where("level_0 % 2 = 0").count()
    land_in_parts(raw.where("level_0 % 2 = 1"), landing, 2)
    assert jobs.stream_order_ingest(spark, f"{scratch}/raw").count() == raw.count()
