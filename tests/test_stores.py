"""The store fetch log: merging in batches, completeness and failures."""

from pyspark.sql import functions as F

from starloom.plans import stores
from starloom.sources.tables import read_source
from tests.conftest import row_multiset


def test_merge_in_any_batches_and_order_equals_whole_log(spark, data_root):
    log = read_source(spark, f"{data_root}/sf0.01", "store_fetches")
    whole = stores.latest_store_records(log)
    early = log.where(F.col("request_id") % 3 == 0)
    middle = log.where(F.col("request_id") % 3 == 1)
    late = log.where(F.col("request_id") % 3 == 2)
    state = None
    for batch in (late, early, middle):
        state = stores.merge_store_records(state, batch)
    assert row_multiset(state.collect()) == row_multiset(whole.collect())


def test_latest_successful_response_wins(spark):
    rows = [
        (1, "/number_stores", None, 200, "2026-01-01 00:00:00", '{"statusCode": 200, "number_stores": 3}'),
        (2, "/store_details/0", 0, 200, "2026-01-01 00:00:01", '{"index": 0, "store_code": "A", "staff_numbers": "1"}'),
        (3, "/store_details/0", 0, 200, "2026-01-01 00:00:05", '{"index": 0, "store_code": "A", "staff_numbers": "2"}'),
        (4, "/store_details/0", 0, 200, "2026-01-01 00:00:09", '{"index": 0, "store_code": "A", "sta'),
        (5, "/store_details/1", 1, 429, "2026-01-01 00:00:02", '{"message": "Too Many Requests"}'),
        (6, "/store_details/1", 1, 500, "2026-01-01 00:00:03", '{"message": "Internal server error"}'),
        (7, "/store_details/2", 2, 200, "2026-01-01 00:00:04", '{"index": 2, "store_code": "C", "staff_numbers": "7"}'),
        (8, "/store_details/2", 2, 200, "2026-01-01 00:00:04", '{"index": 2, "store_code": "C", "staff_numbers": "8"}'),
    ]
    log = spark.createDataFrame(rows, "request_id long, path string, store_number int, status int, fetched_at string, body string")
    log = log.withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    latest = {r.store_number: (r.request_id, r.staff_numbers) for r in stores.latest_store_records(log).collect()}
    assert latest == {0: (3, "2"), 2: (8, "8")}
    missing = [(r.store_number, r.attempts, r.last_status) for r in stores.store_fetch_completeness(spark, log).collect()]
    assert missing == [(1, 2, 500)]
    failures = {r.request_id: r.reason for r in stores.store_fetch_failures(log).collect()}
    assert failures == {4: "bad_body", 5: "status", 6: "status"}
    assert stores.store_count(log) == 3


def test_upsert_into_current_table_in_batches(spark, data_root, scratch):
    from starloom.sources.warehouse import Warehouse

    log = read_source(spark, f"{data_root}/odd", "store_fetches")
    whole = row_multiset(stores.latest_store_records(log).collect())
    wh = Warehouse(spark, f"{scratch}/current")
    for part in (2, 0, 1, 0):
        current = stores.upsert_store_records(log.where(F.col("request_id") % 3 == part), wh)
    assert row_multiset(current.collect()) == whole
    assert row_multiset(stores.upsert_store_records(log, wh).collect()) == whole


def test_history_keeps_every_version_in_any_number_of_steps(spark, scratch):
    from starloom.sources.warehouse import Warehouse

    def reply(number, second, staff, store=7, status=200, more=""):
        body = f'{{"staff_numbers": {staff}, "index": 1{more}}}'
        return number, f"/store_details/{store}", store, status, f"2026-01-01 00:00:{second:02}", body

    rows = [
        reply(1, 1, '"1"'), reply(2, 2, '"1"', more=', "note": 2'), reply(4, 3, '"2"'), reply(3, 3, '"1"'),
        reply(5, 4, '"9"', status=500), reply(6, 5, '"2"'), reply(7, 6, "null"), reply(8, 7, '"1"'), reply(9, 1, '"5"', store=8),
    ]
    log = spark.createDataFrame(rows, "request_id long, path string, store_number int, status int, fetched_at string, body string")
    log = log.withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    want = [(7, 1, 1, 3, "1"), (7, 2, 3, 6, "2"), (7, 3, 6, 7, None), (7, 4, 7, None, "1"), (8, 1, 1, None, "5")]
    for name, steps in {"once": [9], "twice": [9, 9], "steps": [2, 3, 5, 6, 9]}.items():
        warehouse = Warehouse(spark, f"{scratch}/{name}")
        for step in steps:
            found = stores.update_store_history(log.where(F.col("request_id") <= step), warehouse)
        got = found.orderBy("store_number", "version").collect()
        assert [(r.store_number, r.version, r.valid_from.second, r.valid_to and r.valid_to.second, r.staff_numbers) for r in got] == want
        assert not [c for c in found.columns if c.startswith("_")]


def test_only_a_single_json_object_is_a_record(spark):
    good = ['{"a": 1}', ' {"a": [1, 2]} ', '\n{}\t', '{"a": "}] x"}', '{"a": null, "b": {"c": -1.5e3}}']
    bad = [
        '{"a": 1} xyz', '{"a": 1}, {"b": 2}', '{"a": 1}, "y": {"b": 2}', '{"a": 1', "[1]", "", None, "7", "null",
        '{"a":1}] trailing', '{"a":1}} trailing', "{'a': 1}", '{"a": "line\nbreak"}', "{a: 1}", '{"a": 1,}',
    ]
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    got = [r[0] for r in df.select(stores.is_json_object(F.col("body"))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)
