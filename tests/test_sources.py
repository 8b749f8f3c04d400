"""Readers: CSV and JSON round trips, the parallel REST fetch and document tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import loads, stores
from starloom.sources import documents, files, rest
from starloom.sources.tables import SALE_TIME_ROWS, read_source
from tests.conftest import row_multiset


def test_csv_round_trip_keeps_every_cell(spark, data_root, scratch):
    raw = read_source(spark, f"{data_root}/odd", "product_rows")
    as_text = raw.withColumn("row_index", F.col("row_index").cast("string"))
    as_text.coalesce(2).write.option("header", True).option("escape", '"').csv(f"{scratch}/csv")
    back = files.read_csv_table(spark, f"{scratch}/csv")
    assert back.columns == list(files.PRODUCT_CSV_COLUMNS)
    assert row_multiset(back.collect()) == row_multiset(as_text.collect())
    typed = back.withColumn("row_index", F.col("row_index").cast("bigint"))
    assert row_multiset(loads.load_products(typed).collect()) == row_multiset(loads.load_products(raw).collect())


def write_sale_time_documents(rows, folder, layout):
    os.makedirs(folder, exist_ok=True)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    fields = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]
    for name, recs in by_file.items():
        recs.sort(key=lambda r: int(r["row_id"]))
        if layout == "records":
            doc = [{f: r[f] for f in fields} for r in recs]
        else:
            doc = {f: {r["row_id"]: r[f] for r in recs} for f in fields}
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh)


def test_json_documents_in_both_layouts(spark, data_root, scratch):
    raw = read_source(spark, f"{data_root}/sf0.001", "sale_time_rows")
    # Position in the array is the record number, so renumber the rows per file first.
    rows = [r.asDict() for r in raw.collect()]
    per_file = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], int(r["row_id"]))):
        r["row_id"] = str(per_file.setdefault(r["source_file"], 0))
        per_file[r["source_file"]] += 1
    expected = row_multiset([tuple(r[c] for c in SALE_TIME_ROWS.fieldNames()) for r in rows])
    for layout in ("records", "columns"):
        folder = f"{scratch}/{layout}"
        write_sale_time_documents(rows, folder, layout)
        got = files.read_sale_time_documents(spark, folder, layout)
        assert got.columns == SALE_TIME_ROWS.fieldNames()
        assert row_multiset(got.collect()) == expected, layout
        streamed = files.stream_sale_time_documents(spark, folder, layout)
        q = streamed.writeStream.format("memory").queryName(f"docs_{layout}").trigger(availableNow=True).start()
        q.awaitTermination()
        assert row_multiset(spark.table(f"docs_{layout}").collect()) == expected, layout


def test_rest_fetch_retries_and_builds_the_dimension(spark, data_root):
    source = read_source(spark, f"{data_root}/sf0.001", "store_fetches")
    bodies = {r.store_number: r.body for r in stores.latest_store_records(source)
              .select("store_number", F.to_json(F.struct("index", "store_code", "locality")).alias("body")).collect()}
    n = max(bodies) + 1

    def transport(url, headers):
        # A made-up API serving the records of the sample log; the key is made up too.
        assert headers == {"x-api-key": "test-key"}
        if url.endswith("/number_stores"):
            return 200, json.dumps({"statusCode": 200, "number_stores": n})
        number = int(url.rsplit("/", 1)[1])
        return (200, bodies[number]) if number in bodies else (500, '{"message": "Internal server error"}')

    log = rest.fetch_store_log(spark, "https://stores.example/prod", {"x-api-key": "test-key"},
                               transport=transport, partitions=4, backoff_s=0)
    assert log.select("request_id").distinct().count() == log.count()
    latest = stores.latest_store_records(log)
    assert latest.count() == len(bodies)
    assert stores.store_count(log) == n


def test_rest_fetch_retries_rate_limited_calls(spark):
    def transport(url, headers):
        # A made-up API that rate-limits every store with an odd number exactly once per call.
        if url.endswith("/number_stores"):
            return 200, '{"number_stores": 4}'
        number = int(url.rsplit("/", 1)[1])
        return (429, "{}") if number % 2 else (200, json.dumps({"index": number, "store_code": f"S{number}"}))

    log = rest.fetch_store_log(spark, "https://stores.example", transport=transport, max_attempts=2, backoff_s=0)
    per_store = {r.store_number: r["count"] for r in log.groupBy("store_number").count().collect()}
    assert per_store == {None: 1, 0: 1, 1: 2, 2: 1, 3: 2}
    assert stores.latest_store_records(log).count() == 2


def test_document_tables_align_columns_by_name(spark, scratch):
    os.makedirs(f"{scratch}/docs")
    for name, pages in {"a.pdf": {1: [["1", "x"]], 2: [["2", "y"]]}, "b.pdf": {1: [["3", "z"]]}}.items():
        with open(f"{scratch}/docs/{name}", "w") as fh:
            json.dump(pages, fh)

    def extractor(content):
        # Stand-in documents: JSON {page: [[card_number, card_provider], ...]}.
        import pandas as pd

        for page, table in json.loads(content).items():
            yield int(page), pd.DataFrame(table, columns=["card_number", "card_provider"])

    got = documents.read_document_tables(spark, f"{scratch}/docs", extractor)
    assert got.columns == list(documents.CARD_COLUMNS) + ["source_doc", "page_no"]
    rows = sorted((r.card_number, r.card_provider, r.expiry_date, r.source_doc, r.page_no) for r in got.collect())
    assert rows == [("1", "x", None, "a.pdf", 1), ("2", "y", None, "a.pdf", 2), ("3", "z", None, "b.pdf", 1)]


def test_rest_fetch_survives_one_timeout_per_call(spark):
    def transport(url, headers, seen={}):
        # A made-up API whose first answer to every call is a time-out.
        seen[url] = seen.get(url, 0) + 1
        if seen[url] % 2:
            return 599, ""
        if url.endswith("/number_stores"):
            return 200, '{"number_stores": 9}'
        return 200, json.dumps({"index": int(url.rsplit("/", 1)[1])})

    log = rest.fetch_store_log(spark, "https://stores.example", transport=transport, backoff_s=0)
    assert log.where("status = 200 and store_number is not null").count() == 9


def test_rest_fetch_without_a_count_is_an_error(spark):
    with pytest.raises(RuntimeError, match="no store count"):
        rest.fetch_store_log(spark, "https://stores.example", transport=lambda url, headers: (500, ""), backoff_s=0)


def test_column_keyed_document_with_many_records(spark):
    fields = {c: {str(n): f"{c}{n}" for n in range(i, 20000)} for i, c in enumerate(files.SALE_TIME_FIELDS[:5])}
    docs = spark.createDataFrame([("a/b.json", json.dumps(fields))], "path string, value string")
    rows = files.parse_sale_time_documents(docs, "columns")
    assert rows.count() == 20000 and rows.where("date_uuid is not null").count() == 0
    assert rows.where("row_id = 0").select(*files.SALE_TIME_FIELDS[:2]).first() == ("timestamp0", None)


def test_rest_fetch_repeats_replies_cut_short(spark):
    def transport(url, headers, seen={}):
        # A made-up API that cuts every first reply short.
        seen[url] = seen.get(url, 0) + 1
        body = '{"number_stores": 3}' if url.endswith("/number_stores") else '{"index": 1, "store_code": "S"}'
        return 200, body if seen[url] > 1 else body[: len(body) // 2]

    log = rest.fetch_store_log(spark, "https://stores.example", transport=transport, partitions=1, backoff_s=0)
    assert stores.latest_store_records(log).count() == 3
    assert {r["count"] for r in log.groupBy("path").count().collect()} == {2}


def test_calls_wait_as_long_as_asked(monkeypatch):
    waits = []
    monkeypatch.setattr(rest.time, "sleep", waits.append)
    answers = iter([(429, "", 0.25), (500, ""), (200, "{"), (200, "{}")])
    replies = list(rest.call_until_usable(lambda: next(answers), max_calls=9, backoff_s=1))
    assert [r.status for r in replies] == [429, 500, 200, 200] and waits == [0.25, 2, 4]
    answers = iter([(404, ""), (200, "{}")])
    assert len(list(rest.call_until_usable(lambda: next(answers), 9, 0, retry_statuses=(429,)))) == 1


def test_recorded_api_is_called_within_its_budget(spark):
    busy, good = (429, 1, "{}"), (200, None, '{"index": 4, "store_code": "A\\u00e9", "lat": null}')
    recording = {
        "/number_stores": [(599, None, ""), (200, None, '{"number_stores": 6}')],
        "/store_details/0": [good],
        "/store_details/1": [busy, (200, None, good[2][:20]), good, busy],
        "/store_details/2": [(500, None, "{}")],
        "/store_details/3": [busy] * 5 + [good],
        "/store_details/5": [busy] * 4 + [good],
        "/store_details/9": [good],
    }
    rows = [(path, n, *reply) for path, replies in recording.items() for n, reply in enumerate(replies, 1)]
    schema = "path string, call_no int, status int, retry_after_ms int, body string"
    fetched = rest.fetch_stores(spark.createDataFrame(rows[::-1] + rows[:3], schema), max_calls=5)
    got = stores.fetched_store_records(fetched).orderBy("store_number").select("store_number", "calls", "last_status", "index", "store_code", "lat")
    found = (4, "Aé", None)
    assert [tuple(r) for r in got.collect()] == [
        (0, 1, 200, *found), (1, 3, 200, *found), (2, 5, 500, None, None, None),
        (3, 5, 429, None, None, None), (4, 5, None, None, None, None), (5, 5, 200, *found),
    ]
    with pytest.raises(RuntimeError, match="no store count"):
        rest.fetch_stores(spark.createDataFrame(rows[:1], schema))
