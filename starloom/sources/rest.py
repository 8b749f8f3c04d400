"""Parallel fetch of the store API.

The API has a count endpoint and one detail endpoint per store number. The count is
called on the Spark driver; the detail calls are spread over executors, each task
fetching its stores one by one. A call is repeated until its reply is usable: status 200
with one whole JSON object as its body. A throttled call waits as long as the reply asks.

``fetch_store_log`` logs every attempt with the ``store_fetches`` schema, which
``plans.stores`` turns into the store dimension; ``fetch_stores`` returns one row per
store with what the calls came to. A fetch is not repeatable (a retried task or a second
action would call the API again), so write the result once and read the written copy
(``land_fetch_log``).
"""

from __future__ import annotations

import datetime as _dt
import json
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import STORE_FETCHES


class Reply(NamedTuple):
    """Answer to one call; ``wait_s`` is how long the API asks to wait before the next."""

    status: int
    body: str
    wait_s: float | None = None


# Called with a URL and headers; returns a ``Reply`` or a plain ``(status, body)``.
Transport = Callable[[str, Mapping[str, str]], tuple]

COUNT_PATH = "/number_stores"
DETAIL_PATH = "/store_details/{n}"
RETRY_STATUSES = (429, 500, 502, 503, 504, 599)
TIMED_OUT = 599


def _seconds(header: str | None) -> float | None:
    return float(header) if header and header.isdigit() else None


def http_transport(timeout_s: float = 10.0) -> Transport:
    """A transport over ``urllib``; network errors give status 599."""

    def call(url: str, headers: Mapping[str, str]) -> Reply:
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url, headers=dict(headers))
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return Reply(resp.status, resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            return Reply(err.code, err.read().decode("utf-8", "replace"), _seconds(err.headers.get("Retry-After")))
        except OSError as err:
            return Reply(TIMED_OUT, str(err))

    return call


def json_object(body: str | None) -> dict | None:
    """The object that ``body`` holds, or None if it isn't one whole valid JSON object."""

    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(body or "", parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def call_until_usable(
    call: Callable[[], tuple],
    max_calls: int,
    backoff_s: float = 0.5,
    retry_statuses: Collection[int] | None = None,
) -> Iterator[Reply]:
    """Replies to repeated calls; the last one is usable unless ``max_calls`` ran out.

    Waits as long as a reply asks for, else twice as long each time, from ``backoff_s``.
    A status other than 200 outside of ``retry_statuses`` (if given) ends the calls.
    """
    for attempt in range(max_calls):
        reply = Reply(*call())
        yield reply
        if reply.status == 200 and json_object(reply.body) is not None:
            return
        if retry_statuses is not None and reply.status != 200 and reply.status not in retry_statuses:
            return
        if attempt + 1 < max_calls:
            time.sleep(backoff_s * 2**attempt if reply.wait_s is None else reply.wait_s)


def _count_in(reply: Reply) -> int | None:
    """The store count of a usable reply."""
    count = (json_object(reply.body) or {}).get("number_stores") if reply.status == 200 else None
    return int(count) if str(count).isdigit() else None


def _store_count(replies: list[Reply]) -> int:
    count = _count_in(replies[-1]) if replies else None
    if count is None:
        last = replies[-1].status if replies else None
        raise RuntimeError(f"the store API gave no store count in {len(replies)} calls; last status {last}")
    return count


def fetch_store_log(
    spark: SparkSession,
    base_url: str,
    headers: Mapping[str, str] | None = None,
    transport: Transport | None = None,
    partitions: int = 8,
    max_attempts: int = 3,
    retry_statuses: tuple[int, ...] = RETRY_STATUSES,
    backoff_s: float = 0.5,
) -> DataFrame:
    """Fetch the store count, then every store record in parallel; return the fetch log.

    Throttling, server errors, network errors (599) and replies cut short are tried again.
    Without a usable count there is nothing to fetch by, so that is an error.
    """
    call = transport or http_transport()
    hdrs = dict(headers or {})
    base = base_url.rstrip("/")

    def attempts(path: str) -> Iterator[Reply]:
        return call_until_usable(lambda: call(base + path, hdrs), max_attempts, backoff_s, retry_statuses)

    replies, count_rows = [], []
    for reply in attempts(COUNT_PATH):
        replies.append(reply)
        count_rows.append((len(replies), COUNT_PATH, None, reply.status, _dt.datetime.now(), reply.body))
    number_stores = _store_count(replies)
    first_detail_id = max_attempts + 1

    def fetch(batches):
        import pandas as pd

        for batch in batches:
            out = []
            for n in batch["id"].tolist():
                path = DETAIL_PATH.format(n=n)
                for attempt, reply in enumerate(attempts(path)):
                    request_id = first_detail_id + n * max_attempts + attempt
                    out.append((request_id, path, int(n), int(reply.status), pd.Timestamp.now(), reply.body))
            yield pd.DataFrame(out, columns=[f.name for f in STORE_FETCHES.fields])

    details = spark.range(0, number_stores, numPartitions=max(1, partitions)).mapInPandas(
        fetch, STORE_FETCHES
    )
    counts = spark.createDataFrame(count_rows, STORE_FETCHES)
    return counts.unionByName(details)


def recorded_calls(replies: Iterable[Mapping]) -> Callable[[], tuple]:
    """Plays recorded replies one call after the other; the last one is repeated.

    Without a recording every call times out.
    """
    left = iter(replies)
    last = [Reply(TIMED_OUT, "")]

    def call() -> Reply:
        reply = next(left, None)
        if reply is not None:
            wait = reply["retry_after_ms"]
            last[0] = Reply(reply["status"], reply["body"], None if wait is None else wait / 1000)
        return last[0]

    return call


def fetch_stores(
    recording: DataFrame, max_calls: int = 5, backoff_s: float = 0.0, partitions: int = 8
) -> DataFrame:
    """Fetch every store from a recorded API: ``store_number, calls, last_status, body``.

    ``recording`` has one row per reply: ``path, call_no, status, retry_after_ms, body``.
    A path is called until a reply is usable, at most ``max_calls`` times; ``body`` is the
    usable reply's, else NULL. ``last_status`` is NULL for a path without a recording,
    which never answers. The store count comes first; without it this is an error.
    """
    spark = recording.sparkSession
    reply = F.struct("call_no", "status", "retry_after_ms", "body")
    calls = recording.groupBy("path", "call_no").agg(F.min(reply).alias("reply"))  # a repeated row is one reply
    played = calls.groupBy("path").agg(F.slice(F.array_sort(F.collect_list("reply")), 1, max_calls).alias("replies"))
    counts = played.where(F.col("path") == COUNT_PATH).first()
    number_stores = _store_count(
        list(call_until_usable(recorded_calls(counts["replies"]), max_calls, backoff_s)) if counts else []
    )

    def fetch(batches):
        import pandas as pd

        for batch in batches:
            out = []
            for number, replies in zip(batch["store_number"].tolist(), batch["replies"]):
                known = replies is not None
                made = list(call_until_usable(recorded_calls(replies if known else ()), max_calls, backoff_s))
                usable = made and made[-1].status == 200 and json_object(made[-1].body) is not None
                out.append((number, len(made), made[-1].status if known else None, made[-1].body if usable else None))
            frame = pd.DataFrame(out, columns=["store_number", "calls", "last_status", "body"])
            yield frame.astype({"last_status": "Int32"})

    stores = spark.range(0, number_stores, numPartitions=max(1, partitions))
    stores = stores.select(F.col("id").cast("int").alias("store_number"), F.concat(F.lit("/store_details/"), "id").alias("path"))
    asked = stores.join(played, "path", "left").select("store_number", "replies")
    return asked.mapInPandas(fetch, "store_number int, calls int, last_status int, body string")


def land_fetch_log(log: DataFrame, path: str) -> DataFrame:
    """Write the fetch log once (each store is fetched exactly once) and read it back."""
    log.write.mode("errorifexists").parquet(path)
    return log.sparkSession.read.schema(STORE_FETCHES).parquet(path)
