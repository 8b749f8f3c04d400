"""Store records from a log of REST calls.

The store API is fetched once for the store count and once per store; every call,
including errors and retries, is logged as one row (``request_id, path, store_number,
status, fetched_at, body``). These jobs turn that log into one current record per store,
list stores that were never fetched successfully, and quarantine unusable responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COUNT_PATH = "/number_stores"
DETAIL_PREFIX = "/store_details/"

STORE_RECORD = StructType(
    [StructField("index", LongType())]
    + [
        StructField(n, StringType())
        for n in (
            "address", "longitude", "lat", "store_code", "staff_numbers", "opening_date",
            "store_type", "latitude", "country_code", "continent", "locality",
        )
    ]
)
RECORD_FIELDS = [f.name for f in STORE_RECORD.fields]


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one valid JSON object: neither cut short nor followed by anything.

    The parser stops after the first value, so the body must also be valid as an element
    of an array and as a field of an object; text after it can't close both.
    """
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"x":'), body, F.lit("}")))
    starts = F.ltrim(F.translate(body, "\t\r\n", "   ")).startswith("{")
    return F.coalesce(starts & element.isNotNull() & field.isNotNull(), F.lit(False))


def _is_detail(log: DataFrame) -> Column:
    return F.col("path").startswith(DETAIL_PREFIX) & F.col("store_number").isNotNull()


def usable_detail_responses(log: DataFrame) -> DataFrame:
    """Status-200 detail responses whose body is a JSON object."""
    return log.where(_is_detail(log) & (F.col("status") == 200) & is_json_object(F.col("body")))


def _latest(ts: str = "fetched_at", tie: str = "request_id") -> Column:
    return F.struct(F.col(ts), F.col(tie))


def merge_store_records(current: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Upsert log rows into one current raw record per store number.

    The winner per store is the usable response with the latest ``fetched_at`` (ties to the
    larger ``request_id``). Picking a maximum is commutative and associative, so applying
    the log in any order or in any number of batches gives the same table. The maximum is
    a grouped aggregate with a partial step before the shuffle: a store fetched very many
    times still yields one row per task.
    """
    usable = usable_detail_responses(responses).select(
        "store_number", "request_id", "fetched_at", "body"
    )
    if current is not None:
        usable = usable.unionByName(
            current.select(
                "store_number", "request_id", "fetched_at",
                F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS])).alias("body"),
            )
        )
    best = usable.groupBy("store_number").agg(
        F.max(F.struct("fetched_at", "request_id", "body")).alias("_w")
    )
    parsed = F.from_json(F.col("_w.body"), STORE_RECORD)
    return best.select(
        F.col("store_number"),
        F.col("_w.request_id").alias("request_id"),
        F.col("_w.fetched_at").alias("fetched_at"),
        *[parsed.getField(c).alias(c) for c in RECORD_FIELDS],
    )


def latest_store_records(log: DataFrame) -> DataFrame:
    """One current raw record per store number from a whole fetch log."""
    return merge_store_records(None, log)


CURRENT_STORE_RECORDS = "store_records"


def upsert_store_records(log: DataFrame, warehouse) -> DataFrame:
    """Merge ``log`` into the current store-record table of ``warehouse`` and commit the result.

    The current table is read if one was committed before, merged with the new responses
    by store number, and written as the next version; the new version is returned.
    Replaying a log that was already merged leaves the table unchanged.
    """
    try:
        current = warehouse.read(CURRENT_STORE_RECORDS)
    except KeyError:
        current = None
    merged = merge_store_records(current, log)
    written = warehouse.write(CURRENT_STORE_RECORDS, merged, build_id="upsert", count_rows=False)
    return log.sparkSession.read.parquet(written["path"])


STORE_HISTORY = "store_history"


def extend_store_history(history: DataFrame | None, log: DataFrame) -> DataFrame:
    """Versions of each store's record with the time each was valid, new responses added.

    A usable response starts a version if any record field differs from the response before
    it. ``history`` is what an earlier call returned; responses up to the last one that it
    has seen of a store are left out, so the same log can come again. The notes
    ``_request_id`` and ``_seen`` keep the order of responses at the same time and the last
    one seen.
    """
    record = F.from_json("body", STORE_RECORD)
    record = F.struct(*[record.getField(c).alias(c) for c in RECORD_FIELDS]).alias("record")
    at = F.struct("fetched_at", "request_id")
    rows = usable_detail_responses(log).select("store_number", "fetched_at", "request_id", record, at.alias("_seen"))
    if history is not None:
        last = history.groupBy("store_number").agg(F.max("_seen").alias("_last"))
        rows = rows.join(last, "store_number", "left").where(F.col("_last").isNull() | (at > F.col("_last"))).drop("_last")
        known = F.struct(*RECORD_FIELDS).alias("record")
        rows = rows.union(history.select("store_number", "valid_from", "_request_id", known, "_seen"))
    store = Window.partitionBy("store_number")
    in_order = store.orderBy("fetched_at", "request_id")
    changed = ~F.col("record").eqNullSafe(F.lag("record").over(in_order))
    rows = rows.withColumns({"_changed": changed, "_seen": F.max("_seen").over(store)}).where("_changed")
    return rows.select(
        "store_number",
        F.row_number().over(in_order).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
        "record.*",
        F.col("request_id").alias("_request_id"),
        "_seen",
    )


def update_store_history(log: DataFrame, warehouse) -> DataFrame:
    """Add the responses of ``log`` to the written history and return its new version."""
    try:
        history = warehouse.read_many([STORE_HISTORY], notes=True)[STORE_HISTORY]
    except KeyError:
        history = None
    written = warehouse.write(STORE_HISTORY, extend_store_history(history, log), build_id="history", count_rows=False)
    return warehouse.read_version(written["path"])


def store_count_response(log: DataFrame) -> DataFrame:
    """One row (or none): ``number_stores`` of the latest status-200 count response."""
    counts = log.where((F.col("path") == COUNT_PATH) & (F.col("status") == 200)).select(
        "fetched_at", "request_id",
        F.get_json_object("body", "$.number_stores").try_cast("int").alias("number_stores"),
    ).where(F.col("number_stores").isNotNull())
    return counts.agg(
        F.max_by("number_stores", _latest()).alias("number_stores")
    ).where(F.col("number_stores").isNotNull())


def store_count(log: DataFrame) -> int:
    """The promised number of stores as a Python int (0 when no count call succeeded)."""
    row = store_count_response(log).first()
    return int(row["number_stores"]) if row else 0


def promised_store_records(log: DataFrame) -> DataFrame:
    """Latest usable record of each store number in ``0 .. n-1``, ``n`` from the count call.

    ``n`` enters as an uncorrelated scalar subquery: Spark computes the one number first
    and filters the records with it, with no join.
    """
    n = store_count_response(log).select("number_stores").scalar()
    number = F.col("store_number")
    return latest_store_records(log).where((number >= 0) & (number < n))


def fetched_store_records(fetched: DataFrame) -> DataFrame:
    """The record fields of each store that ``sources.rest.fetch_stores`` fetched, with its
    number of calls and last status; NULL fields for a store without a usable reply."""
    record = F.from_json("body", STORE_RECORD)
    return fetched.select(
        "store_number", "calls", "last_status", *[record.getField(c).alias(c) for c in RECORD_FIELDS]
    )


def store_fetch_completeness(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Store numbers ``0 .. n-1`` without a usable record, with their attempt count and
    the status of the latest attempt."""
    n = store_count(log)
    promised = spark.range(0, n).select(F.col("id").cast("int").alias("store_number"))
    details = log.where(_is_detail(log))
    attempts = details.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", _latest()).alias("last_status"),
    )
    usable = usable_detail_responses(log).select("store_number").distinct()
    return (
        promised.join(usable, "store_number", "left_anti")
        .join(attempts, "store_number", "left")
        .select(
            "store_number",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("last_status").cast("int").alias("last_status"),
        )
    )


def store_fetch_failures(log: DataFrame) -> DataFrame:
    """Unusable responses with the reason: ``status`` (not 200) or ``bad_body`` (not a JSON object)."""
    reason = F.when(F.col("status") != 200, F.lit("status")).when(
        ~is_json_object(F.col("body")), F.lit("bad_body")
    )
    return log.select(
        "request_id", "path", "store_number", "status", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
