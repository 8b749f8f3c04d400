"""Raw source tables: their declared schemas and a Parquet snapshot reader.

Each load job reads its source with an explicit schema, so a drifting file never
changes column types silently and Spark can prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


USER_RECORDS = StructType(
    [StructField("index", LongType())]
    + _text(
        "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
        "country", "country_code", "phone_number", "join_date", "user_uuid",
    )
)

CARD_ROWS = StructType(
    _text("card_number", "expiry_date", "card_provider", "date_payment_confirmed", "source_doc")
    + [StructField("page_no", IntegerType())]
)

STORE_FETCHES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("path", StringType()),
        StructField("store_number", IntegerType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

PRODUCT_ROWS = StructType(
    [StructField("row_index", LongType())]
    + _text(
        "product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
        "removed", "product_code",
    )
)

SALE_TIME_ROWS = StructType(
    _text("source_file", "row_id", "timestamp", "month", "year", "day", "time_period", "date_uuid")
)

ORDER_ROWS = StructType(
    [
        StructField("level_0", LongType()),
        StructField("index", LongType()),
        StructField("date_uuid", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("user_uuid", StringType()),
        StructField("card_number", LongType()),
        StructField("store_code", StringType()),
        StructField("product_code", StringType()),
        StructField("leftover_1", DoubleType()),
        StructField("product_quantity", LongType()),
    ]
)

# Replies of a recorded store API, call by call. Not a source of the star itself.
STORE_API_REPLIES = StructType(
    [
        StructField("path", StringType()),
        StructField("call_no", IntegerType()),
        StructField("status", IntegerType()),
        StructField("retry_after_ms", IntegerType()),
        StructField("body", StringType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "user_records": USER_RECORDS,
    "card_rows": CARD_ROWS,
    "store_fetches": STORE_FETCHES,
    "product_rows": PRODUCT_ROWS,
    "sale_time_rows": SALE_TIME_ROWS,
    "order_rows": ORDER_ROWS,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source snapshot stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """The six raw sources: snapshots under one folder, or frames from any reader.

    ``frames`` are named like the snapshots (``product_rows=...``) and take their place.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.source_dir = source_dir
        self.frames = frames

    def fingerprint(self) -> str:
        """Changes when a file of a source is added, removed or replaced; no content is read.

        Frames from other readers don't take part.
        """
        tables = [f"{self.source_dir}/{name}.parquet" for name in SCHEMAS if name not in self.frames]
        if not tables:
            return "given"
        files = self.spark.read.format("binaryFile").load(tables).select("path", "modificationTime", "length")
        return files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name in self.frames:
                return self.frames[name]
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)
