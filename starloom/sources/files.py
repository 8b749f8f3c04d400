"""File sources: the product catalog CSV and the sale-time JSON documents.

Both read with explicit schemas. A JSON document holds many records, so it is read
whole (one file per task) and exploded into rows with Spark's JSON functions; the same
transformation works on a batch or a streaming read of the folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starloom.operators.frames import null_sentinels

PRODUCT_CSV_COLUMNS = (
    "row_index", "product_name", "product_price", "weight", "category", "EAN", "date_added",
    "uuid", "removed", "product_code",
)


SALE_TIME_FIELDS = ("timestamp", "month", "year", "day", "time_period", "date_uuid")


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_csv_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = PRODUCT_CSV_COLUMNS,
    missing_tokens: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header into all-text columns.

    An unquoted empty cell is NULL, a quoted one (``""``) is empty text, and any cell equal
    to one of ``missing_tokens`` becomes NULL. Quoted fields may hold commas, doubled
    quotes and, with ``multiline``, newlines.
    """
    df = (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return null_sentinels(df, missing_tokens) if missing_tokens else df


def _file_name(path_col) -> F.Column:
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def parse_sale_time_documents(documents: DataFrame, layout: str = "records") -> DataFrame:
    """Rows of sale-time records from whole JSON documents (``path``, ``value`` columns).

    ``records``: a JSON array of objects; ``row_id`` is the position in the array.
    ``columns``: an object ``{field: {row_id: value}}`` (the column-keyed layout); row ids
    are the union of the keys of all fields, so a record missing from one field still
    appears with NULL there.
    Every field is read as text, exactly as sent.
    """
    source_file = _file_name(F.col("path")).alias("source_file")
    if layout == "records":
        record = StructType([StructField(c, StringType()) for c in SALE_TIME_FIELDS])
        arr = F.from_json(F.col("value"), ArrayType(record))
        return documents.select(source_file, F.posexplode(arr).alias("pos", "r")).select(
            "source_file",
            F.col("pos").cast("string").alias("row_id"),
            *[F.col(f"r.{c}").alias(c) for c in SALE_TIME_FIELDS],
        )
    if layout == "columns":
        by_field = F.from_json(F.col("value"), "map<string, map<string, string>>")
        none = F.expr("cast(map() as map<string, string>)")
        cells = F.expr("cast(map() as map<string, array<string>>)")
        for place, name in enumerate(SALE_TIME_FIELDS):  # each step meets every record once
            before = F.array_repeat(F.lit(None).cast("string"), place)
            cells = F.map_zip_with(
                cells,
                F.coalesce(by_field[name], none),
                lambda _, row, cell: F.concat(F.coalesce(row, before), F.array(cell)),
            )
        rows = documents.select(source_file, F.explode(cells).alias("row_id", "row"))
        return rows.select("source_file", "row_id", *[F.col("row")[i].alias(c) for i, c in enumerate(SALE_TIME_FIELDS)])
    raise ValueError(f"unknown layout {layout!r}")


def read_sale_time_documents(spark: SparkSession, path: str, layout: str = "records") -> DataFrame:
    """Batch read of a folder of sale-time JSON documents, keeping each file's name."""
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value"
    )
    return parse_sale_time_documents(docs, layout)


def stream_sale_time_documents(spark: SparkSession, path: str, layout: str = "records") -> DataFrame:
    """Streaming read of the same folder: each new file is picked up once."""
    docs = (
        spark.readStream.option("wholetext", True)
        .option("maxFilesPerTrigger", 100)
        .text(path)
        .select(F.col("value"), F.col("_metadata.file_path").alias("path"))
    )
    return parse_sale_time_documents(docs, layout)
