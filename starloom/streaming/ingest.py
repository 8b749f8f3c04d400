"""Continuous ingestion with Structured Streaming.

Each stream records its progress in a checkpoint folder on shared storage; the file
source remembers which files it has read and the sinks commit per micro-batch, so a
stopped and restarted stream neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.business import line_sales, round_money
from starloom.plans import loads
from starloom.sources.warehouse import Warehouse

MONTHLY_TOTALS = "monthly_totals"


def _start(writer, trigger: dict, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def ingest_order_lines(
    raw_stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean arriving order lines as the batch load does and append them to ``sink_path``.

    The Parquet file sink writes a manifest per micro-batch; readers of ``sink_path``
    see only committed batches, so each input row lands exactly once.
    """
    cleaned = loads.load_orders(raw_stream)
    writer = cleaned.writeStream.format("parquet").option("path", sink_path).outputMode("append")
    return _start(writer, trigger or {"availableNow": True}, checkpoint_path)


def ingest_sale_times(
    raw_stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean arriving sale-time records and append them to the sale-time dimension.

    Late records are kept however old their sale date: no watermark drops them, and
    no state is kept, because each (file, record) arrives exactly once from the file
    source.
    """
    cleaned = loads.load_date_times(raw_stream)
    writer = cleaned.writeStream.format("parquet").option("path", sink_path).outputMode("append")
    return _start(writer, trigger or {"availableNow": True}, checkpoint_path)


def running_sales_by_month(
    raw_orders_stream: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep monthly sales totals current as order lines arrive.

    Each line is priced against the fixed product catalog (broadcast by Spark's size
    threshold) and counted once per matching sale-time row. The aggregation state lives in
    the checkpoint. Every micro-batch publishes the complete, small result table as a new
    committed version (``sources.warehouse``), so readers never see a half-written table
    and a batch replayed after a restart publishes the same totals again.
    """
    orders = loads.load_orders(raw_orders_stream)
    prods = products.select("product_code", "product_price")
    months = dates.select("date_uuid", "month")
    priced = orders.join(prods, "product_code").withColumn(
        "line_sales", line_sales(F.col("product_quantity"), F.col("product_price"))
    )
    totals = priced.join(months, "date_uuid").groupBy("month").agg(F.sum("line_sales").alias("sales"))

    totals_table = Warehouse(raw_orders_stream.sparkSession, sink_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals_table.write(MONTHLY_TOTALS, batch.select("month", "sales"), build_id=str(batch_id))

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, trigger or {"availableNow": True}, checkpoint_path)


def read_monthly_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    """The latest published monthly totals, rounded for reporting."""
    return Warehouse(spark, sink_path).read(MONTHLY_TOTALS).select(
        "month", round_money(F.col("sales")).alias("total_sales")
    )


def run_to_end(start: Callable[[], StreamingQuery], timeout_s: float | None = None) -> None:
    """Start a stream with an available-now trigger and wait until it has drained its input."""
    query = start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
