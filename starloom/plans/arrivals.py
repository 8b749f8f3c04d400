"""Late arrivals: sale-time records delivered well after later sale dates were known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.temporal import calendar_date

# Batches per block of the two-level running maximum below.
BATCH_BLOCK = 1024


def delivery_batch(source_file) -> F.Column:
    """Delivery batch of a file: the first number in its name."""
    return F.regexp_extract(source_file, "[0-9]+", 0).try_cast("bigint")


def max_before_batch(per_batch: DataFrame, batch: str, value: str, out: str, block: int = BATCH_BLOCK) -> DataFrame:
    """For each batch, the maximum of ``value`` over all strictly earlier batches.

    A two-level scan keeps every window small however many batches there are: batches are
    grouped into blocks of ``block`` consecutive ids; one window runs over the per-block
    maxima (batches / block rows) and one window per block runs over its batches.
    """
    blk = F.floor(F.col(batch) / block)
    with_blk = per_batch.withColumn("_blk", blk)
    blocks = with_blk.groupBy("_blk").agg(F.max(value).alias("_blk_max"))
    before_blk = blocks.withColumn(
        "_before_blk",
        F.max("_blk_max").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_blk", "_before_blk")
    within = with_blk.withColumn(
        "_within",
        F.max(value).over(
            Window.partitionBy("_blk").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    return within.join(before_blk, "_blk").select(
        batch, F.greatest(F.col("_within"), F.col("_before_blk")).alias(out)
    )


def late_sale_records(dates: DataFrame, allowed_days: int = 90) -> DataFrame:
    """Records whose sale date is more than ``allowed_days`` before the latest sale date
    already delivered by an earlier batch, with that lateness in days."""
    recs = dates.select(
        "source_file", "row_id", "date_uuid",
        calendar_date(F.col("year"), F.col("month"), F.col("day")).alias("sale_date"),
        delivery_batch(F.col("source_file")).alias("batch"),
    )
    # Records without a valid date or batch drop out by themselves: max() ignores NULL
    # and NULL never passes the join or the lateness test.
    per_batch = recs.where(F.col("batch").isNotNull()).groupBy("batch").agg(
        F.max("sale_date").alias("batch_max")
    )
    prior = max_before_batch(per_batch, "batch", "batch_max", "prior_max")
    lateness = F.datediff(F.col("prior_max"), F.col("sale_date"))
    # coalesce keeps Spark from inferring a separate NOT NULL filter on sale_date, which it
    # would push below the projection and evaluate with every date-part expression inlined.
    return (
        recs.join(prior, "batch")
        .where(F.coalesce(lateness, F.lit(-1)) > allowed_days)
        .select("source_file", "row_id", "date_uuid", "sale_date", lateness.cast("int").alias("lateness_days"))
    )
