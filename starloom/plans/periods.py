"""When sales happen: the longest pauses and the busy periods between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.business import round_money
from starloom.functions.temporal import sale_moment
from starloom.plans.star import Star

DATE_PARTS = ("year", "month", "day", "timestamp")


def longest_time_without_sale(dates: DataFrame) -> DataFrame:
    """The longest time without a sale that starts in each year, the earliest if several are.

    Neighbours are found in three levels, so that no task sorts more than one day: within
    each day, between the days of a year by their first and last sale, and between years.
    A day has at most 86,400 different moments, a year 366 days, and there are 9,999 years.
    """
    moments = dates.select(sale_moment(*map(F.col, DATE_PARTS)).alias("at")).where("at is not null").distinct()
    moments = moments.withColumns({"day": F.to_date("at"), "year": F.year("at")})
    within = F.lead("at").over(Window.partitionBy("day").orderBy("at"))
    days = moments.groupBy("year", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    next_day = F.lead("first").over(Window.partitionBy("year").orderBy("day"))
    years = days.groupBy("year").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    next_year = F.lead("first").over(Window.orderBy("year"))
    gaps = (
        moments.select("year", F.col("at").alias("gap_start"), within.alias("gap_end"))
        .union(days.select("year", "last", next_day))
        .union(years.select("year", "last", next_year))
        .where("gap_end is not null")
    )
    length = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")).alias("gap_seconds")
    longest = F.max_by(F.struct("gap_start", "gap_end", "gap_seconds"), F.struct("gap_seconds", F.expr("-unix_seconds(cast(gap_start as timestamp))")))
    return gaps.select("*", length).groupBy("year").agg(longest.alias("g")).select("year", "g.*")


def store_rush_periods(star: Star, pause_minutes: int = 60) -> DataFrame:
    """Periods in which a store sold without a pause of ``pause_minutes`` or more.

    Sales are added up by store and second, and then into periods within each day by
    session windows. Only these periods, a few per store and day, are put in order per
    store to join those that run over midnight, so a busy store doesn't fill one task.
    """
    summed = star.sales_by_sale(fact_keys=["store_code"], date_keys=list(DATE_PARTS))
    sales = summed.select("store_code", sale_moment(*map(F.col, DATE_PARTS)).alias("at"), "sales", "units", "lines")
    sums = [F.sum(c).alias(c) for c in ("sales", "units", "lines")]
    ends = [F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end")]
    sales = sales.where("at is not null").withColumns({"day": F.to_date("at"), "period_start": F.col("at"), "period_end": F.col("at")})
    # A session goes on after a pause of exactly its gap; moments are whole seconds.
    session = F.session_window("at", f"{60 * pause_minutes - 1} seconds")
    daily = sales.groupBy("store_code", "day", session).agg(*ends, *sums)

    in_order = Window.partitionBy("store_code").orderBy("period_start")
    pause = F.timestamp_diff("SECOND", F.lag("period_end").over(in_order), F.col("period_start"))
    starts = daily.withColumn("starts", F.coalesce(pause >= 60 * pause_minutes, F.lit(True)).cast("int"))
    numbered = starts.withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("store_code", "number").agg(*ends, *sums).select(
        "store_code", "period_start", "period_end",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("units").cast("bigint").alias("units"),
        round_money(F.coalesce("sales", F.lit(0))).alias("total_sales"),
    )
