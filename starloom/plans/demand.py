"""Expected units per product and month, learned from the years before.

A year's expected total follows the trend of all earlier years. It is dealt to products by
their shares of past years and to months by the shares of all products' months. A
product's own share counts as far as it can be trusted (Bühlmann's credibility): the fewer
years it was sold in and the more its years differ, the closer it moves to the average
product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.star import Star


def monthly_units(star: Star) -> DataFrame:
    """Units of each product by year and month; lines without a usable date are left out."""
    sold = star.sales_by_sale(fact_keys=["product_code"], date_keys=["year", "month"])
    dated = sold.withColumns({c: F.col(c).try_cast("int") for c in ("year", "month")})
    dated = dated.where("year between 1 and 9999 and month between 1 and 12")
    return dated.groupBy("product_code", "year", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))


def expected_shares(past: DataFrame, year: int) -> DataFrame:
    """``product_code`` and its expected share of all units of ``year``; not normalised."""
    totals = past.groupBy("year").agg(F.sum("units").alias("all_units"))
    yearly = past.groupBy("product_code", "year").agg(F.sum("units").alias("units"))
    share = F.coalesce(F.try_divide(F.col("units").cast("double"), "all_units"), F.lit(0.0))
    products = (
        yearly.join(F.broadcast(totals), "year")  # a row a year, at most 9999
        .groupBy("product_code")
        .agg(F.sum(share).alias("s"), F.sum(share * share).alias("squares"), (year - F.min("year")).alias("n"))
    )
    # Variance within products (between years) and between products.
    every, years = F.sum("s"), F.sum("n")
    within = F.try_divide(F.sum(F.col("squares") - F.col("s") * F.col("s") / F.col("n")), F.sum(F.col("n") - 1))
    spread = F.sum(F.col("s") * F.col("s") / F.col("n")) - every * every / years
    freedom = years - F.sum(F.col("n") * F.col("n")) / years
    sums = products.agg(
        (every / years).alias("mean"),
        F.greatest(F.coalesce(within, F.lit(0.0)), F.lit(0.0)).alias("within"),
        spread.alias("spread"), freedom.alias("freedom"), (F.count("*") - 1).alias("others"),
    )
    between = F.try_divide(F.col("spread") - F.col("others") * F.col("within"), "freedom")
    model = sums.select(F.struct("mean", "within", F.greatest(between, F.lit(0.0)).alias("between"))).scalar()
    known = products.withColumn("model", model)
    signal = F.col("n") * F.coalesce("model.between", F.lit(0.0))
    trust = F.coalesce(F.try_divide(signal, signal + F.col("model.within")), F.lit(0.0))
    own = F.col("s") / F.col("n") - F.col("model.mean")
    return known.select("product_code", (F.col("model.mean") + trust * own).alias("share"))


def demand_forecast(monthly: DataFrame, year: int) -> DataFrame:
    """Expected and actual units in each month of ``year``, for products sold before it.

    ``monthly`` is read several times, so pass a stored table (``monthly_units``). Only rows
    before ``year`` have an effect on the forecast.
    """
    past = monthly.where(F.col("year") < year)
    totals = past.groupBy("year").agg(F.sum("units").alias("units"))
    trend = F.coalesce(F.regr_intercept("units", F.col("year") - year), F.avg("units"))
    expected = totals.agg(F.greatest(trend, F.lit(0.0))).scalar()
    by_month = past.groupBy("month").agg(F.sum("units").alias("month_units"))
    shares = expected_shares(past, year)
    per_share = F.coalesce(F.try_divide(expected, shares.agg(F.sum("share")).scalar()), F.lit(0.0))
    month_share = F.try_divide(F.col("month_units").cast("double"), past.agg(F.sum("units")).scalar())
    actual = monthly.where(F.col("year") == year).select("product_code", "month", F.col("units").alias("actual_units"))
    return (
        shares.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(F.broadcast(by_month), "month", "left")  # twelve rows
        .join(actual, ["product_code", "month"], "left")
        .select(
            "product_code",
            "month",
            F.greatest(F.coalesce(F.col("share") * per_share * month_share, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
            F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units"),
        )
    )
