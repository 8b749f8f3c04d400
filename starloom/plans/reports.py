"""Business reports over the star schema.

"Sales" is always ``sum(product_quantity * product_price)`` at the product's current
price, summed exactly as decimals and rounded (halves away from zero) only at the end.
Every report reads whole tables; sorting is applied last and only where the report is
ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.business import round_money, rounded_ratio, sales_channel
from starloom.functions.temporal import (
    calendar_date,
    duration_label,
    hour_of,
    rounded_mean_micros,
    seconds_of_day,
)
from starloom.operators.frames import attach_grand_total, dense_position, top_per_group
from starloom.operators.integrity import distinct_keys
from starloom.plans.star import Star

WEB_PORTAL = "Web Portal"


def largest_first(name: str):
    """Descending order with NULL sorting as the largest value (first), as SQL warehouses do."""
    return F.col(name).desc_nulls_first()


def smallest_first(name: str):
    """Ascending order with NULL sorting as the largest value (last)."""
    return F.col(name).asc_nulls_last()


# -- store catalog reports ---------------------------------------------------------------


def stores_per_country(stores: DataFrame) -> DataFrame:
    """Stores per country code, the web portal included; NULL is its own group."""
    return stores.groupBy("country_code").agg(F.count("store_code").alias("total_no_stores"))


def top_localities(stores: DataFrame, min_stores: int = 10) -> DataFrame:
    """Localities with at least ``min_stores`` stores, most first (``N/A`` counts as one)."""
    return (
        stores.groupBy("locality")
        .agg(F.count("store_code").alias("total_no_stores"))
        .where(F.col("total_no_stores") >= min_stores)
        .orderBy(F.col("total_no_stores").desc())
    )


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Total staff per country code (NULL when no store of the group reports staff)."""
    return stores.groupBy("country_code").agg(
        F.sum("staff_numbers").cast("bigint").alias("staff_headcount")
    )


# -- sales reports -----------------------------------------------------------------------


def sales_by_month(star: Star) -> DataFrame:
    """Sales per calendar month pooled over all years, highest first."""
    agg = star.sales_by_sale(date_keys=["month"], store_cols=None)
    return agg.select("month", round_money(F.col("sales")).alias("total_sales")).orderBy(
        largest_first("total_sales")
    )


def sales_by_channel(star: Star) -> DataFrame:
    """Units and lines sold through the web portal versus physical stores.

    Products and sale times are not consulted, so lines with unknown products count.
    """
    lines = star.store_lines(star.orders, ["store_type"])
    return lines.groupBy(sales_channel(F.col("store_type")).alias("store_types")).agg(
        F.sum("product_quantity").cast("bigint").alias("product_quantity_count"),
        F.count(F.lit(1)).alias("number_of_sales"),
    )


def sales_share_by_store_type(star: Star) -> DataFrame:
    """Sales and share of all sales per store type, highest first.

    Sale times are not joined, so lines whose sale id is unknown still count here.
    The share is computed from unrounded totals.
    """
    lines = star.store_lines(star.priced_lines(), ["store_type"])
    per_type = lines.groupBy("store_type").agg(F.sum("line_sales").alias("sales"))
    shared = attach_grand_total(per_type, "sales", "_total")
    return shared.select(
        "store_type",
        round_money(F.col("sales")).alias("total_sales"),
        rounded_ratio(F.col("sales") * 100, F.col("_total")).alias("percent_total(%)"),
    ).orderBy(largest_first("total_sales"))


def best_month_per_year(star: Star) -> DataFrame:
    """The single best-selling month of each year, unrounded, years by that month's sales.

    A tie goes to the smaller month number; NULL months come last.
    """
    agg = star.sales_by_sale(date_keys=["year", "month"], store_cols=None)
    best = top_per_group(
        agg,
        ["year"],
        [F.col("sales").desc_nulls_last(), F.col("month").try_cast("bigint").asc_nulls_last()],
        k=1,
    )
    return best.select(
        "year", "month", F.col("sales").cast("double").alias("total_sales")
    ).orderBy(largest_first("total_sales"))


def country_sales_by_store_type(star: Star, country: str = "DE") -> DataFrame:
    """Sales per store type within one country, lowest first."""
    stores = star.small_stores.where(F.col("country_code") == country).select("store_code", "store_type")
    lines = star.priced_lines().join(stores, "store_code")
    return (
        lines.groupBy("store_type")
        .agg(F.sum("line_sales").alias("sales"))
        .select(
            F.lit(country).alias("country_code"),
            "store_type",
            round_money(F.col("sales")).alias("total_sales"),
        )
        .orderBy(smallest_first("total_sales"))
    )


# -- time between sales ------------------------------------------------------------------


def _daily_gaps(dates: DataFrame) -> DataFrame:
    """Per (year, month, day): sum and number of gaps between consecutive distinct times.

    Over the distinct times of a day, consecutive gaps sum to ``max - min`` and number
    ``distinct - 1``, so no per-day sort (window) is needed: the grouping is an ordinary
    aggregation with partial steps, which also keeps a very busy day from sitting in one
    task.
    """
    secs = seconds_of_day(F.col("timestamp"))
    per_day = dates.groupBy("year", "month", "day").agg(
        F.count_distinct(secs).alias("_times"),
        (F.max(secs) - F.min(secs)).alias("_span"),
    )
    return per_day.select(
        "year", "month", "day",
        F.coalesce(F.col("_span"), F.lit(0)).cast("bigint").alias("gap_seconds"),
        F.greatest(F.col("_times") - 1, F.lit(0)).cast("bigint").alias("gaps"),
    )


def sales_velocity(dates: DataFrame) -> DataFrame:
    """Mean time between consecutive sales of the same day, per year, as a text label.

    Sales in the same second count once; gaps never cross midnight; the mean is over all
    gaps of the year, rounded to whole microseconds. A year without gaps has a NULL label.
    """
    per_year = _daily_gaps(dates).groupBy("year").agg(
        F.sum("gap_seconds").alias("_total"), F.sum("gaps").alias("_gaps")
    )
    mean_us = rounded_mean_micros(F.col("_total"), F.col("_gaps"))
    return per_year.select("year", duration_label(mean_us).alias("time_between_sales"))


def sales_velocity_by_month(dates: DataFrame) -> DataFrame:
    """Number of same-day gaps and their mean in seconds per (year, month)."""
    per_month = _daily_gaps(dates).groupBy("year", "month").agg(
        F.sum("gap_seconds").alias("_total"), F.sum("gaps").alias("gaps")
    )
    return per_month.select(
        "year", "month", F.col("gaps").cast("bigint").alias("gaps"),
        F.when(F.col("gaps") > 0, F.col("_total") / F.col("gaps")).cast("double").alias("mean_gap_seconds"),
    )


# -- enriched-line reports -----------------------------------------------------------------


def sales_by_store(star: Star) -> DataFrame:
    agg = star.sales_by_sale(fact_keys=["store_code"])
    return agg.select(
        "store_code",
        round_money(F.col("sales")).alias("total_sales"),
        F.col("units").cast("bigint").alias("units"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def sales_by_category(star: Star) -> DataFrame:
    agg = star.sales_by_sale(fact_keys=["category"], product_cols=["category"])
    return agg.select(
        "category",
        round_money(F.col("sales")).alias("total_sales"),
        F.col("units").cast("bigint").alias("units"),
    ).orderBy(largest_first("total_sales"))


def sales_by_weight_class(star: Star) -> DataFrame:
    agg = star.sales_by_sale(fact_keys=["weight_class"], product_cols=["weight_class"])
    return agg.select(
        "weight_class",
        round_money(F.col("sales")).alias("total_sales"),
        F.col("units").cast("bigint").alias("units"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def sales_by_time_period(star: Star) -> DataFrame:
    agg = star.sales_by_sale(fact_keys=["store_type"], date_keys=["time_period"], store_cols=["store_type"])
    return (
        agg.groupBy("time_period", sales_channel(F.col("store_type")).alias("store_types"))
        .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
        .select(
            "time_period", "store_types",
            round_money(F.col("sales")).alias("total_sales"),
            F.col("lines").cast("bigint").alias("lines"),
        )
    )


def sales_by_country_and_year(star: Star) -> DataFrame:
    agg = star.sales_by_sale(fact_keys=["country_code"], date_keys=["year"], store_cols=["country_code"])
    return agg.select(
        "country_code", "year",
        round_money(F.col("sales")).alias("total_sales"),
        F.col("units").cast("bigint").alias("units"),
    )


def sales_subtotals(star: Star) -> DataFrame:
    """Sales by store country, store type and category, with every subtotal and the grand total.

    The lines are added up once by all three columns; the eight levels are grouping sets
    over those few sums. A flag tells a subtotal from a value that is missing.
    """
    names = {"country_code": "all_countries", "store_type": "all_store_types", "category": "all_categories"}
    summed = star.sales_by_sale(
        fact_keys=list(names), product_cols=["category"], store_cols=["country_code", "store_type"]
    )
    levels = summed.cube(*names).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in names.items()],
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("units", "lines")],
    )
    return levels.select(*names, *names.values(), round_money(F.col("sales")).alias("total_sales"), "units", "lines")


def hourly_sales_profile(star: Star) -> DataFrame:
    agg = star.sales_by_sale(date_keys=["timestamp"])
    return (
        agg.groupBy(hour_of(F.col("timestamp")).alias("hour"))
        .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
        .select("hour", round_money(F.col("sales")).alias("total_sales"), F.col("lines").cast("bigint").alias("lines"))
    )


def top_products_per_country(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each store country (ties by product code)."""
    agg = star.sales_by_sale(fact_keys=["country_code", "product_code"], store_cols=["country_code"])
    ranked = top_per_group(
        agg.withColumn("_sales", F.coalesce(F.col("sales"), F.lit(0))),
        ["country_code"],
        [F.col("_sales").desc(), F.col("product_code").asc_nulls_last()],
        k=k,
        rank_col="sales_rank",
    )
    return ranked.select(
        "country_code", F.col("sales_rank").cast("int"), "product_code",
        round_money(F.col("_sales")).alias("total_sales"),
    )


def store_rank_within_country(star: Star) -> DataFrame:
    """Every selling store ranked within its country; ties share a rank."""
    agg = star.sales_by_sale(fact_keys=["country_code", "store_code"], store_cols=["country_code"])
    ranked = dense_position(
        agg.withColumn("_sales", F.coalesce(F.col("sales"), F.lit(0))),
        ["country_code"],
        [F.col("_sales").desc()],
        "sales_rank",
    )
    return ranked.select(
        "country_code", "store_code",
        round_money(F.col("_sales")).alias("total_sales"),
        F.col("sales_rank").cast("int"),
    )


def monthly_sales_growth(star: Star) -> DataFrame:
    """Sales per (year, month) with growth over the same month a year earlier.

    The previous year's figure comes from a window over the monthly totals (one small
    partition per calendar month), so the aggregate is computed once. Sales of a year or
    month too large for an integer are left out, like those without a date.
    """
    agg = star.sales_by_sale(date_keys=["year", "month"])
    cur = (
        agg.select(
            F.col("year").try_cast("int").alias("year"),
            F.col("month").try_cast("int").alias("month"),
            F.coalesce(F.col("sales"), F.lit(0)).alias("sales"),
        )
        .groupBy("year", "month")
        .agg(
            F.sum("sales").alias("sales"),
            # Dropping the NULL groups by an aggregate (not by the keys) keeps Spark from
            # pushing a NOT NULL filter down into the date-part cleaning expressions.
            F.count("year").alias("_dated_year"),
            F.count("month").alias("_dated_month"),
        )
        .where((F.col("_dated_year") > 0) & (F.col("_dated_month") > 0))
    )
    by_month = Window.partitionBy("month").orderBy("year")
    prev = F.when(
        F.lag("year").over(by_month) == F.col("year") - 1, F.lag("sales").over(by_month)
    )
    growth = rounded_ratio((F.col("sales") - prev) * 100, prev)
    return cur.select(
        "year", "month",
        round_money(F.col("sales")).alias("total_sales"),
        round_money(prev).alias("previous_sales"),
        growth.alias("growth_pct"),
    )


def daily_sales(star: Star) -> DataFrame:
    """Daily sales, lines and units; days without sales are absent."""
    agg = star.sales_by_sale(date_keys=["year", "month", "day"])
    dated = agg.withColumn("sale_date", calendar_date(F.col("year"), F.col("month"), F.col("day")))
    return (
        dated.groupBy("sale_date")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.count("sale_date").alias("_valid"),
        )
        .where(F.col("_valid") > 0)
        .select(
            "sale_date",
            round_money(F.col("sales")).alias("total_sales"),
            F.col("lines").cast("bigint").alias("lines"),
            F.col("units").cast("bigint").alias("units"),
        )
    )


def web_share_by_year(star: Star) -> DataFrame:
    """Web portal versus physical-store sales per year, with the web share in percent."""
    agg = star.sales_by_sale(fact_keys=["store_type"], date_keys=["year"], store_cols=["store_type"])
    is_web = F.col("store_type").eqNullSafe(F.lit(WEB_PORTAL))
    zero = F.lit(0).cast("decimal(38,2)")
    per_year = agg.groupBy("year").agg(
        F.coalesce(F.sum(F.when(is_web, F.col("sales"))), zero).alias("web"),
        F.coalesce(F.sum(F.when(~is_web, F.col("sales"))), zero).alias("offline"),
    )
    total = F.col("web") + F.col("offline")
    return per_year.select(
        "year",
        round_money(F.col("web")).alias("web_sales"),
        round_money(F.col("offline")).alias("offline_sales"),
        rounded_ratio(F.col("web") * 100, total).alias("web_share_pct"),
    )


def sales_per_staff_member(star: Star) -> DataFrame:
    """Sales per member of staff for each store that reports staff."""
    agg = star.sales_by_sale(fact_keys=["store_code", "staff_numbers"], store_cols=["staff_numbers"])
    staffed = agg.where(F.col("staff_numbers").isNotNull() & (F.col("staff_numbers") != 0))
    return staffed.select(
        "store_code", "staff_numbers",
        round_money(F.col("sales")).alias("total_sales"),
        rounded_ratio(F.col("sales"), F.col("staff_numbers")).alias("sales_per_staff"),
    )


def customer_lifetime_sales(star: Star) -> DataFrame:
    """Lifetime spend, lines and first and last active year per known customer.

    A year too large for an integer counts as unknown.
    """
    agg = star.sales_by_sale(fact_keys=["user_uuid"], date_keys=["year"])
    per_user = agg.where(F.col("user_uuid").isNotNull()).groupBy("user_uuid").agg(
        F.sum("sales").alias("sales"),
        F.sum("lines").alias("lines"),
        F.min(F.col("year").try_cast("int")).alias("first_year"),
        F.max(F.col("year").try_cast("int")).alias("last_year"),
    )
    known = per_user.join(distinct_keys(star.dim_users, "user_uuid"), "user_uuid", "left_semi")
    return known.select(
        "user_uuid",
        round_money(F.col("sales")).alias("total_sales"),
        F.col("lines").cast("bigint").alias("lines"),
        "first_year", "last_year",
    )


def sales_by_customer_country(star: Star) -> DataFrame:
    """Sales per customer home country; a customer listed n times counts n times."""
    per_user = star.sales_by_sale(fact_keys=["user_uuid"]).where(F.col("user_uuid").isNotNull())
    homes = star.dim_users.groupBy("user_uuid", "country_code").agg(F.count(F.lit(1)).alias("_m"))
    joined = per_user.join(homes, "user_uuid")
    return joined.groupBy("country_code").agg(
        F.sum(F.col("sales") * F.col("_m")).alias("sales"),
        F.sum(F.col("lines") * F.col("_m")).alias("lines"),
    ).select("country_code", round_money(F.col("sales")).alias("total_sales"), F.col("lines").cast("bigint"))


def card_provider_sales(star: Star) -> DataFrame:
    """Sales per provider of the card used; a card listed n times counts n times."""
    per_card = star.sales_by_sale(fact_keys=["card_number"]).where(F.col("card_number").isNotNull())
    providers = star.cards.groupBy("card_number", "card_provider").agg(F.count(F.lit(1)).alias("_m"))
    joined = per_card.join(providers, "card_number")
    return joined.groupBy("card_provider").agg(
        F.sum(F.col("sales") * F.col("_m")).alias("sales"),
        F.sum(F.col("lines") * F.col("_m")).alias("lines"),
    ).select("card_provider", round_money(F.col("sales")).alias("total_sales"), F.col("lines").cast("bigint"))


def sales_reconciliation(star: Star) -> DataFrame:
    """One row reconciling priced sales with sales that have a known sale time."""
    priced = star.priced_lines()
    per_sale = priced.groupBy("date_uuid").agg(
        F.sum("line_sales").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    times = star.dim_date_times.groupBy("date_uuid").agg(F.count(F.lit(1)).alias("_m"))
    joined = per_sale.join(times, "date_uuid", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    summary = joined.agg(
        F.sum("_s").alias("priced"),
        F.sum(F.col("_s") * F.col("_m")).alias("dated"),
        F.sum(F.when(F.col("_m").isNull(), F.col("_s"))).alias("undated"),
        F.sum("_n").alias("priced_lines"),
        F.sum(F.col("_n") * F.col("_m")).alias("dated_lines"),
    )
    return summary.select(
        round_money(F.coalesce(F.col("priced"), zero)).alias("priced_sales"),
        round_money(F.coalesce(F.col("dated"), zero)).alias("dated_sales"),
        round_money(F.coalesce(F.col("undated"), zero)).alias("undated_sales"),
        F.coalesce(F.col("priced_lines"), F.lit(0)).cast("bigint").alias("priced_lines"),
        F.coalesce(F.col("dated_lines"), F.lit(0)).cast("bigint").alias("dated_lines"),
    )


# -- catalog and customer reports -----------------------------------------------------------


def unsold_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Catalog codes that no order line names, with the number of catalog rows per code."""
    sold = distinct_keys(orders, "product_code")
    return (
        products.where(F.col("product_code").isNotNull())
        .join(sold, "product_code", "left_anti")
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
    )


def removed_products_still_sold(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products marked removed that still appear on order lines, with lines and units."""
    removed = distinct_keys(products.where(~F.col("still_available")), "product_code")
    per_code = orders.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("product_quantity").cast("bigint").alias("units"),
    )
    return per_code.join(removed, "product_code").select("product_code", "lines", "units")


def new_customers_by_join_year(users: DataFrame) -> DataFrame:
    """Distinct customers per join year and country code."""
    return users.groupBy(
        F.year("join_date").alias("join_year"), "country_code"
    ).agg(F.count_distinct("user_uuid").alias("customers"))


def approx_distinct_customers_per_store(dim_orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate of distinct known customers per store from HyperLogLog sketches.

    The sketches (Apache DataSketches HLL, 2^``lg_config_k`` buckets) are built per task
    and merged, so a store with a large share of all lines costs one small sketch per task
    instead of a shuffle of its distinct customers. Small counts are kept exactly until
    the sketch switches to estimation; with 2^14 buckets the error is then about 0.8%
    (one standard deviation), well inside 5%. NULL ids are ignored, so a store without
    known customers reports 0.
    """
    sketch = F.hll_sketch_agg("user_uuid", lg_config_k)
    return dim_orders.groupBy("store_code").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("distinct_customers")
    )
