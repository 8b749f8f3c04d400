"""Reports on a small hand-made star (all ids and values made up for the tests)."""

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans import reports
from starloom.plans.star import Star

ORDERS = "date_uuid string, user_uuid string, card_number string, store_code string, product_code string, product_quantity smallint"
DATES = "source_file string, row_id string, timestamp string, month string, year string, day string, time_period string, date_uuid string"
PRODUCTS = "product_code string, product_price decimal(12,2), category string, weight_class string, still_available boolean"
STORES = "store_code string, store_type string, country_code string, staff_numbers smallint, locality string"


def small_star(spark, orders, dates, products, stores):
    return Star(
        spark,
        None,
        orders=spark.createDataFrame(orders, ORDERS),
        dim_date_times=spark.createDataFrame(dates, DATES),
        dim_products=spark.createDataFrame(products, PRODUCTS),
        dim_store_details=spark.createDataFrame(stores, STORES),
        dim_users=spark.createDataFrame([("u1", "GB")], "user_uuid string, country_code string"),
        dim_card_details=spark.createDataFrame([("c1", "Visa")], "card_number string, card_provider string"),
    )


def d(uuid, year, month, day="1", ts="10:00:00"):
    return ("f_00000_000.json", uuid, ts, month, year, day, "Morning", uuid)


def test_best_month_tie_goes_to_smaller_month_number(spark):
    orders = [("s2", "u1", "c1", "st", "p", 1), ("s10", "u1", "c1", "st", "p", 1), ("s3", "u1", "c1", "st", "p", 1)]
    dates = [d("s2", "2020", "2"), d("s10", "2020", "10"), d("s3", "2021", "3")]
    star = small_star(spark, orders, dates, [("p", Decimal("5.00"), "x", "Light", True)],
                      [("st", "Kiosk", "GB", 3, "Town")])
    got = [(r.year, r.month, r.total_sales) for r in reports.best_month_per_year(star).collect()]
    assert sorted(got) == [("2020", "2", 5.0), ("2021", "3", 5.0)]


def test_sales_by_month_counts_repeated_dimension_rows_and_sorts(spark):
    orders = [("a", "u1", "c1", "st", "p", 2), ("b", "u1", "c1", "st", "p", 1), ("zz", "u1", "c1", "st", "p", 9)]
    dates = [d("a", "2020", "1"), d("a", "2020", "1"), d("b", "2020", "2")]
    star = small_star(spark, orders, dates, [("p", Decimal("1.25"), "x", "Light", True)],
                      [("st", "Kiosk", "GB", 3, "Town")])
    got = [(r.month, r.total_sales) for r in reports.sales_by_month(star).collect()]
    assert got == [("1", 5.0), ("2", 1.25)]


def test_sales_velocity_example(spark):
    dates = [
        d("a", "2020", "1", "1", "10:00:00"), d("b", "2020", "1", "1", "10:00:00"),
        d("c", "2020", "1", "1", "11:02:05"), d("e", "2020", "1", "2", "08:00:00"),
        d("f", "2020", "1", "2", "09:02:06"), d("g", "2021", "5", "5", "12:00:00"),
        d("h", "2021", "5", "6", None),
    ]
    df = spark.createDataFrame(dates, DATES)
    got = {r.year: r.time_between_sales for r in reports.sales_velocity(df).collect()}
    assert got == {"2020": ' "hours": 1 "minutes": 2 "seconds": 5 "milliseconds": 500', "2021": None}
    by_month = {(r.year, r.month): (r.gaps, r.mean_gap_seconds) for r in reports.sales_velocity_by_month(df).collect()}
    assert by_month == {("2020", "1"): (2, 3725.5), ("2021", "5"): (0, None)}


def test_country_sales_lowest_first_and_channel(spark):
    orders = [("a", "u1", "c1", "s1", "p", 1), ("a", "u1", "c1", "s2", "p", 3), ("a", "u1", "c1", "w", "p", 2)]
    stores = [("s1", "Kiosk", "DE", 3, "T"), ("s2", "Outlet", "DE", 0, "T"), ("w", "Web Portal", "GB", 9, "N/A")]
    star = small_star(spark, orders, [d("a", "2020", "1")], [("p", Decimal("2.00"), "x", "Light", True)], stores)
    got = [(r.store_type, r.total_sales) for r in reports.country_sales_by_store_type(star).collect()]
    assert got == [("Kiosk", 2.0), ("Outlet", 6.0)]
    chan = {r.store_types: (r.product_quantity_count, r.number_of_sales) for r in reports.sales_by_channel(star).collect()}
    assert chan == {"Offline": (4, 2), "Web": (2, 1)}
    staff = {r.store_code: r.sales_per_staff for r in reports.sales_per_staff_member(star).collect()}
    assert staff == {"s1": 0.67, "w": 0.44}


def test_top_localities_and_store_counts(spark):
    stores = spark.createDataFrame(
        [(f"s{i}", "Kiosk", "GB" if i % 2 else None, 1, "A" if i < 12 else "N/A") for i in range(25)], STORES
    )
    top = [(r.locality, r.total_no_stores) for r in reports.top_localities(stores).collect()]
    assert top == [("N/A", 13), ("A", 12)]
    per_country = {r.country_code: r.total_no_stores for r in reports.stores_per_country(stores).collect()}
    assert per_country == {"GB": 12, None: 13}


def test_growth_and_web_share(spark):
    orders = [("a", "u1", "c1", "w", "p", 1), ("b", "u1", "c1", "s", "p", 3)]
    dates = [d("a", "2020", "1"), d("b", "2021", "1")]
    stores = [("s", "Kiosk", "GB", 1, "T"), ("w", "Web Portal", "GB", 1, "N/A")]
    star = small_star(spark, orders, dates, [("p", Decimal("10.00"), "x", "Light", True)], stores)
    growth = {(r.year, r.month): (r.total_sales, r.previous_sales, r.growth_pct)
              for r in reports.monthly_sales_growth(star).collect()}
    assert growth == {(2020, 1): (10.0, None, None), (2021, 1): (30.0, 10.0, 200.0)}
    share = {r.year: (r.web_sales, r.offline_sales, r.web_share_pct) for r in reports.web_share_by_year(star).collect()}
    assert share == {"2020": (10.0, 0.0, 100.0), "2021": (0.0, 30.0, 0.0)}


def test_ordered_reports_are_sorted(spark, data_root):
    star = Star.from_dir(spark, f"{data_root}/sf0.01")
    months = [r.total_sales for r in reports.sales_by_month(star).collect()]
    assert months == sorted(months, reverse=True)
    cats = [r.total_sales for r in reports.sales_by_category(star).collect()]
    assert cats == sorted(cats, reverse=True)
    best = [r.total_sales for r in reports.best_month_per_year(star).collect()]
    assert best == sorted(best, reverse=True)
    shares = reports.sales_share_by_store_type(star).collect()
    assert abs(sum(r["percent_total(%)"] for r in shares) - 100) < 0.05
    assert star.dim_orders.count() == star.orders.count()
    assert star.dim_orders.where(F.col("date_uuid").isNotNull()).join(
        star.dim_date_times.select("date_uuid"), "date_uuid", "left_anti").count() == 0


def test_distinct_customer_estimates_within_five_percent(spark, data_root):
    for name in ("sf0.01", "odd"):
        star = Star.from_dir(spark, f"{data_root}/{name}")
        est = reports.approx_distinct_customers_per_store(star.dim_orders)
        exact = star.dim_orders.groupBy("store_code").agg(F.count_distinct("user_uuid").alias("exact"))
        rows = est.join(exact, "store_code", "full").collect()
        assert rows and all(r.distinct_customers is not None and r.exact is not None for r in rows)
        for r in rows:
            assert abs(r.distinct_customers - r.exact) <= 0.05 * r.exact
            assert (r.distinct_customers == 0) == (r.exact == 0)


def test_an_odd_year_or_month_does_not_end_a_report(spark):
    star = small_star(
        spark,
        [("s1", "u1", "c1", "A", "p", 1), ("s2", "u1", "c1", "A", "p", 2), ("s3", "u1", "c1", "A", "p", 3)],
        [d("s1", "2020", "5"), d("s2", "20231105123", "5"), d("s3", "2020", "20231105123")],
        [("p", Decimal("2.00"), "toys", "Light", True)],
        [("A", "Kiosk", "GB", 3, "Town")],
    )
    assert {r.year: r.month for r in reports.best_month_per_year(star).collect()} == {
        "2020": "20231105123", "20231105123": "5",
    }
    assert [(r.year, r.month) for r in reports.monthly_sales_growth(star).collect()] == [(2020, 5)]
    assert [(r.first_year, r.last_year) for r in reports.customer_lifetime_sales(star).collect()] == [(2020, 2020)]
