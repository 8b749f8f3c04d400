"""Demand forecasts: better than plain ones, and blind to what comes after."""

from collections import defaultdict

from pyspark.sql import functions as F

from starloom.plans.demand import demand_forecast, monthly_units
from starloom.plans.star import Star

MONTHLY = "product_code string, year int, month int, units long"


def test_forecasts_beat_plain_ones_in_several_years(spark, data_root, scratch):
    monthly_units(Star.from_dir(spark, f"{data_root}/sf0.01")).write.parquet(f"{scratch}/monthly")
    monthly = spark.read.parquet(f"{scratch}/monthly")
    sold = defaultdict(int, {(r.product_code, r.year, r.month): r.units for r in monthly.collect()})
    for year in (2012, 2021, 2022):
        rows = demand_forecast(monthly, year).collect()
        assert {(r.product_code, r.month) for r in rows} == {(p, m) for p, y, _ in sold if y < year for m in range(1, 13)}
        assert all(r.actual_units == sold.get((r.product_code, year, r.month), 0) and r.forecast_units >= 0 for r in rows)
        error = sum((r.forecast_units - r.actual_units) ** 2 for r in rows)
        assert error < 0.95 * sum(r.actual_units**2 for r in rows)
        assert error < sum((sold.get((r.product_code, year - 1, r.month), 0) - r.actual_units) ** 2 for r in rows)


def test_later_rows_change_no_forecast(spark):
    past = [(f"p{n}", 2000 + y, m, (n + y * m) % 7) for n in range(5) for y in range(4) for m in (1, 5, 12)]
    later = [("p1", 2004, 5, 900), ("new", 2004, 1, 3), ("p2", 2005, 1, 10**6)]

    def forecast(rows):
        found = demand_forecast(spark.createDataFrame(rows, MONTHLY), 2004).collect()
        return {(r.product_code, r.month): round(r.forecast_units, 9) for r in found}

    assert forecast(past) == forecast(past + later) and len(forecast(past)) == 60


def test_short_histories(spark):
    def forecast(*rows):
        found = demand_forecast(spark.createDataFrame(rows, MONTHLY), 2004).orderBy("product_code", "month")
        return [(r.product_code, r.month, round(r.forecast_units, 6)) for r in found.where(F.col("forecast_units") > 0).collect()]

    assert demand_forecast(spark.createDataFrame([], MONTHLY), 2004).count() == 0
    assert forecast(("a", 2003, 2, 6), ("a", 2003, 3, 2)) == [("a", 2, 6.0), ("a", 3, 2.0)]
    assert forecast(("a", 2003, 2, 0)) == []
    assert forecast(("a", 2002, 1, 4), ("a", 2003, 1, 6)) == [("a", 1, 8.0)]
