"""Baskets, identities and sale periods on small made-up rows."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.operators.groups import smallest_in_group
from starloom.plans import periods
from starloom.plans.baskets import products_bought_together


@pytest.mark.parametrize("part", [1, 3, 1000])
def test_companions_equal_brute_force_however_a_customer_is_split(spark, part):
    draw = random.Random(part)
    bought = {(f"u{draw.randrange(12)}", f"p{draw.randrange(25)}") for _ in range(120)} | {("heavy", f"p{n}") for n in range(40)}
    common, buyers = Counter(), Counter(p for _, p in bought)
    customers = {u for u, _ in bought}
    for user in customers:
        common.update(combinations(sorted(p for u, p in bought if u == user), 2))
    common.update({(b, a): n for (a, b), n in common.items()})
    want = set()
    for product in buyers:
        others = sorted((-n, b) for (a, b), n in common.items() if a == product)[:4]
        want |= {
            (product, rank, b, -n, round(-n * len(customers) / (buyers[product] * buyers[b]), 9))
            for rank, (n, b) in enumerate(others, 1)
        }
    rows = [*bought, *list(bought)[:30], (None, "p1"), ("u1", None)]
    found = products_bought_together(spark.createDataFrame(rows, "user_uuid string, product_code string"), 4, part)
    assert {(*r[:4], round(r.lift, 9)) for r in found.collect()} == want


def test_groups_follow_chains_of_any_length(spark):
    chain = [(f"{n:03}", f"s{n // 2 if side else (n + 1) // 2 + 100}") for n in range(90) for side in (0, 1)]
    members = [*chain, ("500", "x"), ("400", "x"), ("400", None), (None, "x"), ("600", "alone"), *[(f"7{n:03}", "hot") for n in range(500)]]
    draw = random.Random(1)
    draw.shuffle(members)
    found = smallest_in_group(spark.createDataFrame(members, "i string, s string"), "i", "s").collect()
    want = {i: "000" for i, _ in chain} | {"500": "400", "400": "400", "600": "600"} | {f"7{n:03}": "7000" for n in range(500)}
    assert {r.item: r.group for r in found} == want
    assert smallest_in_group(spark.createDataFrame([], "i string, s string"), "i", "s").count() == 0


DATES = "year string, month string, day string, timestamp string"


def test_longest_pauses_cross_midnight_and_years(spark):
    rows = [
        ("2020", "1", "1", "00:00:00"), ("2020", "1", "1", "10:00:00"), ("2020", "1", "1", "10:00:00"),
        ("2020", "1", "2", "00:00:00"), ("2020", "1", "2", "14:00:00"), ("2022", "2", "28", "00:00:00"),
        ("2022", "3", "1", "00:00:00"), ("2022", "3", "2", "00:00:00"), ("2022", "2", "30", "00:00:00"),
        ("2023", "1", "1", None), ("99999", "1", "1", "00:00:00"), (None, "1", "1", "00:00:00"),
    ]
    found = periods.longest_time_without_sale(spark.createDataFrame(rows, DATES)).orderBy("year").collect()
    assert [(r.year, str(r.gap_start), str(r.gap_end)) for r in found] == [
        (2020, "2020-01-02 14:00:00", "2022-02-28 00:00:00"), (2022, "2022-02-28 00:00:00", "2022-03-01 00:00:00"),
    ]
    assert [r.gap_seconds for r in found] == [68_032_800, 86_400]


class OneTable:
    """Stands in for a star whose sales are already added up."""

    def __init__(self, sales):
        self.sales = sales

    def sales_by_sale(self, fact_keys, date_keys):
        return self.sales


def test_rush_periods_end_after_a_whole_pause(spark):
    moments = [("1", "22:30:00"), ("1", "23:29:59"), ("2", "00:29:58"), ("2", "01:29:58"), ("2", "05:00:00"), ("9", "05:00:00")]
    rows = [("A", "2020", "5", day, at, "1.25", 2, 1) for day, at in moments]
    rows += [("B", "2020", "5", "1", "23:00:00", None, 1, 3), (None, "2020", "5", "1", "23:00:00", "0.5", 1, 1)]
    sales = spark.createDataFrame(rows, f"store_code string, {DATES}, sales string, units long, lines long")
    sales = sales.withColumn("sales", F.col("sales").cast("decimal(18,2)"))
    found = periods.store_rush_periods(OneTable(sales)).orderBy("store_code", "period_start").collect()
    assert [(r.store_code, str(r.period_start)[8:], str(r.period_end)[8:], r.lines, r.units, r.total_sales) for r in found] == [
        (None, "01 23:00:00", "01 23:00:00", 1, 1, 0.5),
        ("A", "01 22:30:00", "02 00:29:58", 3, 6, 3.75),
        ("A", "02 01:29:58", "02 01:29:58", 1, 2, 1.25),
        ("A", "02 05:00:00", "02 05:00:00", 1, 2, 1.25),
        ("A", "09 05:00:00", "09 05:00:00", 1, 2, 1.25),
        ("B", "01 23:00:00", "01 23:00:00", 3, 1, 0.0),
    ]
