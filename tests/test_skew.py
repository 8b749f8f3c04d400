"""Hot keys: one sale id, one store and NULL customer ids hold large shares of the fact.

Joins are forced to shuffle (no broadcast) and adaptive skew handling is made eager, so
the skewed partitions really are split; results must equal a brute-force computation in
plain Python over the same made-up rows.
"""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from starloom.operators.frames import flag_duplicates
from starloom.plans import reports
from starloom.plans.star import Star, repair_orphan_keys

SHUFFLE_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def shuffle_only(spark):
    saved = {k: spark.conf.get(k, None) for k in SHUFFLE_ONLY}
    for k, v in SHUFFLE_ONLY.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def made_up_star_rows(n=3000, seed=7):
    rng = random.Random(seed)
    orders = []
    for i in range(n):
        hot = i % 3 == 0
        date_uuid = "hot-sale" if hot else f"sale-{rng.randrange(400)}"
        user = None if i % 4 == 0 else f"user-{rng.randrange(50)}"
        store = "web" if i % 2 == 0 else f"store-{rng.randrange(5)}"
        orders.append((date_uuid, user, "c1", store, f"p{rng.randrange(6)}", rng.randrange(1, 5)))
    dates = [("f_00000_000.json", str(i), f"{10 + i % 12:02d}:00:00", str(1 + i % 12), str(2000 + i % 3), "1",
              "Morning", f"sale-{i}") for i in range(380)]
    dates += [("f_00001_000.json", "h1", "09:00:00", "5", "2001", "2", "Morning", "hot-sale")] * 2
    products = [(f"p{k}", Decimal(f"{k + 1}.25"), "cat", "Light", True) for k in range(5)]
    stores = [("web", "Web Portal", "GB", 10, "N/A")] + [(f"store-{k}", "Kiosk", "DE", k, "T") for k in range(5)]
    users = [(f"user-{k}", "GB") for k in range(45)]
    return orders, dates, products, stores, users


def star_of(spark, orders, dates, products, stores, users):
    from tests.test_reports import DATES, ORDERS, PRODUCTS, STORES

    return Star(
        spark, None,
        orders=spark.createDataFrame(orders, ORDERS).repartition(5),
        dim_date_times=spark.createDataFrame(dates, DATES),
        dim_products=spark.createDataFrame(products, PRODUCTS),
        dim_store_details=spark.createDataFrame(stores, STORES),
        dim_users=spark.createDataFrame(users, "user_uuid string, country_code string"),
        dim_card_details=spark.createDataFrame([("c1", "Visa")], "card_number string, card_provider string"),
    )


def test_sales_by_month_under_skew_matches_brute_force(shuffle_only):
    rows = made_up_star_rows()
    orders, dates, products, stores, users = rows
    star = star_of(shuffle_only, *rows)
    price = {p[0]: p[1] for p in products}
    months = defaultdict(list)
    for d in dates:
        months[d[7]].append(d[3])
    want = defaultdict(Decimal)
    for o in orders:
        if o[4] in price:
            for m in months.get(o[0], []):
                want[m] += o[5] * price[o[4]]
    got = {r.month: r.total_sales for r in reports.sales_by_month(star).collect()}
    assert got == {m: float(round(v, 2)) for m, v in want.items()}


def test_channel_and_repair_under_skew(shuffle_only):
    rows = made_up_star_rows()
    orders, dates, products, stores, users = rows
    star = star_of(shuffle_only, *rows)
    chan = {r.store_types: (r.product_quantity_count, r.number_of_sales) for r in reports.sales_by_channel(star).collect()}
    web = [o for o in orders if o[3] == "web"]
    known_store = {s[0] for s in stores}
    offline = [o for o in orders if o[3] != "web" and o[3] in known_store]
    assert chan == {"Web": (sum(o[5] for o in web), len(web)), "Offline": (sum(o[5] for o in offline), len(offline))}

    fixed = repair_orphan_keys(star.orders, star.dim_date_times, star.dim_users).collect()
    assert len(fixed) == len(orders)
    known_users = {u[0] for u in users}
    assert sum(r.user_uuid is None for r in fixed) == sum(o[1] is None or o[1] not in known_users for o in orders)


def test_sales_by_store_splits_the_hot_store(shuffle_only):
    """No store holds its join's layout for the aggregation, so its partition can be split."""
    orders, dates, products, stores, users = rows = made_up_star_rows(n=20000)
    report = reports.sales_by_store(star_of(shuffle_only, *rows))
    got = {r.store_code: r.total_sales for r in report.collect()}
    price, times, want = {p[0]: p[1] for p in products}, defaultdict(int), defaultdict(Decimal)
    for d in dates:
        times[d[7]] += 1
    for o in orders:
        if o[4] in price and times[o[0]]:
            want[o[3]] += o[5] * price[o[4]] * times[o[0]]
    assert got == {store: float(round(v, 2)) for store, v in want.items()}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true) [store_code" in plan, plan


def test_duplicate_flags_under_skew(shuffle_only):
    rows = [(i, None if i % 3 else "k", i % 2) for i in range(2000)]
    df = shuffle_only.createDataFrame(rows, "id int, a string, b int").repartition(6)
    flagged = {r.id: r.is_duplicate for r in flag_duplicates(df, ["a", "b"]).collect()}
    counts = defaultdict(int)
    for _, a, b in rows:
        counts[(a, b)] += 1
    assert flagged == {i: counts[(a, b)] > 1 for i, a, b in rows}
