"""A star that takes deliveries ends up like one built at once."""

from pyspark.sql import functions as F

from starloom.plans.build import build_star
from starloom.plans.deliveries import DeliveredStar, delivery_number
from starloom.plans.star import Star
from starloom.sources.warehouse import Warehouse
from tests.conftest import row_multiset


def test_any_split_into_deliveries_equals_a_full_build(spark, data_root, scratch):
    star = Star.from_dir(spark, f"{data_root}/odd")
    whole = Warehouse(spark, f"{scratch}/whole")
    build_star(spark, star, whole)
    records = star.sources.sale_time_rows
    number = delivery_number(F.col("source_file"))

    def delivered(name, *parts):
        found = DeliveredStar(Warehouse(spark, f"{scratch}/{name}"))
        found.start(star.orders, star.users)
        assert found.dim_orders.where("date_uuid is not null").isEmpty()
        for part in parts:
            found.deliver(records.where(part))
        for table in ("dim_date_times", "dim_orders"):
            got, want = getattr(found, table), whole.read(table)
            assert sorted(got.columns) == sorted(want.columns)
            assert row_multiset(got.select(want.columns).collect()) == row_multiset(want.collect()), table
        return row_multiset(found.deliveries().collect())

    at_once = delivered("at-once", F.lit(True))
    assert at_once == delivered("in-turn", number < 5, F.lit(True), number == 5)
    assert len(at_once) > 5


def test_a_line_counts_for_the_first_delivery_that_names_its_sale(spark, scratch):
    ids = [f"00000000-0000-0000-0000-00000000000{n}" for n in range(4)]
    orders = spark.createDataFrame(
        [(i, None, "1", "S", "P", 1) for i in [ids[0], ids[0], ids[1], ids[2], None]],
        "date_uuid string, user_uuid string, card_number string, store_code string, product_code string, product_quantity short",
    )
    users = spark.createDataFrame([], "user_uuid string")
    times = [("b7.json", ids[0]), ("a-2.json", ids[0].upper()), ("a-2-x.json", ids[1]), ("none.json", ids[1]), ("b7.json", "NULL"), ("c9", "NULL")]
    fields = ("row_id", "timestamp", "month", "year", "day", "time_period")
    records = spark.createDataFrame(times, "source_file string, date_uuid string").withColumns({f: F.lit("1") for f in fields})
    star = DeliveredStar(Warehouse(spark, f"{scratch}/wh"))
    star.start(orders, users)
    star.deliver(records)
    got = {r.delivery: (r.new_sale_times, r.newly_dated_lines) for r in star.deliveries().collect()}
    assert got == {None: (1, 1), 2: (2, 2), 7: (1, 0), 9: (0, 0)}
