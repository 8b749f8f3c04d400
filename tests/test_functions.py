"""Column expressions on hand-made edge cases (values made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    availability_flag,
    digits_only,
    drop_last_segment,
    flatten_lines,
    normalize_phone,
    null_if_junk,
    parse_count,
    parse_date,
    parse_date_part,
    parse_price,
    parse_time_of_day,
    strip_prefix,
    weight_class,
    weight_to_kg,
)
from starloom.functions.business import canonical_uuid, sales_channel
from starloom.functions.temporal import calendar_date, duration_label, rounded_mean_micros


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


WEIGHTS = [
    ("1.6kg", 1.6), ("500g", 0.5), ("250ml", 0.25), ("16oz", 16 * 0.0283495), ("77g .", 0.077),
    ("5", 5.0), ("1l", None), ("12 x 100g", 1.2), ("1.5g", 0.0015), ("16.5oz", 0.46776675),
    ("2.5", 2.5), ("177 g", 0.177), ("ZK4P9Q2M7A", None), (None, None), (".5kg", 0.5),
    ("3 x 2kg", 6.0), ("5KG", None), ("", None), ("  ", None), ("18g .", 0.018),
]


def test_weight_to_kg(spark):
    got = one_column(spark, [w for w, _ in WEIGHTS], weight_to_kg)
    for (text, want), value in zip(WEIGHTS, got):
        if want is None:
            assert value is None, text
        else:
            assert value == pytest.approx(want, rel=1e-12), text


def test_weight_class_bands(spark):
    got = one_column(spark, [1.99, 2.0, 39.99, 40.0, 139.9, 140.0, None, float("nan")], weight_class, "double")
    assert got == ["Light", "Mid_sized", "Mid_sized", "Heavy", "Heavy", "Truck_Required", None, None]


PHONES = [
    ("+44(0)20 7946 0123", "GB", "02079460123"),
    ("+44 7700 900123", "GB", "07700900123"),
    ("+1-202-555-0143x991", "US", "2025550143"),
    ("001-202-555-0143", "US", "2025550143"),
    ("+49(0)30 23125000", "DE", "03023125000"),
    ("+49 30 23125000", "DE", "3023125000"),
    ("none", "GB", None),
    ("555-0143", None, "5550143"),
    (None, "GB", None),
    ("", "US", None),
]


def test_normalize_phone(spark):
    df = spark.createDataFrame(PHONES, "p string, c string, want string")
    rows = df.select(normalize_phone(F.col("p"), F.col("c")).alias("got"), "want").collect()
    assert [r.got for r in rows] == [r.want for r in rows]


def test_parse_date_formats(spark):
    import datetime as dt

    values = ["1999-03-07", "1999/03/07", "1999 March 07", "March 1999 07", "1999-03-07 10:00:00",
              "1999-02-30", "junk", None, "1999-3-7"]
    want = [dt.date(1999, 3, 7)] * 5 + [None, None, None, dt.date(1999, 3, 7)]
    assert one_column(spark, values, parse_date) == want


def test_parse_time_of_day(spark):
    got = one_column(spark, ["9:05:01", "25:05:01", "23:59:59", "24:00:00", "NULL", None], parse_time_of_day)
    assert got == ["09:05:01", None, "23:59:59", None, None, None]


def test_parse_date_part(spark):
    got = one_column(spark, ["07", "2.5", "13", "0", "NULL", "7.0", "3.5", None, "1d", " 8 "], parse_date_part)
    assert got == ["7", "2", "13", None, None, "7", "4", None, None, "8"]


def test_digits_and_counts(spark):
    assert one_column(spark, ["??4000000000000007", None, "??"], digits_only) == ["4000000000000007", None, None]
    assert one_column(spark, ["3n9", "abc", "12"], parse_count) == [39, None, 12]


def test_address_helpers(spark):
    def flat(c):
        return drop_last_segment(flatten_lines(c))

    assert one_column(spark, ["1 High St\nUnit 2\nTown", "Town", None], flat) == ["1 High St,Unit 2", "", None]
    assert one_column(spark, ["eeEurope", "Europe", None, "eeeAsia"], lambda c: strip_prefix(c, "ee")) == [
        "Europe", "Europe", None, "eAsia"]


def test_price_and_junk(spark):
    from decimal import Decimal

    assert one_column(spark, ["£9.99", "ZK4P9Q2M7A", "£1,234.50", None, "£3"], parse_price) == [
        Decimal("9.99"), None, None, None, Decimal("3.00")]
    assert one_column(spark, ["see ZK4P9Q2M7A here", "ZK4P9Q2M7", None], null_if_junk) == [None, "ZK4P9Q2M7", None]


def test_flags_and_channels(spark):
    assert one_column(spark, ["Removed", None, "Still_available", "XXXXXXXXXX"], availability_flag) == [
        False, True, True, True]
    assert one_column(spark, ["Web Portal", None, "Kiosk"], sales_channel) == ["Web", "Offline", "Offline"]


def test_a_line_break_at_the_end_is_part_of_the_text(spark):
    assert one_column(spark, ["2.5\n", "2.5"], weight_to_kg) == [None, 2.5]
    assert one_column(spark, ["£12.99\n"], parse_price) == [None]
    broken = "ABCDEF01-2345-6789-ABCD-EF0123456789\n"
    assert one_column(spark, [broken], canonical_uuid) == [broken]


def test_canonical_uuid(spark):
    got = one_column(spark, ["ABCDEF01-2345-6789-ABCD-EF0123456789", "not-a-uuid", None], canonical_uuid)
    assert got == ["abcdef01-2345-6789-abcd-ef0123456789", "not-a-uuid", None]


def test_duration_label(spark):
    df = spark.createDataFrame([(3725 + 3726, 2), (0, 0), (7, 3)], "total long, n long")
    got = [r[0] for r in df.select(duration_label(rounded_mean_micros(F.col("total"), F.col("n")))).collect()]
    assert got == [
        ' "hours": 1 "minutes": 2 "seconds": 5 "milliseconds": 500',
        None,
        ' "hours": 0 "minutes": 0 "seconds": 2 "milliseconds": 333',
    ]


def test_calendar_date(spark):
    import datetime as dt

    df = spark.createDataFrame([("2020", "2", "29"), ("2021", "2", "29"), ("0", "1", "1"), (None, "1", "1")],
                               "y string, m string, d string")
    got = [r[0] for r in df.select(calendar_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None]
