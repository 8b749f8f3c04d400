"""Frame operators and key checks on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from starloom.functions.business import rounded_ratio
from starloom.operators.conform import conform, type_violations
from starloom.operators.frames import (
    attach_grand_total,
    drop_all_null_rows,
    flag_duplicates,
    kept,
    mark_reject,
    next_event_gap,
    null_sentinels,
    percent_of_total,
    rejected,
    top_per_group,
    union_by_name,
)
from starloom.operators.integrity import (
    check_foreign_key,
    check_primary_key,
    drop_orphans,
    find_orphans,
    null_orphan_keys,
)


def keys_case(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, k string")
    dim = spark.createDataFrame([("a",), ("a",)], "k string")
    return fact, dim


def test_find_orphans_includes_null_keys(spark):
    fact, dim = keys_case(spark)
    assert sorted(r.id for r in find_orphans(fact, dim, "k").collect()) == [2, 3]


def test_null_orphan_keys_keeps_every_row(spark):
    fact, dim = keys_case(spark)
    out = {r.id: r.k for r in null_orphan_keys(fact, dim, "k").collect()}
    assert out == {1: "a", 2: None, 3: None}


def test_drop_orphans_keeps_null_keys(spark):
    fact, dim = keys_case(spark)
    assert sorted(r.id for r in drop_orphans(fact, dim, "k").collect()) == [1, 3]


def test_primary_and_foreign_key_checks(spark):
    fact, dim = keys_case(spark)
    assert [(r.k, r.rows) for r in check_primary_key(dim, "k").collect()] == [("a", 2)]
    with_null = dim.union(spark.createDataFrame([(None,)], "k string"))
    got = sorted((r.k is None, r.k, r.rows) for r in check_primary_key(with_null, "k").collect())
    assert got == [(False, "a", 2), (True, None, 1)]
    assert [(r.k, r.fact_rows) for r in check_foreign_key(fact, dim, "k").collect()] == [("b", 1)]


def test_flag_duplicates_null_equal(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "y", 1)], "id int, a string, b int")
    out = {r.id: r.is_duplicate for r in flag_duplicates(df, ["a", "b"]).collect()}
    assert out == {1: True, 2: True, 3: False}


def test_flag_duplicates_hot_null_group(spark):
    rows = [(i, None) for i in range(500)] + [(1000, "z"), (1001, "y"), (1002, "y")]
    df = spark.createDataFrame(rows, "id int, a string").repartition(7)
    out = flag_duplicates(df, ["a"])
    assert out.count() == 503
    assert sorted(r.id for r in out.where("NOT is_duplicate").collect()) == [1000]


def test_next_event_gap_matches_closed_form(spark):
    df = spark.createDataFrame(
        [("d1", 36000), ("d1", 36000), ("d1", 39725), ("d2", 28800), ("d2", 32526), ("d3", 5)],
        "day string, t int",
    ).distinct()
    gaps = next_event_gap(df, ["day"], F.col("t")).where(F.col("gap").isNotNull())
    total = gaps.agg(F.sum("gap"), F.count("gap")).first()
    assert (total[0], total[1]) == (3725 + 3726, 2)


def test_top_per_group_and_percent(spark):
    df = spark.createDataFrame([("y1", 2, 10.0), ("y1", 10, 10.0), ("y1", 3, 5.0), ("y2", 1, 1.0)],
                               "g string, m int, s double")
    best = top_per_group(df, ["g"], [F.col("s").desc(), F.col("m").asc()], k=1)
    assert sorted((r.g, r.m) for r in best.collect()) == [("y1", 2), ("y2", 1)]
    pct = {r.m: r.p for r in percent_of_total(df, "s", "p").collect()}
    assert round(sum(pct.values()), 9) == 100.0
    assert attach_grand_total(df, "s", "t").select("t").distinct().first()[0] == 26.0


def test_null_handling_and_rejects(spark):
    df = spark.createDataFrame([("NULL", ""), ("a", None), (None, None)], "x string, y string")
    cleaned = null_sentinels(df, ["NULL", ""])
    assert cleaned.where(F.col("x").isNull() & F.col("y").isNull()).count() == 2
    assert drop_all_null_rows(cleaned, ["x", "y"]).count() == 1
    marked = mark_reject(cleaned, F.col("x").isNull(), "no_x")
    marked = mark_reject(marked, F.col("y").isNull(), "no_y")
    assert kept(marked).count() == 0
    assert sorted(r._reject for r in rejected(marked).collect()) == ["no_x", "no_x", "no_y"]


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "p")], "id int, x string")
    b = spark.createDataFrame([("q", 2)], "y string, id int")
    out = union_by_name([a, b]).orderBy("id").collect()
    assert [(r.id, r.x, r.y) for r in out] == [(1, "p", None), (2, None, "q")]


def test_conform_modes_and_violations(spark):
    df = spark.createDataFrame([("abc", "0a1b2c3d-0000-0000-0000-000000000000"), ("abcdef", "nope")],
                               "name string, id string")
    spec = {"name": ("varchar", 4), "id": ("uuid", None)}
    bad = sorted((r.column_name, r.value, r.problem) for r in type_violations(df, "t", spec).collect())
    assert bad == [("id", "nope", "not_uuid"), ("name", "abcdef", "longer_than_4")]
    nulled = conform(df, spec, "null").collect()
    assert [(r.name, r.id) for r in nulled][1] == (None, None)
    assert conform(df, spec, "report").count() == 2


def test_conform_fail_mode_stops_the_job(spark):
    import pytest

    df = spark.createDataFrame([("abcdef",)], "name string")
    with pytest.raises(Exception, match="fails its warehouse type"):
        conform(df, {"name": ("varchar", 4)}, "fail").collect()


def test_orphan_repair_same_with_broadcast_and_shuffle(spark):
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(["a", "b", None, "c", "b", "a"])], "id int, k string")
    dim = spark.createDataFrame([("a",), ("a",), ("c",), ("z",)], "k string")
    for limit in ("-1", "10m"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        fixed = {r.id: r.k for r in null_orphan_keys(fact, dim, "k").collect()}
        assert fixed == {0: "a", 1: None, 2: None, 3: "c", 4: None, 5: "a"}, limit
        kept_ids = sorted(r.id for r in drop_orphans(fact, dim, "k").collect())
        assert kept_ids == [0, 2, 3, 5], limit
        orphan_ids = sorted(r.id for r in find_orphans(fact, dim, "k").collect())
        assert orphan_ids == [1, 2, 4], limit
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ratios_round_once(spark):
    pairs = [("12.3449996", 1), ("12.345", 1), ("-12.345", 1), ("1", 8), ("5", 0), (None, 1)]
    df = spark.createDataFrame(pairs, "a string, b int").select(F.col("a").cast("decimal(20,7)").alias("a"), "b")
    assert [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()] == [
        12.34, 12.35, -12.35, 0.13, None, None,
    ]
