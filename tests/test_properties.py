"""Property checks: cleaners never fail on any text, repairs never change row counts."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.plans import loads
from starloom.plans.star import repair_orphan_keys
from starloom.sources.tables import PRODUCT_ROWS, SALE_TIME_ROWS, USER_RECORDS

TEXT = st.one_of(
    st.none(),
    st.text(max_size=24),
    st.text(alphabet=string.digits + " .x-/:kgmloz", max_size=12),
    st.sampled_from(["NULL", "", "N/A", "GGB", "Removed", "12 x 100g", "1999-02-30", "25:00:00"]),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def rows_of(schema, draw_rows):
    names = schema.fieldNames()
    return [tuple(i if n in ("index", "row_index") else r[j % len(r)] for j, n in enumerate(names))
            for i, r in enumerate(draw_rows)]


@SETTINGS
@given(st.lists(st.lists(TEXT, min_size=12, max_size=12), min_size=1, max_size=8))
def test_cleaners_never_raise(spark, rows):
    for schema, cleaner in ((USER_RECORDS, loads.load_users), (PRODUCT_ROWS, loads.load_products),
                            (SALE_TIME_ROWS, loads.load_date_times)):
        df = spark.createDataFrame(rows_of(schema, rows), schema)
        out = cleaner(df).collect()
        assert len(out) <= len(rows)


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.sampled_from(list("abcde"))), min_size=0, max_size=30),
    st.lists(st.sampled_from(list("abcxyz")), min_size=0, max_size=10),
)
def test_repair_keeps_row_count_and_leaves_no_orphans(spark, fact_keys, dim_keys):
    fact = spark.createDataFrame([(k, k, i) for i, k in enumerate(fact_keys)],
                                 "date_uuid string, user_uuid string, n int")
    dim = spark.createDataFrame([(k,) for k in dim_keys], "date_uuid string")
    users = dim.withColumnRenamed("date_uuid", "user_uuid")
    fixed = repair_orphan_keys(fact, dim, users)
    assert fixed.count() == len(fact_keys)
    left = fixed.where(F.col("date_uuid").isNotNull()).join(dim, "date_uuid", "left_anti")
    assert left.count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=1, max_value=13), st.integers(min_value=0, max_value=2**16))
def test_reports_do_not_depend_on_partitioning(spark, data_root, partitions, seed):
    from starloom.plans import reports
    from starloom.plans.star import Star
    from tests.conftest import row_multiset

    base = Star.from_dir(spark, f"{data_root}/sf0.001")
    shuffled = Star(
        spark, base.sources,
        orders=base.orders.orderBy(F.rand(seed)).repartition(partitions),
        dim_date_times=base.dates.repartition(partitions + 1),
    )
    for report in (reports.sales_by_month, reports.sales_velocity_by_month, reports.customer_lifetime_sales):
        arg = shuffled.dim_date_times if report is reports.sales_velocity_by_month else shuffled
        ref = base.dim_date_times if report is reports.sales_velocity_by_month else base
        assert row_multiset(report(arg).collect()) == row_multiset(report(ref).collect())
