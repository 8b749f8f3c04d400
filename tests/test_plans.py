"""Physical plans: cleaners stay narrow and JVM-side, and scans are pruned."""

import pytest

from starloom import jobs
from starloom.plans.star import Star


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["users", "cards", "products", "orders", "dates"])
def test_cleaners_have_no_shuffle_and_no_python(spark, data_root, table):
    plan = plan_text(getattr(Star.from_dir(spark, f"{data_root}/sf0.01"), table))
    assert "order_rows" in plan or table != "orders"
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_report_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.country_sales_by_store_type(spark, f"{data_root}/sf0.01")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text or "pushedFilters" in text.lower()
    fact_scan = [line for line in text.splitlines() if "order_rows.parquet" in line]
    assert fact_scan, text
    assert all("first_name" not in line and "leftover_1" not in line for line in fact_scan)


@pytest.mark.parametrize("job", ["sales_by_month", "customer_lifetime_sales", "foreign_key_report", "sales_velocity"])
def test_reports_use_no_python_workers(spark, data_root, job):
    plan = plan_text(getattr(jobs, job)(spark, f"{data_root}/sf0.01"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", ["repair_orphan_keys", "drop_orphan_orders", "find_orphan_sales", "duplicate_stores_audit"])
def test_planning_repairs_and_audits_runs_nothing(spark, data_root, job):
    spark.sparkContext.setJobGroup("planning", job)
    getattr(jobs, job)(spark, f"{data_root}/sf0.01")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("tests", "tests")
    # Reading the schema of a Parquet file is a job of one task; nothing else may run.
    infos = [spark.sparkContext.statusTracker().getJobInfo(j) for j in started]
    assert all(len(i.stageIds) == 1 for i in infos if i)
