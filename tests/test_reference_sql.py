"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import duckdb
import pytest

from starloom import jobs
from starloom.plans.sql import jobs_with_reference_sql, reference_sql
from tests.conftest import RAW_TABLES, row_multiset

DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for name in DATASETS:
        con = duckdb.connect()
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{name}/{t}.parquet')")
        cons[name] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job", jobs_with_reference_sql())
def test_job_matches_reference_sql(spark, data_root, duck, job, dataset):
    df = getattr(jobs, job)(spark, f"{data_root}/{dataset}")
    rel = duck[dataset].sql(reference_sql(job))
    assert df.columns == rel.columns
    assert row_multiset(df.collect()) == row_multiset(rel.fetchall())
