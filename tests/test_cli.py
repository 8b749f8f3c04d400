"""The command-line runner."""

import pytest

from starloom.__main__ import job_names, main


def test_every_job_is_offered():
    names = set(job_names())
    assert {"sales_by_month", "build_star", "stream_order_ingest", "late_sale_records"} <= names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_into_a_new_location(spark, data_root, scratch):
    out = f"{scratch}/monthly"
    main(["sales_by_month", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == 12
    with pytest.raises(Exception):
        main(["sales_by_month", f"{data_root}/sf0.001", "--output", out])
