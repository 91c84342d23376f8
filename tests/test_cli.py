"""The command-line runner writes a job's result and never writes over an existing path."""

import pytest

from tests.conftest import tables
from tidysales.__main__ import jobs, main


def test_runner_lists_jobs_and_writes_output(spark, scratch):
    assert {"oil_derivative_sales", "monthly_product_totals", "streaming_quarantine"} <= set(jobs())
    out = f"{scratch}/out"
    assert main(["null_cell_profile", tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        main(["null_cell_profile", tables("sf0.001"), "--out", out])
