"""The command-line entry runs a job over a data folder and stores its result."""

from __future__ import annotations

import os

import pytest

from jarsight.__main__ import main
from jarsight.plans import cookie_reports

from .oracle import as_bag, spark_rows


def test_runs_a_job_and_writes_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-scan-summary")
    assert main(["scan_summary", small_dir, out]) == 0
    want = as_bag(spark_rows(cookie_reports.run_scan_summary(spark, small_dir)))
    assert as_bag(spark_rows(spark.read.parquet(out))) == want and sum(want.values()) > 0
    with pytest.raises(Exception):
        main(["scan_summary", small_dir, out])


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere/out"])
