"""The command-line runner lists the jobs and runs one of them."""

from __future__ import annotations

import os

from strata.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in listed}
    assert {"build_daily_summary", "validate_contract", "refresh_by_batch"} <= names
    assert all(len(line.split()) > 1 for line in listed)
    assert set(available_jobs()) == names


def test_run_writes_the_result(spark, small_dir, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "summary")
    assert main(["run", "build_daily_summary", small_dir, "--show", "2", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "rolling_7d_rev" in capsys.readouterr().out
