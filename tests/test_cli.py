"""The command-line entry point runs reports and jobs into new folders."""

from __future__ import annotations

import contextlib
import io
import os

from reelpulse.__main__ import main


def test_list_and_run_a_report_and_a_job(spark, data_dir, tmp_out):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["--list"]) == 0
    names = buf.getvalue().split()
    assert "user_metrics" in names and "delete_users" in names and "run_job" not in names
    root = f"{data_dir}/sf0.001"
    out = os.path.join(tmp_out, "um")
    with contextlib.redirect_stdout(io.StringIO()):
        assert main(["user_metrics", "--input", root, "--output", out, "--as-of", "2025-12-31 23:59:59"]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{root}/users.parquet").count()
    job = os.path.join(tmp_out, "job")
    with contextlib.redirect_stdout(io.StringIO()):
        assert main(["delete_users", "--input", root, "--output", job]) == 0
    assert sorted(os.listdir(job)) == ["comments", "profiles", "report", "users", "watch_history", "watchlist"]
