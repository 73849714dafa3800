"""Every job runs on the copy of the tables with NULLs, repeated rows and repeated keys."""

import inspect
import os

import pytest

from copperline import jobs

NAMES = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name not in ("models", "newest_publication")
]


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy")
    df = getattr(jobs, name)(spark, folder)
    df.write.format("noop").mode("overwrite").save()


def test_refresh_run_log_on_history(spark, data_root):
    row = jobs.refresh_run_log(spark, f"{data_root}/sf0.01").collect()
    assert len(row) == 1
    r = row[0]
    assert r["id"] == 44 and r["status"] == "failure"
    parts = r["error_message"].split("; ")
    months = [p[:7] for p in parts]
    assert months == sorted(months, reverse=True) and all(p[7:9] == ": " for p in parts)
