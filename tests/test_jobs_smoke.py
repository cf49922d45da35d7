"""Every published job runs on the smallest tables and yields its columns."""

from __future__ import annotations

import inspect

import pytest

from clickmart.plans import jobs

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def test_job_list_is_complete():
    assert len(JOBS) >= 75


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert df.columns and df.count() >= 0
