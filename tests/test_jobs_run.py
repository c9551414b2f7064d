"""Every job runs over the odd tables (nulls, repeated rows, repeated keys)
and gives the same columns there as on the regular small tables."""

from __future__ import annotations

import inspect
import os

import pytest

from headline_analytics.plans import jobs

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, data_root, name):
    job = getattr(jobs, name)
    odd = job(spark, os.path.join(data_root, "odd"))
    odd.write.format("noop").mode("overwrite").save()
    regular = job(spark, os.path.join(data_root, "sf0.001"))
    assert odd.schema.simpleString() == regular.schema.simpleString()
