"""Every job function runs on the smallest tables and returns its columns."""

import inspect

import pytest

from actimetry.jobs import assessments, bikeshare, game_events

JOBS = [
    (module.__name__.rsplit(".", 1)[1], name, fn)
    for module in (bikeshare, assessments, game_events)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == module.__name__
]


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_job_runs(spark, sf_small, module, name, job):
    df = job(spark, sf_small)
    assert df.columns
    df.collect()


def test_every_job_is_documented():
    assert len(JOBS) >= 70
    assert all(job.__doc__ for _, _, job in JOBS)
