"""The command-line runner."""

import os

import pytest

from actimetry.__main__ import find, main


def test_find_rejects_unknown_and_private_names():
    assert find("trip_count").__name__ == "trip_count"
    with pytest.raises(SystemExit):
        find("no_such_analysis")
    with pytest.raises(SystemExit):
        find("_trips")


def test_runs_an_analysis_to_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "stations")
    assert main(["stations_per_region", sf_small, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5
