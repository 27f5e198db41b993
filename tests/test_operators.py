"""Histogram, profile, shares and rankings against plain Python on rows built here."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from actimetry.operators.histogram import equal_width_histogram
from actimetry.operators.profile import profile_columns
from actimetry.operators.ranking import rows_at_extreme, top_k
from actimetry.operators.shares import percentage_where


def _histogram(spark, values, bins=24):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return sorted(tuple(r) for r in equal_width_histogram(df, "x", bins).collect())


@pytest.mark.parametrize(
    "values",
    [
        [0.0, 1.0, 2.0, 3.0, 24.0],                    # values on edges and at the maximum
        [5.0, 5.0, 5.0],                               # constant column
        [0.0, 0.1, 23.9833, 7.5, None, 12.0, 12.0],    # NULL skipped, empty bins
        [i / 60 for i in range(0, 24 * 60, 7)],        # fractional hours
        [random.Random(3).uniform(-5, 5) for _ in range(500)],
    ],
)
def test_histogram_matches_numpy(spark, values):
    got = _histogram(spark, values)
    present = np.array([v for v in values if v is not None])
    counts, edges = np.histogram(present, bins=24)
    assert [r[0] for r in got] == list(range(24))
    assert [r[3] for r in got] == counts.tolist()
    assert np.allclose([r[1] for r in got], edges[:-1])
    assert np.allclose([r[2] for r in got], edges[1:])


def test_histogram_of_nothing_has_no_rows(spark):
    assert _histogram(spark, [None, None]) == []
    assert _histogram(spark, []) == []


def test_profile_matches_counting(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["a", "b", "b", None]), rng.choice(["x", "y"]), None, rng.choice(["é", "z", "Z"]))
        for _ in range(200)
    ]
    rows += [("a", "x", None, "é")] * 3
    df = spark.createDataFrame(rows, "p string, q string, empty string, `odd-name` string")
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(df, ["p", "q", "empty", "odd-name"]).collect()}
    for i, name in enumerate(["p", "q", "empty", "odd-name"]):
        values = [r[i] for r in rows if r[i] is not None]
        counts = Counter(values)
        if counts:
            top_n = max(counts.values())
            top = min(v for v, n in counts.items() if n == top_n)
            want = (len(values), len(counts), top, top_n)
        else:
            want = (0, 0, None, None)
        assert got[name] == want


def test_profile_of_empty_input_lists_every_column(spark):
    df = spark.createDataFrame([], "a string, b string")
    rows = sorted(tuple(r) for r in profile_columns(df, ["a", "b"]).collect())
    assert rows == [("a", 0, 0, None, None), ("b", 0, 0, None, None)]


def test_percentage_counts_nulls_in_denominator(spark):
    df = spark.createDataFrame([(10.0,), (40.0,), (None,), (30.0,)], "m double")
    assert percentage_where(df, F.col("m") <= 30).first().percentage == 50.0
    empty = spark.createDataFrame([], "m double")
    assert percentage_where(empty, F.col("m") <= 30).first().percentage is None


def test_extremes_keep_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, None)], "id int, v int")
    assert sorted(r.id for r in rows_at_extreme(df, "v", "max").collect()) == [2, 3]
    assert [r.id for r in rows_at_extreme(df, "v", "min").collect()] == [1]


def test_top_k_breaks_ties_by_keys(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "k string, n int")
    got = [r.k for r in top_k(df, 3, [F.desc("n"), F.asc("k")]).collect()]
    assert got == ["c", "a", "b"]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
        min_size=1,
        max_size=60,
    ),
    st.integers(min_value=1, max_value=30),
)
def test_histogram_matches_numpy_on_random_values(spark, values, bins):
    present = np.array([v for v in values if v is not None], dtype=float)
    got = _histogram(spark, values, bins)
    if present.size == 0:
        assert got == []
        return
    counts, edges = np.histogram(present, bins=bins)
    assert [r[3] for r in got] == counts.tolist()
    assert np.allclose([r[1] for r in got], edges[:-1]) and np.allclose([r[2] for r in got], edges[1:])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-3, 3)), min_size=1, max_size=80),
    st.integers(min_value=1, max_value=9),
)
def test_prefix_scan_matches_running_sums(spark, steps, chunks):
    from actimetry.operators.scans import keyed_prefix_scan

    rows = [(key, i, value) for i, (key, value) in enumerate(steps)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {r.t: (r.prefix_sum, r.later_min) for r in keyed_prefix_scan(df, ["k"], ["t"], "v", chunks).collect()}
    for key in {k for k, _ in steps}:
        seq = [(t, v) for k, t, v in rows if k == key]
        sums, running = [], 0
        for _, v in seq:
            running += v
            sums.append(running)
        for i, (t, _) in enumerate(seq):
            later = min(sums[i + 1:]) if i + 1 < len(sums) else None
            assert got[t] == (sums[i], later)


def test_hot_key_spreads_over_chunks(spark):
    from actimetry.operators.scans import CHUNK, assign_chunks

    # One key holds 90% of the rows.
    rows = [("hot" if i % 10 else f"k{i}", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, t int")
    sizes = {r[CHUNK]: r["count"] for r in assign_chunks(df, ["k"], ["t"], 8).groupBy(CHUNK).count().collect()}
    hot_chunks = assign_chunks(df, ["k"], ["t"], 8).where("k = 'hot'").select(CHUNK).distinct().count()
    assert hot_chunks >= 6
    assert max(sizes.values()) < 4000 / 4


def test_activity_frequency_matches_pandas(spark):
    import pandas as pd

    from actimetry.plans.game_events import activity_frequency

    rng = random.Random(9)
    rows = [
        (
            rng.choice(["h1", "h2", None]),
            rng.choice(["purchase", "sell", None]),
            rng.choice(["sword", "shield", None]),
            rng.choice(["wood", "metal", None]),
        )
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "Host string, event_type string, item string, item_type string")
    got = [tuple(r) for r in activity_frequency(df).collect()]
    frame = pd.DataFrame(rows, columns=["Host", "event_type", "item", "item_type"]).dropna()
    want = frame.groupby(["Host", "event_type", "item", "item_type"]).size().reset_index(name="frequency")
    assert got == [tuple(r) for r in want.itertuples(index=False)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=60),
    st.integers(min_value=1, max_value=7),
)
def test_last_before_matches_brute_force(spark, items, chunks):
    from actimetry.operators.scans import keyed_last_before

    rows = [(key, i, value) for i, (key, value) in enumerate(items)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {r.t: r.last_before for r in keyed_last_before(df, ["k"], ["t"], "v", chunks).collect()}
    for key, t, _ in rows:
        earlier = [v for k, u, v in rows if k == key and u < t and v is not None]
        assert got[t] == (earlier[-1] if earlier else None)
