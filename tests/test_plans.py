"""Physical plan shapes: no Python evaluation, pruned scans, pre-aggregated joins, bounded top-k."""

import io
from contextlib import redirect_stdout

import pytest

from actimetry.jobs import assessments, bikeshare, game_events


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BIKESHARE = [
    "top_cross_region_routes",
    "two_leg_routes",
    "top_empty_station_hours",
    "station_snapshots_at_hour",
    "weekday_start_histogram",
    "peak_station_demand",
    "longest_trips",
]


@pytest.mark.parametrize("name", BIKESHARE)
def test_bikeshare_plans_stay_in_the_jvm(spark, sf_small, name):
    text = plan(getattr(bikeshare, name)(spark, sf_small))
    assert "PythonEval" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(bikeshare.top_empty_stations(spark, sf_small))
    assert "ReadSchema: struct<station_id:bigint,bikes_available:bigint>" in text
    assert "PushedFilters: [IsNotNull(bikes_available), EqualTo(bikes_available,0)" in text


def test_dimension_join_sees_aggregated_trips(spark, sf_small):
    text = plan(bikeshare.top_cross_region_routes(spark, sf_small))
    # The trips are aggregated (partial and final) before the two station lookups.
    first_join = text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[first_join:]
    assert "TakeOrderedAndProject" in text


def test_outages_move_every_snapshot_once(spark, sf_small):
    tree = plan(bikeshare.station_outages(spark, sf_small)).split("\n\n")[0]
    # Snapshots meet by station and day; after that only the runs of each day move.
    assert tree.count("Exchange") == 2
    assert tree.rindex("Generate") < tree.rindex("Exchange")


def test_rankings_do_not_sort_everything(spark, sf_small):
    for name in ("peak_station_demand", "top_roundtrip_stations", "weekday_peak_hours"):
        text = plan(getattr(bikeshare, name)(spark, sf_small))
        assert "TakeOrderedAndProject" in text and "Sort " not in text.split("=====")[0]


def test_exam_and_event_parsing_is_native(spark, sf_small):
    for df in (
        assessments.attempts_per_exam(spark, sf_small),
        game_events.activity_frequency(spark, sf_small),
        game_events.event_profile(spark, sf_small),
    ):
        text = plan(df)
        assert "from_json" in text and "PythonEval" not in text and "ArrowEvalPython" not in text


def test_prefix_scan_windows_grow_from_the_start(spark):
    # Frames reaching "unbounded following" are recomputed per row (quadratic).
    from actimetry.operators.scans import chunk_running_values, keyed_prefix_scan

    df = spark.createDataFrame([("a", i, 1) for i in range(10)], "k string, t int, v int")
    local = chunk_running_values(df, ["k"], ["t"], "v")
    assert "unboundedpreceding" in plan(local).lower()
    for text in (plan(local), plan(keyed_prefix_scan(df, ["k"], ["t"], "v", chunks=2))):
        assert "unboundedfollowing" not in text.lower()
    got = [(r.t, r._local_sum, r._local_later_min) for r in local.orderBy("t").collect()]
    assert got == [(i, i + 1, None if i == 9 else i + 2) for i in range(10)]


def test_analyses_on_landed_attempts_read_pruned_columns(spark, sf_small):
    from actimetry.plans import assessments as a

    landed = assessments.exam_attempts_landed(spark, sf_small)
    stored = spark.read.parquet(landed.inputFiles()[0].rsplit("/", 1)[0])
    text = plan(a.question_position_results(stored))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    # Only the questions array is read: no other attempt field, not the counts.
    assert "user_result" in read_schema and "counts" not in read_schema and "exam_name" not in read_schema
    from_topic = sorted(map(tuple, assessments.question_position_results(spark, sf_small).collect()))
    assert sorted(map(tuple, a.question_position_results(stored).collect())) == from_topic
