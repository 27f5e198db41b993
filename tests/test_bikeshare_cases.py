"""Bike-share analyses on small hand-built trips, stations and snapshots."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

from actimetry.operators.neighbours import nearest
from actimetry.plans import bikeshare as b

UTC = dt.timezone.utc
TRIP = (
    "trip_id bigint, duration_sec bigint, start_date timestamp, start_station_name string, "
    "start_station_id bigint, end_date timestamp, end_station_name string, end_station_id bigint, "
    "bike_number bigint, zip_code string, subscriber_type string"
)
STATION = "station_id bigint, name string, landmark string"
STATUS = "station_id bigint, bikes_available bigint, docks_available bigint, time timestamp"


def t(day, hh, mm=0, ss=0, us=0):
    # June 2024: the 3rd is a Monday, the 7th a Friday, the 8th a Saturday, the 9th a Sunday.
    return dt.datetime(2024, 6, day, hh, mm, ss, us, tzinfo=UTC)


def trip(i, start, end, a="A", b_="B", duration=600, sa=1, sb=2, rider="Subscriber"):
    return (i, duration, start, a, sa, end, b_, sb, i % 3, "94107", rider)


def test_clock_windows(spark):
    rows = [
        trip(1, t(3, 0, 59, 59), t(3, 1, 0, 0)),          # starts before the morning
        trip(2, t(3, 1, 0, 0), t(3, 11, 59, 59)),         # both bounds inclusive
        trip(3, t(3, 9), t(3, 11, 59, 59, 500000)),       # 11:59:59.5 is outside
        trip(4, t(3, 11, 30), t(3, 12, 30)),              # across noon: neither
        trip(5, t(3, 12), t(3, 23, 59, 59)),              # afternoon bounds
        trip(6, t(3, 9), t(5, 10)),                       # multi-day trip still counts
        trip(7, t(3, 13), None),                          # NULL end excludes it
    ]
    trips = spark.createDataFrame(rows, TRIP)
    assert b.morning_trips(trips).first()[0] == 2
    assert b.afternoon_trips(trips).first()[0] == 1


def test_day_classes_need_both_ends(spark):
    rows = [
        trip(1, t(7, 23), t(8, 1)),    # Friday to Saturday: neither
        trip(2, t(9, 23), t(10, 1)),   # Sunday to Monday: neither
        trip(3, t(7, 9), t(10, 9)),    # Friday to Monday: weekday
        trip(4, t(8, 9), t(9, 9)),     # Saturday to Sunday: weekend
        trip(5, None, t(3, 9)),        # NULL start: neither
    ]
    trips = spark.createDataFrame(rows, TRIP)
    assert [r.trip_id for r in b.weekday_trip_hours(trips).collect()] == [3]
    assert [r.trip_id for r in b.weekend_trip_hours(trips).collect()] == [4]
    r = b.weekday_trip_hours(trips).first()
    assert (r.start_hour, r.end_hour) == (9.0, 9.0)


def test_durations_share_and_longest(spark):
    rows = [
        trip(1, t(3, 9), t(3, 9, 30), duration=1800),
        trip(2, t(3, 9), t(3, 9, 31), duration=1801),
        trip(3, t(3, 9), t(3, 9, 31), duration=None),
        trip(4, t(4, 9), t(4, 10), duration=1801),
    ]
    trips = spark.createDataFrame(rows, TRIP)
    assert b.short_trip_share(trips).first().percentage == 25.0
    assert sorted(r.trip_id for r in b.longest_trips(trips).collect()) == [2, 4]
    assert b.longest_trips(trips).first().duration_hour == 1801 / 3600
    durations = [r.trip_duration_min for r in b.weekday_trip_durations(trips).collect()]
    assert durations[:3] == [1801 / 60, 1801 / 60, 30.0] and durations[3] is None
    empty = spark.createDataFrame([], TRIP)
    assert b.longest_trips(empty).count() == 0
    assert b.short_trip_share(empty).first().percentage is None


def test_region_routes_drop_unknown_and_null_landmarks(spark):
    stations = spark.createDataFrame(
        [(1, "A", "North"), (2, "B", "South"), (3, "B", "South"), (4, "C", None), (5, "D", "North")], STATION
    )
    rows = [
        trip(1, t(3, 9), t(3, 10), "A", "B", sa=1, sb=2),
        trip(2, t(3, 9), t(3, 10), "A", "B", sa=1, sb=3),   # another id, same name
        trip(3, t(3, 9), t(3, 10), "A", "C", sa=1, sb=4),   # NULL landmark: dropped
        trip(4, t(3, 9), t(3, 10), "A", "X", sa=1, sb=99),  # unknown id: dropped
        trip(5, t(3, 9), t(3, 10), "A", "D", sa=1, sb=5),   # same region
    ]
    trips = spark.createDataFrame(rows, TRIP)
    cross = [tuple(r) for r in b.top_cross_region_routes(trips, stations).collect()]
    assert cross == [(2, "A", "B", "North", "South")]
    intra = [tuple(r) for r in b.top_intra_region_routes(trips, stations).collect()]
    assert intra == [(1, "A", "D", "North", "North")]
    unmatched = {tuple(r) for r in b.unmatched_station_references(trips, spark.createDataFrame([], STATUS), stations).collect()}
    assert unmatched == {("trips.end", 99, 1)}


def test_two_leg_routes_match_all_pairs(spark):
    names = ["A", "B", "C", "D", "E"]
    rows, i = [], 0
    # Route counts chosen to produce ties, loops, round trips and a dead end.
    counts = {("A", "B"): 3, ("B", "A"): 3, ("B", "C"): 2, ("A", "A"): 4, ("C", "D"): 1, ("D", "E"): 3,
              ("B", "D"): 2, ("E", "B"): 1, ("C", "B"): 2}
    for (x, y), n in counts.items():
        for _ in range(n):
            i += 1
            rows.append(trip(i, t(3, 9), t(3, 10), x, y))
    trips = spark.createDataFrame(rows, TRIP)
    for k in (1, 2, 3, 5, 8):
        got = [tuple(r) for r in b.two_leg_routes(trips, k).collect()]
        triples = [
            (a, via, c, (counts[(a, via)] + counts[(via, c)]) / 2)
            for (a, via), (v2, c) in itertools.product(counts, counts)
            if via == v2
        ]
        want = sorted(triples, key=lambda r: (-r[3], r[0], r[1], r[2]))[:k]
        assert got == want
    assert all(n in names for r in b.two_leg_routes(trips, 3).collect() for n in r[:3])


def test_snapshot_rankings(spark):
    stations = spark.createDataFrame([(1, "A", "N"), (2, "B", "N"), (3, "B", "N")], STATION)
    rows = [
        (1, 0, 5, t(3, 8)), (1, 0, 5, t(3, 8)),          # repeated snapshot counts twice
        (2, 0, 5, t(3, 8)), (3, 0, 5, t(3, 8)),          # two ids sharing a name merge
        (9, 0, 5, t(3, 8)),                              # unknown id
        (1, None, 5, t(3, 9)),                           # NULL is not empty
        (2, 3, 0, t(8, 9)),                              # full, on a Saturday
    ]
    status = spark.createDataFrame(rows, STATUS)
    assert [tuple(r) for r in b.top_empty_stations(status, stations).collect()] == [(1, "A", 2), (2, "B", 1), (3, "B", 1)]
    assert [tuple(r) for r in b.top_empty_station_hours(status, stations).collect()] == [(8, "A", 2), (8, "B", 2)]
    assert [tuple(r) for r in b.weekday_empty_hours(status).collect()] == [(8, 5)]
    assert [tuple(r) for r in b.top_full_stations(status, stations).collect()] == [(2, "B", 1)]
    assert b.weekday_full_hours(status).count() == 0
    snaps = Counter((r.hour, r.name) for r in b.station_snapshots_at_hour(status, stations, (8, 9), 1).collect())
    assert snaps == Counter({(8, "A"): 1, (9, "A"): 1})
    avail = {(r.station_id, r.hour): tuple(r)[2:] for r in b.station_hour_availability(status).collect()}
    assert avail[(1, 8)] == (2, 0, 0.0, 1.0)
    assert avail[(1, 9)] == (1, None, None, 0.0)


def test_outages_end_with_the_next_observation(spark):
    rows = [
        (1, 0, 5, t(3, 23, 50)), (1, 0, 5, t(4, 0, 10)), (1, 2, 5, t(4, 0, 20)),  # across midnight
        (1, None, 0, t(4, 0, 15)),                                               # says nothing about bikes
        (1, 3, 5, t(4, 0, 10)),                                                  # same time as an empty row
        (1, 0, 5, t(6, 8)),                                                      # not over yet
    ]
    found = b.station_outages(spark.createDataFrame(rows, STATUS)).where("kind = 'empty'").orderBy("outage_start")
    ends = [(r.observation_count, r.outage_end is None) for r in found.collect()]
    assert ends == [(2, False), (1, True)]


def test_outages_with_repeated_and_odd_rows(spark):
    draw = random.Random(3)
    counts = (0, 0, 1, 4, None)
    rows = [(draw.choice((1, 2, None)), draw.choice(counts), draw.choice(counts), t(draw.randint(3, 6), draw.randrange(24))) for _ in range(400)]
    rows += rows[::3]
    expected = Counter()
    for column, kind in ((1, "empty"), (2, "full")):
        for station in (1, 2, None):
            seen = {}
            for row in rows:
                if row[0] == station and row[column] is not None:
                    seen[row[3]] = seen.get(row[3], False) or row[column] == 0
            times = sorted(seen)
            for out, run in itertools.groupby(times, seen.get):
                run = list(run)
                after = times.index(run[-1]) + 1
                if out:
                    expected[station, kind, run[0], times[after] if after < len(times) else None, len(run)] += 1
    rows += [(9, 0, None, None), (9, 0, None, None)]  # without a time, both are one observation
    expected[9, "empty", None, None, 1] += 1
    found = b.station_outages(spark.createDataFrame(rows, STATUS)).collect()
    aware = lambda time: time and time.astimezone(UTC)
    assert Counter((r.station_id, r.kind, aware(r.outage_start), aware(r.outage_end), r.observation_count) for r in found) == expected


def test_forecast_ignores_the_days_it_predicts(spark):
    # Station 1 starts two trips on Monday the 3rd at 9; the last day of the table is four weeks later.
    early = [trip(i, t(3, 9), t(3, 10)) for i in (1, 2)]
    late = [trip(9, t(3, 9) + dt.timedelta(days=28), None, sa=7)]
    found = b.station_demand_forecast(spark.createDataFrame(early + late, TRIP)).collect()
    assert len(found) == 28 * 24 and {r.station_id for r in found} == {1}
    assert sum(r.expected_departures for r in found) == 2.0 * 20
    assert b.station_demand_forecast(spark.createDataFrame(late, TRIP)).count() == 0
    assert b.station_demand_forecast(spark.createDataFrame([], TRIP)).count() == 0


def test_nearest_places_against_all_pairs(spark):
    draw = random.Random(5)
    places = [(i, 37 + draw.random() / 5, -122 + draw.random() / 5) for i in range(30)]
    places += [(100, 0.0, 179.999), (101, 0.0, -179.999), (102, 89.99, 0.0), (103, 89.99, 180.0)]

    def km(p, q):
        (la, lo), (lb, lp) = (map(math.radians, x[1:]) for x in (p, q))
        return 6371 * 2 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2))

    found = nearest(spark.createDataFrame(places, "id bigint, lat double, long double"), 2).collect()
    want = {(p[0], q[0]) for p in places for q in sorted((q for q in places if q != p), key=lambda q: km(p, q))[:2]}
    assert {(r.id, r.neighbour_id) for r in found} == want and len(found) == 2 * len(places)
    assert nearest(spark.createDataFrame(places[:1], "id bigint, lat double, long double"), 2).count() == 0
