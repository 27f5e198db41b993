"""Flow shares against a dense matrix, and communities against every single move. Trips are made up."""

import random
from collections import Counter, defaultdict

import numpy as np

from actimetry.plans import station_network

TRIP = "start_station_id long, end_station_id long"


def table(spark, pairs):
    return spark.createDataFrame(pairs, TRIP)


def dense_shares(pairs, follow=0.85):
    pairs = [p for p in pairs if None not in p]
    ids = sorted({s for p in pairs for s in p})
    chances = np.zeros((len(ids), len(ids)))
    for a, b in pairs:
        chances[ids.index(a), ids.index(b)] += 1
    for row in chances:
        row[:] = row / row.sum() if row.sum() else 1 / len(ids)
    shares = np.full(len(ids), 1 / len(ids))
    for _ in range(500):
        shares = follow * shares @ chances + (1 - follow) / len(ids)
    return dict(zip(ids, shares, strict=True))


def test_flow_shares_equal_the_dense_matrix(spark):
    draw = random.Random(3)
    # A ring, which mixes slowly, a station without departures, round trips and unknown ends.
    pairs = [(i, (i + 1) % 12) for i in range(12)] + [(3, 99), (5, 5), (5, 5), (None, 4), (4, None)]
    pairs += [(draw.randrange(20, 30), draw.randrange(20, 30)) for _ in range(60)]
    found = {r.station_id: r.flow_share for r in station_network.flow_shares(table(spark, pairs)).collect()}
    expected = dense_shares(pairs)
    assert found.keys() == expected.keys()
    assert max(abs(found[s] - expected[s]) for s in expected) < 1e-11
    assert min(found.values()) > 0


def test_no_trips_give_no_stations(spark):
    nothing = table(spark, [(None, 1)])
    areas = spark.createDataFrame([], "station_id long, area string")
    assert station_network.flow_shares(nothing).collect() == []
    assert station_network.communities(nothing, areas).collect() == []


def quality(ties, group):
    whole = sum(ties.values())
    inside, strength = Counter(), Counter()
    for (a, b), n in ties.items():
        inside[group[a]] += n * (group[a] == group[b])
        strength[group[a]] += n
        strength[group[b]] += n
    return sum(inside[g] / whole - (strength[g] / (2 * whole)) ** 2 for g in strength)


def test_communities_find_planted_groups_and_no_move_improves_them(spark):
    draw = random.Random(5)
    planted = {s: s % 3 for s in range(1, 16)}
    pairs = []
    for _ in range(500):
        a, b = draw.choice(list(planted)), draw.choice(list(planted))
        if planted[a] == planted[b] or draw.random() < 0.1:
            pairs.append((a, b))
    # Areas that know nothing of the planted groups for some stations, and nothing at all for others.
    areas = spark.createDataFrame([(s, "north" if s < 4 else None) for s in range(1, 9)], "station_id long, area string")
    found = station_network.communities(table(spark, [*pairs, (None, 1)]), areas).collect()
    group = {r.station_id: r.community for r in found}
    assert len({(planted[s], g) for s, g in group.items()}) == 3
    assert all(min(s for s in group if group[s] == g) == g for g in group.values())

    ties = Counter(tuple(sorted(p)) for p in pairs if p[0] != p[1])
    best = quality(ties, group)
    for station in group:
        for target in {*group.values(), -1}:
            assert quality(ties, {**group, station: target}) <= best + 1e-9
    inside, total = defaultdict(int), defaultdict(int)
    for (a, b), n in ties.items():
        for s in (a, b):
            total[s] += n
            inside[s] += n * (group[a] == group[b])
    assert all(abs(r.inside_share - inside[r.station_id] / total[r.station_id]) < 1e-12 for r in found)
