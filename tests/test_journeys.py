"""Journeys by bus against hand cases and a search that follows every ride on its own."""

from __future__ import annotations

import random

from headway.operators.journeys import access_times, latest_boarding

KINDS = ("school", "park")
BY = 540.0


def clock(minute):
    return f"{minute // 60:02d}:{minute % 60:02d}:00"


def needed(spark, calls, walks, goals, stops):
    """``calls``: (trip, sequence, stop, minute); ``goals``: {stop: kinds}."""
    trips = spark.createDataFrame([(t,) for t in sorted({c[0] for c in calls if c[0] != "other"})], "trip_id string")
    times = spark.createDataFrame([(t, str(n), s, clock(m)) for t, n, s, m in calls], "trip_id string, stop_sequence string, stop_id string, departure_time string")
    ways = spark.createDataFrame(walks, "stop_a string, stop_b string, distance_m double")
    at = spark.createDataFrame([(s, *[k in goals.get(s, ()) for k in KINDS]) for s in stops], "stop_id string, school boolean, park boolean")
    boarding = latest_boarding(trips, times, ways, at, KINDS, BY)
    rows = access_times(at, at, boarding, KINDS, BY).collect()
    assert len(rows) == len(stops) * len(KINDS)
    return {(r.stop_id, r.layer): r.minutes_needed for r in rows}


def every_ride(calls, walks, goals, stops):
    """The same by trying all pairs of calls of a trip until nothing changes."""
    trips = {}
    for t, n, s, m in calls:
        trips.setdefault(t, []).append((n, s, m))
    walk = {(s, s): 0.0 for s in {c[2] for c in calls}} | {(a, b): d / 80 for a, b, d in walks} | {(b, a): d / 80 for a, b, d in walks}
    out = {}
    for kind in KINDS:
        best, before = {}, None
        while before != best:
            before = dict(best)
            for ride in trips.values():
                for n1, s1, m1 in ride:
                    for n2, s2, m2 in ride:
                        ends = m2 <= BY and kind in goals.get(s2, ())
                        if n2 > n1 and m2 >= m1 and (ends or any(a == s2 and b in before and m2 + w <= before[b] for (a, b), w in walk.items())):
                            best[s1] = max(best.get(s1, -1), m1)
        for s in stops:
            out[s, kind] = 0.0 if kind in goals.get(s, ()) else BY - best[s] if s in best else None
    return out


def test_changes_walks_and_the_last_useful_bus(spark):
    calls = [("t1", 1, "a", 480), ("t1", 2, "b", 490),       # meets t2 at b after no wait
             ("t2", 1, "b", 490), ("t2", 2, "c", 500),
             ("t3", 1, "d", 505), ("t3", 2, "e", 540),       # d is 400 m, five minutes, from c
             ("t4", 1, "a", 485), ("t4", 2, "b", 491),       # too late for t2
             ("t5", 1, "a", 530), ("t5", 2, "e", 541),       # arrives too late
             ("other", 1, "a", 539), ("other", 2, "e", 540)]  # does not run
    got = needed(spark, calls, [("c", "d", 400.0)], {"e": ["school"]}, "abcdef")
    assert {s: got[s, "school"] for s in "abcdef"} == {"a": 60.0, "b": 50.0, "c": None, "d": 35.0, "e": 0.0, "f": None}
    assert all(got[s, "park"] is None for s in "abcdef")


def test_random_networks_equal_a_search_over_every_ride(spark):
    rng = random.Random(5)
    stops = [f"s{i}" for i in range(14)]
    calls = []
    for t in range(40):
        minute = rng.randrange(380, 530)
        for n, s in enumerate(rng.choices(stops, k=rng.randrange(1, 6))):
            calls.append((f"t{t}", n, s, minute))
            minute += rng.choice([-2, 0, 3, 7, 12])  # some timetables step back
    walks = [("s0", "s1", 100.0), ("s2", "s9", 390.0), ("s3", "s4", 0.0)]
    goals = {"s5": ["school", "park"], "s7": ["park"]}
    assert needed(spark, calls, walks, goals, stops) == every_ride(calls, walks, goals, stops)


def test_no_trips_and_no_goals(spark):
    assert set(needed(spark, [("other", 1, "a", 500)], [], {"a": ["park"]}, "ab").values()) == {0.0, None}
