"""Route, stop-route and stop tables from two small hand-written GTFS feeds."""

from __future__ import annotations

from headway.operators import network

def test_csv_reading_keeps_text_and_quotes(feeds):
    names = {r.route_id: r.route_long_name for r in feeds["routes"].collect()}
    assert names["Q06"] == 'North, "Loop"'
    agencies = {r.route_id: r.agency_id for r in feeds["routes"].collect()}
    assert agencies["QM1"] is None
    ranks = {r.route_id: r.feed_rank for r in feeds["routes"].collect()}
    assert ranks["Q44+"] == 0 and ranks["q7"] == 1


def test_build_routes(feeds):
    rows = {(r.route_id, r.route_name, r.active) for r in network.build_routes(feeds["routes"]).collect()}
    assert rows == {("MTA NYCT_Q44+", "Select", True), ("MTA NYCT_Q46", "Local", True),
                    ("MTABC_Q06", 'North, "Loop"', True), ("MTABC_QM1", "Express", True)}


def test_select_routes_keeps_bare_ids(feeds):
    rows = sorted((r.agency_id or "", r.route_id) for r in network.select_routes(feeds["routes"]).collect())
    assert rows == [("", "QM1"), ("MTA NYCT", "Q44+"), ("MTA NYCT", "Q46"), ("MTABC", "Q06")]


def test_build_stop_routes(feeds):
    pairs = network.build_stop_routes(feeds["routes"], feeds["trips"], feeds["stop_times"])
    assert {(r.stop_id, r.route_id) for r in pairs.collect()} == {
        ("001", "MTA NYCT_Q44+"), ("002", "MTA NYCT_Q44+"), ("002", "MTA NYCT_Q46"),
        ("002", "MTABC_Q06"), ("003", "MTABC_Q06"), ("404", "MTABC_Q06")}


def test_build_stops_first_feed_wins_and_edges_are_outside(feeds):
    pairs = network.build_stop_routes(feeds["routes"], feeds["trips"], feeds["stop_times"])
    stops = network.build_stops(feeds["stops"], pairs, feeds["boundaries"]).collect()
    got = {(r.stop_id, r.stop_name, r.borough) for r in stops}
    assert got == {("001", "Inside", "Queens"), ("002", "On edge", None), ("003", "Outside", None)}
    point = {r.stop_id: r.geometry for r in stops}["001"]
    assert (point.lon, point.lat) == (-73.85, 40.75)


def test_every_borough_mode(feeds):
    pairs = network.build_stop_routes(feeds["routes"], feeds["trips"], feeds["stop_times"])
    stops = network.build_stops(feeds["stops"], pairs, feeds["boundaries"], borough_name=None)
    assert {r.stop_id: r.borough for r in stops.collect()}["003"] == "Elsewhere"


def test_coordinates_text_rules(spark):
    stops = spark.createDataFrame(
        [("1", "a", " 40.5 ", "-73.9", 0, 1), ("2", "b", "NA", "-73.9", 0, 2), ("3", "c", "", "0", 0, 3),
         ("4", "d", "\t40.6\n", "-73.8", 0, 4)],
        "stop_id string, stop_name string, stop_lat string, stop_lon string, feed_rank int, line_no long")
    pairs = spark.createDataFrame([(s, "R") for s in "1234"], "stop_id string, route_id string")
    empty_shapes = spark.createDataFrame(
        [], "properties map<string,string>, geometry array<array<array<array<double>>>>")
    got = {r.stop_id: (r.latitude, r.longitude, r.geometry)
           for r in network.build_stops(stops, pairs, empty_shapes).collect()}
    assert got["1"][0] == 40.5 and got["2"][0] is None and got["2"][2] is None
    assert got["3"][:2] == (None, 0.0)
    assert got["4"][0] == 40.6


def test_route_stop_counts_and_diff(spark):
    pairs = spark.createDataFrame([("1", "A"), ("2", "A"), ("9", "A"), ("2", "B")],
                                  "stop_id string, route_id string")
    stops = spark.createDataFrame([("1", "Queens"), ("2", None)], "stop_id string, borough string")
    got = {r.route_id: (r.stop_count, r.queens_stop_count, r.missing_stop_count)
           for r in network.route_stop_counts(pairs, stops).collect()}
    assert got == {"A": (3, 1, 1), "B": (1, 0, 0)}
    after = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "C"), ("5", "C"), (None, "C")],
                                  "stop_id string, route_id string")
    diff = {r.stop_id: tuple(r[1:]) for r in network.network_diff(pairs, after).collect()}
    assert diff == {"1": (1, 1, 1, 0, 0), "2": (2, 1, 0, 1, 2), "9": (1, 0, 0, 0, 1),
                    "5": (0, 1, 0, 1, 0)}
    for before_n, after_n, kept, gained, lost in diff.values():
        assert before_n == kept + lost and after_n == kept + gained


def test_deactivate_is_idempotent(spark):
    routes = spark.createDataFrame([("A", "x", True), ("A", "x", True), ("B", None, True)],
                                   "route_id string, route_name string, active boolean")
    once = network.deactivate_routes(routes, ["A", "Z"])
    twice = network.deactivate_routes(once, ["A", "Z"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.route_id, r.active) for r in once.collect()) == [("A", False), ("A", False),
                                                                      ("B", True)]
