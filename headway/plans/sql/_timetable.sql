chosen AS (
    SELECT DISTINCT trip_id, route_id, direction_id, service_id
    FROM gtfs_trips WHERE route_id IN (SELECT route_id FROM study_routes)
),
lines AS (
    SELECT trip_id, CAST(stop_sequence AS DOUBLE) AS seq, stop_id,
           CAST(split_part(departure_time, ':', 1) AS INT) * 60 + CAST(split_part(departure_time, ':', 2) AS INT)
           + CAST(split_part(departure_time, ':', 3) AS INT) / 60.0 AS minute
    FROM gtfs_stop_times WHERE trip_id IN (SELECT trip_id FROM chosen)
),
calls AS (
    SELECT trip_id, seq, min(stop_id) AS stop_id, min(minute) AS minute FROM lines GROUP BY trip_id, seq
),
timed AS (SELECT trip_id, seq, minute FROM calls WHERE minute IS NOT NULL),
bounds AS (
    SELECT c.*, (SELECT max(t.seq) FROM timed t WHERE t.trip_id = c.trip_id AND t.seq <= c.seq) AS s0,
           (SELECT min(t.seq) FROM timed t WHERE t.trip_id = c.trip_id AND t.seq >= c.seq) AS s1
    FROM calls c
),
filled AS (
    SELECT b.trip_id, b.seq, b.stop_id,
           coalesce(b.minute, p.minute + (n.minute - p.minute) * (b.seq - b.s0) / (b.s1 - b.s0)) AS minute
    FROM bounds b
    JOIN timed p ON p.trip_id = b.trip_id AND p.seq = b.s0
    JOIN timed n ON n.trip_id = b.trip_id AND n.seq = b.s1
)
