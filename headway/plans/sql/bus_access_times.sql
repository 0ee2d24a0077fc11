WITH RECURSIVE {{network}}, {{tracts}}, {{access}}, {{timetable}},
located AS (SELECT stop_id, latitude, longitude FROM stops WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
distances AS (
    SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
           2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM located a JOIN located b ON a.stop_id <> b.stop_id
),
runs AS (
    SELECT trip_id, seq, stop_id, round(minute, 6) AS minute FROM filled
    WHERE stop_id IS NOT NULL AND minute <= 540
      AND trip_id IN (SELECT trip_id FROM chosen WHERE service_id IN ('QV_W26', 'BC_W26'))
),
walks AS (
    SELECT stop_a, stop_b, distance_m / 80 AS walk FROM distances WHERE distance_m <= 400
    UNION ALL SELECT DISTINCT stop_id, stop_id, 0 FROM runs
),
goals AS (
    UNPIVOT (SELECT stop_id, subway_count AS subway, school_count AS school, fqhc_count AS fqhc, library_count AS library,
                    park_count AS park, social_services_count AS social_services FROM amenity_counts)
    ON subway, school, fqhc, library, park, social_services INTO NAME layer VALUE n
),
rides AS (
    SELECT a.trip_id, a.seq, a.stop_id AS on_stop, a.minute AS on_minute, b.stop_id AS off_stop, b.minute AS off_minute
    FROM runs a JOIN runs b ON a.trip_id = b.trip_id AND b.seq > a.seq AND b.minute >= a.minute
),
changes AS (
    SELECT DISTINCT r.trip_id, r.seq, r.on_stop, r.on_minute, n.trip_id AS next_trip, n.seq AS next_seq
    FROM rides r JOIN walks w ON w.stop_a = r.off_stop
    JOIN runs n ON n.stop_id = w.stop_b AND n.minute >= round(r.off_minute + w.walk, 6)
),
useful AS (
    SELECT DISTINCT g.layer, r.trip_id, r.seq, r.on_stop, r.on_minute
    FROM rides r JOIN goals g ON g.stop_id = r.off_stop AND g.n > 0
    UNION
    SELECT u.layer, c.trip_id, c.seq, c.on_stop, c.on_minute
    FROM useful u JOIN changes c ON c.next_trip = u.trip_id AND c.next_seq = u.seq
)
SELECT g.stop_id, g.layer, CASE WHEN any_value(g.n) > 0 THEN 0.0 ELSE 540 - max(u.on_minute) END AS minutes_needed
FROM goals g LEFT JOIN useful u ON u.layer = g.layer AND u.on_stop = g.stop_id
GROUP BY g.stop_id, g.layer
