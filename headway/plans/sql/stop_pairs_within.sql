WITH {{network}},
located AS (SELECT stop_id, latitude, longitude FROM stops
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
distances AS (
    SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
           2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM located a JOIN located b ON a.stop_id < b.stop_id
)
SELECT stop_a, stop_b, distance_m FROM distances WHERE distance_m <= 400
