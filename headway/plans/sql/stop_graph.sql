WITH {{network}},
pairs AS (SELECT DISTINCT stop_id, route_id FROM stop_routes)
SELECT a.stop_id AS src, b.stop_id AS dst, CAST(count(*) AS DOUBLE) AS weight
FROM pairs a JOIN pairs b ON a.route_id = b.route_id AND a.stop_id < b.stop_id
GROUP BY a.stop_id, b.stop_id
