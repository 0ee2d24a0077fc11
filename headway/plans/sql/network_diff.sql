WITH {{network}},
before AS (SELECT DISTINCT stop_id, route_id FROM stop_routes),
after AS (SELECT DISTINCT stop_id, route_id FROM proposed_stop_routes
          WHERE stop_id IS NOT NULL AND route_id IS NOT NULL),
paired AS (
    SELECT coalesce(b.stop_id, a.stop_id) AS stop_id,
           b.route_id IS NOT NULL AS in_before, a.route_id IS NOT NULL AS in_after
    FROM before b FULL OUTER JOIN after a ON a.stop_id = b.stop_id AND a.route_id = b.route_id
)
SELECT stop_id,
       count(*) FILTER (WHERE in_before) AS routes_before,
       count(*) FILTER (WHERE in_after) AS routes_after,
       count(*) FILTER (WHERE in_before AND in_after) AS kept,
       count(*) FILTER (WHERE in_after AND NOT in_before) AS gained,
       count(*) FILTER (WHERE in_before AND NOT in_after) AS lost
FROM paired GROUP BY stop_id
