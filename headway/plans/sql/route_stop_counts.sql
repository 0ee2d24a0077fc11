WITH {{network}}
SELECT sr.route_id,
       count(*) AS stop_count,
       count(*) FILTER (WHERE s.borough = 'Queens') AS queens_stop_count,
       count(*) FILTER (WHERE s.stop_id IS NULL) AS missing_stop_count
FROM stop_routes sr LEFT JOIN stops s ON s.stop_id = sr.stop_id
GROUP BY sr.route_id
