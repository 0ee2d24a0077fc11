WITH {{network}}
SELECT 'routes' AS table_name, count(*) AS rows FROM routes
UNION ALL SELECT 'stop_routes', count(*) FROM stop_routes
UNION ALL SELECT 'stops', count(*) FROM stops
