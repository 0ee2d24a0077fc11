WITH {{network}}
SELECT stop_id, route_id FROM stop_routes
