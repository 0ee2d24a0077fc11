WITH {{network}}
SELECT route_id, route_name, active FROM routes
