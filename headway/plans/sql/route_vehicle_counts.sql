WITH {{positions}}
SELECT route_id, vehicle_count FROM route_counts
