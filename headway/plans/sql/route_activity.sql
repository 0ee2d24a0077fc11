WITH {{positions}}
SELECT route_id, collected_at, vehicle_count FROM activity
