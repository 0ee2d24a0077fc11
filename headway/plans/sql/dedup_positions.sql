SELECT min(position_id) AS position_id, route_id, vehicle_id, latitude, longitude, direction_ref,
       next_stop_ref, bearing, collected_at
FROM vehicle_positions
GROUP BY route_id, vehicle_id, latitude, longitude, direction_ref, next_stop_ref, bearing, collected_at
