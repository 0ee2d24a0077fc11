SELECT position_id, route_id, vehicle_id, latitude, longitude, direction_ref, next_stop_ref, bearing,
       collected_at,
       CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_location'
            WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
                 OR (latitude = 0 AND longitude = 0) THEN 'bad_location'
       END AS reject_reason
FROM vehicle_positions
