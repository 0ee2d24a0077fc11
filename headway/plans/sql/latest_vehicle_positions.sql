SELECT vehicle_id, route_id, latitude, longitude, collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                   ORDER BY collected_at DESC, route_id, latitude, longitude) AS rn
      FROM vehicle_positions
      WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE rn = 1
