WITH {{positions}}
SELECT slot AS collected_at, count(DISTINCT vehicle_id) AS vehicle_count, count(DISTINCT route_id) AS route_count
FROM pos WHERE vehicle_id IS NOT NULL
GROUP BY slot
