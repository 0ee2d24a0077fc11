WITH {{positions}}
SELECT route_id, direction_ref,
       count(DISTINCT (vehicle_id, slot)) / (SELECT slots FROM observed) AS frequency
FROM pos WHERE vehicle_id IS NOT NULL
GROUP BY route_id, direction_ref
