WITH {{positions}}
SELECT route_id, CAST(hour(timezone('America/New_York', collected_at)) AS INTEGER) AS local_hour,
       count(*) AS slot_count, avg(vehicle_count) AS mean_vehicles
FROM activity
GROUP BY 1, 2
