WITH {{positions}}
SELECT route_id, vehicle_count,
       CASE floor(3 * (rank() OVER (ORDER BY vehicle_count) - 1) / count(*) OVER ())
            WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' ELSE 'High' END AS service_quality_tier
FROM route_counts
