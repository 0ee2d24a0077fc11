WITH {{outcomes}}
SELECT route_id, CAST(polled_at AS DATE) AS poll_date, count(*) AS polls,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE outcome = 'no_vehicles') AS no_vehicles,
       count(*) FILTER (WHERE outcome = 'vehicles') AS with_vehicles,
       CAST(sum(vehicle_entries) AS BIGINT) AS vehicle_entries
FROM outcomes
GROUP BY route_id, CAST(polled_at AS DATE)
