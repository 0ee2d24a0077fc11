WITH {{network}},
{{timetable}},
steps AS (
    SELECT f.stop_id, c.route_id, c.direction_id, c.service_id,
           f.minute - lag(f.minute) OVER (PARTITION BY f.stop_id, c.route_id, c.direction_id, c.service_id
                                          ORDER BY f.minute) AS step
    FROM filled f JOIN chosen c ON c.trip_id = f.trip_id
)
SELECT stop_id, route_id, direction_id, service_id, count(*) AS calls, median(step) AS median_headway
FROM steps GROUP BY ALL
