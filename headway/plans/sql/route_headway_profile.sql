WITH {{positions}},
seen AS (
    SELECT DISTINCT route_id, direction_ref, vehicle_id, epoch(slot) / 60 AS minute,
           CASE WHEN starts_with(next_stop_ref, 'MTA_') THEN substr(next_stop_ref, 5) ELSE next_stop_ref END AS stop_id
    FROM pos WHERE vehicle_id IS NOT NULL AND next_stop_ref IS NOT NULL
),
approaches AS (
    SELECT * FROM seen
    QUALIFY coalesce(minute - lag(minute) OVER (PARTITION BY route_id, direction_ref, stop_id, vehicle_id
                                                ORDER BY minute) > 15, TRUE)
),
steps AS (
    SELECT route_id, direction_ref,
           minute - lag(minute) OVER (PARTITION BY route_id, direction_ref, stop_id ORDER BY minute) AS headway
    FROM approaches
),
listed AS (
    SELECT route_id, direction_ref, count(headway) AS n, median(headway) AS middle,
           list_sort(list(headway) FILTER (WHERE headway IS NOT NULL)) AS sorted
    FROM steps GROUP BY route_id, direction_ref
)
SELECT route_id, direction_ref, n AS headway_count, middle AS median_headway, sorted[(9 * n + 9) // 10] AS p90_headway
FROM listed
