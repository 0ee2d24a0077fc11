approaches AS (
    SELECT CASE WHEN starts_with(next_stop_ref, 'MTA_') THEN substr(next_stop_ref, 5)
                ELSE next_stop_ref END AS stop_id,
           vehicle_id, slot
    FROM pos
    WHERE vehicle_id IS NOT NULL
),
approach_counts AS (
    SELECT stop_id, count(DISTINCT (vehicle_id, slot)) AS n
    FROM approaches WHERE stop_id IS NOT NULL
    GROUP BY stop_id
),
stop_frequency AS (
    SELECT s.stop_id, coalesce(a.n, 0) / ((SELECT slots FROM observed) / 4.0) AS frequency
    FROM stops s LEFT JOIN approach_counts a ON a.stop_id = s.stop_id
),
stop_tiers AS (
    SELECT stop_id, frequency,
           CASE floor(3 * (rank() OVER (ORDER BY round(frequency, 6)) - 1) / count(*) OVER ())
                WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' ELSE 'High' END AS service_quality_tier
    FROM stop_frequency
)
