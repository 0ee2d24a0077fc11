periods AS (
    SELECT *, collected_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AS later FROM pos
),
period_slots AS (
    SELECT later, count(DISTINCT slot) AS slots FROM periods GROUP BY later
),
period_approaches AS (
    SELECT later, CASE WHEN starts_with(next_stop_ref, 'MTA_') THEN substr(next_stop_ref, 5)
                       ELSE next_stop_ref END AS stop_id,
           count(DISTINCT (vehicle_id, slot)) AS n
    FROM periods WHERE vehicle_id IS NOT NULL
    GROUP BY ALL
),
period_frequency AS (
    SELECT s.stop_id, p.later, coalesce(a.n, 0) / (p.slots / 4.0) AS frequency
    FROM stops s CROSS JOIN period_slots p
    LEFT JOIN period_approaches a ON a.stop_id = s.stop_id AND a.later = p.later
),
redesign AS (
    SELECT s.stop_id, b.frequency AS frequency_before, a.frequency AS frequency_after,
           round(a.frequency - b.frequency, 6) AS change
    FROM stops s
    LEFT JOIN period_frequency b ON b.stop_id = s.stop_id AND NOT b.later
    LEFT JOIN period_frequency a ON a.stop_id = s.stop_id AND a.later
)
