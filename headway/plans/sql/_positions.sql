pos AS (
    SELECT *, to_timestamp((epoch_us(collected_at) // 900000000) * 900) AS slot
    FROM vehicle_positions
),
observed AS (
    SELECT count(DISTINCT slot) AS slots FROM pos
),
route_counts AS (
    SELECT route_id, count(DISTINCT vehicle_id) AS vehicle_count
    FROM pos WHERE vehicle_id IS NOT NULL
    GROUP BY route_id
),
activity AS (
    SELECT route_id, slot AS collected_at, count(DISTINCT vehicle_id) AS vehicle_count
    FROM pos WHERE vehicle_id IS NOT NULL
    GROUP BY route_id, slot
)
