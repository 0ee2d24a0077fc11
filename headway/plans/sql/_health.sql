window_rows AS (
    SELECT * FROM vehicle_positions
    WHERE collected_at >= TIMESTAMPTZ '2026-03-29 00:00:00+00'
      AND collected_at < TIMESTAMPTZ '2026-03-30 00:00:00+00'
),
row_check AS (
    SELECT 'row_count' AS check_type, a.route_id, coalesce(w.n, 0) AS rows,
           CASE WHEN coalesce(w.n, 0) >= 96 THEN 'pass' ELSE 'fail' END AS result,
           'Expected 96 rows in last 24h, found ' || CAST(coalesce(w.n, 0) AS VARCHAR) AS detail
    FROM active_routes a
    LEFT JOIN (SELECT route_id, count(*) AS n FROM window_rows GROUP BY route_id) w
           ON w.route_id = a.route_id
),
occupied AS (
    SELECT DISTINCT route_id,
           (epoch_us(collected_at) - epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00')) // 900000000 AS slot
    FROM window_rows
    WHERE route_id IN (SELECT route_id FROM active_routes)
),
marked AS (
    SELECT route_id, slot FROM occupied
    UNION ALL SELECT route_id, -1 FROM active_routes
    UNION ALL SELECT route_id, 96 FROM active_routes
),
gaps AS (
    SELECT route_id, slot - lag(slot) OVER (PARTITION BY route_id ORDER BY slot) - 1 AS gap FROM marked
),
gap_stats AS (
    SELECT route_id, 96 - (count(*) - 2) AS empty_slots, coalesce(max(gap), 0) AS longest_gap
    FROM gaps GROUP BY route_id
),
gap_check AS (
    SELECT 'gap_detection' AS check_type, route_id, empty_slots, longest_gap,
           CASE WHEN empty_slots > 0 THEN 'fail' ELSE 'pass' END AS result,
           printf('%d of %d slots empty in last %dh, longest gap %d slots', empty_slots, 96, 24, longest_gap)
               AS detail
    FROM gap_stats
),
schema_counts AS (
    SELECT 'routes' AS table_name, 'required_null' AS violation,
           (SELECT count(*) FROM routes WHERE route_id IS NULL) AS count
    UNION ALL SELECT 'stop_routes', 'required_null',
           (SELECT count(*) FROM stop_routes WHERE stop_id IS NULL OR route_id IS NULL)
    UNION ALL SELECT 'stop_routes', 'orphan_stop',
           (SELECT count(*) FROM stop_routes WHERE stop_id NOT IN (SELECT stop_id FROM stops))
    UNION ALL SELECT 'stop_routes', 'orphan_route',
           (SELECT count(*) FROM stop_routes WHERE route_id NOT IN (SELECT route_id FROM routes))
    UNION ALL SELECT 'stops', 'required_null', (SELECT count(*) FROM stops WHERE stop_id IS NULL)
    UNION ALL SELECT 'stops', 'bad_coordinate',
           (SELECT count(*) FROM stops
            WHERE latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
               OR longitude NOT BETWEEN -180 AND 180 OR (latitude = 0 AND longitude = 0))
    UNION ALL SELECT 'vehicle_positions', 'bad_coordinate',
           (SELECT count(*) FROM vehicle_positions
            WHERE latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
               OR longitude NOT BETWEEN -180 AND 180 OR (latitude = 0 AND longitude = 0))
    UNION ALL SELECT 'vehicle_positions', 'orphan_route',
           (SELECT count(*) FROM vehicle_positions WHERE route_id NOT IN (SELECT route_id FROM routes))
),
schema_check AS (
    SELECT 'schema_violation' AS check_type, table_name, violation, count,
           CASE WHEN count = 0 THEN 'pass' ELSE 'fail' END AS result
    FROM schema_counts
)
