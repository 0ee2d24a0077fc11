WITH {{network}}, {{health}}
SELECT TIMESTAMPTZ '2026-03-30 00:00:00+00' AS checked_at, check_type, route_id, result, detail FROM row_check
UNION ALL
SELECT TIMESTAMPTZ '2026-03-30 00:00:00+00', check_type, route_id, result, detail FROM gap_check
UNION ALL
SELECT TIMESTAMPTZ '2026-03-30 00:00:00+00', check_type, NULL, result,
       printf('%s: %d %s rows', table_name, count, violation)
FROM schema_check
