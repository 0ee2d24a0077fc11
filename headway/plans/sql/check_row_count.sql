WITH {{network}}, {{health}}
SELECT check_type, route_id, rows, result, detail FROM row_check
