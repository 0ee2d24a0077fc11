WITH {{network}}, {{entries}},
ids AS (
    SELECT *, md5(CAST(response_id AS VARCHAR) || '/' || CAST(element_index AS VARCHAR)) AS h
    FROM entries WHERE reason IS NULL
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
           || '-' || substr(h, 21, 12) AS position_id,
       route_id,
       json_extract_string(j, '$.VehicleRef') AS vehicle_id,
       CASE WHEN json_type(json_extract(j, '$.VehicleLocation.Latitude')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.VehicleLocation.Latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(json_extract(j, '$.VehicleLocation.Longitude')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.VehicleLocation.Longitude') AS DOUBLE) END AS longitude,
       json_extract_string(j, '$.DirectionRef') AS direction_ref,
       json_extract_string(j, '$.MonitoredCall.StopPointRef') AS next_stop_ref,
       CASE WHEN json_type(json_extract(j, '$.Bearing')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.Bearing') AS DOUBLE) END AS bearing,
       polled_at AS collected_at
FROM ids
