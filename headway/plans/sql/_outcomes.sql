once AS (
    SELECT DISTINCT ON (response_id) * FROM siri_responses
),
classified AS (
    SELECT response_id, route_id, polled_at, status,
           CASE WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'failed'
                WHEN body IS NULL THEN 'unparsable'
                WHEN NOT json_valid(body) THEN 'unparsable'
                WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
                WHEN coalesce(json_array_length(json_extract(
                         body, '$.Siri.ServiceDelivery.VehicleMonitoringDelivery[0].VehicleActivity')), 0) = 0
                THEN 'no_vehicles'
                ELSE 'vehicles' END AS outcome,
           body
    FROM once
),
outcomes AS (
    SELECT response_id, route_id, polled_at, status, outcome,
           CAST(CASE WHEN outcome = 'vehicles'
                     THEN json_array_length(json_extract(
                              body, '$.Siri.ServiceDelivery.VehicleMonitoringDelivery[0].VehicleActivity'))
                     ELSE 0 END AS INTEGER) AS vehicle_entries
    FROM classified
)
