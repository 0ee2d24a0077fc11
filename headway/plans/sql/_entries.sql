landed AS (
    SELECT DISTINCT ON (response_id) * FROM siri_responses
    WHERE status BETWEEN 200 AND 299
      AND route_id IN (SELECT route_id FROM active_routes)
),
readable AS (
    SELECT response_id, route_id, polled_at,
           CASE WHEN json_valid(body)
                THEN json_extract(body, '$.Siri.ServiceDelivery.VehicleMonitoringDelivery[0].VehicleActivity')
           END AS activity
    FROM landed
),
listed AS (
    SELECT * FROM readable WHERE activity IS NOT NULL AND json_type(activity) = 'ARRAY'
),
elements AS (
    SELECT response_id, route_id, polled_at, i AS element_index,
           json_extract(activity, '$[' || i || ']') AS entry
    FROM listed, LATERAL generate_series(0, CAST(json_array_length(activity) AS BIGINT) - 1) AS g(i)
),
journeys AS (
    SELECT *, json_extract(entry, '$.MonitoredVehicleJourney') AS j FROM elements
),
entries AS (
    SELECT response_id, route_id, polled_at, CAST(element_index AS INTEGER) AS element_index, j,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'missing_journey'
                WHEN json_type(json_extract(j, '$.VehicleRef')) IS NULL
                     OR json_type(json_extract(j, '$.VehicleRef')) = 'NULL' THEN 'missing_vehicle_ref'
                WHEN json_type(json_extract(j, '$.VehicleLocation')) IS DISTINCT FROM 'OBJECT'
                THEN 'missing_location'
           END AS reason
    FROM journeys
)
