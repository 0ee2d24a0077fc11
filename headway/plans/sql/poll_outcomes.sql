WITH {{outcomes}}
SELECT response_id, route_id, polled_at, status, outcome, vehicle_entries FROM outcomes
