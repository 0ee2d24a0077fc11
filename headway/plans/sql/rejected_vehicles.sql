WITH {{network}}, {{entries}}
SELECT response_id, route_id, polled_at, element_index, reason FROM entries WHERE reason IS NOT NULL
