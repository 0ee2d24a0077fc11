WITH {{network}}, {{health}}
SELECT check_type, route_id, empty_slots, longest_gap, result, detail FROM gap_check
