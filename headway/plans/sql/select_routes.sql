WITH {{network}}
SELECT agency_id, route_id FROM study_routes
