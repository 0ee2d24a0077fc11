WITH {{network}}
SELECT stop_id, stop_name, borough, latitude, longitude, geometry FROM stops
