WITH {{network}}, {{tracts}}, {{access}}
SELECT stop_id, amenity_id, kind, distance_m FROM amenity_pairs
