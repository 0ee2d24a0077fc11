WITH {{network}}, {{tracts}}, {{access}}
SELECT stop_id, subway_count, school_count, fqhc_count, library_count, park_count, social_services_count
FROM amenity_counts
