WITH {{network}}, {{tracts}}, {{access}}, {{equity_rates}},
stacked AS (
    SELECT stop_id, 'subway' AS layer, subway_count AS n FROM amenity_counts
    UNION ALL SELECT stop_id, 'school', school_count FROM amenity_counts
    UNION ALL SELECT stop_id, 'fqhc', fqhc_count FROM amenity_counts
    UNION ALL SELECT stop_id, 'library', library_count FROM amenity_counts
    UNION ALL SELECT stop_id, 'park', park_count FROM amenity_counts
    UNION ALL SELECT stop_id, 'social_services', social_services_count FROM amenity_counts
)
SELECT st.stop_id, st.tract_id, s.layer
FROM stop_tracts st
JOIN census c ON c.tract_id = st.tract_id AND c.transit_dependent
JOIN stacked s ON s.stop_id = st.stop_id AND s.n = 0
