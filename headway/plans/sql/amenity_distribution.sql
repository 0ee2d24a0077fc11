WITH {{network}}, {{tracts}}, {{access}},
stacked AS (
    SELECT 'subway' AS layer, subway_count AS n FROM scores
    UNION ALL SELECT 'school', school_count FROM scores
    UNION ALL SELECT 'fqhc', fqhc_count FROM scores
    UNION ALL SELECT 'library', library_count FROM scores
    UNION ALL SELECT 'park', park_count FROM scores
    UNION ALL SELECT 'social_services', social_services_count FROM scores
)
SELECT layer, count(*) AS stop_count, avg(CASE WHEN n = 0 THEN 1.0 ELSE 0.0 END) AS share_with_none,
       avg(n) AS mean_count, median(n) AS median_count, max(n) AS max_count
FROM stacked GROUP BY layer
