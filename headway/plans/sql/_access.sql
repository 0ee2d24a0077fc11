stop_amenity_distances AS (
    SELECT s.stop_id, a.amenity_id, a.kind,
           2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin(radians(a.latitude - s.latitude) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(a.latitude))
                 * pow(sin(radians(a.longitude - s.longitude) / 2), 2)))) AS distance_m
    FROM stops s, amenities a
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
      AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL
),
amenity_pairs AS (
    SELECT stop_id, amenity_id, kind, distance_m FROM stop_amenity_distances WHERE distance_m <= 400
),
pair_layers AS (
    SELECT stop_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS layer FROM amenity_pairs
),
amenity_counts AS (
    SELECT s.stop_id,
           count(p.layer) FILTER (WHERE p.layer = 'subway') AS subway_count,
           count(p.layer) FILTER (WHERE p.layer = 'school') AS school_count,
           count(p.layer) FILTER (WHERE p.layer = 'fqhc') AS fqhc_count,
           count(p.layer) FILTER (WHERE p.layer = 'library') AS library_count,
           count(p.layer) FILTER (WHERE p.layer = 'park') AS park_count,
           count(p.layer) FILTER (WHERE p.layer = 'social_services') AS social_services_count
    FROM stops s LEFT JOIN pair_layers p ON p.stop_id = s.stop_id
    GROUP BY s.stop_id
),
score_base AS (
    SELECT c.*, f.food_access_score
    FROM amenity_counts c
    LEFT JOIN (SELECT stop_id, max(food_access_score) AS food_access_score
               FROM stop_food GROUP BY stop_id) f ON f.stop_id = c.stop_id
),
score_stats AS (
    SELECT min(subway_count) AS lo1, max(subway_count) AS hi1, min(school_count) AS lo2, max(school_count) AS hi2,
           min(fqhc_count) AS lo3, max(fqhc_count) AS hi3, min(library_count) AS lo4, max(library_count) AS hi4,
           min(park_count) AS lo5, max(park_count) AS hi5, min(social_services_count) AS lo6,
           max(social_services_count) AS hi6, min(food_access_score) AS lo7, max(food_access_score) AS hi7
    FROM score_base
),
scaled AS (
    SELECT b.*,
           CASE WHEN hi1 = lo1 THEN 0.0 ELSE (subway_count - lo1) / (hi1 - lo1) END AS s1,
           CASE WHEN hi2 = lo2 THEN 0.0 ELSE (school_count - lo2) / (hi2 - lo2) END AS s2,
           CASE WHEN hi3 = lo3 THEN 0.0 ELSE (fqhc_count - lo3) / (hi3 - lo3) END AS s3,
           CASE WHEN hi4 = lo4 THEN 0.0 ELSE (library_count - lo4) / (hi4 - lo4) END AS s4,
           CASE WHEN hi5 = lo5 THEN 0.0 ELSE (park_count - lo5) / (hi5 - lo5) END AS s5,
           CASE WHEN hi6 = lo6 THEN 0.0 ELSE (social_services_count - lo6) / (hi6 - lo6) END AS s6,
           CASE WHEN food_access_score IS NULL THEN NULL WHEN hi7 = lo7 THEN 0.0
                ELSE (food_access_score - lo7) / (hi7 - lo7) END AS s7
    FROM score_base b, score_stats
),
scores AS (
    SELECT stop_id, subway_count, school_count, fqhc_count, library_count, park_count,
           social_services_count, food_access_score,
           (3 * s1 + 2 * s2 + 3 * s3 + 1 * s4 + 1 * s5 + 2 * s6 + coalesce(3 * s7, 0))
           / (3 + 2 + 3 + 1 + 1 + 2 + CASE WHEN s7 IS NULL THEN 0 ELSE 3 END) AS composite_score,
           (s1 + s2 + s3 + s4 + s5 + s6 + coalesce(s7, 0))
           / (6 + CASE WHEN s7 IS NULL THEN 0 ELSE 1 END) AS equal_weight_score
    FROM scaled
)
