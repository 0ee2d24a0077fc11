WITH {{network}}, {{positions}}, {{frequency}}, {{tracts}}, {{access}}, {{equity_rates}}, {{equity}},
before AS (SELECT DISTINCT stop_id, route_id FROM stop_routes),
after AS (SELECT DISTINCT stop_id, route_id FROM proposed_stop_routes
          WHERE stop_id IS NOT NULL AND route_id IS NOT NULL),
paired AS (
    SELECT coalesce(b.stop_id, a.stop_id) AS stop_id,
           b.route_id IS NOT NULL AS in_before, a.route_id IS NOT NULL AS in_after
    FROM before b FULL OUTER JOIN after a ON a.stop_id = b.stop_id AND a.route_id = b.route_id
),
diff AS (
    SELECT stop_id, count(*) FILTER (WHERE in_after AND NOT in_before) AS gained,
           count(*) FILTER (WHERE in_before AND NOT in_after) AS lost
    FROM paired GROUP BY stop_id
),
candidates AS (
    SELECT 1 AS category, t.stop_id AS subject_id, t.frequency AS score, t.frequency AS ord
    FROM stop_tiers t
    WHERE t.service_quality_tier = 'Low'
      AND t.stop_id IN (SELECT stop_id FROM overlay WHERE transit_dependent)
    UNION ALL
    SELECT 2, tract_id, stop_count, stop_count FROM tract_service WHERE transit_dependent
    UNION ALL
    SELECT 3, stop_id, lost - gained, -(lost - gained) FROM diff WHERE lost > gained
    UNION ALL
    SELECT 4, stop_id, min(composite_score), min(composite_score) FROM overlay WHERE flagged GROUP BY stop_id
    UNION ALL
    SELECT 5, tract_id, mean_frequency, mean_frequency FROM tract_service
    WHERE mean_frequency IS NOT NULL
      AND interborough_commute_pct > (SELECT median(interborough_commute_pct) FROM tract_service)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY ord NULLS LAST, subject_id) AS rank
    FROM candidates
)
SELECT CAST(category AS INTEGER) AS category, subject_id, CAST(score AS DOUBLE) AS score,
       CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
