WITH {{network}}, {{positions}}, {{frequency}}, {{tracts}}, {{access}}, {{equity_rates}}, {{equity}},
per AS (
    SELECT o.tract_id, count(*) AS stop_count,
           count(*) FILTER (WHERE o.flagged AND t.service_quality_tier = 'Low') AS underserved_count
    FROM overlay o LEFT JOIN stop_tiers t ON t.stop_id = o.stop_id
    WHERE o.tract_id IS NOT NULL
    GROUP BY o.tract_id
),
overall AS (SELECT sum(underserved_count) / sum(stop_count) AS share FROM per)
SELECT p.tract_id, c.transit_dependent, p.stop_count, p.underserved_count,
       p.underserved_count / p.stop_count AS share,
       CASE WHEN (SELECT share FROM overall) > 0
            THEN (p.underserved_count / p.stop_count) / (SELECT share FROM overall) END AS ratio
FROM per p LEFT JOIN census c ON c.tract_id = p.tract_id
