overlay AS (
    SELECT st.stop_id, st.tract_id, sc.composite_score, c.transit_dependent,
           coalesce(round(sc.composite_score, 6) < 0.5 AND c.transit_dependent, FALSE) AS flagged
    FROM stop_tracts st
    LEFT JOIN scores sc ON sc.stop_id = st.stop_id
    LEFT JOIN census c ON c.tract_id = st.tract_id
),
tract_service AS (
    SELECT c.tract_id, c.transit_dependent, c.interborough_commute_pct,
           coalesce(p.stop_count, 0) AS stop_count, p.mean_frequency
    FROM census c
    LEFT JOIN (SELECT st.tract_id, count(*) AS stop_count, avg(f.frequency) AS mean_frequency
               FROM stop_tracts st LEFT JOIN stop_frequency f ON f.stop_id = st.stop_id
               WHERE st.tract_id IS NOT NULL
               GROUP BY st.tract_id) p ON p.tract_id = c.tract_id
)
