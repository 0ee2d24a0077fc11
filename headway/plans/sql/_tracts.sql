tract_rings AS (
    SELECT tract_id, UNNEST(part) AS ring
    FROM (SELECT tract_id, UNNEST(geometry) AS part FROM tracts)
),
tract_edges AS (
    SELECT tract_id, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM tract_rings, LATERAL generate_series(1, len(ring) - 1) AS g(i)
),
stop_in_tract AS (
    SELECT p.stop_id, e.tract_id,
           sum(CASE WHEN ((e.y1 > p.latitude) <> (e.y2 > p.latitude))
                     AND ((e.x1 - p.longitude) * (e.y2 - e.y1) - (e.y1 - p.latitude) * (e.x2 - e.x1))
                         * (e.y2 - e.y1) > 0
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
                   AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM stops p, tract_edges e
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    GROUP BY p.stop_id, e.tract_id
),
stop_tract_hits AS (
    SELECT stop_id, tract_id FROM stop_in_tract WHERE crossings % 2 = 1 AND NOT on_edge
),
stop_tracts AS (
    SELECT s.stop_id, h.tract_id
    FROM stops s LEFT JOIN stop_tract_hits h ON h.stop_id = s.stop_id
),
stop_food AS (
    SELECT st.stop_id, st.tract_id, c.food_access_score
    FROM stop_tracts st LEFT JOIN tract_counts c ON c.tract_id = st.tract_id
)
