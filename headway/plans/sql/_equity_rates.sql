rates AS (
    SELECT t.tract_id, c.median_income,
           CASE WHEN c.households <> 0 THEN 100.0 * (c.zero_vehicle / c.households) END AS zero_vehicle_pct,
           CASE WHEN c.households <> 0 THEN 100.0 * (c.cost_burdened / c.households) END AS housing_cost_burden_pct,
           CASE WHEN c.workers <> 0 THEN 100.0 * (c.interborough / c.workers) END AS interborough_commute_pct
    FROM tracts t LEFT JOIN tract_counts c ON c.tract_id = t.tract_id
),
census AS (
    SELECT r.*,
           (zero_vehicle_pct > (SELECT median(zero_vehicle_pct) FROM rates))
           AND (median_income < 0.8 * 100000) AND (housing_cost_burden_pct > 30) AS transit_dependent
    FROM rates r
)
