WITH {{equity_rates}}
SELECT c.tract_id, c.median_income, c.zero_vehicle_pct, c.housing_cost_burden_pct,
       c.interborough_commute_pct, c.transit_dependent, t.geometry
FROM census c JOIN tracts t ON t.tract_id = c.tract_id
