WITH {{equity_rates}}
SELECT tract_id, median_income, zero_vehicle_pct, housing_cost_burden_pct, interborough_commute_pct FROM rates
