WITH {{network}}, {{positions}}, {{frequency}}, {{tracts}}, {{access}}, {{equity_rates}}, {{equity}}
SELECT tract_id, transit_dependent, interborough_commute_pct, stop_count, mean_frequency FROM tract_service
