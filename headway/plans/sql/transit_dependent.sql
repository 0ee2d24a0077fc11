WITH {{equity_rates}}
SELECT tract_id, transit_dependent FROM census
