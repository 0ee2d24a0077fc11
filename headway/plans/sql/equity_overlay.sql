WITH {{network}}, {{positions}}, {{frequency}}, {{tracts}}, {{access}}, {{equity_rates}}, {{equity}}
SELECT stop_id, tract_id, composite_score, transit_dependent, flagged FROM overlay
