WITH {{network}}, {{positions}}, {{frequency}}
SELECT stop_id, frequency, service_quality_tier FROM stop_tiers
